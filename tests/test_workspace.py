"""Test that workspace writes are atomic and merges are idempotent."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazardline.operators.merges import (
    UpsertTable,
    insert_if_absent,
    batch_by_arrival_time,
    batch_by_id_range,
)
from hazardline.session import get_scratch_root, session_settings
from tests.support import assert_same_rows, timestamp_at, create_df, collect_tuples

MONDAY = date(2025, 5, 5)
TUESDAY = date(2025, 5, 6)
DATED_COLUMNS = {"id": "bigint", "day": "date"}


def test_partition_overwrite_replaces_or_clears_only_target_partitions(
    spark, workspace
):
    table = workspace.table("dated", "day").replace(
        create_df(spark, DATED_COLUMNS, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    snapshot_df = table.read()
    table.replace(create_df(spark, DATED_COLUMNS, [(4, None)]), [None, TUESDAY])
    assert_same_rows(table.read(), [(1, MONDAY), (4, None)])
    assert_same_rows(table.read([TUESDAY]), [])
    assert_same_rows(snapshot_df, [(1, MONDAY), (2, TUESDAY), (3, None)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_appends_are_compacted_without_changing_rows(
    spark, workspace, monkeypatch, partition_by
):
    monkeypatch.setattr("hazardline.sources.workspace.APPENDS_TO_GATHER", 3)
    table = workspace.table("dated", partition_by)
    rows = [(i, MONDAY if i else None) for i in range(7)]
    for row in rows:
        table.append(create_df(spark, DATED_COLUMNS, [row]))
    assert_same_rows(table.read(), rows)
    assert len(table.latest()["folders"]) == 3


def test_superseded_excludes_current_and_in_progress_versions(spark, workspace):
    release = workspace.release("report")
    version_dirs = []
    for _ in range(3):
        with release.publish() as version_dir:
            spark.range(1).write.parquet(version_dir)
            assert not version_dirs or release.superseded() == version_dirs[:-1]
        version_dirs.append(version_dir)
    assert release.superseded() == version_dirs[:2]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers").replace(spark.range(2), note="first")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id"),
            note="second",
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.latest()["note"] == "first"


def test_concurrent_publish_rejects_second_commit(workspace):
    release = workspace.release("report")
    with pytest.raises(
        FileExistsError
    ), release.publish(), release.publish() as committed_dir:
        pass
    assert release.folder() == committed_dir


def test_reading_unpublished_table_raises_file_not_found(workspace):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        workspace.table("absent").read()


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_insert_if_absent_stores_each_id_once(spark, workspace, partition_by):
    table = workspace.table("dated", partition_by)
    first_batch = [(1, MONDAY), (1, MONDAY), (5, None)]
    second_batch = [
        (1, MONDAY),
        (2, TUESDAY),
        (2, TUESDAY),
        (5, None),
        (0, None),
    ]
    for batch in ([], first_batch, second_batch, second_batch, []):
        insert_if_absent(table, create_df(spark, DATED_COLUMNS, batch), "id")
    assert_same_rows(table.read(), {*first_batch, *second_batch})


def test_upsert_table_is_compacted_only_after_small_batches_accumulate(
    spark, workspace
):
    upsert_table = UpsertTable(workspace.table("register"), "id", [F.desc("version")])
    upsert_table.merge(spark.range(100).selectExpr("id", "1 AS version"))
    initial_files = set(upsert_table.table.read().inputFiles())

    upsert_table.merge(spark.range(98, 102).selectExpr("id", "2 AS version"))
    upsert_table.merge(spark.range(97, 100).selectExpr("id", "0 AS version"))
    assert initial_files < set(upsert_table.table.read().inputFiles())
    assert_same_rows(
        upsert_table.read(), [(key, 2 if key >= 98 else 1) for key in range(102)]
    )

    upsert_table.merge(spark.range(5).selectExpr("id", "2 AS version"))
    assert_same_rows(
        upsert_table.table.read(),
        [(key, 1 if 5 <= key < 98 else 2) for key in range(102)],
    )
    assert_same_rows(upsert_table.read(), upsert_table.table.read())


def test_backlog_batches_contain_each_row_once_in_order(spark):
    rows = [
        (-(2**63), timestamp_at(0)),
        (0, timestamp_at(0, 1)),
        (1, timestamp_at(5)),
        (2**63 - 1, timestamp_at(9)),
    ]
    backlog_df = create_df(
        spark, {"id": "bigint", "received_at": "timestamp_ntz"}, rows
    )
    assert [
        collect_tuples(batch) for (batch,) in batch_by_arrival_time([backlog_df], 3)
    ] == [rows[:2], rows[2:3], rows[3:]]
    assert [
        collect_tuples(batch) for batch in batch_by_id_range(backlog_df, "id", 3)
    ] == [rows[:1], rows[1:3], rows[3:]]


def test_scratch_root_uses_session_checkpoint_dir(spark):
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_session_settings_are_restored(spark):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
