"""Tests for optimizations the batch pipeline needs to scale to large tables."""

import gc

import numpy as np

from hazardline.models.binned_trees import Bins
from hazardline.models.boosting import boost_chain
from hazardline.plans.dataset import build_dataset
from hazardline.queries import sql
from hazardline.session import session_settings
from hazardline.sources.workspace import Table
from tests.support import assert_matches_sql


def test_dataset_build_avoids_sort_merge_joins(
    spark, odd, workspace, monkeypatch, capsys
):
    original_replace = Table.replace

    def explain_and_replace(table, df):
        df.toArrow()
        df.explain()
        return original_replace(table, df)

    monkeypatch.setattr(Table, "replace", explain_and_replace)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        original_conf = spark.conf.getAll
        dataset = build_dataset(odd, workspace)
        assert spark.conf.getAll == original_conf
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in final_plan
    )
    assert_matches_sql(
        dataset.rows(), odd.folder, sql.statement("safety_dataset_build")
    )


def test_boosting_excludes_library_objects_from_worker_gc(spark):
    block = (
        np.array([[0, 1, 1]], dtype=np.uint8),
        np.array([0, 1, 1]),
        np.arange(3, dtype=np.uint64),
    )
    probe_rdd = spark.sparkContext.parallelize(range(64), 64)
    probe_rdd.foreach(lambda _: gc.unfreeze())
    boost_chain(
        spark.sparkContext.parallelize([block] * 4, 4),
        Bins([[0.5]], []),
        [0, 1],
        1,
        3,
        0.1,
    )
    assert probe_rdd.map(lambda _: gc.get_freeze_count()).max() > 10_000
