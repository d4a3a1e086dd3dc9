"""Test that batch jobs are idempotent, resumable and independent of how their input is batched."""

import json
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from hazardline.analytics import alerts
from hazardline.analytics.dataset import SafetyDataset
from hazardline.operators import lookups
from hazardline.plans import dashboard, reports
from hazardline.plans.backfill import AlertHistory
from hazardline.plans.dataset import IncrementalDataset, build_dataset, read_dataset
from hazardline.plans.registers import MachineRegister, PermitRegister
from hazardline.queries import sql, workers
from hazardline.sources.workspace import Table
from tests.odd_plant import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_records,
    collect_tuples,
    write_tables,
)

RUN_TIME = datetime(2025, 6, 1, 6)


class Stopped(Exception):
    pass


def stop(*_):
    raise Stopped


def generate_random_batches(spark, table_name, num_batches=3):
    rows = generate_edge_case_tables()[table_name]
    random.Random(table_name).shuffle(rows)
    return [
        create_df(spark, table_name, rows[offset::num_batches])
        for offset in range(num_batches)
    ]


def inject_write_failure(patch, table_name, fail_on_write=1):
    """Fail the nth write to a table, simulating a job killed just before that write."""
    original_replace, matches = Table.replace, []

    def replace_or_fail(table, *args, **kwargs):
        matches.append(table.path.endswith(table_name))
        return (
            stop()
            if matches[-1] and sum(matches) == fail_on_write
            else original_replace(table, *args, **kwargs)
        )

    patch.setattr(Table, "replace", replace_or_fail)


@pytest.mark.parametrize("merged", [False, True])
def test_reading_latest_rows_prunes_older_partitions(small, workspace, merged):
    (
        IncrementalDataset(SafetyDataset.of(small), workspace).start()
        if merged
        else build_dataset(small, workspace)
    )
    dataset = read_dataset(workspace)
    full_df = dataset.rows()
    recent_df = dataset.newest_days(alerts.REPORT_ALERTS.look_back)
    assert set(recent_df.inputFiles()) < set(full_df.inputFiles())
    assert collect_tuples(alerts.REPORT_ALERTS.of(recent_df)) == collect_tuples(
        alerts.REPORT_ALERTS.of(full_df)
    )
    assert collect_tuples(
        dataset.newest_days(1).selectExpr("date(ts)").distinct()
    ) == collect_tuples(full_df.selectExpr("max(date(ts))"))
    assert dataset.newest_days(1, "false").count() == full_df.count()


def test_empty_alert_csv_includes_header(empty, workspace):
    reports.publish_safety_report(build_dataset(empty, workspace), workspace, RUN_TIME)
    (csv_path,) = Path(workspace.release(reports.SAFETY_REPORT).folder()).glob(
        "daily_safety_alerts.csv/part-*"
    )
    assert (
        csv_path.read_text()
        == "row_no,ts,zone_id,worker_name,risk_score,risk_level,reasons,recommended_actions\n"
    )


def test_preview_preserves_row_order_across_part_files(spark, workspace):
    with workspace.release(reports.ANOMALIES).publish() as output_dir:
        reports.write_report(spark.range(0, 80, 1, 10), output_dir, "anomaly_report")
    preview = [
        (report, row_number, json.loads(row_json)["id"])
        for report, row_number, row_json in collect_tuples(
            reports.preview_reports(workspace)
        )
    ]
    assert_same_rows(preview, [("anomaly_report", i + 1, i) for i in range(30)])


def test_previous_views_stay_readable_when_refresh_fails(odd, workspace, monkeypatch):
    view_names = [
        name for name, _ in collect_tuples(dashboard.refresh_dashboard(odd, workspace))
    ]
    monkeypatch.setattr(
        alerts,
        "recommendations",
        lambda dataset: dataset.selectExpr("string(raise_error('stop'))"),
    )
    with pytest.raises(PySparkException):
        dashboard.refresh_dashboard(odd, workspace)
    for name in set(view_names) - {"zone_list"}:
        assert_matches_sql(
            dashboard.read_view(workspace, name), odd.folder, sql.statement(name)
        )
    zones = sorted(
        {row["zone_id"] for row in generate_edge_case_tables()["sensor_data"]} - {None}
    )
    assert_same_rows(
        dashboard.read_view(workspace, "zone_list"),
        [(zone, i + 1) for i, zone in enumerate(zones)],
    )


def test_backfill_resumes_and_reprocesses_single_day(odd, workspace, monkeypatch):
    history = AlertHistory(SafetyDataset.of(odd), workspace)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_write_failure(patch, "alert_history", 3)
        history.backfill(days_per_step=1)
    assert history.table.latest()["pending_days"] == ["2025-03-08", "2025-03-09"]
    assert_matches_sql(
        history.backfill(days_per_step=1),
        odd.folder,
        sql.statement("alert_history_backfill"),
    )
    assert history.table.latest()["version"] == 4

    AlertHistory(
        replace(history.dataset, readings=history.dataset.readings.limit(0)), workspace
    ).redo("2025-03-08")
    other_days_sql = "FROM @alert_history_backfill WHERE alert_date IS DISTINCT FROM DATE '2025-03-08'"
    assert_matches_sql(
        history.table.read(), odd.folder, sql.expand_query_references(other_days_sql)
    )
    history.redo("2025-03-08")
    assert_matches_sql(
        history.table.read(), odd.folder, sql.statement("alert_history_backfill")
    )


def test_late_ping_replaces_unknown_worker_row_and_early_ping_is_buffered(
    spark, empty, workspace
):
    dataset = IncrementalDataset(SafetyDataset.of(empty), workspace)

    def merge_and_read(reading_id, ping_id):
        dataset.merge(
            create_df(
                spark,
                "sensor_data",
                [
                    {
                        "reading_id": reading_id,
                        "ts": timestamp_at(reading_id * 2000),
                        "zone_id": "A",
                    }
                ],
            ),
            create_df(
                spark,
                "worker_location",
                [
                    {
                        "ping_id": ping_id,
                        "ts": timestamp_at(ping_id * 2000),
                        "zone_id": "A",
                        "worker_id": "W",
                    }
                ],
            ),
        )
        return dataset.read().select("reading_id", "ping_id", "worker_id")

    assert_same_rows(merge_and_read(1, 2), [(1, None, "Unknown")])
    assert_same_rows(merge_and_read(2, 1), [(1, 1, "W"), (2, 2, "W")])


def test_incremental_merge_is_idempotent_after_failure_and_replay(
    spark, odd, workspace, monkeypatch
):
    dataset = IncrementalDataset(SafetyDataset.of(odd), workspace)
    first, second, third = zip(
        generate_random_batches(spark, "sensor_data"),
        generate_random_batches(spark, "worker_location"),
    )
    dataset.merge(*first)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_write_failure(patch, "current_dataset")
        dataset.merge(*second)
    for batch in (first, second, third, first):
        dataset.merge(*batch)
    assert_matches_sql(
        dataset.read(), odd.folder, sql.statement("safety_dataset_incremental")
    )


def counted(df, accumulator):
    """Wrap a DataFrame so that each evaluation adds its row count to an accumulator."""

    def count_rows(batches):
        for arrow_batch in batches:
            accumulator.add(len(arrow_batch))
            yield arrow_batch

    return df.mapInArrow(count_rows, df.schema)


def test_merge_reads_each_batch_once(spark, odd, workspace):
    dataset = IncrementalDataset(SafetyDataset.of(odd), workspace)
    rows_read = spark.sparkContext.accumulator(0)
    for batch in zip(
        generate_random_batches(spark, "sensor_data", 2),
        generate_random_batches(spark, "worker_location", 2),
    ):
        dataset.merge(*(counted(df, rows_read) for df in batch))
    assert rows_read.value == len(generate_edge_case_tables()["sensor_data"]) + len(
        generate_edge_case_tables()["worker_location"]
    )
    assert_matches_sql(
        dataset.read(), odd.folder, sql.statement("safety_dataset_incremental")
    )


def test_merges_edge_case_batches_with_compacted_pings_and_materialized_lookups(
    spark, odd, workspace, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    monkeypatch.setattr("hazardline.sources.workspace.APPENDS_TO_GATHER", 2)
    dataset = IncrementalDataset(SafetyDataset.of(odd), workspace)
    join_keys = [
        {"ts": timestamp_at(0), "zone_id": "A"},
        {"ts": timestamp_at(0)},
        {"zone_id": "A"},
    ]
    readings = [
        join_key | {"reading_id": i} for i, join_key in enumerate(join_keys)
    ] * 2
    pings = [join_key | {"ping_id": i} for i, join_key in enumerate(join_keys)] * 2

    def merge_and_read(readings, pings):
        dataset.merge(
            create_df(spark, "sensor_data", readings),
            create_df(spark, "worker_location", pings),
        )
        return dataset.read().select("reading_id", "ping_id")

    dataset.merge(
        odd.read("sensor_data").limit(0), odd.read("worker_location").limit(0)
    )
    assert_same_rows(merge_and_read(readings, pings), [(0, 0), (1, None), (2, None)])
    assert_same_rows(
        merge_and_read([], [join_keys[0] | {"ping_id": 9}]),
        [(0, 0), (0, 9), (1, None), (2, None)],
    )
    assert_same_rows(
        merge_and_read(readings, []), [(0, 0), (0, 9), (1, None), (2, None)]
    )


def test_permit_upsert_is_order_independent_and_recovers_from_failure(
    spark, odd, workspace, monkeypatch
):
    register = PermitRegister(workspace)
    batches = generate_random_batches(spark, "permit_updates")
    register.start(odd.read("work_permits"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_write_failure(patch, "permit_register")
        register.merge(batches[0])
    for updates_df in [*batches, batches[0]]:
        register.start(odd.read("work_permits"))
        register.merge(updates_df)
    assert_matches_sql(
        register.read(), odd.folder, sql.statement("permit_register_upsert")
    )
    invalid_updates_sql = "SELECT DISTINCT * FROM permit_updates WHERE permit_id IS NULL OR change_type = 'Amend'"
    assert_matches_sql(register.quarantine.read(), odd.folder, invalid_updates_sql)


def test_machine_upsert_is_order_independent(spark, odd, workspace):
    register = MachineRegister(workspace)
    batches = generate_random_batches(spark, "maintenance_logs")
    for logs_df in [*batches, batches[0]]:
        register.merge(logs_df)
    assert_matches_sql(
        register.read(), odd.folder, sql.statement("machine_register_upsert")
    )
    assert_matches_sql(
        register.quarantine.read(),
        odd.folder,
        "SELECT DISTINCT * FROM maintenance_logs WHERE machine_id IS NULL",
    )


def test_geofence_handles_pole_and_antimeridian(spark, tmp_path):
    rng = random.Random(5)
    geofences = [
        (89.999, 0.0, 400.0),
        (0.0, 179.999, 300.0),
        (0.001, -179.998, 90.0),
        (0.0, 180.0, 0.0),
    ]
    zones = [
        {
            "zone_id": f"Z{i}",
            "latitude": latitude,
            "longitude": longitude,
            "radius_m": radius,
        }
        for i, (latitude, longitude, radius) in enumerate(geofences)
    ]
    positions = [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(300)]
    positions += [
        (rng.uniform(-0.004, 0.004), rng.choice([-1, 1]) * rng.uniform(179.995, 180))
        for _ in range(300)
    ]
    pings = [
        {
            "ping_id": i,
            "zone_id": rng.choice(["Z0", "Z1", None]),
            "latitude": latitude,
            "longitude": longitude,
        }
        for i, (latitude, longitude) in enumerate([*positions, (0.0, 180.0)])
    ]
    data_dir = write_tables(tmp_path, plant_zones=zones, worker_location=pings)
    alerts_df = workers.geofence_alerts(spark, data_dir)
    assert {row["located_zone"] for row in collect_records(alerts_df)} == {
        "Z0",
        "Z1",
        "Z2",
        "Z3",
    }
    assert_matches_sql(alerts_df, data_dir, sql.statement("geofence_alerts"))
