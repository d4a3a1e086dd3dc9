"""Test that streaming jobs restarted between input batches produce the same results as the equivalent batch jobs."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazardline.analytics.alerts import explain_alerts
from hazardline.analytics.dataset import SafetyDataset
from hazardline.analytics.permits import get_latest_permits, with_permit
from hazardline.functions.values import drop_missing_numbers
from hazardline.models.anomalies import IsolationForest
from hazardline.models.classifiers import LogisticModel
from hazardline.operators import joins
from hazardline.plans import training
from hazardline.plans.anomalies import LIVE_DETECTOR
from hazardline.queries import sql
from hazardline.schemas import MEASURES, TABLE_SCHEMAS
from hazardline.session import session_settings
from hazardline.sources.workspace import Table
from hazardline.streaming.feeds import send_heartbeat
from hazardline.streaming.jobs import LateDataError
from hazardline.streaming.live import LivePlant
from hazardline.streaming.readings import write_zone_medians
from hazardline.streaming.workers import position_register
from tests.odd_plant import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_records,
    collect_tuples,
    weighted_f1,
)

TOLERANCE = timedelta(minutes=10)
ONE_MICROSECOND = timedelta(microseconds=1)
DELAYS = [
    timedelta(0),
    timedelta(minutes=3),
    TOLERANCE,
    TOLERANCE,
    -TOLERANCE,
    TOLERANCE + ONE_MICROSECOND,
    -TOLERANCE - ONE_MICROSECOND,
]


@pytest.fixture
def plant(odd, workspace, tmp_path):
    return LivePlant(odd, str(tmp_path / "feeds"), workspace)


def write_feed_batch(plant, table, rows):
    feed_dir = Path(plant.feeds) / table
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table], rows),
        feed_dir / f"delivery-{len(list(feed_dir.iterdir()))}.parquet",
    )


def run_in_batches(plant, name, parts=3, close=False, **feeds):
    """Write the feeds in `parts` batches, running the job to completion after each.

    If `close` is set, send a heartbeat with the last batch to advance the watermark.
    """
    for start, end in pairwise(range(parts + 1)):
        for table, rows in feeds.items():
            write_feed_batch(
                plant,
                table,
                rows[len(rows) * start // parts : len(rows) * end // parts],
            )
            if close and end == parts:
                send_heartbeat(
                    plant.sources.spark,
                    f"{plant.feeds}/{table}",
                    table,
                    datetime(2026, 1, 1),
                )
        job = plant.start(name).wait()
    return job


def simulate_arrivals(rows):
    """Assign arrival delays at and around the lateness tolerance, and sort the rows by arrival time.

    Duplicates get the same delay but may not remain adjacent.
    """
    delayed_rows = [
        (
            row | {"received_at": row["ts"] + random.Random(repr(row)).choice(DELAYS)}
            if row["ts"]
            else row
        )
        for row in rows
    ]
    return sorted(delayed_rows, key=lambda row: row["received_at"])


def is_on_time(row):
    return row["ts"] is not None and abs(row["ts"] - row["received_at"]) <= TOLERANCE


def ids(rows):
    return [(next(iter(row.values())),) for row in rows]


def test_readings_are_ingested_exactly_once_on_batch_replay(plant, monkeypatch):
    rows = generate_edge_case_tables()["sensor_data"]
    original_replace = Table.replace

    def write_then_fail(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        raise RuntimeError("stopped before the batch was marked as done")

    write_feed_batch(plant, "sensor_data", rows[:100])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", write_then_fail)
        plant.start("land-readings").wait()
    job = run_in_batches(plant, "land-readings", close=True, sensor_data=rows[100:])

    valid_predicate = "ts IS NOT NULL AND zone_id IS NOT NULL"
    expected_sql = f"""SELECT DISTINCT reading_id, ts::DATE AS reading_date, * EXCLUDE (reading_id)
                 FROM @readings_without_nan WHERE {valid_predicate}"""
    assert_matches_sql(
        job.read("readings"),
        plant.sources.folder,
        sql.expand_query_references(expected_sql),
    )
    assert_matches_sql(
        job.read("quarantine"),
        plant.sources.folder,
        f"SELECT DISTINCT * FROM sensor_data WHERE NOT ({valid_predicate})",
    )


def test_imputation_uses_medians_from_first_run(plant):
    rows = generate_edge_case_tables()["sensor_data"]
    run_in_batches(plant, "fill-gaps", parts=1, sensor_data=rows[:200])
    write_zone_medians(plant.sources.read("sensor_data").limit(3), plant.workspace)
    job = run_in_batches(
        plant, "fill-gaps", parts=2, close=True, sensor_data=rows[200:]
    )
    expected_sql = sql.expand_query_references(
        "SELECT * EXCLUDE (filled_count) FROM @sensor_median_impute"
    )
    assert_matches_sql(job.read("readings"), plant.sources.folder, expected_sql)


def test_hourly_counts(plant):
    rows = simulate_arrivals(generate_edge_case_tables()["sensor_data"])
    job = run_in_batches(plant, "hourly-alerts", parts=4, close=True, sensor_data=rows)
    readings_by_window = defaultdict(dict)
    for row in filter(is_on_time, rows):
        readings_by_window[row["zone_id"], row["ts"].replace(minute=0, microsecond=0)][
            row["reading_id"]
        ] = row
    expected = []
    for (zone, hour), readings in readings_by_window.items():
        labels = [row["risk_label"] for row in readings.values()]
        gas_levels = [
            level
            for row in readings.values()
            if (level := row["gas_level"]) is not None and level == level
        ]
        critical_count = labels.count("Critical")
        expected.append(
            (
                zone,
                hour,
                len(labels),
                critical_count + labels.count("High"),
                critical_count,
                max(gas_levels, default=None),
            )
        )
    assert_same_rows(job.read("hours"), [row for row in expected if row[0] is not None])
    quarantined_rows = [
        row for row in rows if not is_on_time(row) or row["zone_id"] is None
    ]
    assert_same_rows(job.read("set_aside").select("reading_id"), ids(quarantined_rows))


def test_streaming_anomaly_scores_match_saved_model(spark, plant):
    job = run_in_batches(
        plant,
        "anomalies",
        close=True,
        sensor_data=generate_edge_case_tables()["sensor_data"],
    )
    forest = IsolationForest.load(
        spark, plant.workspace.release(LIVE_DETECTOR).folder()
    )
    complete_df = drop_missing_numbers(
        plant.sources.read("sensor_data"), *MEASURES
    ).distinct()
    columns = ("reading_id", "anomaly_score", "is_anomaly")
    assert_same_rows(
        job.read("scores").select(*columns),
        forest.with_verdict(forest.with_raw_score(complete_df)).select(*columns),
    )


def test_redelivered_messages_do_not_duplicate_alerts(plant):
    job = run_in_batches(
        plant,
        "message-alerts",
        gateway_messages=generate_edge_case_tables()["gateway_messages"] * 2,
    )
    alerts_sql = """SELECT message_id, received_at, zone_id, risk_score, risk_level, reasons, actions
                FROM @assessed_messages WHERE accepted AND risk_level IN ('High', 'Critical')"""
    rejected_sql = """SELECT DISTINCT * FROM gateway_messages
                  WHERE message_id IN (SELECT message_id FROM @assessed_messages WHERE NOT accepted)"""
    assert_matches_sql(
        job.read("alerts"),
        plant.sources.folder,
        sql.expand_query_references(alerts_sql),
    )
    assert_matches_sql(
        job.read("quarantine"),
        plant.sources.folder,
        sql.expand_query_references(rejected_sql),
    )


def test_feeds_are_joined_on_timestamp_and_zone(plant):
    readings, pings = (
        simulate_arrivals(generate_edge_case_tables()[table])
        for table in ("sensor_data", "worker_location")
    )
    job = run_in_batches(
        plant,
        "match-feeds",
        parts=4,
        close=True,
        sensor_data=readings,
        worker_location=pings,
    )
    pings_by_key = defaultdict(set)
    for ping in filter(is_on_time, pings):
        if ping["zone_id"] is not None:
            pings_by_key[ping["ts"], ping["zone_id"]].add(
                (ping["ping_id"], ping["ppe_status"])
            )
    expected = {
        (row["reading_id"], row["ts"], *ping)
        for row in filter(is_on_time, readings)
        for ping in pings_by_key[row["ts"], row["zone_id"]] or [(None, None)]
    }
    assert_same_rows(
        job.read("matches").select("reading_id", "ts", "ping_id", "ppe_status"),
        expected,
    )
    assert_same_rows(
        job.read("readings_set_aside").select("reading_id"),
        ids(row for row in readings if not is_on_time(row)),
    )
    assert_same_rows(
        job.read("pings_set_aside").select("ping_id"),
        ids(row for row in pings if not is_on_time(row)),
    )


@pytest.mark.parametrize("rows_per_salt", [2, joins.ROWS_PER_SALT])
def test_streaming_alerts_match_batch_alerts_for_on_time_rows(
    spark, plant, monkeypatch, rows_per_salt
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
    feeds = {
        table: simulate_arrivals(generate_edge_case_tables()[table])
        for table in ("sensor_data", "worker_location")
    }
    job = run_in_batches(plant, "compound-alerts", close=True, **feeds)
    on_time_dfs = [
        create_df(spark, table, filter(is_on_time, rows))
        for table, rows in feeds.items()
    ]
    assert_same_rows(
        job.read("alerts"),
        explain_alerts(
            SafetyDataset.of(plant.sources).join(*on_time_dfs, distinct=True)
        ),
    )


def test_streaming_alerts_keep_initial_medians_and_lookups_when_sources_change(
    spark, plant, empty
):
    feeds = {
        table: simulate_arrivals(generate_edge_case_tables()[table])
        for table in ("sensor_data", "worker_location")
    }
    run_in_batches(plant, "compound-alerts", parts=1, **dict.fromkeys(feeds, []))
    job = run_in_batches(
        replace(plant, sources=empty), "compound-alerts", parts=1, close=True, **feeds
    )
    on_time_dfs = [
        create_df(spark, table, filter(is_on_time, rows))
        for table, rows in feeds.items()
    ]
    expected_df = explain_alerts(
        SafetyDataset.of(plant.sources).join(*on_time_dfs, distinct=True)
    )
    assert_same_rows(job.read("alerts"), expected_df)


def make_reading(minute, reading_id=None):
    return {
        "reading_id": reading_id or minute,
        "ts": timestamp_at(minute),
        "zone_id": "A",
        "received_at": timestamp_at(minute),
    }


def test_hot_key_is_distributed_and_duplicates_are_dropped_before_state_store(plant):
    write_feed_batch(
        plant,
        "sensor_data",
        [make_reading(0, i) for i in range(1, 2001)] + [make_reading(0, 1)] * 30_000,
    )
    write_feed_batch(plant, "worker_location", [make_reading(0) | {"ping_id": 7}])
    job = replace(plant, partitions=7).finish("match-feeds")
    rows_per_file = [
        count
        for _, count in collect_tuples(
            job.read("matches").groupBy("_metadata.file_name").count()
        )
    ]
    assert sum(rows_per_file) == 2000 and max(rows_per_file) < 1200
    state_operators = [
        op
        for progress in job.queries[0].recentProgress
        for op in progress.stateOperators
    ]
    assert {op.numShufflePartitions for op in state_operators} == {7}
    assert (
        sum(
            op.customMetrics.get("numDroppedDuplicateRows", 0) for op in state_operators
        )
        < 10
    )


def test_state_uses_session_shuffle_partitions_and_late_file_fails_job(spark, plant):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        job = run_in_batches(
            plant,
            "hourly-alerts",
            parts=2,
            sensor_data=[make_reading(1), make_reading(300)],
        )
    assert {
        op.numShufflePartitions for op in job.queries[0].lastProgress.stateOperators
    } == {3}
    with pytest.raises(LateDataError, match="1 on-time rows"):
        run_in_batches(plant, "hourly-alerts", parts=1, sensor_data=[make_reading(2)])
    hourly_df = plant.finish("hourly-alerts").read("hours")
    assert_same_rows(
        hourly_df.select("hour_start", "readings"),
        [(timestamp_at(0), 1), (timestamp_at(300), 1)],
    )


def test_streaming_predictions_meet_minimum_f1_against_rules(plant, medium):
    experiment = training.Experiment.prepare(SafetyDataset.of(medium).rows())
    training.train_and_compare(experiment, plant.workspace, [LogisticModel])
    job = run_in_batches(
        plant,
        "predictions",
        parts=1,
        risk_requests=collect_records(medium.read("risk_requests")),
    )
    scored_df = job.read("predictions").filter("is_scored")
    assert (
        weighted_f1(collect_tuples(scored_df.select("risk_level", "predicted_label")))
        >= 0.62
    )


def test_streaming_predictions_match_batch_predictions(plant):
    experiment = training.Experiment.prepare(SafetyDataset.of(plant.sources).rows())
    training.train_and_compare(experiment, plant.workspace, [LogisticModel])
    job = run_in_batches(
        plant, "predictions", risk_requests=generate_edge_case_tables()["risk_requests"]
    )
    batch_df = training.score_requests(
        plant.sources.read("risk_requests"), training.load_classifier(plant.workspace)
    )
    expected_df = batch_df.selectExpr(
        "request_id",
        "confidence IS NOT NULL",
        "predicted_label",
        "confidence",
        "risk_level",
    )
    assert_same_rows(job.read("predictions"), expected_df)


def test_each_permit_violation_is_reported_once(plant):
    job = run_in_batches(
        plant,
        "permit-check",
        close=True,
        worker_location=generate_edge_case_tables()["worker_location"],
    )
    checked_df = with_permit(
        plant.sources.read("worker_location").distinct(),
        get_latest_permits(plant.sources.read("work_permits")),
    )
    columns = ("ping_id", "permit_id", "permit_status")
    assert_same_rows(
        job.read("violations").select(*columns),
        checked_df.filter("permit_status != 'Valid'").select(*columns),
    )


def test_older_pings_do_not_overwrite_latest_position(plant):
    pings = generate_edge_case_tables()["worker_location"]
    job = run_in_batches(plant, "positions", close=True, worker_location=pings)
    valid_pings = sorted(
        (ping["ts"], ping["ping_id"], ping["worker_id"])
        for ping in pings
        if ping["ts"] and ping["worker_id"] is not None
    )
    latest_by_worker = {worker: ping_id for _, ping_id, worker in valid_pings}
    assert_same_rows(
        position_register(job).read().select("worker_id", "ping_id"),
        latest_by_worker.items(),
    )


@pytest.mark.parametrize("parts", [1, 9])
def test_notification_cooldown_is_independent_of_batch_boundaries(plant, parts):
    rng = random.Random(11)
    pings = [
        {
            "ping_id": 2**60 + i,
            "ts": timestamp_at(5 * rng.randrange(60), rng.randrange(2)),
            "worker_id": rng.choice(
                ["busy", "busy", None, f"W{rng.randrange(25)}", f"W{rng.randrange(25)}"]
            ),
            "zone_id": rng.choice(["A", None]),
            "ppe_status": rng.choice(["OK", "ok", "No Mask", None]),
            "entry_status": rng.choice(["Allowed", "Restricted", None]),
        }
        for i in range(1200)
    ]
    pings = simulate_arrivals(pings + pings[:300])
    job = run_in_batches(
        plant, "notifications", parts, close=True, worker_location=pings
    )

    expected, last_notified_at = [], {}
    for ping in sorted(
        filter(is_on_time, pings), key=lambda ping: (ping["ts"], ping["ping_id"])
    ):
        worker = ping["worker_id"]
        is_restricted = ping["entry_status"] == "Restricted"
        cooldown_elapsed = ping["ts"] - last_notified_at.get(
            worker, datetime.min
        ) >= timedelta(minutes=30)
        if (
            worker
            and cooldown_elapsed
            and (is_restricted or ping["ppe_status"] not in ("OK", None))
        ):
            last_notified_at[worker] = ping["ts"]
            expected.append(
                (
                    ping["ping_id"],
                    worker,
                    ping["ts"],
                    ping["zone_id"],
                    "restricted_entry" if is_restricted else "ppe",
                )
            )
    assert_same_rows(job.read("outbox"), expected)
    assert_same_rows(
        job.read("set_aside").select("ping_id"),
        ids(ping for ping in pings if not is_on_time(ping)),
    )


def test_job_emits_notification_on_heartbeat_and_keeps_running(spark, plant):
    def make_violation(minute):
        return {
            "ping_id": minute,
            "ts": timestamp_at(minute),
            "worker_id": "W",
            "ppe_status": "No Mask",
            "received_at": timestamp_at(minute),
        }

    def read_outbox_after_heartbeat(minute):
        send_heartbeat(
            spark,
            f"{plant.feeds}/worker_location",
            "worker_location",
            timestamp_at(minute),
        )
        job.queries[0].processAllAvailable()
        return sorted(
            ping_id
            for (ping_id,) in collect_tuples(job.read("outbox").select("ping_id"))
        )

    write_feed_batch(plant, "worker_location", [make_violation(0)])
    job = replace(plant, files_per_batch=1).start(
        "notifications", every="100 milliseconds"
    )
    try:
        assert read_outbox_after_heartbeat(9) == []
        assert read_outbox_after_heartbeat(21) == [0]
        write_feed_batch(
            plant, "worker_location", [make_violation(29), make_violation(30)]
        )
        assert read_outbox_after_heartbeat(200) == [0, 30]
    finally:
        job.stop()


def make_ppe_violation(worker_id, minute, ping_id):
    ts = timestamp_at(minute)
    return {
        "ping_id": ping_id,
        "ts": ts,
        "worker_id": worker_id,
        "ppe_status": "No Mask",
        "received_at": ts,
    }


def test_workers_share_state_rows_and_cooldowns_survive_partition_count_changes(plant):
    for num_partitions, minute in ((2, 0), (5, 29), (3, 30)):
        pings = [
            make_ppe_violation(f"W{worker}", minute, 1000 * minute + worker)
            for worker in range(1000)
        ]
        job = run_in_batches(
            replace(plant, partitions=num_partitions),
            "notifications",
            parts=1,
            worker_location=pings,
        )
        assert 0 < job.queries[0].lastProgress.stateOperators[0].numRowsTotal < 100
    job = plant.finish("notifications")
    expected = [
        (f"W{worker}", timestamp_at(minute))
        for worker in range(1000)
        for minute in (0, 30)
    ]
    assert_same_rows(job.read("outbox").select("worker_id", "ts"), expected)
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 0
    partition_id_expr = "int(substring(_metadata.file_name, 6, 5))"
    assert (
        job.read("outbox")
        .filter(f"{partition_id_expr} != pmod(hash(worker_id), 2)")
        .isEmpty()
    )


def test_only_violations_are_deduplicated_and_all_on_time_pings_advance_watermark(
    plant, capsys
):
    pings = [
        *[make_ppe_violation("", 0, 1)] * 2,
        make_ppe_violation(None, 0, 2),
        make_ppe_violation("W", 0, 3) | {"ts": None},
        make_ppe_violation("W", 0, 4) | {"received_at": None},
        make_ppe_violation("W", 1, 6),
        make_ppe_violation("W", 1, 5) | {"entry_status": "Restricted", "zone_id": "A"},
        make_ppe_violation("W", 60, 7) | {"ppe_status": None},
    ]
    assert (
        run_in_batches(plant, "notifications", parts=1, worker_location=[])
        .read("outbox")
        .isEmpty()
    )
    job = run_in_batches(plant, "notifications", parts=1, worker_location=pings)
    assert_same_rows(
        job.read("outbox"),
        [
            (1, "", timestamp_at(0), None, "ppe"),
            (5, "W", timestamp_at(1), "A", "restricted_entry"),
        ],
    )
    assert_same_rows(job.read("set_aside").select("ping_id"), [(3,), (4,)])
    job.queries[0].explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("MapInArrow")
        < plan.index("isnotnull(worker_id")
        < plan.index("EventTimeWatermark")
    )


def count_state_rows_written(plant, name):
    """Run a job on 3,000 readings and 3,000 pings spanning ten minutes and return the number of state row updates."""
    readings = [make_reading(i / 300, i + 1) for i in range(3000)]
    write_feed_batch(plant, "sensor_data", readings)
    write_feed_batch(
        plant,
        "worker_location",
        [row | {"ping_id": row["reading_id"]} for row in readings],
    )
    recent_progress = plant.finish(name).queries[0].recentProgress
    return sum(
        op.numRowsUpdated
        for progress in recent_progress
        for op in progress.stateOperators
    )


def test_compound_alert_state_scales_with_minutes_not_rows(plant):
    assert count_state_rows_written(plant, "compound-alerts") == 10


def test_feed_join_state_scales_with_minutes_not_rows(plant):
    assert count_state_rows_written(plant, "match-feeds") == 10


@pytest.mark.parametrize("is_stored", [False, True])
def test_batch_replay_does_not_lose_or_duplicate_matches(plant, monkeypatch, is_stored):
    original_append = Table.append

    def fail_on_nonempty_append(table, df, **kwargs):
        if df.isEmpty():
            return original_append(table, df, **kwargs)
        if is_stored:
            original_append(table, df, **kwargs)
        raise RuntimeError("stopped before the batch was marked as done")

    write_feed_batch(plant, "sensor_data", map(make_reading, (1, 2, 100)))
    write_feed_batch(
        plant,
        "worker_location",
        [make_reading(minute) | {"ping_id": minute} for minute in (1, 100)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", fail_on_nonempty_append)
        plant.start("match-feeds").wait()
    job = plant.finish("match-feeds")
    assert_same_rows(
        job.read("matches").select("reading_id", "ping_id"),
        [(1, 1), (2, None), (100, 100)],
    )
    assert job.read("waiting").isEmpty()


def test_feed_join_scans_only_closing_windows_and_samples_only_large_ones_for_hot_keys(
    plant, monkeypatch, capsys
):
    original_append = Table.append
    original_sample = joins.SaltedJoin.sample
    sampled_timestamps = set()

    def explain_and_append(table, df, **kwargs):
        df.explain("formatted")
        return original_append(table, df, **kwargs)

    def record_and_sample(keys, left_df, right_df):
        sampled_timestamps.update(collect_tuples(left_df.select("ts")))
        return original_sample(keys, left_df, right_df)

    monkeypatch.setattr(Table, "append", explain_and_append)
    monkeypatch.setattr(joins.SaltedJoin, "sample", staticmethod(record_and_sample))
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    readings = [
        make_reading(1),
        *(make_reading(2, i) for i in range(100, 150)),
        make_reading(3),
    ]
    write_feed_batch(plant, "sensor_data", readings)
    write_feed_batch(plant, "worker_location", [make_reading(2) | {"ping_id": 7}])
    matches_df = (
        plant.finish("match-feeds").read("matches").select("reading_id", "ping_id")
    )
    assert_same_rows(
        matches_df,
        [
            (row["reading_id"], 7 if row["ts"] == timestamp_at(2) else None)
            for row in readings
        ],
    )
    plan = capsys.readouterr().out
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(minute.*LessThanOrEqual\(minute",
                plan,
            )
        )
        == 2
    )
    assert sampled_timestamps == {(timestamp_at(2),)} and "_left_salt" in plan


def test_edge_case_rows_are_joined_once_and_late_file_does_not_reopen_windows(plant):
    readings = [
        make_reading(1),
        make_reading(1),
        make_reading(3) | {"zone_id": None},
        make_reading(4) | {"ts": None},
    ]
    readings.append(make_reading(100))
    pings = [row | {"ping_id": row["reading_id"]} for row in readings]
    run_in_batches(
        plant, "match-feeds", parts=1, sensor_data=readings, worker_location=pings
    )
    with pytest.raises(LateDataError):
        run_in_batches(
            plant,
            "match-feeds",
            parts=1,
            sensor_data=[make_reading(2), make_reading(50)],
            worker_location=[],
        )
    matches_df = plant.finish("match-feeds").read("matches")
    assert_same_rows(
        matches_df.select("reading_id", "ping_id"), [(1, 1), (3, None), (100, 100)]
    )
