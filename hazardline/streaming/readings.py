"""Streaming jobs on the sensor reading feed: ingestion, imputation, hourly counts and anomaly scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.readings import clean_readings, compute_zone_medians
from hazardline.functions.clock import time_bucket_start
from hazardline.functions.rules import LABELLED_ALERT
from hazardline.functions.values import drop_missing_numbers, nan_to_null
from hazardline.models.anomalies import IsolationForest
from hazardline.operators.lookups import broadcast_if_small
from hazardline.operators.merges import insert_if_absent
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources.workspace import Release, Workspace
from hazardline.streaming.feeds import (
    ON_TIME_PREDICATE,
    deduplicate_on_time,
    drop_heartbeats,
)
from hazardline.streaming.jobs import StreamJob

LIVE_MEDIANS = "live_zone_medians"


def land_readings(readings: DataFrame, job: StreamJob) -> StreamJob:
    """Ingest each reading exactly once, however late it or its duplicates arrive.

    Table ``readings`` is partitioned by date. Readings with a null timestamp or zone go to table ``quarantine``.
    """
    readings_table = job.table("readings", "reading_date")
    quarantine_table = job.table("quarantine")
    is_valid = "ts IS NOT NULL AND zone_id IS NOT NULL"

    def process_batch(batch_df: DataFrame) -> None:
        valid_df = nan_to_null(batch_df.filter(is_valid))
        dated_df = valid_df.selectExpr(
            "reading_id", "date(ts) AS reading_date", "* EXCEPT (reading_id)"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: insert_if_absent(readings_table, dated_df, "reading_id"),
            lambda: insert_if_absent(
                quarantine_table, batch_df.filter(f"NOT ({is_valid})"), "reading_id"
            ),
        )

    job.for_each_batch(drop_heartbeats(readings), process_batch)
    return job


def write_zone_medians(history: DataFrame, workspace: Workspace) -> Release:
    """Publish the zone medians of historical readings for ``fill_gaps``."""
    release = workspace.release(LIVE_MEDIANS)
    with release.publish() as folder:
        compute_zone_medians(history).hint("rebalance").write.parquet(folder)
    return release


def fill_gaps(readings: DataFrame, medians: Release, job: StreamJob) -> StreamJob:
    """Impute missing measures from stored zone medians and append every reading to table ``readings``."""
    medians_df = broadcast_if_small(
        readings.sparkSession.read.parquet(job.pinned(medians))
    )
    job.append(
        clean_readings(drop_heartbeats(readings), medians_df).drop("filled_count"),
        "readings",
    )
    return job


def count_hourly_alerts(readings: DataFrame, job: StreamJob) -> StreamJob:
    """Append per-zone reading counts, labelled alert counts and peak gas level to ``hours`` as each window closes.

    Readings outside the arrival tolerance or with a null zone go to table ``set_aside``.
    """
    is_valid = f"{ON_TIME_PREDICATE} AND zone_id IS NOT NULL"
    valid_df = readings.filter(is_valid).select(
        "reading_id", "ts", "zone_id", "gas_level", "risk_label", "received_at"
    )
    aggregations = [
        "count(*) AS readings",
        f"count_if({LABELLED_ALERT}) AS alerts",
        "count_if(risk_label = 'Critical') AS critical_risks",
        "max(gas_level) AS peak_gas_level",
    ]
    hourly_df = (
        deduplicate_on_time(nan_to_null(valid_df))
        .groupBy(
            F.window("event_time", "1 hour"),
            "zone_id",
            time_bucket_start("ts", 60).alias("hour_start"),
        )
        .agg(*map(F.expr, aggregations))
    )
    job.append(hourly_df.drop("window"), "hours")
    job.append(readings.filter(f"NOT ({is_valid})"), "set_aside")
    return job


def score_anomalies(
    readings: DataFrame, detector: Release, job: StreamJob
) -> StreamJob:
    """Score readings that have all measures with a saved isolation forest, writing each once to table ``scores``."""
    forest = IsolationForest.load(readings.sparkSession, job.pinned(detector))
    scores_table = job.table("scores", "reading_date")
    scored_df = forest.with_verdict(
        forest.with_raw_score(drop_missing_numbers(readings, *MEASURES))
    ).selectExpr(
        "reading_id",
        "date(ts) AS reading_date",
        "received_at",
        "anomaly_score",
        "is_anomaly",
    )
    job.for_each_batch(
        scored_df,
        lambda batch_df: insert_if_absent(scores_table, batch_df, "reading_id"),
    )
    return job
