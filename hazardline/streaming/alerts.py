"""Streaming alerts on gateway messages, the joined reading and badge feeds, and risk scoring requests."""

from dataclasses import replace

from pyspark.sql import DataFrame

from hazardline.analytics.alerts import ALERT_INPUTS, explain_alerts
from hazardline.analytics.dataset import TIME_ZONE_ID_KEYS, SafetyDataset
from hazardline.analytics.permits import get_latest_permits
from hazardline.analytics.workers import BADGE_STATUSES
from hazardline.functions.messages import parse_messages
from hazardline.functions.rules import rule_alerts, with_explanation
from hazardline.functions.values import nan_to_null
from hazardline.models.classifiers import Classifier
from hazardline.operators.merges import insert_if_absent
from hazardline.plans.training import score_requests
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources.workspace import Release
from hazardline.streaming.feeds import filter_out_of_tolerance
from hazardline.streaming.jobs import StreamJob
from hazardline.streaming.pairing import append_joined_readings, get_finalized_minutes


def alert_on_messages(messages: DataFrame, job: StreamJob) -> StreamJob:
    """Append high-risk messages to table ``alerts`` and rejected ones to ``quarantine``, deduplicated by id."""
    alerts_table = job.table("alerts")
    quarantine_table = job.table("quarantine")

    def process_batch(batch_df: DataFrame) -> None:
        alerts_df = with_explanation(rule_alerts(batch_df.filter("accepted"))).select(
            "message_id",
            "received_at",
            "zone_id",
            "risk_score",
            "risk_level",
            "reasons",
            "actions",
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: insert_if_absent(alerts_table, alerts_df, "message_id"),
            lambda: insert_if_absent(
                quarantine_table,
                batch_df.filter("NOT accepted").select(*messages.columns),
                "message_id",
            ),
        )

    job.for_each_batch(parse_messages(messages), process_batch)
    return job


def match_feeds(readings: DataFrame, pings: DataFrame, job: StreamJob) -> StreamJob:
    """Left join on-time readings to on-time pings and append the result to table ``matches``."""
    append_joined_readings(
        nan_to_null(
            readings.select("reading_id", *TIME_ZONE_ID_KEYS, *MEASURES, "received_at")
        ),
        pings.select(
            "ping_id", *TIME_ZONE_ID_KEYS, "worker_id", *BADGE_STATUSES, "received_at"
        ),
        get_finalized_minutes(readings, pings),
        lambda df: df.select(
            "reading_id",
            "ping_id",
            *TIME_ZONE_ID_KEYS,
            *MEASURES,
            "worker_id",
            *BADGE_STATUSES
        ),
        job,
        "matches",
    )
    _quarantine_out_of_tolerance(readings, pings, job)
    return job


def alert_on_feeds(
    readings: DataFrame, pings: DataFrame, dataset: SafetyDataset, job: StreamJob
) -> StreamJob:
    """Join both feeds, enrich the rows with the plant's medians and reference tables, and append the rule alerts.

    Alerts go to table ``alerts``. Each feed is first reduced to its alert inputs to keep the join buffer small.
    Medians and reference tables are snapshotted when the job first starts.
    """
    medians, permits, maintenance_logs = run_concurrently(
        readings.sparkSession,
        lambda: job.snapshot("medians", lambda: dataset.medians.hint("rebalance")),
        lambda: job.snapshot("permits", lambda: get_latest_permits(dataset.permits)),
        lambda: job.snapshot("maintenance_logs", lambda: dataset.maintenance_logs),
    )
    dataset = replace(
        dataset,
        known_medians=medians,
        permits=permits,
        maintenance_logs=maintenance_logs,
    )
    columns = [*ALERT_INPUTS, "received_at"]
    left_df, right_df, _ = run_concurrently(
        readings.sparkSession,
        lambda: dataset.reading_side(readings, columns),
        lambda: dataset.ping_side(pings, columns),
        lambda: dataset.maintenance,
    )

    def build_alerts(joined_df: DataFrame) -> DataFrame:
        return explain_alerts(dataset.complete(joined_df, ALERT_INPUTS))

    append_joined_readings(
        left_df,
        right_df,
        get_finalized_minutes(readings, pings),
        build_alerts,
        job,
        "alerts",
    )
    _quarantine_out_of_tolerance(readings, pings, job)
    return job


def predict_requests(requests: DataFrame, model: Release, job: StreamJob) -> StreamJob:
    """Append a saved classifier's prediction and the rule-based risk level per request to table ``predictions``."""
    classifier = Classifier.load(requests.sparkSession, job.pinned(model))
    predictions = score_requests(requests, classifier).selectExpr(
        "request_id",
        "predicted_label IS NOT NULL AS is_scored",
        "predicted_label",
        "confidence",
        "risk_level",
    )
    job.append(predictions, "predictions")
    return job


def _quarantine_out_of_tolerance(
    readings: DataFrame, pings: DataFrame, job: StreamJob
) -> None:
    job.append(filter_out_of_tolerance(readings), "readings_set_aside")
    job.append(filter_out_of_tolerance(pings), "pings_set_aside")
