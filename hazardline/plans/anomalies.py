"""Jobs that train and save the anomaly detector and publish its report."""

from dataclasses import asdict

from pyspark.sql import DataFrame

from hazardline.functions.values import drop_missing_numbers
from hazardline.models.anomalies import IsolationForest
from hazardline.models.scaling import Scaling
from hazardline.operators.lookups import materialize
from hazardline.plans.reports import ANOMALIES, write_report
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources import files
from hazardline.sources.workspace import Release, Workspace

# Dataset columns included in the anomaly report.
REPORT_INPUT_COLUMNS = (
    "reading_id",
    "ping_id",
    "ts",
    "zone_id",
    "worker_name",
    "risk_label",
    *MEASURES,
)

LIVE_DETECTOR = "live_anomaly_detector"


def standardise_measures(dataset: DataFrame, workspace: Workspace) -> DataFrame:
    """Drop rows with missing measures, standardise the measures and save the scaling parameters for later scoring."""
    complete_df = materialize(
        drop_missing_numbers(dataset, *MEASURES).select(
            "reading_id", "ping_id", *MEASURES
        )
    )
    scaling = Scaling.fit(complete_df, MEASURES)
    with workspace.release("sensor_scaling").publish() as folder:
        files.write_json(workspace.spark, f"{folder}/scaling.json", asdict(scaling))
    return scaling.apply(complete_df)


def fit_and_score(materialized_df: DataFrame) -> tuple[IsolationForest, DataFrame]:
    """Fit an isolation forest on rows with all measures. Return it and those rows, materialized with ``raw_score``."""
    complete_df = drop_missing_numbers(materialized_df, *MEASURES)
    forest = IsolationForest.fit(complete_df)
    return forest, materialize(forest.with_raw_score(complete_df))


def flag_anomalies(materialized_df: DataFrame) -> tuple[IsolationForest, DataFrame]:
    """Return a forest with a calibrated threshold, and its training rows with ``anomaly_score`` and ``is_anomaly``."""
    forest, scored_df = fit_and_score(materialized_df)
    forest = forest.calibrated(scored_df)
    return forest, forest.with_verdict(scored_df)


def publish_anomaly_report(
    materialized_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replace the saved forest and the anomaly report, which lists the most anomalous rows first. Return its rows."""
    forest, report_df = flag_anomalies(materialized_df.select(*REPORT_INPUT_COLUMNS))
    # Anomalies have the lowest scores, so they sort first. The partition ID spreads duplicate rows across tasks.
    salted_df = report_df.selectExpr("*", "spark_partition_id() AS origin")
    sorted_df = salted_df.orderBy(
        "anomaly_score", "reading_id", "ping_id", "origin"
    ).drop("origin")
    with workspace.release(ANOMALIES).publish() as folder:
        run_concurrently(
            workspace.spark,
            lambda: forest.save(folder),
            lambda: write_report(sorted_df, folder, "anomaly_report"),
        )
    return report_df


def train_live_detector(history: DataFrame, workspace: Workspace) -> Release:
    """Fit the live feed's isolation forest on deduplicated raw readings and save it."""
    forest, _ = flag_anomalies(
        materialize(
            history.select("reading_id", *MEASURES).distinct().drop("reading_id")
        )
    )
    release = workspace.release(LIVE_DETECTOR)
    with release.publish() as folder:
        forest.save(folder)
    return release
