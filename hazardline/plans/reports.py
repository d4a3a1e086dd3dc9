"""Publish reports as CSV and JSON files, and read or preview published reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.analytics.alerts import REPORT_ALERTS, format_report_alerts
from hazardline.analytics.headcount import build_daily_summaries
from hazardline.analytics.summaries import build_metric_table, build_safety_summary
from hazardline.analytics.zones import build_daily_scorecard
from hazardline.functions.rules import with_score
from hazardline.models.metrics import Outcomes
from hazardline.operators.lookups import materialize_adaptive
from hazardline.plans.dataset import DatasetVersion
from hazardline.schemas import LEVELS
from hazardline.session import run_concurrently
from hazardline.sources import files
from hazardline.sources.csv_files import TIME_FORMAT, read_csv, write_csv
from hazardline.sources.workspace import Workspace

PREVIEW_ROWS = 30
_PREVIEW_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}

SAFETY_REPORT = "safety_report"
RISK_MODEL = "risk_model"
ANOMALIES = "anomalies"

# Maps each CSV report to the release it is published in.
CSV_REPORTS = {
    "daily_summary": SAFETY_REPORT,
    "daily_safety_alerts": SAFETY_REPORT,
    "model_comparison": RISK_MODEL,
    "confusion_matrix": RISK_MODEL,
    "anomaly_report": ANOMALIES,
}
PREVIEWED_REPORTS = (
    "daily_summary",
    "daily_safety_alerts",
    "model_comparison",
    "anomaly_report",
)


def write_report(df: DataFrame, folder: str, name: str) -> None:
    """Write ``<name>.csv``, preserving row order, with a sidecar schema file for reading it back."""
    write_csv(df, f"{folder}/{name}.csv")
    files.write_json(df.sparkSession, f"{folder}/{name}.columns.json", dict(df.dtypes))


def read_report(
    spark: SparkSession, folder: str, name: str, part_file: str = ""
) -> DataFrame:
    return read_csv(
        spark,
        f"{folder}/{name}.csv/{part_file}",
        files.read_json(spark, f"{folder}/{name}.columns.json"),
    )


def read_published_report(workspace: Workspace, name: str) -> DataFrame:
    """Read the current version of a report listed in ``CSV_REPORTS``."""
    return read_report(
        workspace.spark, workspace.release(CSV_REPORTS[name]).folder(), name
    )


def to_single_sorted_partition(small_df: DataFrame, *sort_columns: object) -> DataFrame:
    """Repartition and sort a small DataFrame so that it is written as a single sorted file."""
    return small_df.repartition(1).sortWithinPartitions(*sort_columns)


def publish_safety_report(
    dataset: DatasetVersion, workspace: Workspace, generated_on: datetime
) -> DataFrame:
    """Overwrite the daily report (summary, alerts and two display tables) and return the persisted metric table."""
    spark = workspace.spark
    summary, alerts = run_concurrently(
        spark,
        lambda: materialize_adaptive(build_safety_summary(dataset.rows())),
        lambda: materialize_adaptive(
            REPORT_ALERTS.of(dataset.newest_days(REPORT_ALERTS.look_back))
        ),
    )
    metrics = build_metric_table(summary, generated_on)
    with workspace.release(SAFETY_REPORT).publish() as folder:
        run_concurrently(
            spark,
            lambda: write_report(summary, folder, "daily_summary"),
            lambda: write_report(
                to_single_sorted_partition(alerts, "row_no"),
                folder,
                "daily_safety_alerts",
            ),
            lambda: metrics.write.parquet(f"{folder}/printed_metrics"),
            lambda: to_single_sorted_partition(
                format_report_alerts(alerts), "row_no"
            ).write.parquet(f"{folder}/printed_alerts"),
        )
    return spark.read.schema(metrics.schema).parquet(f"{folder}/printed_metrics")


def write_scorecard(dataset: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the daily zone scorecard, partitioned by date, and return the persisted table."""
    return (
        workspace.table("zone_daily_scorecard", partition_by="report_date")
        .replace(build_daily_scorecard(dataset))
        .read()
    )


def write_headcount_summaries(pings: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the daily per-zone summaries used to estimate headcounts and return the persisted table."""
    return (
        workspace.table("headcount_summaries")
        .replace(build_daily_summaries(pings))
        .read()
    )


def evaluate_rules_against_labels(dataset: DataFrame) -> Outcomes:
    """Evaluate the rule-based risk levels against the safety officers' labels."""
    return Outcomes.count(
        with_score(dataset.filter(f"risk_label IN {LEVELS}")),
        "risk_label",
        "risk_level",
    )


def publish_label_matrix(outcomes: Outcomes, workspace: Workspace) -> DataFrame:
    """Publish the confusion matrix of labels versus rule-based levels as CSV and read it back."""
    with workspace.release("label_confusion_matrix").publish() as folder:
        write_confusion_matrix(outcomes, folder)
    return read_report(workspace.spark, folder, "confusion_matrix")


def publish_label_report(outcomes: Outcomes, workspace: Workspace) -> DataFrame:
    """Publish the rule-based levels' precision, recall and F1 against the labels as JSON and read them back."""
    with workspace.release("label_classification_report").publish() as folder:
        return write_class_report(outcomes, folder)


def write_confusion_matrix(outcomes: Outcomes, folder: str) -> None:
    write_report(
        to_single_sorted_partition(outcomes.confusion_matrix(), "risk_label"),
        folder,
        "confusion_matrix",
    )


def write_class_report(outcomes: Outcomes, folder: str) -> DataFrame:
    report = outcomes.report()
    path = f"{folder}/classification_report.json"
    to_single_sorted_partition(report, "entry").write.json(path)
    return report.sparkSession.read.schema(report.schema).json(path)


def list_previewable_reports(workspace: Workspace) -> list[str]:
    """List the reports in ``PREVIEWED_REPORTS`` that have been published."""
    return [
        name
        for name in PREVIEWED_REPORTS
        if workspace.release(CSV_REPORTS[name]).exists()
    ]


def preview_reports(workspace: Workspace, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows of each report as JSON objects in file order, skipping unpublished reports."""
    previews = [
        {"report": name, "row_no": row_no, "content": content}
        for name in list_previewable_reports(workspace)
        for row_no, content in enumerate(
            _read_first_rows(workspace, name, limit), start=1
        )
    ]
    return workspace.spark.createDataFrame(
        previews, "report string, row_no int, content string"
    )


def _read_first_rows(workspace: Workspace, name: str, limit: int) -> list[str]:
    """Read up to ``limit`` rows as JSON, one part file at a time, to avoid scanning the full report."""
    folder, rows = workspace.release(CSV_REPORTS[name]).folder(), []
    for part_file in files.glob_names(workspace.spark, f"{folder}/{name}.csv/part-*"):
        json_df = read_report(workspace.spark, folder, name, part_file).select(
            F.to_json(F.struct("*"), _PREVIEW_JSON_OPTIONS)
        )
        rows += [content for (content,) in json_df.take(limit - len(rows))]
        if len(rows) == limit:
            break
    return rows
