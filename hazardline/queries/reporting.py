"""Queries for the daily report and the batch pipeline that produces it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics.alerts import REPORT_ALERTS, format_report_alerts
from hazardline.analytics.dataset import SafetyDataset
from hazardline.analytics.summaries import SUMMARY_INPUTS, build_safety_summary
from hazardline.analytics.zones import SCORECARD_INPUTS
from hazardline.plans import reports
from hazardline.plans.batch import BatchRun
from hazardline.plans.dataset import get_or_build_dataset
from hazardline.queries import REPORT_TIME
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def safety_batch_run(
    spark: SparkSession, folder: str, generated_on: datetime = REPORT_TIME
) -> DataFrame:
    """Run the full batch pipeline and return row counts for its six tables."""
    return BatchRun(
        Sources(spark, folder), Workspace.default(spark), generated_on
    ).run()


def report_preview(
    spark: SparkSession, folder: str, generated_on: datetime = REPORT_TIME
) -> DataFrame:
    """Return the first rows of each published report, running the batch pipeline first if no report exists."""
    workspace = Workspace.default(spark)
    if not reports.list_previewable_reports(workspace):
        BatchRun(Sources(spark, folder), workspace, generated_on).run()
    return reports.preview_reports(workspace)


def safety_report_publish(
    spark: SparkSession, folder: str, generated_on: datetime = REPORT_TIME
) -> DataFrame:
    """Publish the daily report and return its metrics table."""
    workspace = Workspace.default(spark)
    return reports.publish_safety_report(
        get_or_build_dataset(Sources(spark, folder), workspace), workspace, generated_on
    )


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row summary of alerts, highest-risk zones, violations and average conditions."""
    return build_safety_summary(SafetyDataset.read(spark, folder).rows(SUMMARY_INPUTS))


def daily_safety_alerts(
    spark: SparkSession, folder: str, limit: int = REPORT_ALERTS.length
) -> DataFrame:
    """Return the report's alert list: up to ``limit`` rule alerts from the 300 latest rows."""
    return REPORT_ALERTS._replace(length=limit).of(
        REPORT_ALERTS.candidates(SafetyDataset.read(spark, folder))
    )


def alert_print_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format the ten latest alerts as text lines for the printed report."""
    return format_report_alerts(daily_safety_alerts(spark, folder))


def zone_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Write the safety summary per zone and day and return the stored rows."""
    return reports.write_scorecard(
        SafetyDataset.read(spark, folder).rows(SCORECARD_INPUTS),
        Workspace.default(spark),
    )
