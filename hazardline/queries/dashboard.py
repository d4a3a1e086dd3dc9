"""Queries for the dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import alerts, summaries, workers, zones
from hazardline.analytics.dataset import SafetyDataset
from hazardline.plans.dashboard import refresh_dashboard
from hazardline.plans.dataset import get_or_build_dataset
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all dashboard views from a single dataset snapshot and return their row counts."""
    return refresh_dashboard(Sources(spark, folder), Workspace.default(spark))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five headline KPIs."""
    return summaries.compute_headline_metrics(
        SafetyDataset.read(spark, folder).rows(summaries.HEADLINE_INPUTS)
    )


def risk_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count dataset rows per risk label."""
    return summaries.compute_label_distribution(
        SafetyDataset.read(spark, folder).rows(summaries.LABEL_INPUTS)
    )


def alerts_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by labelled alert count."""
    return summaries.alerts_by_zone(
        SafetyDataset.read(spark, folder).rows(summaries.LABEL_INPUTS)
    )


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 15 rows labelled High or Critical."""
    return alerts.get_latest_labelled_alerts(
        alerts.get_labelled_alert_candidates(SafetyDataset.read(spark, folder))
    )


def alert_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reasons and recommended actions for the latest eight labelled alerts."""
    return alerts.recommendations(
        alerts.get_labelled_alert_candidates(SafetyDataset.read(spark, folder))
    )


def compound_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live alert list: up to 40 rule-based alerts from the latest 200 rows."""
    return alerts.DASHBOARD_ALERTS.of(
        alerts.DASHBOARD_ALERTS.candidates(SafetyDataset.read(spark, folder))
    )


def zone_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the zones selectable on the trend and prediction pages, by name."""
    return zones.zone_list(Sources(spark, folder).read("sensor_data"))


def zone_sensor_trend(
    spark: SparkSession, folder: str, zone: str | None = None
) -> DataFrame:
    """Return the latest 120 rows per zone for the trend charts, optionally filtered to one zone."""
    return zones.get_sensor_trend(
        zones.get_trend_candidates(SafetyDataset.read(spark, folder), zone)
    )


def zone_trend_history(
    spark: SparkSession, folder: str, zone: str = "Chemical Storage"
) -> DataFrame:
    """Return a zone's full hourly gas, temperature and vibration history with a 24-hour trailing mean."""
    return zones.build_hourly_history(
        get_or_build_dataset(Sources(spark, folder), Workspace.default(spark)).rows(),
        zone,
    )


def worker_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worker's last known position and status for the map."""
    return workers.get_latest_positions(
        SafetyDataset.read(spark, folder).rows_of_last_readings(workers.POSITION_INPUTS)
    )


def register_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count maintenance log entries and permits by their recorded status."""
    sources = Sources(spark, folder)
    return summaries.register_status_counts(
        sources.read("maintenance_logs"), sources.read("work_permits")
    )
