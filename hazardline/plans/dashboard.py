"""Build and atomically refresh the safety dashboard's materialized views."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from hazardline.analytics import alerts, summaries, workers, zones
from hazardline.functions.rules import LABELLED_ALERT
from hazardline.plans.dataset import DatasetVersion, get_or_build_dataset
from hazardline.session import run_concurrently
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace

DASHBOARD = "dashboard"


def build_dashboard_views(
    snapshot: DatasetVersion, maintenance_logs: DataFrame, permits: DataFrame
) -> dict[str, DataFrame]:
    """Return the dashboard views keyed by name. The three latest-alert views scan only recent date partitions."""
    dataset = snapshot.rows()
    recent = snapshot.newest_days(alerts.DASHBOARD_ALERTS.look_back)
    recently_labelled = snapshot.newest_days(
        max(alerts.LATEST_ALERTS, alerts.RECOMMENDED_ALERTS), LABELLED_ALERT
    )
    return {
        "overview_kpis": summaries.compute_headline_metrics(dataset),
        "risk_distribution": summaries.compute_label_distribution(dataset),
        "alerts_by_zone": summaries.alerts_by_zone(dataset),
        "latest_alerts": alerts.get_latest_labelled_alerts(recently_labelled),
        "zone_list": zones.zone_list(dataset),
        "zone_sensor_trend": zones.get_sensor_trend(dataset),
        "compound_alerts": alerts.DASHBOARD_ALERTS.of(recent),
        "worker_last_position": workers.get_latest_positions(dataset),
        "register_status_counts": summaries.register_status_counts(
            maintenance_logs, permits
        ),
        "alert_recommendations": alerts.recommendations(recently_labelled),
    }


def refresh_dashboard(sources: Sources, workspace: Workspace) -> DataFrame:
    """Rebuild all views from a single dataset snapshot and return their persisted row counts.

    The refresh is atomic: readers see the previous views until all new ones are written.
    """
    spark = workspace.spark
    dataset = get_or_build_dataset(sources, workspace)
    views = build_dashboard_views(
        dataset, sources.read("maintenance_logs"), sources.read("work_permits")
    )
    with workspace.release(DASHBOARD).publish() as folder:

        def write_view(name: str) -> DataFrame:
            views[name].write.parquet(f"{folder}/{name}")
            written_df = spark.read.schema(views[name].schema).parquet(
                f"{folder}/{name}"
            )
            return written_df.selectExpr(
                f"'{name}' AS view_name", "count(*) AS row_count"
            )

        counts = run_concurrently(spark, *(partial(write_view, name) for name in views))
    return reduce(DataFrame.union, counts)


def read_view(workspace: Workspace, name: str) -> DataFrame:
    """Read a view from the latest completed refresh."""
    return workspace.spark.read.parquet(
        f"{workspace.release(DASHBOARD).folder()}/{name}"
    )
