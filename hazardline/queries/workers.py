"""Queries on workers and their badge pings."""

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import headcount, workers, zones
from hazardline.analytics.dataset import SafetyDataset
from hazardline.plans.reports import write_headcount_summaries
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def worker_compliance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each worker's PPE, permit and entry violations and their risk exposure."""
    return workers.build_compliance_profiles(
        SafetyDataset.read(spark, folder).rows(workers.EXPOSURE_INPUTS, distinct=True)
    )


def worker_exposure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each worker's high-risk readings into episodes, so each exposure counts once."""
    return workers.sessionize_exposures(
        SafetyDataset.read(spark, folder).rows(workers.EXPOSURE_INPUTS, distinct=True)
    )


def geofence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return pings located in a different zone from the one the worker badged into."""
    sources = Sources(spark, folder)
    return workers.geofence_alerts(
        sources.read("worker_location"), sources.read("plant_zones")
    )


def zone_risk_class(spark: SparkSession, folder: str) -> DataFrame:
    """Report each zone's risk class and the pings with a mismatched class."""
    return zones.audit_risk_classes(Sources(spark, folder).read("worker_location"))


def approx_worker_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct worker counts per zone and day, per zone and plant-wide from stored daily summaries."""
    summaries_df = write_headcount_summaries(
        Sources(spark, folder).read("worker_location"), Workspace.default(spark)
    )
    return headcount.estimate_headcounts(summaries_df)
