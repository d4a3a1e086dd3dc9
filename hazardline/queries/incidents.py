"""Queries that correlate the incident log with sensor readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import incidents
from hazardline.analytics.dataset import SafetyDataset
from hazardline.analytics.plant_state import state_as_of
from hazardline.queries import PAST_MOMENT
from hazardline.sources.tables import Sources


def incident_context(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each incident with the zone's last reading, that reading's risk and the workers present."""
    sources = Sources(spark, folder)
    return incidents.incident_context(
        sources.read("incident_logs"), SafetyDataset.of(sources)
    )


def incident_lead_up(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize zone conditions in the 30 minutes before each incident."""
    sources = Sources(spark, folder)
    return incidents.summarize_pre_incident_readings(
        sources.read("incident_logs"), sources.read("sensor_data")
    )


def incident_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incidents per thousand readings at zone, unit and plant level."""
    sources = Sources(spark, folder)
    return incidents.compute_incident_rates(
        *map(sources.read, ("incident_logs", "sensor_data", "plant_zones"))
    )


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the alerts each score threshold would raise and the incidents it would detect."""
    sources = Sources(spark, folder)
    safety_df = SafetyDataset.of(sources).rows(
        ["reading_id", "ts", "zone_id", "findings", "copies"]
    )
    return incidents.sweep_thresholds(
        safety_df, sources.read("incident_logs"), sources.read("sensor_data")
    )


def plant_state_asof(
    spark: SparkSession, folder: str, as_of: datetime = PAST_MOMENT
) -> DataFrame:
    """Return each zone's state as known at ``as_of``: latest reading, workers present and workers without a permit."""
    tables = (
        "plant_zones",
        "sensor_data",
        "worker_location",
        "work_permits",
        "permit_updates",
    )
    return state_as_of(*map(Sources(spark, folder).read, tables), as_of)
