"""Queries that validate, clean and join the raw data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import readings, sensors, workers
from hazardline.analytics.dataset import SafetyDataset
from hazardline.operators.merges import batch_by_arrival_time
from hazardline.plans import ingest
from hazardline.plans.dataset import IncrementalDataset, build_dataset
from hazardline.queries import BACKLOG_BATCHES, LAST_WEEK_START
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicates, missing keys, unknown zones, late-arriving rows and inverted date ranges in the raw tables."""
    return ingest.validate_sources(Sources(spark, folder), Workspace.default(spark))


def sensor_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse offline logger lines into typed readings, quarantining invalid lines with a reason."""
    return ingest.ingest_sensor_lines(
        Sources(spark, folder).read("sensor_file_lines"), Workspace.default(spark)
    )


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect gaps of more than an hour in each zone's readings."""
    return sensors.detect_outages(Sources(spark, folder).read("sensor_data"))


def sensor_drift(
    spark: SparkSession, folder: str, cut_off: datetime = LAST_WEEK_START
) -> DataFrame:
    """Compute the drift in each zone's measures over the last week, as a signal for model retraining."""
    return sensors.compute_drift(Sources(spark, folder).read("sensor_data"), cut_off)


def zone_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median of each measure per zone, used to impute missing values."""
    return readings.compute_zone_medians(Sources(spark, folder).read("sensor_data"))


def sensor_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Return all readings, imputing missing measures with the exact zone median."""
    raw_df = Sources(spark, folder).read("sensor_data")
    return readings.clean_readings(raw_df, readings.compute_zone_medians(raw_df))


def clamp_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Round all readings to two decimals and clamp them to each sensor's lower bound."""
    return readings.clamp_measures(Sources(spark, folder).read("sensor_data"))


def clean_worker_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pings, filling missing statuses with their defaults."""
    return workers.clean_pings(Sources(spark, folder).read("worker_location"))


def approx_zone_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each zone's median and upper percentiles, for setting thresholds."""
    return readings.estimate_zone_quantiles(Sources(spark, folder).read("sensor_data"))


def safety_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide safety dataset for downstream jobs and return the stored rows."""
    return build_dataset(Sources(spark, folder), Workspace.default(spark)).rows()


def safety_dataset_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deduplicated dataset incrementally by merging readings and pings in arrival order."""
    source_dataset = SafetyDataset.read(spark, folder)
    incremental_dataset = IncrementalDataset(source_dataset, Workspace.default(spark))
    for readings_df, pings_df in batch_by_arrival_time(
        [source_dataset.readings, source_dataset.pings], BACKLOG_BATCHES
    ):
        incremental_dataset.merge(readings_df, pings_df)
    return incremental_dataset.read()
