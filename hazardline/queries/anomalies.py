"""Anomaly detection queries for sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics.dataset import SafetyDataset
from hazardline.functions.rules import with_score
from hazardline.models.anomalies import estimate_thresholds, compute_rule_overlap
from hazardline.operators.lookups import cached
from hazardline.plans import anomalies
from hazardline.schemas import MEASURES
from hazardline.sources.workspace import Workspace


def standardised_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise the five sensor measures to zero mean and unit variance."""
    df = SafetyDataset.read(spark, folder).rows(["reading_id", "ping_id", *MEASURES])
    return anomalies.standardise_measures(df, Workspace.default(spark))


def anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every complete dataset row with an isolation forest and flag the most anomalous 6%."""
    df = SafetyDataset.read(spark, folder).rows(anomalies.REPORT_INPUT_COLUMNS)
    with cached(df):
        return anomalies.publish_anomaly_report(df, Workspace.default(spark))


def anomaly_rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare anomaly flags with rule-based risk levels per zone to find anomalies that the rules miss."""
    df = SafetyDataset.read(spark, folder).rows(
        ["zone_id", "findings", *MEASURES, "copies"]
    )
    with cached(df):
        _, flagged = anomalies.flag_anomalies(df)
    return compute_rule_overlap(with_score(flagged))


def approx_anomaly_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the anomaly score thresholds that flag 1% to 10% of rows."""
    df = SafetyDataset.read(spark, folder).rows([*MEASURES, "copies"])
    with cached(df):
        _, scored = anomalies.fit_and_score(df)
    return estimate_thresholds(scored)
