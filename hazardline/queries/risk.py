"""Queries that apply the compound-risk rules and analyze their findings."""

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics import alerts, zones
from hazardline.analytics.alerts import ALERT_INPUTS
from hazardline.analytics.dataset import SafetyDataset
from hazardline.functions.rules import with_explanation, with_reasons, with_score
from hazardline.models.metrics import Outcomes
from hazardline.plans import ingest, reports
from hazardline.plans.backfill import AlertHistory
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace

_EXPLANATION_COLUMNS = ("reading_id", "ping_id", "zone_id", "findings")
_RULE_EVALUATION_COLUMNS = ("findings", "risk_label", "copies")


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rule-based score and risk level for each dataset row."""
    return with_score(SafetyDataset.read(spark, folder).rows(ALERT_INPUTS)).select(
        "reading_id",
        "ping_id",
        "ts",
        "zone_id",
        "worker_id",
        "medium_issues",
        "risk_score",
        "risk_level",
    )


def risk_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ordered reasons for each dataset row's score."""
    findings_df = SafetyDataset.read(spark, folder).rows(_EXPLANATION_COLUMNS)
    return with_reasons(findings_df).select("reading_id", "ping_id", "reasons")


def risk_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended actions for each dataset row."""
    findings_df = SafetyDataset.read(spark, folder).rows(_EXPLANATION_COLUMNS)
    return with_explanation(findings_df).select("reading_id", "ping_id", "actions")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Derive rule-based labels for raw readings, for training where no officer-assigned label exists."""
    return SafetyDataset.read(spark, folder).rule_labels()


def message_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each gateway message with the risk rules and quarantine rejected payloads."""
    return ingest.ingest_messages(
        Sources(spark, folder).read("gateway_messages"), Workspace.default(spark)
    )


def alert_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all historical rule alerts with full explanations, partitioned by day, and return the stored rows."""
    return AlertHistory(
        SafetyDataset.read(spark, folder), Workspace.default(spark)
    ).backfill()


def reason_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency of alert reasons per zone."""
    findings_df = SafetyDataset.read(spark, folder).rows(
        ["zone_id", "findings", "copies"], distinct=True
    )
    return alerts.reason_frequency(findings_df)


def compound_risk_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequently co-occurring hazards as candidates for new compound rules."""
    return alerts.find_hazard_patterns(
        SafetyDataset.read(spark, folder).rows(_RULE_EVALUATION_COLUMNS, distinct=True)
    )


def imputation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report where median imputation of missing measures changes the risk level."""
    return zones.compute_imputation_impact(SafetyDataset.read(spark, folder))


def label_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the confusion matrix of officer-assigned labels against rule-based risk levels."""
    return reports.publish_label_matrix(
        _evaluate_rules(spark, folder), Workspace.default(spark)
    )


def label_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish precision, recall and F1 of the rule-based risk levels against officer-assigned labels."""
    return reports.publish_label_report(
        _evaluate_rules(spark, folder), Workspace.default(spark)
    )


def _evaluate_rules(spark: SparkSession, folder: str) -> Outcomes:
    return reports.evaluate_rules_against_labels(
        SafetyDataset.read(spark, folder).rows(_RULE_EVALUATION_COLUMNS)
    )
