"""Zone-level analytics: trends, daily scorecards, risk classes and imputation impact."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardline.analytics.dataset import SafetyDataset
from hazardline.analytics.readings import HAS_MISSING_MEASURE, impute_measures
from hazardline.analytics.summaries import AVERAGED_MEASURES
from hazardline.functions.clock import time_bucket_index, time_bucket_start
from hazardline.functions.rules import (
    INVALID_PERMIT,
    LABELLED_ALERT,
    PPE_VIOLATION,
    RESTRICTED_ENTRY,
    RULE_ALERT,
    findings_bitmask_expr,
    found,
    with_score,
)
from hazardline.functions.tallies import mean, count_if_expr, with_copies
from hazardline.operators.ordering import top_n_per_key
from hazardline.schemas import HIGH_RISK_ZONES, MEASURES, UNKNOWN_WORKER

TREND_LENGTH = 120
RECENT_LENGTH = 20

CHARTED_MEASURES = ["gas_level", "temperature", "vibration"]
TRAILING_HOURS = 24

# Dataset columns required by the trend and the scorecard, respectively.
_TREND_INPUTS = ("zone_id", "reading_id", "ping_id", "ts", *MEASURES, "risk_label")
SCORECARD_INPUTS = (
    "ts",
    "zone_id",
    "worker_id",
    "risk_label",
    *AVERAGED_MEASURES,
    "findings",
    "copies",
)


def zone_list(dataset: DataFrame) -> DataFrame:
    """Return the distinct zones that have readings, numbered in name order."""
    zones_df = dataset.select("zone_id").dropna().distinct()
    return zones_df.selectExpr("*", "row_number() OVER (ORDER BY zone_id) AS row_no")


def get_trend_candidates(dataset: SafetyDataset, zone: str | None = None) -> DataFrame:
    """Return candidate rows for ``get_sensor_trend``, for one zone or all, without building the full dataset."""
    if zone is not None:
        in_zone = F.col("zone_id") == zone
        dataset = replace(
            dataset,
            readings=dataset.readings.filter(in_zone),
            pings=dataset.pings.filter(in_zone),
        )
    return dataset.rows_for_list(
        _get_latest_per_zone(dataset.readings),
        TREND_LENGTH,
        _TREND_INPUTS,
        F.desc("ping_id"),
    )


def get_sensor_trend(dataset: DataFrame) -> DataFrame:
    """Return each zone's latest rows, numbered oldest first, with the most recent ones flagged."""
    return _get_latest_per_zone(dataset).selectExpr(
        "zone_id",
        "row_number() OVER (PARTITION BY zone_id ORDER BY age DESC) AS row_no",
        "reading_id",
        "ts",
        *MEASURES,
        "risk_label",
        f"age <= {RECENT_LENGTH} AS is_recent",
    )


def build_hourly_history(dataset: DataFrame, zone: str) -> DataFrame:
    """Aggregate one zone's charted measures by hour, with a trailing moving average. Readings are deduplicated first."""
    readings_df = dataset.filter(F.col("zone_id") == zone).select(
        "reading_id", "zone_id", "ts", *CHARTED_MEASURES
    )
    hourly_window = Window.partitionBy("zone_id", "measure").orderBy(
        time_bucket_index("hour_start", 60)
    )
    trailing_window = hourly_window.rangeBetween(1 - TRAILING_HOURS, 0)
    agg_funcs = {
        "value_count": F.count,
        "min_value": F.min,
        "mean_value": F.avg,
        "max_value": F.max,
        "total": F.sum,
    }
    return (
        readings_df.distinct()
        .unpivot(["zone_id", "ts"], CHARTED_MEASURES, "measure", "value")
        .dropna()
        .groupBy("zone_id", "measure", time_bucket_start("ts", 60).alias("hour_start"))
        .agg(*(agg_func("value").alias(name) for name, agg_func in agg_funcs.items()))
        .withColumn(
            "trailing_mean",
            F.sum("total").over(trailing_window)
            / F.sum("value_count").over(trailing_window),
        )
        .drop("total")
    )


def build_daily_scorecard(dataset: DataFrame) -> DataFrame:
    """Aggregate safety metrics by zone and day, including both labelled and rule alert counts."""
    agg_exprs = [
        f"{count_if_expr()} AS total_records",
        f"{count_if_expr(LABELLED_ALERT)} AS labelled_alerts",
        f"{count_if_expr(RULE_ALERT)} AS rule_alerts",
        "max(risk_score) AS peak_score",
        f"count(DISTINCT nullif(worker_id, '{UNKNOWN_WORKER}')) AS workers",
        f"{count_if_expr(found(PPE_VIOLATION))} AS worker_violations",
        f"{count_if_expr(found(INVALID_PERMIT))} AS permit_violations",
        f"{count_if_expr(found(RESTRICTED_ENTRY))} AS restricted_entries",
        *(f"{mean(name)} AS average_{name}" for name in AVERAGED_MEASURES),
    ]
    scored_df = with_score(
        with_copies(dataset.filter("zone_id IS NOT NULL AND ts IS NOT NULL"))
    )
    return scored_df.groupBy(F.expr("date(ts) AS report_date"), "zone_id").agg(
        *map(F.expr, agg_exprs)
    )


def audit_risk_classes(pings: DataFrame) -> DataFrame:
    """Return each zone's static risk class, with counts of pings whose reported class is missing or mismatched."""
    return (
        pings.filter("zone_id IS NOT NULL")
        .select("ping_id", "zone_id", "risk_zone")
        .distinct()
        .withColumn(
            "zone_class",
            F.expr(f"IF(zone_id IN {HIGH_RISK_ZONES}, 'High-Risk', 'Normal')"),
        )
        .groupBy("zone_id", "zone_class")
        .agg(
            F.expr("count(*) AS pings"),
            F.expr("count_if(risk_zone IS NULL) AS unreported"),
            F.expr("count_if(risk_zone != zone_class) AS mismatches"),
        )
    )


def compute_imputation_impact(dataset: SafetyDataset) -> DataFrame:
    """Compare the risk levels of imputed rows before and after median imputation, and sum the points it added."""
    measure_findings_expr = findings_bitmask_expr(MEASURES)
    incomplete_df = dataset.readings.filter(HAS_MISSING_MEASURE).selectExpr(
        "*", f"{measure_findings_expr} AS raw_findings"
    )
    imputed_df = (
        impute_measures(incomplete_df, dataset.medians)
        .filter("filled_count > 0")
        .selectExpr(
            "* EXCEPT (filled_count)",
            f"{measure_findings_expr} & ~raw_findings AS added_findings",
        )
    )
    baseline_df = (
        with_score(
            dataset.join(
                imputed_df,
                dataset.pings,
                ["zone_id", "findings", "added_findings", "copies"],
            )
        )
        .withColumnsRenamed(
            {"risk_score": "filled_score", "risk_level": "filled_level"}
        )
        .selectExpr(
            "zone_id",
            "filled_score",
            "filled_level",
            "copies",
            "findings & ~added_findings AS findings",
        )
    )
    return (
        with_score(baseline_df)
        .groupBy("zone_id", F.expr("risk_level AS raw_level"), "filled_level")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(copies * (filled_score - risk_score)) AS added_points"),
        )
    )


def _get_latest_per_zone(df: DataFrame) -> DataFrame:
    """Return each zone's latest readings or dataset rows, with their recency rank in ``age`` (1 is the newest)."""
    newest_first = [
        F.desc(name) for name in ("ts", "reading_id", "ping_id") if name in df.columns
    ]
    valid_df = df.filter("zone_id IS NOT NULL AND ts IS NOT NULL")
    return top_n_per_key(valid_df, ["zone_id"], newest_first, TREND_LENGTH, "age")
