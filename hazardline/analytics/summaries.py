"""Plant-wide aggregates: the daily summary, the dashboard's headline metrics and frequency tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardline.functions.rules import FLAGS, LABELLED_ALERT
from hazardline.functions.tallies import count_if_expr, with_copies

WORST_ZONES = 3
AVERAGED_MEASURES = ("gas_level", "temperature", "vibration")

# Dataset columns required by the frequency tables, the summary and the headline metrics, respectively.
LABEL_INPUTS = ("zone_id", "risk_label", "copies")
SUMMARY_INPUTS = (
    *LABEL_INPUTS,
    "ppe_status",
    "maintenance_status",
    "permit_status",
    *AVERAGED_MEASURES,
)
HEADLINE_INPUTS = (*LABEL_INPUTS, "worker_id", "maintenance_status")

_CRITICAL = "risk_label = 'Critical'"
_ALERT_COUNTS = {
    "total_records": "true",
    "total_alerts": LABELLED_ALERT,
    "critical_risks": _CRITICAL,
}
_VIOLATION_COUNTS = {
    "worker_violations": FLAGS["ppe_violation"],
    "maintenance_issues": FLAGS["maintenance_overdue"],
    "permit_violations": FLAGS["invalid_permit"],
}


def build_safety_summary(dataset: DataFrame) -> DataFrame:
    """Return one row of alerts, top alert zones, violations and averages, pre-aggregating by zone in a single pass."""
    agg_exprs = [
        *(
            f"{count_if_expr(condition)} AS {name}"
            for name, condition in (_ALERT_COUNTS | _VIOLATION_COUNTS).items()
        ),
        *(f"sum({name} * copies) AS sum_{name}" for name in AVERAGED_MEASURES),
        *(
            f"{count_if_expr(f'{name} IS NOT NULL')} AS count_{name}"
            for name in AVERAGED_MEASURES
        ),
    ]
    zone_totals_df = (
        with_copies(dataset).groupBy("zone_id").agg(*map(F.expr, agg_exprs))
    )
    rank_expr = "row_number() OVER (ORDER BY zone_id IS NULL, total_alerts DESC, zone_id) AS place"
    is_top_zone = f"place <= {WORST_ZONES} AND total_alerts > 0 AND zone_id IS NOT NULL"
    top_zones_expr = (
        f"sort_array(collect_list(IF({is_top_zone}, struct(place, zone_id), NULL)))"
    )
    return zone_totals_df.selectExpr("*", rank_expr).selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _ALERT_COUNTS),
        f"array_join({top_zones_expr}.zone_id, ', ') AS high_risk_zones",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _VIOLATION_COUNTS),
        *(
            f"round(try_divide(sum(sum_{name}), sum(count_{name})), 2) AS average_{name}"
            for name in AVERAGED_MEASURES
        ),
    )


def build_metric_table(summary: DataFrame, generated_on: datetime) -> DataFrame:
    """Unpivot the summary into numbered rows of display name and formatted value for the printed report."""
    metric_structs = [
        f"struct('{name}' AS name, {_format_decimal(name) if dtype == 'double' else f'string({name})'} AS text)"
        for name, dtype in summary.dtypes
    ]
    return summary.selectExpr(
        f"posexplode(array({', '.join(metric_structs)})) AS (place, cell)"
    ).selectExpr(
        "place + 1 AS row_no",
        "initcap(replace(cell.name, '_', ' ')) AS metric",
        "cell.text AS metric_value",
        f"'{generated_on:%d-%m-%Y %H:%M}' AS generated_on",
    )


def compute_headline_metrics(dataset: DataFrame) -> DataFrame:
    """Count zones, workers, labelled alerts, critical risks and overdue zones. All unknown workers count as one."""
    agg_exprs = [
        f"{count_if_expr(LABELLED_ALERT)} AS alerts",
        f"{count_if_expr(_CRITICAL)} AS critical",
        f"bool_or({FLAGS['maintenance_overdue']}) AS overdue",
    ]
    zone_worker_df = (
        with_copies(dataset)
        .groupBy("zone_id", "worker_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return zone_worker_df.selectExpr(
        "count(DISTINCT zone_id) AS total_zones",
        "count(DISTINCT worker_id) AS total_workers",
        "coalesce(sum(alerts), 0) AS active_alerts",
        "coalesce(sum(critical), 0) AS critical_risks",
        "count(DISTINCT IF(overdue, zone_id, NULL)) AS overdue_zones",
    )


def compute_label_distribution(dataset: DataFrame) -> DataFrame:
    return _count_values(dataset, "risk_label", "row_count")


def alerts_by_zone(dataset: DataFrame) -> DataFrame:
    return _count_values(dataset.filter(LABELLED_ALERT), "zone_id", "alert_count")


def register_status_counts(
    maintenance_logs: DataFrame, permits: DataFrame
) -> DataFrame:
    """Count the rows of the maintenance and permit registers by stored status."""
    statuses_df = maintenance_logs.selectExpr(
        "'maintenance' AS register", "maintenance_status AS status"
    ).union(permits.selectExpr("'permit'", "permit_status"))
    return _count_values(statuses_df, "status", "row_count", within=["register"])


def _count_values(
    df: DataFrame, column: str, count_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count a column's non-null values and rank them by descending frequency. The window runs on aggregated rows only."""
    rank_window = Window.partitionBy(*within).orderBy(F.desc(count_column), column)
    return (
        with_copies(df.filter(f"{column} IS NOT NULL"))
        .groupBy(*within, column)
        .agg(F.expr(f"sum(copies) AS {count_column}"))
        .withColumn("row_no", F.row_number().over(rank_window))
    )


def _format_decimal(column: str) -> str:
    return f"format_number({column}, '0.0#')"
