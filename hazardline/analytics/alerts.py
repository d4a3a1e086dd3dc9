"""Alert lists for the report and dashboard, and analysis of alert causes.

The lists are built from dataset rows. The ``candidates`` functions push a list's filter and limit down to the raw
readings: every reading produces at least one row, so only the selected readings need to be joined.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.dataset import SafetyDataset
from hazardline.functions.clock import format_minute
from hazardline.functions.rules import (
    LABELLED_ALERT,
    SINGLE_HAZARDS,
    hazard_bit,
    rule_alerts,
    with_explanation,
    with_hazards,
    with_reasons,
)
from hazardline.functions.tallies import count_if_expr, with_copies
from hazardline.operators.ordering import top_n
from hazardline.schemas import UNKNOWN_ZONE

LATEST_ALERTS = 15
RECOMMENDED_ALERTS = 8
PRINTED_ALERTS = 10
PRINTED_REASON_LENGTH = 90
LISTED_ITEMS = 3

# Dataset columns required for fully explained alerts and for the top-N lists, respectively.
ALERT_INPUTS = ("reading_id", "ping_id", "ts", "zone_id", "worker_id", "findings")
_LIST_INPUTS = ("reading_id", "ping_id", "ts", "zone_id", "worker_name", "findings")


class AlertListConfig(NamedTuple):
    """Selects up to ``length`` rule alerts from the latest ``look_back`` rows. Older rows are never included."""

    look_back: int
    length: int
    actions_column: str

    def candidates(self, dataset: SafetyDataset) -> DataFrame:
        return dataset.rows_for_list(
            _get_latest_rows(dataset.readings, self.look_back),
            self.look_back,
            _LIST_INPUTS,
        )

    def of(self, dataset: DataFrame) -> DataFrame:
        alerts = top_n(
            rule_alerts(_get_latest_rows(dataset, self.look_back)),
            _latest_first_order(dataset),
            self.length,
        )
        return with_explanation(alerts).selectExpr(
            "row_no",
            "ts",
            "zone_id",
            "worker_name",
            "risk_score",
            "risk_level",
            f"array_join(slice(reasons, 1, {LISTED_ITEMS}), '; ') AS reasons",
            f"array_join(slice(actions, 1, {LISTED_ITEMS}), '; ') AS {self.actions_column}",
        )


REPORT_ALERTS = AlertListConfig(
    look_back=300, length=25, actions_column="recommended_actions"
)
DASHBOARD_ALERTS = AlertListConfig(look_back=200, length=40, actions_column="actions")


def format_report_alerts(report_alerts: DataFrame) -> DataFrame:
    """Format the first ``PRINTED_ALERTS`` alerts as text for the report's printed table."""
    return report_alerts.filter(f"row_no <= {PRINTED_ALERTS}").select(
        "row_no",
        format_minute("ts").alias("time_text"),
        "zone_id",
        "worker_name",
        F.format_string("%s (%d)", "risk_level", "risk_score").alias("risk_text"),
        F.substring("reasons", 1, PRINTED_REASON_LENGTH).alias("reason_text"),
    )


def get_labelled_alert_candidates(dataset: SafetyDataset) -> DataFrame:
    return dataset.rows_for_list(
        _get_latest_rows(dataset.readings.filter(LABELLED_ALERT), LATEST_ALERTS),
        LATEST_ALERTS,
    )


def get_latest_labelled_alerts(dataset: DataFrame) -> DataFrame:
    """Return the latest rows that an officer labelled High or Critical."""
    return _get_latest_labelled_rows(dataset, LATEST_ALERTS).select(
        "row_no",
        "reading_id",
        "ping_id",
        "ts",
        "zone_id",
        "worker_name",
        "risk_label",
        "gas_level",
        "temperature",
        "ppe_status",
        "permit_status",
    )


def recommendations(dataset: DataFrame) -> DataFrame:
    """Return one row per reason or action for the latest labelled alerts, regardless of rule-based risk level."""
    return (
        with_explanation(_get_latest_labelled_rows(dataset, RECOMMENDED_ALERTS))
        .selectExpr(
            "row_no AS alert_no",
            f"concat_ws(' - ', coalesce(zone_id, '{UNKNOWN_ZONE}'), risk_label, worker_name) AS heading",
            "explode(map('reason', reasons, 'action', actions)) AS (kind, items)",
        )
        .selectExpr("*", "posexplode(items) AS (place, item)")
        .selectExpr("alert_no", "heading", "kind", "place + 1 AS item_no", "item")
    )


def explain_alerts(dataset: DataFrame) -> DataFrame:
    """Return all rule alerts with their full lists of reasons and actions."""
    return with_explanation(rule_alerts(dataset)).select(
        "reading_id",
        "ping_id",
        "ts",
        "zone_id",
        "worker_id",
        "risk_score",
        "risk_level",
        "reasons",
        "actions",
    )


def reason_frequency(dataset: DataFrame) -> DataFrame:
    """Count rule alerts by zone and reason, ranking each zone's reasons by descending frequency."""
    return (
        with_reasons(rule_alerts(with_copies(dataset.filter("zone_id IS NOT NULL"))))
        .selectExpr("zone_id", "copies", "posexplode_outer(reasons) AS (place, reason)")
        .groupBy("zone_id", "reason")
        .agg(
            F.expr(f"{count_if_expr()} AS alerts"),
            F.expr(f"{count_if_expr('place = 0')} AS alerts_led"),
        )
        .selectExpr(
            "zone_id",
            "reason",
            "alerts",
            "alerts / sum(alerts_led) OVER (PARTITION BY zone_id) AS alert_share",
            "row_number() OVER (PARTITION BY zone_id ORDER BY alerts DESC, reason) AS row_no",
        )
    )


def find_hazard_patterns(
    dataset: DataFrame, inverse_min_support: int = 1000
) -> DataFrame:
    """Return frequent itemsets of two or more hazards (support >= 1 / ``inverse_min_support``) with their lift.

    A single pass counts the rows for each of the 1,024 possible hazard bitmasks. All later steps use only these
    aggregated counts.
    """
    bits = {hazard_id: hazard_bit(hazard_id) for hazard_id in SINGLE_HAZARDS}
    support_counts = (
        with_hazards(with_copies(dataset))
        .groupBy("hazards")
        .agg(
            F.expr(f"{count_if_expr()} AS size"),
            F.expr(f"{count_if_expr(LABELLED_ALERT)} AS labelled"),
        )
        .selectExpr("*", "explode(sequence(0, hazards)) AS subset")
        .filter("subset & hazards = subset")
        .groupBy("subset")
        .agg(F.expr("sum(size) AS support"), F.expr("sum(labelled) AS labelled_alerts"))
        .selectExpr(
            "*",
            "max(support) OVER () AS total",
            *(
                f"max(IF(subset = {bit}, support, NULL)) OVER () AS single_{hazard_id}"
                for hazard_id, bit in bits.items()
            ),
        )
    )
    hazard_ids_sql = ", ".join(
        f"IF(subset & {bit} > 0, '{hazard_id}', NULL)"
        for hazard_id, bit in bits.items()
    )
    expected_support = " * ".join(
        f"IF(subset & {bit} > 0, single_{hazard_id} / total, 1D)"
        for hazard_id, bit in bits.items()
    )
    return support_counts.filter(
        f"bit_count(subset) >= 2 AND support * {inverse_min_support} >= total"
    ).selectExpr(
        f"concat_ws('+', {hazard_ids_sql}) AS pattern",
        "support",
        "labelled_alerts",
        f"support / total / ({expected_support}) AS lift",
    )


def _get_latest_rows(df: DataFrame, length: int) -> DataFrame:
    return df.orderBy(*_latest_first_order(df)).limit(length)


def _get_latest_labelled_rows(dataset: DataFrame, length: int) -> DataFrame:
    return top_n(dataset.filter(LABELLED_ALERT), _latest_first_order(dataset), length)


def _latest_first_order(df: DataFrame) -> list[Column | str]:
    return [
        F.desc_nulls_last("ts"),
        *(name for name in ("reading_id", "ping_id") if name in df.columns),
    ]
