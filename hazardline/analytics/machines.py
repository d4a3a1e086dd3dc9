"""Machine maintenance analytics: status per zone, due dates and repair priority."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.operators.lookups import broadcast_if_small
from hazardline.operators.ordering import first_per_key, add_row_numbers

DUE_SOON_DAYS = 10
HIGH_VIBRATION = 7


def latest_entry_order() -> list[Column]:
    return [F.desc_nulls_last("last_maintenance_date"), F.desc("log_id")]


def aggregate_zone_maintenance(logs: DataFrame) -> DataFrame:
    """Aggregate all log entries by zone into a mean fault count and a status (Overdue if any entry is overdue)."""
    return (
        logs.filter("zone_id IS NOT NULL")
        .groupBy("zone_id")
        .agg(
            F.expr("avg(fault_history_count) AS fault_history_count"),
            F.expr(
                "IF(bool_or(maintenance_status = 'Overdue'), 'Overdue', 'OK') AS maintenance_status"
            ),
        )
    )


def status_on(as_of: date) -> str:
    """Return a SQL expression for the maintenance status on ``as_of``, based only on the due date."""
    days_until_due = f"datediff(next_due_date, DATE '{as_of}')"
    return f"""CASE WHEN {days_until_due} < 0 THEN 'Overdue'
                    WHEN {days_until_due} <= {DUE_SOON_DAYS} THEN 'Due Soon'
                    WHEN {days_until_due} > {DUE_SOON_DAYS} THEN 'OK' END"""


def statuses_as_of(logs: DataFrame, as_of: date) -> DataFrame:
    """Return each log entry's stored status and its status on ``as_of``, derived from the due date."""
    days_until_due = f"datediff(next_due_date, DATE '{as_of}') AS days_until_due"
    status_expr = f"{status_on(as_of)} AS status_asof"
    return logs.selectExpr(
        "log_id",
        "machine_id",
        "zone_id",
        "maintenance_status",
        days_until_due,
        status_expr,
    ).distinct()


def rank_overdue_machines(
    logs: DataFrame, readings: DataFrame, as_of: date
) -> DataFrame:
    """Rank machines whose latest entry is overdue by zone high-vibration count, days overdue and fault count."""
    high_vibration_counts = (
        readings.filter(f"vibration > {HIGH_VIBRATION} AND NOT isnan(vibration)")
        .groupBy("zone_id")
        .agg(F.count_distinct("reading_id").alias("shaking"))
    )
    overdue = (
        first_per_key(
            logs.filter("machine_id IS NOT NULL"), ["machine_id"], latest_entry_order()
        )
        .filter(f"next_due_date < DATE '{as_of}'")
        .join(broadcast_if_small(high_vibration_counts), "zone_id", "left")
        .selectExpr(
            "machine_id",
            "zone_id",
            f"datediff(DATE '{as_of}', next_due_date) AS days_overdue",
            "fault_history_count",
            "coalesce(shaking, 0) AS high_vibration_readings",
        )
    )
    priority_order = [
        F.desc_nulls_last(name)
        for name in ("high_vibration_readings", "days_overdue", "fault_history_count")
    ]
    return add_row_numbers(overdue, [*priority_order, "machine_id"], "priority")


def build_machine_codes(logs: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a display code for each machine in a known zone from the zone number and its number within the zone."""
    zone_numbers = broadcast_if_small(
        zones.selectExpr("zone_id", "row_number() OVER (ORDER BY zone_id) AS zone_no")
    )
    machines = (
        logs.select("machine_id", "zone_id")
        .dropna()
        .distinct()
        .join(zone_numbers, "zone_id")
    )
    return add_row_numbers(
        machines, ["machine_id"], "machine_no", keys=["zone_no"]
    ).selectExpr(
        "'machine' AS kind",
        "machine_id AS source_id",
        "zone_id",
        "format_string('M-%d%02d', zone_no, machine_no) AS code",
    )
