"""Data quality checks for profiling the raw source tables before a run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from hazardline.analytics.dataset import TIME_ZONE_ID_KEYS
from hazardline.analytics.readings import HAS_MISSING_MEASURE
from hazardline.operators.joins import join_many_to_one
from hazardline.operators.lookups import broadcast_if_small
from hazardline.schemas import ARRIVAL_TOLERANCE_MINUTES

_ZONE_CHECKS = {
    "missing_zone": "zone_id IS NULL",
    "unknown_zone": "zone_id IS NOT NULL AND is_listed IS NULL",
}
_MISSING_TIME_CHECK = {"missing_time": "ts IS NULL"}
_LATE_ARRIVAL_CHECK = {
    "late": f"received_at > ts + INTERVAL {ARRIVAL_TOLERANCE_MINUTES} MINUTES"
}

# Failure condition for each check, by table. Every table is also checked for duplicate rows.
CHECKS = {
    "sensor_data": {
        **_ZONE_CHECKS,
        **_MISSING_TIME_CHECK,
        **_LATE_ARRIVAL_CHECK,
        "missing_measure": HAS_MISSING_MEASURE,
    },
    "worker_location": {
        **_ZONE_CHECKS,
        **_MISSING_TIME_CHECK,
        **_LATE_ARRIVAL_CHECK,
        "no_reading": "has_reading IS NULL",
    },
    "maintenance_logs": {
        **_ZONE_CHECKS,
        "reversed_dates": "last_maintenance_date > next_due_date",
    },
    "work_permits": {**_ZONE_CHECKS, "reversed_dates": "valid_from > valid_to"},
    "incident_logs": {**_ZONE_CHECKS, **_MISSING_TIME_CHECK},
}


def build_quality_report(
    tables: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Count failing rows for each table and check in ``CHECKS``, evaluating a table's checks in a single pass."""
    known_zones = broadcast_if_small(zones.selectExpr("zone_id", "true AS is_listed"))
    reading_keys = (
        tables["sensor_data"]
        .select(*TIME_ZONE_ID_KEYS)
        .distinct()
        .selectExpr("*", "true AS has_reading")
    )
    reports = []
    for table_name, checks in CHECKS.items():
        df = tables[table_name]
        failure_count_exprs = {
            "repeated_row": f"count(*) - count(DISTINCT {df.columns[0]})"
        }
        failure_count_exprs |= {
            check: f"count_if({condition})" for check, condition in checks.items()
        }
        if "no_reading" in checks:
            df = join_many_to_one(df, reading_keys, TIME_ZONE_ID_KEYS)
        map_entries = ", ".join(
            f"'{check}', {expr}" for check, expr in failure_count_exprs.items()
        )
        reports.append(
            df.join(known_zones, "zone_id", "left")
            .selectExpr(f"map({map_entries}) AS failing", "count(*) AS total_rows")
            .selectExpr(
                f"'{table_name}' AS table_name",
                "explode(failing) AS (check_name, failing_rows)",
                "total_rows",
            )
        )
    return reduce(DataFrame.union, reports)
