"""Listings of the permit and machine registers with a common schema."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.machines import status_on
from hazardline.analytics.permits import status_at
from hazardline.operators.lookups import broadcast_if_small
from hazardline.schemas import TABLE_SCHEMAS

_DETAIL_COLUMNS = (
    "zone_id",
    "worker_id",
    "allowed_task",
    "valid_from",
    "valid_to",
    "last_maintenance_date",
    "next_due_date",
    "fault_history_count",
)
_COLUMN_TYPES = TABLE_SCHEMAS["work_permits"] | TABLE_SCHEMAS["maintenance_logs"]


def list_permits(register: DataFrame, as_of: datetime) -> DataFrame:
    return _build_listing(register, "permit", "permit_status", status_at(as_of))


def list_machines(register: DataFrame, as_of: datetime) -> DataFrame:
    return _build_listing(
        register, "machine", "maintenance_status", status_on(as_of.date())
    )


def _build_listing(
    register: DataFrame, entity_type: str, status_column: str, status_asof_expr: str
) -> DataFrame:
    """Return each record with its stored status, the record count for that status, and its recomputed status."""
    status_counts = broadcast_if_small(
        register.groupBy(status_column).agg(F.expr("count(*) AS status_count"))
    )
    return register.join(status_counts, status_column, "left").selectExpr(
        f"'{entity_type}' AS register",
        f"{entity_type}_id AS entry_id",
        *(
            (
                name
                if name in register.columns
                else f"CAST(NULL AS {_COLUMN_TYPES[name]}) AS {name}"
            )
            for name in _DETAIL_COLUMNS
        ),
        f"{status_column} AS stored_status",
        f"{status_asof_expr} AS status_asof",
        "status_count",
    )
