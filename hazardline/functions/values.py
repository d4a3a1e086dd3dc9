"""Null and NaN handling, and defaults for missing values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.schemas import UNKNOWN_WORKER

# Defaults for missing values. Unreported PPE is treated as worn; an unknown permit is treated as invalid.
DEFAULTS = {
    "machine_status": "Running",
    "worker_id": UNKNOWN_WORKER,
    "worker_name": UNKNOWN_WORKER,
    "ppe_status": "OK",
    "risk_zone": "Normal",
    "entry_status": "Allowed",
    "fault_history_count": 0.0,
    "maintenance_status": "OK",
    "allowed_task": "No active permit",
    "permit_status": "Invalid",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. Spark orders NaN above all numbers, so it would exceed any threshold."""
    return df.selectExpr(
        *(
            f"nanvl(`{name}`, NULL) AS `{name}`" if dtype == "double" else f"`{name}`"
            for name, dtype in df.dtypes
        )
    )


def fill_defaults(df: DataFrame, *columns: str) -> DataFrame:
    """Fill nulls in the given columns with their defaults."""
    return df.fillna({name: DEFAULTS[name] for name in columns}) if columns else df


def drop_missing_numbers(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    return df.filter(
        F.expr(
            " AND ".join(
                f"{name} IS NOT NULL AND NOT isnan({name})" for name in columns
            )
        )
    )
