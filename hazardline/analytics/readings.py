"""Cleaning of raw sensor readings and the per-zone statistics that support it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.values import fill_defaults, nan_to_null
from hazardline.operators.ranks import exact_quantiles
from hazardline.schemas import MEASURES

# Minimum valid value for each sensor.
SENSOR_FLOORS = {
    "temperature": 20,
    "gas_level": 5,
    "vibration": 0.5,
    "pressure": 1,
    "noise_level": 45,
}

HAS_MISSING_MEASURE = " OR ".join(
    f"{name} IS NULL OR isnan({name})" for name in MEASURES
)

# Initial search range for medians. Medians outside this range are still found.
_USUAL_RANGE = (-512.0, 512.0)

_REPORTED_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_zone_medians(readings: DataFrame) -> DataFrame:
    """Build a lookup table of exact ``median_<measure>`` per zone, including duplicates and ignoring null and NaN."""
    medians = exact_quantiles(readings, ["zone_id"], MEASURES, 0.5, _USUAL_RANGE)
    return medians.selectExpr(
        "zone_id", *(f"{name} AS median_{name}" for name in MEASURES)
    )


def impute_measures(df: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute null and NaN measures with the zone median, if any, and count the imputed values in ``filled_count``."""
    measures = [name for name in MEASURES if name in df.columns]
    filled_count_expr = " + ".join(
        f"int({name} IS NULL AND median_{name} IS NOT NULL)" for name in measures
    )
    return (
        nan_to_null(df)
        .join(medians, "zone_id", "left")
        .selectExpr(
            *(
                (
                    f"coalesce({name}, median_{name}) AS {name}"
                    if name in measures
                    else name
                )
                for name in df.columns
            ),
            f"{filled_count_expr} AS filled_count",
        )
    )


def clean_readings(readings: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute missing measures with zone medians and default a missing machine status to Running."""
    projected = readings.select(
        "reading_id", "ts", "zone_id", *MEASURES, "machine_status"
    )
    return fill_defaults(impute_measures(projected, medians), "machine_status")


def clamp_measures(readings: DataFrame) -> DataFrame:
    """Round measures to two decimals and clamp to the sensor minimum, counting clamped values in ``raised_count``."""
    rounded = nan_to_null(readings).selectExpr(
        "reading_id", *(f"round({name}, 2) AS {name}" for name in MEASURES)
    )
    clamped_count_expr = " + ".join(
        f"IF({name} < {floor}D, 1, 0)" for name, floor in SENSOR_FLOORS.items()
    )
    return rounded.selectExpr(
        "reading_id",
        *(
            f"IF({name} < {floor}D, {floor}D, {name}) AS {name}"
            for name, floor in SENSOR_FLOORS.items()
        ),
        f"{clamped_count_expr} AS raised_count",
    )


def estimate_zone_quantiles(
    readings: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 per zone and measure in a single pass using bounded-size sketches."""
    quantiles_sql = ", ".join(
        f"{quantile}D" for quantile in _REPORTED_QUANTILES.values()
    )
    summary_exprs = [
        f"""named_struct('measure', '{name}', 'value_count', count({name}),
                         'estimates', percentile_approx({name}, array({quantiles_sql}), {round(1 / rank_error)}))"""
        for name in MEASURES
    ]
    return (
        nan_to_null(readings.filter("zone_id IS NOT NULL"))
        .groupBy("zone_id")
        .agg(F.expr(f"array({', '.join(summary_exprs)}) AS summaries"))
        .selectExpr("zone_id", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "zone_id",
            "measure",
            "value_count",
            *(
                f"estimates[{index}] AS {name}"
                for index, name in enumerate(_REPORTED_QUANTILES)
            ),
        )
    )
