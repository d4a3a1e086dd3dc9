"""Sensor health checks: outage detection and data drift per zone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.clock import time_bucket_index
from hazardline.functions.values import nan_to_null
from hazardline.schemas import MEASURES

OUTAGE_MINUTES = 60


def detect_outages(readings: DataFrame, gap_minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Return gaps longer than ``gap_minutes`` between a zone's consecutive readings, when no alert could fire.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's min and max timestamps are compared.
    """
    return (
        readings.dropna(subset=["zone_id", "ts"])
        .groupBy("zone_id", time_bucket_index("ts", gap_minutes))
        .agg(F.min("ts").alias("opened_at"), F.max("ts").alias("silent_from"))
        .selectExpr(
            "*",
            "lead(opened_at) OVER (PARTITION BY zone_id ORDER BY opened_at) AS resumed_at",
        )
        .filter(f"resumed_at > silent_from + INTERVAL {gap_minutes} MINUTES")
        .selectExpr(
            "zone_id",
            "silent_from",
            "resumed_at",
            "(resumed_at - silent_from) div INTERVAL 1 MINUTE AS silent_minutes",
        )
    )


def compute_drift(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare each zone's measures from ``cutoff`` onward with the earlier baseline, after deduplicating readings.

    ``shift`` is the change in the mean, in baseline standard deviations. A large shift, or a jump in the null
    rate, means that a sensor needs checking or that the stored medians and models are stale.
    """
    deduped_df = (
        readings.dropna(subset=["zone_id", "ts"])
        .select("reading_id", "ts", "zone_id", *MEASURES)
        .distinct()
    )
    unpivoted_df = (
        nan_to_null(deduped_df)
        .withColumn("recent", F.expr(f"ts >= TIMESTAMP_NTZ '{cutoff}'"))
        .unpivot(["zone_id", "recent"], list(MEASURES), "measure", "value")
    )
    agg_exprs = [
        "avg(value) FILTER (WHERE NOT recent) AS earlier_mean",
        "avg(value) FILTER (WHERE recent) AS recent_mean",
        "avg(int(value IS NULL)) FILTER (WHERE NOT recent) AS earlier_missing_share",
        "avg(int(value IS NULL)) FILTER (WHERE recent) AS recent_missing_share",
        "stddev_pop(value) FILTER (WHERE NOT recent) AS spread",
    ]
    # Floating-point error from merging partial aggregates can give a constant sensor a tiny nonzero stddev.
    shift_expr = (
        "IF(spread > 1e-9, (recent_mean - earlier_mean) / spread, NULL) AS shift"
    )
    return (
        unpivoted_df.groupBy("zone_id", "measure")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("* EXCEPT (spread)", shift_expr)
    )
