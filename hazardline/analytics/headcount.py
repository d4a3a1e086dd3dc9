"""Approximate distinct worker counts over any period, using compact, mergeable daily summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches of 2 ** 14 registers take at most 16 kB each and are accurate to about 1%.
_SKETCH_BITS = 14


def build_daily_summaries(pings: DataFrame) -> DataFrame:
    """Compute the exact ping count and a HyperLogLog sketch of worker ids per zone and day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("worker_id"), _SKETCH_BITS)
    return (
        pings.filter("ts IS NOT NULL AND zone_id IS NOT NULL AND worker_id IS NOT NULL")
        .groupBy("zone_id", F.expr("date(ts) AS day"))
        .agg(F.expr("count(*) AS pings"), sketch.alias("sketch"))
    )


def estimate_headcounts(summaries: DataFrame) -> DataFrame:
    """Roll up pings and estimated workers by zone-day, zone and plant. Filter the input by ``day`` to set a period."""
    agg_exprs = (
        "coalesce(sum(pings), 0) AS pings",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS workers",
    )
    scopes_expr = "stack(2, 'zone_day', zone_id, string(day), 'zone', zone_id, 'All') AS (scope, zone_id, period)"
    zone_groups = summaries.selectExpr(scopes_expr, "pings", "sketch").groupBy(
        "scope", "zone_id", "period"
    )
    return zone_groups.agg(*map(F.expr, agg_exprs)).union(
        summaries.selectExpr("'plant'", "'All'", "'All'", *agg_exprs)
    )
