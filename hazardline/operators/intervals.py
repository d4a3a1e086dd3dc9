"""Point-in-interval range joins that avoid a per-key cross join of points and intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.operators.joins import SaltedJoin, join_many_to_one
from hazardline.operators.lookups import broadcast_if_small

# Maximum number of intervals per key to collect into an array; keys with more use the block-based join.
LIST_LENGTH = 64

# Block sizes grow by a factor of 16 per level, up to the maximum position.
_LEVEL_BITS = 4
_TOP_LEVEL = 56
MAX_POSITION = (1 << (_TOP_LEVEL + _LEVEL_BITS)) - 1

_LEVELS = f"explode(sequence(0, {_TOP_LEVEL}, {_LEVEL_BITS})) AS level"


def join_min_covering_value(
    points: DataFrame, intervals: DataFrame, salted_join: SaltedJoin
) -> DataFrame:
    """Add to each point the minimum ``value`` of the covering intervals with the same key, or null if there are none.

    ``points`` must be distinct rows with a ``position``, and ``salted_join`` holds their hot keys. ``intervals``
    have inclusive bounds ``first`` and ``last`` and an orderable ``value``. Positions are integers from 0 to
    ``MAX_POSITION``.
    """
    keys = salted_join.keys
    intervals = intervals.dropna(subset=keys).filter("first <= last")
    dense_keys = broadcast_if_small(
        intervals.groupBy(*keys).count().filter(f"count > {LIST_LENGTH}").select(*keys)
    )
    if dense_keys.isEmpty():
        return _range_join_by_lists(points, intervals, salted_join)
    sparse_df = _range_join_by_lists(
        points.join(dense_keys, keys, "left_anti"),
        intervals.join(dense_keys, keys, "left_anti"),
        salted_join,
    )
    dense_df = _range_join_by_blocks(
        points.join(dense_keys, keys, "left_semi"),
        intervals.join(dense_keys, keys, "left_semi"),
        keys,
    )
    return sparse_df.unionByName(dense_df)


def _range_join_by_lists(
    points: DataFrame, intervals: DataFrame, salted_join: SaltedJoin
) -> DataFrame:
    interval_lists = intervals.groupBy(*salted_join.keys).agg(
        F.expr("collect_list(struct(first, last, value)) AS spans")
    )
    covering_values = "transform(spans, span -> IF(position >= span.first AND position <= span.last, span.value, NULL))"
    return salted_join.join(points, interval_lists).selectExpr(
        *points.columns, f"array_min({covering_values}) AS value"
    )


def _range_join_by_blocks(
    points: DataFrame, intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """Split each interval into the largest aligned blocks that fit, and join points to each block's minimum value.

    A point falls in one block per level, so it matches at most one row per level regardless of how many intervals
    cover it.
    """
    fan_out = 1 << _LEVEL_BITS
    edge_blocks = f"array_union(sequence(low, low + {fan_out - 1}), sequence(high - {fan_out}, high - 1))"
    siblings_start = f"(block - block % {fan_out})"
    blocks = (
        intervals.selectExpr("*", _LEVELS)
        .selectExpr(
            "*",
            "shiftright(first - 1, level) + 1 AS low",
            "shiftright(last + 1, level) AS high",
        )
        .filter("low < high")
        .selectExpr("*", f"explode({edge_blocks}) AS block")
        .filter("block >= low AND block < high")
        .filter(
            f"level = {_TOP_LEVEL} OR {siblings_start} < low OR {siblings_start} + {fan_out} > high"
        )
        .groupBy(*keys, "level", "block")
        .agg(F.expr("min(value) AS value"))
    )
    point_blocks = points.selectExpr("*", _LEVELS).selectExpr(
        "*", "shiftright(position, level) AS block"
    )
    candidates = join_many_to_one(point_blocks, blocks, [*keys, "level", "block"])
    return candidates.groupBy(*points.columns).agg(F.expr("min(value) AS value"))
