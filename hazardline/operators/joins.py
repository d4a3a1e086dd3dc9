"""Salted joins of two large tables with key skew on either or both sides.

Adaptive query execution is not enough here. It cannot split the right side of a left join, is disabled in stateful
streams, and detects skew by compressed size, so a million duplicates of one row look small. Instead, hot keys are
detected by sampling and salted: one side's rows are distributed across salts, and the other's are replicated to each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.operators.lookups import materialize_adaptive, broadcast_if_small
from hazardline.operators.ordering import count_duplicates

# Target number of rows per salt for a hot key.
ROWS_PER_SALT = 20_000

# A hot key must also exceed this fraction of an average partition, so the partition count caps the number of hot keys.
HOT_SHARE = 1 / 16

# Expected number of sampled rows per salt.
_SAMPLE_HITS = 20


@dataclass(frozen=True, eq=False)
class SaltedJoin:
    """An equi-join with a salt count for each hot key, if any. Salting does not affect the result."""

    keys: list[str]
    hot: DataFrame | None = None

    @classmethod
    def sample(
        cls, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ) -> "SaltedJoin":
        """Detect hot keys by sampling. ``right`` can be omitted if it has one row per key.

        The DataFrames joined later may have different columns, but the right side must still contain all its keys.
        """
        keys_df = left.selectExpr(*keys, "true AS on_left")
        if right is not None:
            keys_df = keys_df.union(
                right.dropna(subset=keys).selectExpr(*keys, "false")
            )
        samples_per_salt = min(_SAMPLE_HITS, ROWS_PER_SALT)
        sample_df = keys_df.sample(fraction=samples_per_salt / ROWS_PER_SALT, seed=0)
        frequent_keys = materialize_adaptive(
            sample_df.groupBy(F.struct(*keys).alias("_key"))
            .agg(
                F.expr("count_if(on_left) AS _left"),
                F.expr("count_if(NOT on_left) AS _right"),
            )
            .filter(f"greatest(_left, _right) > {samples_per_salt}")
        )
        if frequent_keys.isEmpty():
            return cls(list(keys))
        max_salts = int(
            int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")) / HOT_SHARE
        )
        join_cost = f"_left + _right + double(_left) * _right * {ROWS_PER_SALT / samples_per_salt}"
        salt_counts = [
            f"int(least(greatest(ceil({side} / {samples_per_salt}), 1), {max_salts})) AS {side}_salts"
            for side in ("_left", "_right")
        ]
        hot_keys = broadcast_if_small(
            frequent_keys.filter(
                f"{join_cost} > {sample_df.count() / max_salts}"
            ).selectExpr("_key", *salt_counts)
        )
        return cls(list(keys), None if hot_keys.isEmpty() else hot_keys)

    def join(self, left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
        """Perform a left or inner join. Null keys never match. The left side may be a stream."""
        if self.hot is None:
            return left.join(right, self.keys, how)
        salt_columns = ["_left_salt", "_right_salt"]
        left = self._salted(left, "left", "right").selectExpr(
            *left.columns, *salt_columns, "_right_salts"
        )
        right = self._salted(right, "right", "left").selectExpr(
            *right.columns, *salt_columns, "true AS _matched"
        )
        # A left row replicated across salts is guaranteed to match at least one, so drop its unmatched replicas.
        joined_df = left.join(right, [*self.keys, *salt_columns], how).filter(
            "_matched OR _right_salts = 1"
        )
        return joined_df.drop(*salt_columns, "_right_salts", "_matched")

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate one side. Duplicates share join keys, so without hot keys the join can reuse this shuffle."""
        return (df.repartition(*self.keys) if self.hot is None else df).distinct()

    def reduced_join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join DataFrames whose hot keys may have far fewer rows than when they were sampled."""
        # With stale salt counts, a side that is still large would be replicated to salts the other no longer needs.
        is_stale = self._has_hot_key("_left_salts > 1 AND _right_salts > 1")
        return (self.sample(self.keys, left, right) if is_stale else self).join(
            left, right
        )

    def counted_join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Left join for aggregation, where each output row represents ``copies`` identical rows.

        If a hot key can match, duplicates on each side are counted first and the counts multiplied to avoid fan-out.
        """
        if not self._has_hot_key(
            " AND ".join(f"_key.{name} IS NOT NULL" for name in self.keys)
        ):
            return self.join(left, right).selectExpr("*", "1L AS copies")
        joined_df = self.reduced_join(
            count_duplicates(left),
            count_duplicates(right).withColumnRenamed("copies", "_partners"),
        )
        return joined_df.selectExpr(
            "* EXCEPT (copies, _partners)", "copies * coalesce(_partners, 1) AS copies"
        )

    def _has_hot_key(self, condition: str) -> bool:
        return self.hot is not None and not self.hot.filter(condition).isEmpty()

    def _salted(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        # The partition ID spreads duplicates across salts. Unlike row position, it is stable across task retries.
        row_hash = f"xxhash64(spark_partition_id(), {', '.join(df.columns)})"
        return (
            df.join(self.hot, F.expr(f"struct({', '.join(self.keys)}) = _key"), "left")
            .fillna(1, ["_left_salts", "_right_salts"])
            .selectExpr("*", f"pmod({row_hash}, _{side}_salts) AS _{side}_salt")
            .selectExpr(
                "*",
                f"explode(sequence(0L, _{other_side}_salts - 1)) AS _{other_side}_salt",
            )
        )


def join_many_to_one(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with one row per key. ``df`` is read twice."""
    return SaltedJoin.sample(keys, df).join(df, lookup_df, how)
