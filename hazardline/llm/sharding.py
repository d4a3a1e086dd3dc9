"""Deterministic shuffling and sharding using a Feistel permutation of the global row numbers.

Position p of the shuffled corpus maps to slot ``p div shards`` of shard ``p mod shards``. This guarantees that shard
sizes differ by at most one row and that slots are contiguous, without collecting, counting or sorting any shard.
Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.llm.arrays import GOLDEN_GAMMA, splitmix64_finalize
from hazardline.operators.ordering import add_row_numbers

FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)`` that can be evaluated or inverted at any index."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: Sequence[int]) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def row_numbers(self, positions: Sequence[int]) -> np.ndarray:
        """Map shuffled positions back to row numbers, so a reader can resume without a lookup table."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return splitmix64_finalize(
            np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            + np.uint64(self.seed % 2**64)
        )

    def _walk(self, values: Sequence[int], round_keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network with cycle walking.

        The network's domain is at most four times ``size``, so out-of-range results are permuted again until they fit.
        """
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while pending.size:
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_finalize(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add a zero-based ``row_no``, ordered by ``key``, and the ``shard`` and ``slot`` it maps to.

    Every row gets a unique position, including duplicate rows and rows with a null key. Null keys sort first. Ties
    are broken by a hash of the row's content, so the result depends only on the data and the seed.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # Identical rows are interchangeable, so the input partition id can safely split a large group across ranges.
    keyed_df = df.select(
        F.struct("*").alias("row"), F.col(key).alias("key")
    ).selectExpr(
        "*", "xxhash64(string(row)) AS content", "spark_partition_id() AS origin"
    )
    numbered_df = add_row_numbers(
        keyed_df, ["key", "content", "origin"], "place"
    ).selectExpr("row", "place - 1 AS row_no")
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("long")
    def permute_udf(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("row_no", "shard", "slot")
    ]
    return numbered_df.withColumn("position", permute_udf("row_no")).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "row_no",
        F.expr(f"int(position % {shards}) AS shard"),
        F.expr(f"position div {shards} AS slot"),
    )


def write_shards(
    df: DataFrame, output_dir: str, shards: int, seed: int = 0, key: str = "doc_id"
) -> None:
    """Write Parquet with one ``shard=<n>`` partition directory per shard.

    Multiple tasks write each shard. Reading its files in name order yields the rows in slot order.
    """
    sharded_df = assign_shards(df, shards, seed, key)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")
