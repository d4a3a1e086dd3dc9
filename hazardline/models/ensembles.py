"""Tree ensembles for large training sets: binning the training data, scoring, and model persistence.

MLlib stores a value per row for every one-hot feature and every tree, over a kilobyte in total, and iterates over the
features one by one. A binned row takes one byte per feature, so executors can cache all rows in memory across passes.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.models import binned_trees, feature_arrays
from hazardline.models.binned_trees import Bins, compute_quantile_thresholds
from hazardline.models.encoding import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    FeatureEncoding,
    feature_columns,
)
from hazardline.sources import files

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(binned_trees)
cloudpickle.register_pickle_by_value(feature_arrays)

MAX_ROWS_PER_TASK = 2_000_000
BLOCK_ROWS = 100_000

# Size of the random sample used to compute bin thresholds. Splits and leaves are then learned from all rows.
THRESHOLD_SAMPLE_ROWS = 50_000

# Binned rows are distributed round-robin across partitions in chunks of this size.
_CHUNK_ROWS = 10_000

# Shallow trees are scored in groups, using a lookup table with at most this many leaf combinations.
_MAX_LEAF_COMBINATIONS = 4096

# Maps scaled numeric features and category codes, both shaped (feature, row), to per-row outputs. Runs on executors.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TREE_SCHEMA = "tree bigint, tests array<bigint>, leaves array<double>"


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """Trees of equal depth, with split ``tests`` shaped (tree, node) and ``leaves`` shaped (tree, leaf, output)."""

    bins: Bins
    tests: np.ndarray
    leaves: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeEnsemble":
        trees = (
            spark.read.schema(_TREE_SCHEMA)
            .parquet(f"{folder}/trees")
            .toArrow()
            .sort_by("tree")
        )
        splits, leaves = (
            np.array(trees[name].to_pylist()) for name in ("tests", "leaves")
        )
        bins = Bins(**files.read_json(spark, f"{folder}/bins.json"))
        return cls(bins, splits, leaves.reshape(len(splits), splits.shape[1] + 1, -1))

    def save(self, spark: SparkSession, folder: str) -> None:
        leaves = [tree.ravel() for tree in self.leaves]
        trees = pa.table(
            {
                "tree": np.arange(len(leaves)),
                "tests": list(self.tests),
                "leaves": leaves,
            }
        )
        spark.createDataFrame(trees, _TREE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/trees"
        )
        bins = {
            "thresholds": self.bins.thresholds,
            "category_counts": self.bins.category_counts,
        }
        files.write_json(spark, f"{folder}/bins.json", bins)


def build_ensemble_scorer(ensembles: Sequence[TreeEnsemble]) -> Scorer:
    """Build a scorer that concatenates each ensemble's summed leaf outputs. All ensembles must share the same bins."""
    bins = ensembles[0].bins
    models = [(model.tests, _combine_leaf_outputs(model.leaves)) for model in ensembles]

    def sum_leaf_outputs(scaled: np.ndarray, codes: np.ndarray) -> np.ndarray:
        binned, scores = bins.cells(scaled, codes), []
        for splits, tables in models:
            leaf_indices = bins.walk(binned, splits)
            total = 0.0
            for (first_tree, *other_trees), outputs in tables:
                lookup_indices = leaf_indices[first_tree]
                for tree in other_trees:
                    lookup_indices = (
                        lookup_indices * np.uint16(splits.shape[1] + 1)
                        + leaf_indices[tree]
                    )
                total += outputs.take(lookup_indices, axis=0)
            scores.append(total)
        return np.hstack(scores)

    return sum_leaf_outputs


def _combine_leaf_outputs(leaves: np.ndarray) -> list[tuple[list[int], np.ndarray]]:
    """Group consecutive trees and precompute each group's summed outputs for every leaf combination."""
    tables = []
    for tree, outputs in enumerate(leaves):
        trees = []
        if tables and len(tables[-1][1]) * len(outputs) <= _MAX_LEAF_COMBINATIONS:
            trees, previous_outputs = tables.pop()
            outputs = (previous_outputs[:, None] + outputs).reshape(
                -1, outputs.shape[1]
            )
        tables.append(([*trees, tree], outputs))
    return tables


def compute_num_tasks(spark: SparkSession, rows: int, side_by_side: int = 1) -> int:
    """Return the task count for one pass: a multiple of the core count, with at most ``MAX_ROWS_PER_TASK`` rows each.

    ``side_by_side`` is the number of concurrent fits. They divide the cores because every task has a fixed overhead.
    """
    cores = math.ceil(spark.sparkContext.defaultParallelism / side_by_side)
    return cores * math.ceil(rows / (cores * MAX_ROWS_PER_TASK))


def sample_for_thresholds(
    examples: DataFrame, rows: int, encoding: FeatureEncoding
) -> pa.Table:
    """Sample about ``THRESHOLD_SAMPLE_ROWS`` examples by ``hash`` and return their scaled numeric features."""
    sampled = examples.filter(F.pmod("hash", F.lit(rows)) < THRESHOLD_SAMPLE_ROWS)
    return (
        sampled.selectExpr(*encoding.scaling.expressions().values())
        .toDF(*NUMERIC_FEATURES)
        .toArrow()
    )


def sample_blocks_for_thresholds(blocks: RDD, rows: int) -> pa.Table:
    """Return the same sample as ``sample_for_thresholds`` from already encoded blocks."""
    sample_size = THRESHOLD_SAMPLE_ROWS
    sampled = blocks.map(
        lambda block: block[0][:, block[3].view(np.int64) % rows < sample_size]
    )
    return pa.table(list(np.hstack(sampled.collect())), names=NUMERIC_FEATURES)


def find_bins(sample: pa.Table, encoding: FeatureEncoding, max_bins: int) -> Bins:
    """Compute up to ``max_bins`` quantile bins per scaled numeric feature and one bin per category."""
    thresholds = [
        compute_quantile_thresholds(values.to_numpy(), max_bins)
        for values in sample.columns
    ]
    return Bins(thresholds, encoding.arrays.category_counts)


def encode_blocks(examples: DataFrame, encoding: FeatureEncoding) -> RDD:
    """Encode examples as blocks of (scaled features, category codes, labels, hashes), each sorted by category codes."""
    encoder = encoding.arrays
    block_rows = BLOCK_ROWS
    feature_names = FEATURES

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < block_rows
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
            rows = pa.concat_batches(buffered)
            numeric, codes = encoder.read([rows[name] for name in feature_names])
            labels, hashes = rows["label"].to_numpy().astype(np.int32), rows[
                "hash"
            ].to_numpy().view(np.uint64)
            order = np.lexsort(codes)
            block = tuple(
                array.take(order, axis=-1)
                for array in (encoder.scaled(numeric), codes, labels, hashes)
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    serialized = examples.select(*feature_columns(), "label", "hash").mapInArrow(
        encode_batches, "block binary"
    )
    return serialized.rdd.map(lambda row: pickle.loads(row.block))


def reencode_known_zone_blocks(
    blocks: RDD, source: FeatureEncoding, target: FeatureEncoding
) -> RDD:
    """Re-encode unscaled blocks from ``source`` to ``target``, dropping rows whose zone is unknown to ``target``."""

    def build_code_map(source_values: list, target_values: list) -> np.ndarray:
        codes = {value: code for code, value in enumerate(target_values)}
        return np.array(
            [codes.get(value, len(target_values)) for value in source_values],
            dtype=np.min_scalar_type(len(target_values)),
        )

    encoder = target.arrays
    zone_idx = CATEGORICAL_FEATURES.index("zone_id")
    code_maps = [
        build_code_map(source.categories[name], target.categories[name])
        for name in CATEGORICAL_FEATURES
    ]
    label_map = build_code_map(source.labels, target.labels)

    def reencode_partition(partition: Iterable[tuple]) -> Iterator[tuple]:
        for block in partition:
            rows = np.flatnonzero(
                code_maps[zone_idx].take(block[1][zone_idx])
                < encoder.category_counts[zone_idx]
            )
            if len(rows):
                numeric, codes, labels, hashes = (
                    array.take(rows, axis=-1) for array in block
                )
                codes = np.array(list(map(np.take, code_maps, codes)))
                yield encoder.scaled(numeric), codes, label_map.take(labels), hashes

    return blocks.mapPartitions(reencode_partition)


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Persist the RDD for the duration of a ``with`` block. An already cached RDD is left unchanged."""
    if blocks.is_cached:
        yield blocks
        return
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def bin_blocks(encoded: RDD, bins: Bins, num_partitions: int) -> RDD:
    """Convert encoded blocks to (bin indices, labels, hashes), repartition evenly and sort within partitions."""
    block_rows, chunk_rows = BLOCK_ROWS, _CHUNK_ROWS

    def bin_and_distribute(
        offset: int, blocks: Iterable[tuple]
    ) -> Iterator[tuple[int, list]]:
        for scaled, codes, labels, hashes in blocks:
            block = bins.cells(scaled, codes), labels, hashes
            for start in range(0, len(labels), chunk_rows):
                yield offset % num_partitions, [
                    array[..., start : start + chunk_rows] for array in block
                ]
                offset += 1

    def merge_and_sort(keyed_chunks: Iterable[tuple[int, list]]) -> Iterator[tuple]:
        merged = [
            np.hstack(chunks) for chunks in zip(*(chunk for _, chunk in keyed_chunks))
        ]
        if merged:
            order = np.lexsort(merged[0])
            for rows in np.array_split(order, math.ceil(len(order) / block_rows)):
                yield tuple(array.take(rows, axis=-1) for array in merged)

    return (
        encoded.mapPartitionsWithIndex(bin_and_distribute)
        .partitionBy(num_partitions, int)
        .mapPartitions(merge_and_sort)
    )
