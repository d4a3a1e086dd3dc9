"""Level-wise random forest training on binned rows, with one Spark job per level across all trees.

Tasks build histograms by node, bin and label, but only for the smaller child of each split. The histograms are shuffled
by tree and joined with those of the parent level. The reduce tasks then derive the larger child's histogram by
subtraction and select the best splits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel

from hazardline.models.binned_trees import (
    SplitBitmasks,
    Bins,
    Histogram,
    find_best_splits,
    find_smaller_children,
    derive_sibling_totals,
)
from hazardline.models.ensembles import TreeEnsemble


def fit_random_forest(
    blocks: RDD,
    bins: Bins,
    label_weights: Sequence[float],
    num_trees: int,
    max_depth: int,
    min_samples_leaf: int,
    feature_fraction: float,
    seed: int,
) -> TreeEnsemble:
    """Fit a random forest whose leaves hold weighted class probabilities.

    Each tree uses its own bootstrap sample and each node its own feature subset. Bootstrap counts are derived from
    row hashes, so the result does not depend on partitioning or row order.
    """
    num_labels = len(label_weights)
    num_partitions = min(num_trees, blocks.getNumPartitions())
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

    def sample_candidate_splits(tree_id: int, tree: np.ndarray) -> np.ndarray:
        """Return a (node, split) mask of allowed splits. Descendants of an unsplit node cannot split."""
        num_nodes = len(tree) + 1
        feature_mask = np.tile(
            np.arange(bins.width) < math.ceil(feature_fraction * bins.width),
            (num_nodes, 1),
        )
        allowed = np.random.default_rng([seed, tree_id, num_nodes]).permuted(
            feature_mask, axis=1
        )[:, bins.features]
        if len(tree):
            allowed &= np.repeat(tree[-(num_nodes // 2) :] > 0, 2)[:, None]
        allowed[:, 0] = True
        return allowed

    def rehash_rows(hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        """Derive a tree-specific 16-bit pseudo-random value for each row using multiply-shift hashing."""
        return (hashes * multiplier >> np.uint64(48)).view(np.int64)

    def build_histograms(
        splits: np.ndarray, smaller_sides: np.ndarray, partition: Iterable[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        histogram = Histogram(bins, smaller_sides.shape[1] * num_labels, np.uint32)
        label_dtype = np.min_scalar_type(num_labels)
        local_blocks = [
            (cells, histogram.places(cells), label.astype(label_dtype), hashes)
            for cells, label, hashes in partition
        ]
        poisson_lookup = np.searchsorted(
            poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
        ).astype(np.uint8)
        for tree_ids in bins.batches(splits) if local_blocks else ():
            block_bitmasks = [
                SplitBitmasks(bins, cells, splits[tree_ids])
                for cells, *_ in local_blocks
            ]
            for tree_id in tree_ids:
                multiplier = np.random.default_rng([seed, tree_id]).integers(
                    2**64, dtype=np.uint64
                ) | np.uint64(1)
                histogram.clear()
                for bitmasks, (_, histogram_indices, label, hashes) in zip(
                    block_bitmasks, local_blocks
                ):
                    if not splits.size:
                        histogram.add_at(
                            histogram_indices,
                            label,
                            poisson_lookup.take(rehash_rows(hashes, multiplier)).astype(
                                np.uint32
                            ),
                        )
                        continue
                    rows, parents = bitmasks.members_on(
                        splits[tree_id], smaller_sides[tree_id]
                    )
                    bootstrap_counts = poisson_lookup.take(
                        rehash_rows(hashes.take(rows), multiplier)
                    )
                    in_bag = np.flatnonzero(bootstrap_counts > 0)
                    rows, bootstrap_counts = rows.take(in_bag), bootstrap_counts.take(
                        in_bag
                    ).astype(np.uint32)
                    groups = parents.take(in_bag) * num_labels + label.take(rows)
                    histogram.add_at(
                        (indices.take(rows) for indices in histogram_indices),
                        groups,
                        bootstrap_counts,
                    )
                counts = histogram.totals()
                yield tree_id, counts.astype(np.min_scalar_type(int(counts.max())))

    def derive_level_counts(
        smaller_sides: np.ndarray, entry: tuple
    ) -> tuple[int, np.ndarray]:
        """Return a tree's counts by node, split and label, deriving the larger children by subtraction."""
        tree_id, (counts, parent_counts) = entry
        right_counts = (
            bins.to_the_right(counts.astype(np.int64))
            .reshape(smaller_sides.shape[1], num_labels, -1)
            .swapaxes(1, 2)
        )
        right_counts = derive_sibling_totals(
            right_counts, parent_counts, smaller_sides[tree_id]
        )
        return tree_id, right_counts.astype(np.min_scalar_type(int(right_counts.max())))

    def select_splits(splits: np.ndarray, entry: tuple) -> tuple[int, tuple]:
        tree_id, right_counts = entry
        allowed = sample_candidate_splits(tree_id, splits[tree_id])
        nodes = np.arange(len(allowed))
        candidates = np.argsort(~allowed, axis=1, kind="stable")[
            :, : allowed.sum(axis=1).max()
        ]
        counts = (
            right_counts[nodes[:, None], candidates]
            * allowed[nodes[:, None], candidates, None]
        ).astype(float)
        row_counts = counts.sum(axis=2)
        weighted_counts = counts * label_weights
        best_idx, means = find_best_splits(
            row_counts, weighted_counts.sum(axis=2), weighted_counts, min_samples_leaf
        )
        return tree_id, (
            candidates[nodes, best_idx],
            means,
            find_smaller_children(row_counts, best_idx),
        )

    forest_splits, smaller_sides, cached_rdds = (
        np.zeros((num_trees, 0), dtype=int),
        np.ones((num_trees, 1), dtype=bool),
        [],
    )
    try:
        for _ in range(max_depth):
            partial_counts_rdd = blocks.mapPartitions(
                partial(build_histograms, forest_splits, smaller_sides)
            )
            counts_rdd = partial_counts_rdd.reduceByKey(
                partial(np.add, dtype=np.int64), num_partitions
            )
            joined_rdd = (
                counts_rdd.join(cached_rdds[-1], num_partitions)
                if cached_rdds
                else counts_rdd.mapValues(lambda counts: (counts, None))
            )
            level_rdd = joined_rdd.map(
                partial(derive_level_counts, smaller_sides), preservesPartitioning=True
            )
            cached_rdds.append(level_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            results_by_tree = level_rdd.map(
                partial(select_splits, forest_splits)
            ).collectAsMap()
            level_splits, leaves, smaller_sides = map(
                np.array,
                zip(*(results_by_tree[tree_id] for tree_id in range(num_trees))),
            )
            forest_splits = np.hstack([forest_splits, level_splits])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for level_rdd in cached_rdds:
            level_rdd.unpersist()
    return TreeEnsemble(bins, forest_splits, leaves)
