"""Histogram-based gradient boosting that follows the same steps as MLlib's ``GBTClassifier``.

Each Spark job aggregates residuals by node and bin for one level of every model's current tree. It scans only the
smaller child of each split, since the sibling's totals follow by subtraction from the parent's. Only the histograms
are collected to the driver, and their size is independent of the row count.
"""

import gc
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle

from hazardline.models import residuals
from hazardline.models.binned_trees import (
    Bins,
    find_best_splits,
    find_smaller_children,
    derive_sibling_totals,
)
from hazardline.models.ensembles import TreeEnsemble
from hazardline.models.residuals import (
    update_partition_odds,
    init_partition_state,
    compute_residual_histograms,
)

# Pickle the residuals module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(residuals)

# Rounds between updates of the persisted per-row odds. In between, each pass applies the pending trees on the fly.
ROUNDS_PER_UPDATE = 5

# Above this many tasks, histograms are partially aggregated on the executors first.
_DIRECT_TASKS = 256


def boost_chain(
    blocks: RDD, bins: Bins, chain: Sequence[int], rounds: int, depth: int, rate: float
) -> list[TreeEnsemble]:
    """Fit an ensemble per ``chain`` label except the last. Its leaves sum to half the log odds against later labels."""
    model_ids = range(len(chain) - 1)

    def aggregate(
        pending: list[list[tuple]],
        partial_trees: np.ndarray,
        sides: list,
        partition: Iterable,
    ) -> Iterator[np.ndarray]:
        # A Python worker runs garbage collection after each of these hundreds of short tasks. Scanning all objects
        # of the loaded libraries can take longer than the task itself, so freeze them in the first round.
        if not pending[0]:
            gc.freeze()
        yield compute_residual_histograms(
            bins, pending, partial_trees, sides, partition
        )

    ensembles, num_applied, root_counts = [[] for _ in model_ids], 0, None
    cached = [
        blocks.mapPartitions(partial(init_partition_state, bins, chain)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
    ]
    reduce_depth = 1 if blocks.getNumPartitions() <= _DIRECT_TASKS else 2
    try:
        for iteration in range(rounds):
            if iteration - num_applied > ROUNDS_PER_UPDATE:
                update = partial(
                    update_partition_odds,
                    bins,
                    [trees[num_applied:-1] for trees in ensembles],
                )
                cached.append(
                    cached[-1]
                    .mapPartitions(update)
                    .persist(StorageLevel.MEMORY_AND_DISK_DESER)
                )
                num_applied = iteration - 1
            partial_trees, right, sides = (
                np.zeros((len(model_ids), 0), dtype=int),
                [None for _ in model_ids],
                [[True] for _ in model_ids],
            )
            for level in range(depth):
                hist_rdd = cached[-1].mapPartitions(
                    partial(
                        aggregate,
                        [trees[num_applied:] for trees in ensembles],
                        partial_trees,
                        sides,
                    )
                )
                right = list(
                    map(
                        derive_sibling_totals,
                        map(
                            bins.to_the_right, hist_rdd.treeReduce(np.add, reduce_depth)
                        ),
                        right,
                        sides,
                    )
                )
                if not level:
                    root_counts = root_counts or [totals.imag for totals in right]
                    right = [
                        totals.real + 1j * counts
                        for totals, counts in zip(right, root_counts)
                    ]
                best_tests, means = zip(
                    *(
                        find_best_splits(
                            totals.imag, totals.imag, totals.real[..., None], 1
                        )
                        for totals in right
                    )
                )
                sides = [
                    find_smaller_children(totals.imag, tests)
                    for totals, tests in zip(right, best_tests)
                ]
                partial_trees = np.hstack([partial_trees, best_tests])
            for trees, tests, leaves in zip(ensembles, partial_trees, means):
                trees.append((tests, leaves * (rate if iteration else 1)))
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for state_rdd in cached:
            state_rdd.unpersist()
    return [TreeEnsemble(bins, *map(np.array, zip(*trees))) for trees in ensembles]
