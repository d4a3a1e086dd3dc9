"""Residual histograms for gradient-boosted trees, using NumPy inside Spark tasks.

Boosting scans the same rows hundreds of times, so each task first bundles its features: it dictionary-encodes the bin
combinations in each bundle, and a row stores one key per bundle. Splits are evaluated on the combinations, and
residuals are aggregated by key. A partition's state is the list of bundles followed by single-label chunks of rows.
Each chunk holds the label's index in the classifier chain, the rows' keys, and the odds of the correct outcome under
every model trained on those rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np

from hazardline.models.binned_trees import Bins

# Sized so that a bundle's histogram and a chunk of rows both fit in the CPU cache.
_MAX_COMBINATIONS = 2**14
_PORTION = 2**15

# Bundling is only worthwhile when several rows share each bin combination.
_ROWS_PER_COMBINATION = 16

# The outcomes of up to this many splits are bit-packed into one lookup table index.
_SPLITS_PER_LOOKUP = 12


def init_partition_state(
    bins: Bins, chain: Sequence[int], blocks: Iterable[tuple]
) -> Iterator:
    """Build a partition's state from its binned blocks, with all odds initialized to 1."""
    buffered = list(blocks)
    if not buffered:
        return
    binned = np.hstack([block[0] for block in buffered])
    labels = np.hstack([block[1] for block in buffered])
    max_combinations = min(_MAX_COMBINATIONS, len(labels) // _ROWS_PER_COMBINATION)
    bundles, keys = [], []
    for column in reversed(range(len(binned))):
        num_bins, composite_keys = bins.sizes[column], None
        if keys:
            composite_keys = keys[-1].astype(np.int64) * num_bins + binned[column]
            unique_keys = np.unique(composite_keys)
        if composite_keys is None or len(unique_keys) > max_combinations:
            bundles.append({column: np.arange(num_bins, dtype=bins.dtype)})
            keys.append(binned[column])
        else:
            bundles[-1] = {
                other: values[unique_keys // num_bins]
                for other, values in bundles[-1].items()
            }
            bundles[-1][column] = (unique_keys % num_bins).astype(bins.dtype)
            keys[-1] = np.searchsorted(unique_keys, composite_keys).astype(
                np.min_scalar_type(len(unique_keys))
            )
    yield bundles
    for chain_idx, label in enumerate(chain):
        label_rows = np.flatnonzero(labels == label)
        for start in range(0, len(label_rows), _PORTION):
            rows = label_rows[start : start + _PORTION]
            yield chain_idx, [key.take(rows) for key in keys], np.ones(
                (min(chain_idx + 1, len(chain) - 1), len(rows))
            )


class LeafProductLookup:
    """Maps a row's bundle keys to the product of its leaf values across a set of trees."""

    def __init__(
        self,
        bins: Bins,
        bundles: list[dict],
        trees: Iterable[tuple[np.ndarray, np.ndarray]],
    ):
        batches = []
        for splits, factor in (
            subtree for tree in trees for subtree in self._pieces(*tree)
        ):
            if not batches or len(batches[-1][0] | splits) > _SPLITS_PER_LOOKUP:
                batches.append((set(), []))
            batches[-1][0].update(splits)
            batches[-1][1].append(factor)
        self.steps = []
        for splits, factors in batches:
            split_bits, bundle_masks = {
                split: bit for bit, split in enumerate(sorted(splits))
            }, {}
            for split, bit in split_bits.items():
                column = bins.columns[split]
                bundle_idx = next(
                    bundle_idx
                    for bundle_idx, bundle in enumerate(bundles)
                    if column in bundle
                )
                goes_right = (
                    bundles[bundle_idx][column] - bins.firsts[split] < bins.spans[split]
                )
                bundle_masks[bundle_idx] = bundle_masks.get(
                    bundle_idx, 0
                ) | goes_right * np.uint16(1 << bit)
            indices = np.arange(2 ** len(split_bits), dtype=np.uint16)
            decisions = {
                split: indices & (1 << bit) > 0 for split, bit in split_bits.items()
            }
            self.steps.append(
                (
                    bundle_masks,
                    reduce(np.multiply, (factor(decisions) for factor in factors)),
                )
            )

    def of(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        factors = []
        for bundle_masks, values in self.steps:
            indices = reduce(
                np.bitwise_or,
                (
                    masks.take(keys[bundle_idx])
                    for bundle_idx, masks in bundle_masks.items()
                ),
            )
            factors.append(values.take(indices))
        return reduce(np.multiply, factors)

    @staticmethod
    def _pieces(tree: np.ndarray, leaves: np.ndarray) -> Iterator[tuple]:
        """Factor a tree into subtrees that each depend on few splits and evaluate to 1 for rows outside the subtree."""
        tree, stack = tree.tolist(), [(0, ())]

        def collect_splits(node: int) -> set[int]:
            return (
                {tree[node]}
                | collect_splits(2 * node + 1)
                | collect_splits(2 * node + 2)
                if node < len(tree)
                else set()
            )

        def evaluate(decisions: dict, node: int, path: tuple = ()) -> np.ndarray:
            if path:
                return np.where(
                    decisions[path[0][0]] == path[0][1],
                    evaluate(decisions, node, path[1:]),
                    leaves.dtype.type(1),
                )
            if node >= len(tree):
                return leaves[node - len(tree)]
            return np.where(
                decisions[tree[node]],
                evaluate(decisions, 2 * node + 2),
                evaluate(decisions, 2 * node + 1),
            )

        while stack:
            node, path = stack.pop()
            splits = collect_splits(node) | {split for split, _ in path}
            if len(splits) <= _SPLITS_PER_LOOKUP or node >= len(tree):
                yield splits, partial(evaluate, node=node, path=path)
            else:
                stack += [
                    (2 * node + 1 + side, (*path, (tree[node], side)))
                    for side in (False, True)
                ]


def update_partition_odds(
    bins: Bins, newer: list[list[tuple]], part: Iterable
) -> Iterator:
    """Yield the partition state with each model's odds updated by its trees in ``newer``."""
    chunks = iter(part)
    for bundles in chunks:
        yield bundles
        multipliers = [_build_odds_multiplier(bins, bundles, trees) for trees in newer]
        for chain_idx, keys, all_odds in chunks:
            intp_keys = [key.astype(np.intp) for key in keys]
            yield chain_idx, keys, np.array(
                [
                    _apply_odds_multiplier(
                        odds, multipliers[model_idx], intp_keys, model_idx == chain_idx
                    )
                    for model_idx, odds in enumerate(all_odds)
                ]
            )


def compute_residual_histograms(
    bins: Bins,
    newer: list[list[tuple]],
    partial_trees: np.ndarray,
    sides: Sequence,
    part: Iterable,
) -> np.ndarray:
    """Return histograms shaped (model, bin, split) for rows on the given side of each partial tree's deepest splits.

    The real part is the residual sum and the imaginary part is the row count. Counts at the root never change, so
    they are computed only for the first tree.
    """
    chunks = iter(part)
    num_splits = len(sides[0])
    is_root = not partial_trees.shape[1]
    bundles = next(chunks, [])
    if not bundles:
        return np.zeros((len(newer), sum(bins.sizes), num_splits), complex)
    needs_counts = not (is_root and newer[0])
    multipliers = [_build_odds_multiplier(bins, bundles, trees) for trees in newer]
    # A row maps to its split's 1-based ID if it falls on the requested side, otherwise to 0.
    split_ids = (
        np.equal.outer(sides, [False, True]) * np.arange(1, num_splits + 1)[:, None]
    ).astype(np.min_scalar_type(num_splits))
    split_lookups = (
        []
        if is_root
        else [
            LeafProductLookup(bins, bundles, [(tree, ids.ravel())])
            for tree, ids in zip(partial_trees, split_ids)
        ]
    )
    bundle_sizes = [len(next(iter(bundle.values()))) for bundle in bundles]
    tables = [
        [
            np.zeros(num_splits * size, complex if needs_counts else float)
            for size in bundle_sizes
        ]
        for _ in newer
    ]

    for chain_idx, all_keys, all_odds in chunks:
        if is_root:
            all_keys = [key.astype(np.intp) for key in all_keys]
        for model_idx, odds in enumerate(all_odds):
            keys, sign = all_keys, 1 if model_idx == chain_idx else -1
            if not is_root:
                row_split_ids = split_lookups[model_idx].of(all_keys)
                rows = np.flatnonzero(row_split_ids > 0)
                keys, odds = [
                    key.take(rows).astype(np.intp) for key in all_keys
                ], odds.take(rows)
            # The first tree fits the +1/-1 labels directly. Later trees fit the negative gradient of the logistic loss.
            residuals = (
                4
                * sign
                / (
                    1
                    + _apply_odds_multiplier(
                        odds, multipliers[model_idx], keys, model_idx == chain_idx
                    )
                )
                if newer[model_idx]
                else sign * odds
            )
            if needs_counts:
                residuals = residuals + 1j
            if num_splits > 1:
                split_indices = (row_split_ids.take(rows) - 1).astype(np.int32)
                keys = [
                    key + split_indices * size for key, size in zip(keys, bundle_sizes)
                ]
            for table, key in zip(tables[model_idx], keys):
                np.add.at(table, key, residuals)

    histograms = np.zeros((len(newer), num_splits, sum(bins.sizes)), complex)
    bin_offsets = np.cumsum([0, *bins.sizes])
    for model_histograms, model_tables in zip(histograms, tables):
        for bundle, table in zip(bundles, model_tables):
            for histogram, sums in zip(model_histograms, table.reshape(num_splits, -1)):
                nonzero_keys = np.flatnonzero(sums != 0)
                sums = sums.take(nonzero_keys).astype(complex, copy=False)
                for column, values in bundle.items():
                    np.add.at(
                        histogram[bin_offsets[column] :],
                        values.take(nonzero_keys).astype(np.intp),
                        sums,
                    )
    return histograms.swapaxes(1, 2)


def _build_odds_multiplier(
    bins: Bins, bundles: list[dict], trees: list[tuple]
) -> LeafProductLookup:
    return LeafProductLookup(
        bins,
        bundles,
        [(splits, np.exp(2 * leaves.ravel())) for splits, leaves in trees],
    )


def _apply_odds_multiplier(
    odds: np.ndarray,
    multiplier: LeafProductLookup,
    keys: Sequence[np.ndarray],
    is_positive_class: bool,
) -> np.ndarray:
    return (
        odds * multiplier.of(keys) if is_positive_class else odds / multiplier.of(keys)
    )
