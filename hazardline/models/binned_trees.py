"""NumPy routines for building per-node histograms and finding the best splits inside Spark tasks.

Rows are stored as ``cells``, a (feature, row) matrix of numeric bin indices and category codes. One histogram over
the codes covers all one-hot slots of a categorical feature. A tree is an array of split test indices in level order.
A branch that ends early is padded with test 0, which sends every row right, so all leaves are on the last level.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# Maximum number of split tests or nodes whose row bitmasks are held in memory at once.
_BITS_PER_ROW = 512

# Bitmask traversal costs one operation per node. Beyond this depth, per-row traversal is cheaper.
_BITSET_LEVELS = 6

# Up to this depth most bitmask words are nonzero for most nodes, so a sparse representation saves nothing.
_DENSE_LEVELS = 4

# Features share a joint histogram as long as its table fits in the CPU cache.
_TABLE_BYTES = 2**19

# Gains within this relative tolerance are tied, so that rounding error does not decide the split.
_TIE_TOLERANCE = 1e-9


class Bins:
    """Feature bins and candidate split tests: a numeric value above a threshold, or equality with one category."""

    def __init__(
        self, thresholds: Sequence[Sequence[float]], category_counts: Sequence[int]
    ):
        self.thresholds = thresholds
        self.category_counts = category_counts
        # The last code of a categorical feature is reserved for unknown values.
        self.sizes = [count + 1 for count in (*map(len, thresholds), *category_counts)]
        self.dtype = np.min_scalar_type(max(self.sizes))
        tests = [(0, 0, self.sizes[0], 0)]
        self.width = len(thresholds)
        for column, size in enumerate(self.sizes):
            if column < len(thresholds):
                tests += [
                    (column, first_bin, size - first_bin, column)
                    for first_bin in range(1, size)
                ]
            else:
                tests += [
                    (column, code, 1, self.width + code) for code in range(size - 1)
                ]
                self.width += size - 1
        self.columns, first_bins, spans, self.features = map(np.array, zip(*tests))
        self.firsts, self.spans = first_bins.astype(self.dtype), spans.astype(
            self.dtype
        )

    def cells(self, scaled: np.ndarray, codes: np.ndarray) -> np.ndarray:
        binned = np.zeros(scaled.shape, dtype=self.dtype)
        # With a few dozen thresholds, one vectorized comparison per threshold is faster than a search per value.
        for feature_bins, feature_thresholds, values in zip(
            binned, self.thresholds, scaled
        ):
            feature_bins += len(feature_thresholds)
            for threshold in feature_thresholds:
                feature_bins -= (values <= threshold).view(np.uint8)
        return np.vstack([binned, codes.astype(self.dtype, copy=False)])

    def walk(self, cells: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, numbered from the left, for one tree or a stack of trees."""
        stack = np.atleast_2d(trees)
        nodes = [
            SplitBitmasks(self, cells, stack[batch]).walk(stack[batch])
            for batch in self.batches(stack)
        ]
        return np.vstack(nodes).reshape(*trees.shape[:-1], cells.shape[1])

    def batches(self, trees: np.ndarray) -> Iterator[range]:
        """Yield batches of tree indices with few enough distinct tests to share one ``SplitBitmasks``."""
        size = (
            len(trees)
            if len(np.unique(trees)) <= _BITS_PER_ROW
            else max(1, _BITS_PER_ROW // trees.shape[1])
        )
        return (
            range(len(trees))[start : start + size]
            for start in range(0, len(trees), size)
        )

    def to_the_right(self, totals: np.ndarray) -> np.ndarray:
        """Convert totals indexed by (bin, group) to right-child totals indexed by (group, test)."""
        right = []
        for column, hist in enumerate(np.split(totals, np.cumsum(self.sizes)[:-1])):
            is_numeric = column < len(self.thresholds)
            right.append(
                hist[:0:-1].cumsum(axis=0, dtype=hist.dtype)[::-1]
                if is_numeric
                else hist[:-1]
            )
        return np.vstack(
            [totals[: self.sizes[0]].sum(axis=0, dtype=totals.dtype), *right]
        ).T


class SplitBitmasks:
    """Bitmasks of the rows that pass each split test in a batch of trees, so a node routes 64 rows per operation."""

    def __init__(self, bins: Bins, cells: np.ndarray, trees: np.ndarray):
        self.rows = cells.shape[1]
        self.tests = np.flatnonzero(np.bincount(np.append(trees, 0)))
        bits = np.zeros((len(self.tests), (self.rows // 64 + 1) * 8), dtype=np.uint8)
        for mask, test in zip(bits, self.tests):
            # Bin indices are unsigned, so a bin below the test's first bin wraps around and falls outside its span.
            packed = np.packbits(
                cells[bins.columns[test]] - bins.firsts[test] < bins.spans[test]
            )
            mask[: len(packed)] = packed
        self.bits = bits.view(np.uint64)
        row_indices = np.arange(self.rows)
        self.row_bytes = row_indices >> 3
        self.row_bits = (128 >> (row_indices & 7)).astype(np.uint8)

    def walk(self, trees: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row."""
        top_levels = trees[:, : 2**_BITSET_LEVELS - 1]
        size = _BITS_PER_ROW // (top_levels.shape[1] + 1)
        nodes = np.vstack(
            [
                self._descend(top_levels[i : i + size])[0]
                for i in range(0, len(top_levels), size)
            ]
        )
        return (
            nodes
            if top_levels.shape == trees.shape
            else np.array(list(map(self._follow, trees, nodes)))
        )

    def rows_on(
        self, tree: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that the last-level splits route to ``sides``, and the split index of every input row."""
        if len(tree) >= 2**_BITSET_LEVELS:
            (nodes,) = self.walk(tree[None])
            return (
                np.flatnonzero(np.equal.outer(sides, [False, True]).take(nodes)),
                nodes >> 1,
            )
        (splits,), (masks,) = self._descend(tree[None, : len(tree) // 2])
        if len(tree):
            side_masks = self.bits.take(
                self.tests.searchsorted(tree[len(tree) // 2 :]), axis=0
            )
            side_masks ^= np.where(sides, np.uint64(0), ~np.uint64(0))[:, None]
            masks &= side_masks
        return np.flatnonzero(self._any(masks[None])[0].view(bool)), splits

    def members_on(
        self, tree: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the same rows as ``rows_on``, unordered, with last-level split indices for those rows only.

        Similar rows are adjacent, so the 64 rows in a word reach few nodes. Each node stores only its nonzero words.
        """
        if len(tree) < 2**_DENSE_LEVELS:
            rows, splits = self.rows_on(tree, sides)
            return rows, splits.take(rows).astype(np.intp)
        masks = self.bits[0]
        words = np.arange(self.bits.shape[1])
        offsets = self.tests.searchsorted(tree) * len(words)
        nodes = np.zeros_like(words)
        for _ in range(len(tree).bit_length() - 1):
            right = masks & self.bits.take(offsets.take(nodes) + words)
            children = np.concatenate([masks ^ right, right])
            nonzero = np.flatnonzero(children != 0)
            nodes += nodes + 1
            nodes = np.concatenate([nodes, nodes + 1]).take(nonzero)
            words = np.concatenate([words, words]).take(nonzero)
            masks = children.take(nonzero)
        splits = nodes - len(tree) // 2
        flip_masks = np.where(sides, np.uint64(0), ~np.uint64(0))
        masks = masks & (
            self.bits.take(offsets.take(nodes) + words) ^ flip_masks.take(splits)
        )
        nonzero = np.flatnonzero(masks != 0)
        masks = masks.take(nonzero)
        rows = np.flatnonzero(np.unpackbits(masks.view(np.uint8)).view(bool))
        bit_counts = np.bitwise_count(masks)
        rows += (64 * (words.take(nonzero) - np.arange(len(nonzero)))).repeat(
            bit_counts
        )
        return rows, splits.take(nonzero).repeat(bit_counts)

    def _descend(self, trees: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's leaf index and each leaf's row bitmask, per tree."""
        mask_indices = self.tests.searchsorted(trees)
        num_words = self.bits.shape[1]
        nodes = np.zeros(
            (len(trees), self.rows), dtype=np.min_scalar_type(trees.shape[1])
        )
        masks = self.bits[None, :1].repeat(len(trees), axis=0)
        for level in range(trees.shape[1].bit_length()):
            test_masks = self.bits.take(
                mask_indices[:, 2**level - 1 : 2 ** (level + 1) - 1], axis=0
            )
            children = np.empty(
                (len(trees), 2 ** (level + 1), num_words), dtype=np.uint64
            )
            right = np.bitwise_and(masks, test_masks, out=children[:, 1::2])
            np.bitwise_xor(masks, right, out=children[:, ::2])
            nodes += nodes
            nodes += self._any(right)
            masks = children
        return nodes, masks

    def _follow(self, tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route rows from their nodes at level ``_BITSET_LEVELS`` to the leaves, with one bit lookup per level."""
        mask_bytes = self.bits.view(np.uint8)
        offsets = self.tests.searchsorted(tree) * mask_bytes.shape[1]
        nodes = nodes.astype(np.min_scalar_type(len(tree)))
        for level in range(_BITSET_LEVELS, len(tree).bit_length()):
            byte_indices = offsets[2**level - 1 :].take(nodes)
            byte_indices += self.row_bytes
            nodes += nodes
            nodes += (mask_bytes.take(byte_indices) & self.row_bits) > 0
        return nodes

    def _any(self, masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(masks, axis=1).view(np.uint8), axis=1, count=self.rows
        )


class Histogram:
    """Accumulates row weights by group and bin.

    Each group's tables are contiguous, so a row's table indices are independent of its group and take 1-2 bytes each.
    """

    def __init__(self, bins: Bins, num_groups: int, dtype: type):
        self.sizes, self.groups = bins.sizes, num_groups
        self.together = []
        self.lengths = []
        max_length = _TABLE_BYTES // (num_groups * np.dtype(dtype).itemsize)
        for column, size in sorted(enumerate(self.sizes), key=lambda entry: -entry[1]):
            table = next(
                (
                    table
                    for table, length in enumerate(self.lengths)
                    if length * size <= max_length
                ),
                -1,
            )
            if table < 0:
                self.together.append([])
                self.lengths.append(1)
            self.together[table].append(column)
            self.lengths[table] *= size
        *self.firsts, self.width = np.cumsum([0, *self.lengths])
        self.sums = np.zeros(num_groups * self.width, dtype)

    def add(
        self, cells: np.ndarray, group_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        self.add_at(self.places(cells), group_ids, weights)

    def places(self, cells: np.ndarray) -> list[np.ndarray]:
        """Return each row's index into each of its group's joint histogram tables."""
        table_indices = []
        for (first_column, *other_columns), length in zip(self.together, self.lengths):
            index_type = np.min_scalar_type(length).type
            index = cells[first_column].astype(index_type)
            stride = self.sizes[first_column]
            for column in other_columns:
                index += cells[column].astype(index_type, copy=False) * index_type(
                    stride
                )
                stride *= self.sizes[column]
            table_indices.append(index)
        return table_indices

    def add_at(
        self,
        table_indices: Iterable[np.ndarray],
        group_ids: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        group_offsets = np.multiply(group_ids, self.width, dtype=np.intp)
        index = np.empty(len(group_ids), np.intp)
        for table_offset, table_index in zip(self.firsts, table_indices):
            np.add.at(
                self.sums[table_offset:],
                np.add(group_offsets, table_index, out=index),
                weights,
            )

    def clear(self) -> None:
        self.sums.fill(0)

    def totals(self) -> np.ndarray:
        """Return the sums indexed by (bin, group), with bins concatenated in feature order."""
        marginals = {}
        joint_sums = np.ascontiguousarray(self.sums.reshape(self.groups, -1).T)
        for columns, table in zip(self.together, np.split(joint_sums, self.firsts[1:])):
            for column in reversed(columns):
                table = table.reshape(self.sizes[column], -1, self.groups)
                marginals[column], table = np.einsum("brg->bg", table), table.sum(
                    axis=0, dtype=table.dtype
                )
        return np.concatenate([marginals[column] for column in sorted(marginals)])


def compute_quantile_thresholds(values: np.ndarray, max_bins: int) -> list[float]:
    """Return midpoints between adjacent distinct values, reduced to quantile boundaries if there are too many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > max_bins:
        indices = np.searchsorted(
            counts.cumsum(), len(values) * np.arange(1, max_bins) / max_bins
        )
        midpoints = np.unique(midpoints.take(indices, mode="clip"))
    return midpoints.tolist()


def find_best_splits(
    counts: np.ndarray, weights: np.ndarray, sums: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split test with the largest variance reduction, and the mean targets of its two children.

    ``counts``, ``weights`` and ``sums`` hold the right child's row count, total weight and weighted target sums,
    indexed by (node, test). With one-hot labels as targets, the variance equals the Gini impurity.
    """
    counts, weights, sums = (
        np.stack([right[:, :1] - right, right]) for right in (counts, weights, sums)
    )
    means = np.divide(
        sums, weights[..., None], out=np.zeros(sums.shape), where=counts[..., None] > 0
    )
    sq_dist = np.square(means[0] - means[1]).sum(axis=-1)
    gains = np.where(
        (counts.min(axis=0) >= min_rows) & (sq_dist > _TIE_TOLERANCE**2),
        weights[0] * weights[1] * sq_dist,
        0,
    )
    tests = (gains >= gains.max(axis=1, keepdims=True) * (1 - _TIE_TOLERANCE)).argmax(
        axis=1
    )
    return tests, means[:, np.arange(len(tests)), tests].swapaxes(0, 1).reshape(
        2 * len(tests), -1
    )


def find_smaller_children(right_counts: np.ndarray, tests: np.ndarray) -> np.ndarray:
    """Return whether each node's right child has fewer rows than its left child."""
    return 2 * right_counts[np.arange(len(tests)), tests] < right_counts[:, 0]


def derive_sibling_totals(
    counted: np.ndarray, parents: np.ndarray | None, sides: np.ndarray
) -> np.ndarray:
    """Return a level's per-node totals by histogram subtraction. ``counted`` holds the children on ``sides``."""
    if parents is None:
        return counted
    children = np.stack([counted, parents.astype(counted.dtype) - counted], axis=1)
    children[sides] = children[sides, ::-1]
    return children.reshape(-1, *counted.shape[1:])
