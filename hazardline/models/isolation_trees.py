"""Isolation tree construction and batch scoring, using NumPy inside Spark tasks.

A tree is stored as a complete binary tree in breadth-first order: the children of node i are 2i + 1 and 2i + 2.
Branches that end early are padded with splits that always go left, so every row takes the same number of steps
and traversal can be vectorized over a batch. Based on Liu, Ting and Zhou, "Isolation Forest" (2008).
"""

import math

import numpy as np

# Rows per traversal chunk, sized to fit in the CPU cache.
_PORTION = 16_384

# The top levels have so few splits that evaluating all of them for every row is cheaper than a per-row lookup.
_UPPER_LEVELS = 5

# Minimum number of rows that justifies building the leaf lookup tables.
_LOOKUP_MIN_ROWS = 4096

# Rows per lookup chunk, sized so that their leaf bitmasks fit in the CPU cache.
_LOOKUP_CHUNK_SIZE = 128


def expected_path_length(size: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def build_isolation_tree(
    sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree of random splits. Return each internal node's column and threshold, and each leaf's path length."""
    height = math.ceil(math.log2(max(len(sample), 2)))
    num_internal_nodes = 2**height - 1
    columns = np.zeros(num_internal_nodes, dtype=np.int32)
    thresholds = np.full(num_internal_nodes, np.inf)
    path_lengths = np.zeros(num_internal_nodes + 1)

    stack = [(0, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_columns = np.flatnonzero(low < high)
        if depth == height or splittable_columns.size == 0:
            leftmost_leaf = ((node + 1) << (height - depth)) - 1
            path_lengths[leftmost_leaf - num_internal_nodes] = (
                depth + expected_path_length(len(rows))
            )
            continue
        column = splittable_columns[rng.integers(splittable_columns.size)]
        threshold = min(
            rng.uniform(low[column], high[column]), np.nextafter(high[column], -np.inf)
        )
        columns[node], thresholds[node] = column, threshold
        goes_right = rows[:, column] > threshold
        stack += [
            (2 * node + 1, depth + 1, rows[~goes_right]),
            (2 * node + 2, depth + 1, rows[goes_right]),
        ]
    return columns, thresholds, path_lengths


def mean_path_lengths(
    rows: np.ndarray,
    columns: np.ndarray,
    thresholds: np.ndarray,
    path_lengths: np.ndarray,
) -> np.ndarray:
    """Return each row's mean path length across trees. The tree arrays are stacked along the first axis."""
    height = columns.shape[1].bit_length()
    upper_levels = min(height, _UPPER_LEVELS)
    total = np.zeros(len(rows))
    for start in range(0, len(rows), _PORTION):
        chunk = np.ascontiguousarray(rows[start : start + _PORTION].T)
        row_indices = np.arange(chunk.shape[1])
        column_offsets = columns.astype(np.intp) * chunk.shape[1]
        for tree_columns, tree_offsets, tree_thresholds, tree_lengths in zip(
            columns, column_offsets, thresholds, path_lengths
        ):
            node = _find_nodes_at_level(
                upper_levels, chunk, tree_columns, tree_thresholds
            ).astype(np.intp)
            for level in range(upper_levels, height):
                flat_indices = tree_offsets[2**level - 1 :].take(node)
                flat_indices += row_indices
                goes_right = chunk.take(flat_indices) > tree_thresholds[
                    2**level - 1 :
                ].take(node)
                node += node
                node += goes_right
            total[start : start + _PORTION] += tree_lengths.take(node)
    return total / len(columns)


class LeafLookupTables:
    """Computes ``mean_path_lengths`` for large batches with bitmask lookups instead of tree traversal.

    The split thresholds divide each column into bins. A column's table holds a bitmask of the leaves reachable
    from each bin. ANDing a row's bitmasks across all columns leaves exactly one bit set per tree.
    """

    def __init__(
        self, columns: np.ndarray, thresholds: np.ndarray, path_lengths: np.ndarray
    ):
        self.columns = columns
        self.limits = thresholds
        self.lengths = path_lengths
        self._built = None

    def mean_path_lengths(self, rows: np.ndarray) -> np.ndarray:
        if self._built is None and len(rows) < _LOOKUP_MIN_ROWS:
            return mean_path_lengths(rows, self.columns, self.limits, self.lengths)
        bin_edges, tables, path_lengths = self._built = self._built or self._build(
            rows.shape[1]
        )
        # NaN never exceeds a threshold, so it belongs in the lowest bin.
        binned = np.array(
            [
                edges.searchsorted(values) * ~np.isnan(values)
                for edges, values in zip(bin_edges, rows.T)
            ]
        )
        bit_positions = np.empty((len(path_lengths), len(rows)), dtype=np.uint8)
        for start in range(0, len(rows), _LOOKUP_CHUNK_SIZE):
            chunk = slice(start, start + _LOOKUP_CHUNK_SIZE)
            masks = tables[0].take(binned[0, chunk], axis=0)
            for table, bin_indices in zip(tables[1:], binned[1:, chunk]):
                masks &= table.take(bin_indices, axis=0)
            masks -= np.uint64(1)
            bit_positions[:, chunk] = np.bitwise_count(masks).T
        total = np.zeros(len(rows))
        for lengths_by_bit, positions in zip(path_lengths, bit_positions):
            total += lengths_by_bit.take(positions)
        return total / len(self.columns)

    def _build(
        self, num_columns: int
    ) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Build per-column bin edges and bitmask tables, and path lengths by (word, bit). Bit 64 means no bit is set."""
        bin_edges = [
            np.unique(self.limits[(self.columns == column) & (self.limits < np.inf)])
            for column in range(num_columns)
        ]
        low, high = self._leaf_ranges(bin_edges)
        reachable = (low <= high).all(axis=0)
        word_counts = -(-reachable.sum(axis=1) // 64)
        bit_offsets = (
            64 * (word_counts.cumsum() - word_counts)[:, None]
            + reachable.cumsum(axis=1)
            - 1
        )
        words, bits = np.divmod(bit_offsets[reachable], 64)
        path_lengths = np.zeros((word_counts.sum(), 65))
        tables = []
        path_lengths[words, bits] = self.lengths[reachable]
        for edges, first_bin, last_bin in zip(
            bin_edges, low[:, reachable], high[:, reachable]
        ):
            bit_flips = np.zeros((len(edges) + 2, len(path_lengths)), dtype=np.uint64)
            for bin_indices in (first_bin, last_bin + 1):
                np.bitwise_xor.at(
                    bit_flips,
                    (bin_indices, words),
                    np.uint64(1) << bits.astype(np.uint64),
                )
            tables.append(np.bitwise_xor.accumulate(bit_flips))
        return bin_edges, tables, path_lengths

    def _leaf_ranges(
        self, bin_edges: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last bin that can reach each leaf, both shaped (column, tree, leaf)."""
        low = np.zeros((len(bin_edges), len(self.columns), 1), dtype=int)
        high = low + np.array(list(map(len, bin_edges)))[:, None, None]
        for level in range(self.columns.shape[1].bit_length()):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            low = low.repeat(2, axis=2)
            high = high.repeat(2, axis=2)
            for column, (edges, left_high, right_low) in enumerate(
                zip(bin_edges, high[..., ::2], low[..., 1::2])
            ):
                splits_on_column = self.columns[:, nodes] == column
                last_left_bin = edges.searchsorted(
                    self.limits[:, nodes][splits_on_column]
                )
                left_high[splits_on_column] = np.minimum(
                    left_high[splits_on_column], last_left_bin
                )
                right_low[splits_on_column] = np.maximum(
                    right_low[splits_on_column], last_left_bin + 1
                )
        return low, high


def _find_nodes_at_level(
    level: int, features: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the node each row reaches at one of a tree's upper levels, indexed from the left."""
    goes_right = np.empty((2**level - 1, features.shape[1]), dtype=bool)
    for output, column, threshold in zip(goes_right, columns, thresholds):
        np.greater(features[column], threshold, out=output)
    # Reduce bottom-up: for every row, each node inherits the destination of the child that its split selects.
    destinations = np.arange(2**level, dtype=np.uint8)[:, None]
    while len(destinations) > 1:
        decisions = goes_right[len(destinations) // 2 - 1 : len(destinations) - 1].view(
            np.uint8
        )
        destinations = destinations[::2] + decisions * (
            destinations[1::2] - destinations[::2]
        )
    return np.broadcast_to(destinations[0], features.shape[1])
