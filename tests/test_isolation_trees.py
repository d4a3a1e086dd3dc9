"""Tests for vectorized isolation tree traversal."""

import numpy as np
import pytest

from hazardline.models import isolation_trees
from hazardline.models.isolation_trees import build_isolation_tree, mean_path_lengths


def path_length(row, split_features, thresholds, leaf_path_lengths):
    node = 0
    while node < len(split_features):
        node = 2 * node + 1 + int(row[split_features[node]] > thresholds[node])
    return leaf_path_lengths[node - len(split_features)]


@pytest.mark.parametrize("upper_levels", [0, 5, 8])
@pytest.mark.parametrize("tree_rows", [1, 9, 256])
def test_path_lengths_are_exact_for_any_number_of_upper_levels(
    monkeypatch, tree_rows, upper_levels
):
    monkeypatch.setattr(isolation_trees, "_UPPER_LEVELS", upper_levels)
    monkeypatch.setattr(isolation_trees, "_PORTION", 128)
    rng = np.random.default_rng(3)
    trees = [
        build_isolation_tree(rng.normal(size=(tree_rows, 5)).round(1), rng)
        for _ in range(7)
    ]
    edge_case_rows = np.repeat(
        [[np.inf], [-np.inf], [np.nan], [trees[0][1][0]]], 5, axis=1
    )
    rows = np.vstack([rng.normal(size=(300, 5)), edge_case_rows])
    expected = [
        sum(path_length(row, *tree) for tree in trees) / len(trees) for row in rows
    ]
    assert mean_path_lengths(rows, *map(np.array, zip(*trees))).tolist() == expected


@pytest.mark.parametrize("tree_rows", [1, 9, 256])
def test_lookup_tables_return_exact_path_lengths_for_large_batch_without_traversal(
    monkeypatch, tree_rows
):
    rng = np.random.default_rng(4)
    trees = [
        build_isolation_tree(rng.random((tree_rows, 5)).round(2), rng) for _ in range(7)
    ]
    edge_case_rows = np.repeat(
        np.append(trees[0][1], [-np.inf, np.nan])[:, None], 5, axis=1
    )
    rows = np.vstack([rng.random((5000, 5)), edge_case_rows])
    expected = [
        np.cumsum([path_length(row, *tree) for tree in trees])[-1] / len(trees)
        for row in rows
    ]
    lookup_tables = isolation_trees.LeafLookupTables(*map(np.array, zip(*trees)))
    assert lookup_tables.mean_path_lengths(rows[:3]).tolist() == expected[:3]
    monkeypatch.delattr(isolation_trees, "mean_path_lengths")
    assert lookup_tables.mean_path_lengths(rows).tolist() == expected
    assert lookup_tables.mean_path_lengths(rows[:1]).tolist() == expected[:1]
