"""Loss, gradient and Hessian for multinomial logistic regression, using NumPy inside Spark tasks.

Coefficients are shaped (label, feature): numeric features first, then one-hot features, then the intercept. A block's
rows are grouped by their category codes, so one-hot features are processed once per group rather than once per row.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np


def compute_feature_indices(
    codes: np.ndarray, num_numeric: int, category_counts: Sequence[int]
) -> np.ndarray:
    """Return one-hot and intercept indices, shaped (categorical features + 1, rows). Unknown categories map to -1."""
    *offsets, intercept = np.cumsum([num_numeric, *category_counts])
    return np.vstack(
        [
            np.where(codes.T < category_counts, codes.T + offsets, -1).T,
            np.full(codes.shape[1], intercept),
        ]
    )


def probabilities(
    coefficients: np.ndarray, numeric: np.ndarray, feature_indices: np.ndarray
) -> np.ndarray:
    """Return probabilities shaped (row, label). Summation order is fixed, so identical rows get identical results."""
    by_feature = np.vstack([coefficients.T, np.zeros(len(coefficients))])
    logits = sum(map(np.outer, numeric, by_feature)) + sum(
        by_feature.take(idx, axis=0) for idx in feature_indices
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def group_by_categories(block: tuple, category_counts: Sequence[int]) -> tuple:
    """Return an encoded block's numeric features and labels, plus each group's start offset and feature indices."""
    numeric, codes, labels, _ = block
    starts = np.flatnonzero(
        np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0))
    )
    return (
        numeric,
        labels,
        starts,
        compute_feature_indices(
            codes.take(starts, axis=1), len(numeric), category_counts
        ),
    )


def compute_loss_and_derivatives(
    coefficients: np.ndarray, label_weights: np.ndarray, blocks: Iterable[tuple]
) -> tuple:
    """Compute the weighted cross-entropy, its gradient, and the Hessian contribution of each pair of labels."""
    num_labels, width = coefficients.shape
    label_pairs = list(combinations(range(num_labels), 2))
    loss = 0.0
    gradient = np.zeros(coefficients.shape)
    pair_hessians = np.zeros((len(label_pairs), width, width))

    def scatter_add(
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray,
        height: int,
    ) -> np.ndarray:
        """Accumulate each group's values into a matrix, at the given rows and all of the group's column indices."""
        flat_indices, updates = np.broadcast_arrays(
            row_indices[:, None] * width + col_indices, values[:, None]
        )
        return np.bincount(
            flat_indices.ravel(), updates.ravel(), height * width
        ).reshape(height, width)

    for numeric, labels, starts, feature_indices in blocks:
        num_numeric = len(numeric)
        feature_indices = feature_indices.astype(np.intp)
        weights = label_weights.take(labels)
        true_label_idx = labels, np.arange(len(labels))
        logits = coefficients[:, :num_numeric] @ numeric
        logits += (
            coefficients[:, feature_indices]
            .sum(axis=1)
            .repeat(np.diff(starts, append=len(labels)), axis=1)
        )
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        normalizer = exp_logits.sum(axis=0)
        probs = exp_logits / normalizer
        loss += weights @ (np.log(normalizer) - logits[true_label_idx])

        errors = probs * weights
        errors[true_label_idx] -= weights
        gradient[:, :num_numeric] += errors @ numeric.T
        gradient += scatter_add(
            np.arange(num_labels)[:, None],
            feature_indices,
            np.add.reduceat(errors, starts, axis=1),
            num_labels,
        )

        for (label_a, label_b), hessian in zip(label_pairs, pair_hessians):
            pair_weights = weights * probs[label_a] * probs[label_b]
            weighted = numeric * pair_weights
            cross_terms = scatter_add(
                np.arange(num_numeric)[:, None],
                feature_indices,
                np.add.reduceat(weighted, starts, axis=1),
                width,
            )
            hessian += (
                cross_terms
                + cross_terms.T
                + scatter_add(
                    feature_indices,
                    feature_indices,
                    np.add.reduceat(pair_weights, starts)[None],
                    width,
                )
            )
            hessian[:num_numeric, :num_numeric] += weighted @ numeric.T
    return loss, gradient, pair_hessians
