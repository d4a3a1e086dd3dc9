"""Multinomial logistic regression for large training sets using Newton's method, with one Spark job per iteration.

Rare categories and flags that are collinear with a status make MLlib's L-BFGS take hundreds of passes over the data.
With the exact Hessian, about a dozen reach the same minimum. Only aggregates are collected to the driver, and their
size does not depend on the number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import SparkSession

from hazardline.models import softmax
from hazardline.models.encoding import FeatureEncoding
from hazardline.models.ensembles import Scorer, kept
from hazardline.models.softmax import (
    compute_loss_and_derivatives,
    group_by_categories,
    probabilities,
    compute_feature_indices,
)
from hazardline.sources import files

# Pickle the softmax module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(softmax)

# The Hessian grows quadratically with the number of coefficients, so L-BFGS is the better choice above this limit.
MAX_NEWTON_COEFFICIENTS = 2048

# Relative tolerance: the fit has converged when another step would reduce the loss by less than this fraction.
_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class Regression:
    """A fitted multinomial model. ``coefficients`` is shaped (label, feature), with the intercept last."""

    coefficients: np.ndarray
    category_counts: Sequence[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Regression":
        saved = files.read_json(spark, f"{folder}/regression.json")
        return cls(np.array(saved["coefficients"]), saved["category_counts"])

    def save(self, spark: SparkSession, folder: str) -> None:
        content = {
            "coefficients": self.coefficients.tolist(),
            "category_counts": self.category_counts,
        }
        files.write_json(spark, f"{folder}/regression.json", content)

    def chances(self) -> Scorer:
        """Return a scorer that predicts the probability of each label for encoded rows."""
        coefficients = self.coefficients
        counts = self.category_counts
        return lambda scaled, codes: probabilities(
            coefficients, scaled, compute_feature_indices(codes, len(scaled), counts)
        )


def fit_regression(
    encoded: RDD,
    encoding: FeatureEncoding,
    label_weights: Sequence[float],
    l2_penalty: float,
    max_iter: int,
) -> Regression:
    """Minimise the total weighted cross-entropy plus ``l2_penalty`` times half the sum of squared coefficients."""
    category_counts = encoding.arrays.category_counts
    initial = np.zeros((len(encoding.labels), encoding.width + 1))
    weights = np.array(label_weights)
    log_priors = np.log(weights * list(encoding.label_counts.values()))
    initial[:, -1] = log_priors - log_priors.mean()
    with kept(encoded):
        blocks = encoded.map(lambda block: group_by_categories(block, category_counts))
        return Regression(
            _descend(blocks, initial, weights, l2_penalty, max_iter), category_counts
        )


def _descend(
    blocks: RDD,
    initial: np.ndarray,
    weights: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that would increase the loss."""
    best = initial
    best_loss = np.inf
    step = np.zeros(initial.shape)
    for _ in range(max_iter):
        loss, gradient, hessian = _objective(blocks, best - step, weights, l2_penalty)
        if not np.isfinite(loss):
            raise ValueError("The examples' numbers must all be finite")
        if loss > best_loss:
            step = step / 2
            continue
        best, best_loss = best - step, loss
        step = np.linalg.solve(hessian, gradient.ravel()).reshape(best.shape)
        if (step * gradient).sum() / 2 <= _TOLERANCE * loss:
            return best - step
    return best


def _objective(
    blocks: RDD, coefficients: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> tuple:
    """Compute the L2-regularized loss, gradient and Hessian over all rows."""
    partials = blocks.mapPartitions(
        lambda partition: [
            compute_loss_and_derivatives(coefficients, weights, partition)
        ]
    )
    loss, gradient, pair_hessians = partials.treeReduce(
        lambda left, right: tuple(map(np.add, left, right))
    )
    num_labels, width = coefficients.shape
    penalties = np.append(np.full(width - 1, l2_penalty), 0)
    hessian = np.diag(np.tile(penalties, num_labels))
    for (one_hot_a, one_hot_b), pair_hessian in zip(
        combinations(np.eye(num_labels), 2), pair_hessians
    ):
        hessian += np.kron(
            np.outer(one_hot_a - one_hot_b, one_hot_a - one_hot_b), pair_hessian
        )
    # Softmax is invariant to shifting all intercepts equally. This term keeps their sum fixed.
    hessian[width - 1 :: width, width - 1 :: width] += 1
    return (
        loss + (penalties * coefficients**2).sum() / 2,
        gradient + penalties * coefficients,
        hessian,
    )
