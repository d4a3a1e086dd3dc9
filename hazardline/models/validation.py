"""Classifier validation: cross-validation on held-out zones and permutation feature importance."""

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.rules import FLAGS, with_flags
from hazardline.functions.tallies import count_if_expr, with_copies
from hazardline.models.classifiers import Classifier, TrainingSet
from hazardline.models.encoding import FEATURES, LABEL, feature_columns
from hazardline.models.splits import EXAMPLE_KEY_COLUMNS, random_draw
from hazardline.operators.lookups import broadcast_if_small, materialize
from hazardline.operators.ordering import (
    count_duplicates,
    explode_duplicates,
    add_row_numbers,
)
from hazardline.session import run_concurrently

NUM_ZONE_FOLDS = 4

# Features that can be permuted. Flags are excluded because each is derived from its status column.
PERMUTED_FEATURES = tuple(name for name in FEATURES if name not in FLAGS)

# The empty name denotes the unpermuted baseline.
_VARIANTS = ["", *PERMUTED_FEATURES]


def predict_unseen_zones(
    examples: DataFrame, kind: type[Classifier], folds: int = NUM_ZONE_FOLDS
) -> DataFrame:
    """Assign zones to folds round-robin by name, and add each example's out-of-fold ``predicted_label``.

    Examples without a zone are excluded. The prediction is null if the training folds have fewer than two labels.
    """
    counts_df = materialize(count_duplicates(examples.filter("zone_id IS NOT NULL")))
    zones = counts_df.select("zone_id").distinct()
    zone_folds = zones.selectExpr(
        "*", f"(row_number() OVER (ORDER BY zone_id) - 1) % {folds} AS fold"
    )
    assigned_df = counts_df.join(broadcast_if_small(zone_folds), "zone_id")
    exploded_df = explode_duplicates(assigned_df).select(
        *assigned_df.drop("copies", "fold").columns, "copy_no", "fold"
    )
    fold_stats = (
        assigned_df.groupBy("fold").agg(F.collect_set(LABEL), F.sum("copies")).collect()
    )
    fold_labels = {fold: labels for fold, labels, _ in fold_stats}
    fold_sizes = [size for _, _, size in fold_stats]
    columns = [*examples.columns, "fold", "predicted_label"]

    def predict_fold(
        fold: int, get_training_set: Callable[[int], TrainingSet]
    ) -> DataFrame:
        holdout_df = exploded_df.filter(F.col("fold") == fold)
        if (
            fold not in fold_labels
            or len(
                {
                    label
                    for other in fold_labels.keys() - {fold}
                    for label in fold_labels[other]
                }
            )
            < 2
        ):
            return holdout_df.withColumn(
                "predicted_label", F.lit(None).cast("string")
            ).select(*columns)
        return kind.fit(get_training_set(fold)).predict(holdout_df).select(*columns)

    with TrainingSet.for_folds(exploded_df, fold_sizes) as get_training_set:
        predictions = run_concurrently(
            examples.sparkSession,
            *(partial(predict_fold, fold, get_training_set) for fold in range(folds)),
        )
    return reduce(DataFrame.union, predictions)


def permutation_importance(classifier: Classifier, test_df: DataFrame) -> DataFrame:
    """Rank features by the drop in weighted F1 when each is permuted across the test set, largest drop first.

    Rows are ordered pseudo-randomly and values are shifted cyclically by one row, so one join covers all features.
    """
    shuffled_df = add_row_numbers(
        test_df.withColumn("draw", random_draw([LABEL, *EXAMPLE_KEY_COLUMNS])),
        ["draw", *EXAMPLE_KEY_COLUMNS],
        "place",
    )
    num_rows = test_df.count()
    features_df = with_flags(shuffled_df.drop(*FLAGS)).select(
        "place", LABEL, F.struct(*feature_columns()).alias("own")
    )
    donors = features_df.selectExpr("place AS next_place", "own AS donor")
    pairs = features_df.withColumn(
        "next_place", F.col("place") % max(num_rows, 1) + 1
    ).join(donors, "next_place")
    predict_permuted = (
        _variants_by_batch
        if classifier.is_binned or classifier.is_regression
        else _predict_permuted_rows
    )
    all_features = F.explode(F.lit(_VARIANTS)).alias("feature")
    f1_contributions = (
        predict_permuted(classifier, pairs.select(LABEL, "own", "donor"))
        .selectExpr(
            "*", f"explode(array_distinct(array({LABEL}, predicted_label))) AS label"
        )
        .filter("label IS NOT NULL")
        .groupBy("feature", "label")
        .agg(
            F.expr(count_if_expr(f"{LABEL} = label")).alias("support"),
            F.expr(count_if_expr("predicted_label = label")).alias("claimed"),
            F.expr(count_if_expr(f"predicted_label = {LABEL}")).alias("correct"),
        )
        .selectExpr(
            "feature",
            f"2 * correct / (support + claimed) * support / {max(num_rows, 1)} AS share",
        )
        .union(test_df.sparkSession.range(1).select(all_features, F.lit(0.0)))
    )
    # Sum in sorted order so that identical predictions produce identical floating-point scores.
    weighted_f1 = F.expr(
        "aggregate(sort_array(collect_list(share)), 0D, (so_far, one) -> so_far + one) AS shuffled_f1"
    )
    return (
        f1_contributions.groupBy("feature")
        .agg(weighted_f1)
        .selectExpr("*", "first(shuffled_f1) OVER (ORDER BY feature) AS base_f1")
        .filter("feature != ''")
        .selectExpr(
            "feature",
            f"'{classifier.name}' AS model",
            f"{num_rows}L AS test_rows",
            "base_f1",
            "shuffled_f1",
        )
        .selectExpr("*", "base_f1 - shuffled_f1 AS importance")
        .selectExpr(
            "*", "row_number() OVER (ORDER BY importance DESC, feature) AS row_no"
        )
    )


def _predict_permuted_rows(classifier: Classifier, pairs: DataFrame) -> DataFrame:
    """Predict a label for each pair and ``feature``, replacing that feature's value with the donor row's."""
    permuted_df = pairs.withColumn("feature", F.explode(F.lit(_VARIANTS))).selectExpr(
        "feature",
        LABEL,
        *(
            f"IF(feature = '{name}', donor.{name}, own.{name}) AS {name}"
            for name in PERMUTED_FEATURES
        ),
    )
    return with_copies(classifier.predict(with_flags(permuted_df)))


def _variants_by_batch(classifier: Classifier, pairs: DataFrame) -> DataFrame:
    """Like ``_predict_permuted_rows``, but encode each batch once for all features and count identical outcomes.

    A row is rescored only for the features whose values differ in its donor row.
    """
    encoder = classifier.encoding.arrays
    score = classifier.scorer()
    labels = classifier.encoding.labels
    swap_masks = {
        feature: np.array(
            [
                [feature in re.findall(r"\w+", FLAGS.get(name, name))]
                for name in FEATURES
            ]
        )
        for feature in _VARIANTS
    }

    def predict_indices(numeric: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each row's predicted label index, or ``len(labels)`` if a numeric feature is missing."""
        return np.where(
            np.isnan(numeric).any(axis=0),
            len(labels),
            score(encoder.scaled(numeric), codes).argmax(axis=1),
        )

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        features = pa.array(list(swap_masks))
        output_labels = pa.array([*labels, None])
        for batch in batches:
            original, donor = (
                encoder.read(batch[side].flatten()) for side in ("own", "donor")
            )
            diff_mask = np.vstack(list(map(np.not_equal, original, donor)))
            baseline_preds = predict_indices(*original)
            actual = batch[LABEL].dictionary_encode(null_encoding="encode")
            counts = np.zeros(
                (len(swap_masks), len(actual.dictionary), len(output_labels)),
                dtype=np.int64,
            )
            offsets = actual.indices.to_numpy() * len(output_labels)
            for swap_mask, confusion_matrix in zip(swap_masks.values(), counts):
                preds, changed_idx = baseline_preds.copy(), np.flatnonzero(
                    (diff_mask & swap_mask).any(axis=0)
                )
                if len(changed_idx):
                    sides = (
                        [array.take(changed_idx, axis=1) for array in side]
                        for side in (donor, original)
                    )
                    preds[changed_idx] = predict_indices(
                        *map(np.where, np.split(swap_mask, [len(original[0])]), *sides)
                    )
                np.add.at(confusion_matrix.ravel(), offsets + preds, 1)
            feature_idx, label_idx, pred_idx = nonzero_idx = counts.nonzero()
            columns = (
                actual.dictionary.take(label_idx),
                output_labels.take(pred_idx),
                counts[nonzero_idx],
                features.take(feature_idx),
            )
            yield pa.record_batch(
                list(columns), names=[LABEL, "predicted_label", "copies", "feature"]
            )

    return pairs.mapInArrow(
        count_predictions,
        f"{LABEL} string, predicted_label string, copies bigint, feature string",
    )
