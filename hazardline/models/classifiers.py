"""The three risk classifiers, saved together with their feature encoding.

Small training sets use MLlib. Large sets use the same hyperparameters, but with histogram-based trees and a
regression fitted by Newton's method.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.models.bagging import fit_random_forest
from hazardline.models.binned_trees import Bins
from hazardline.models.boosting import boost_chain
from hazardline.models.encoding import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    FeatureEncoding,
    feature_columns,
)
from hazardline.models.ensembles import (
    Scorer,
    TreeEnsemble,
    bin_blocks,
    reencode_known_zone_blocks,
    encode_blocks,
    find_bins,
    kept,
    build_ensemble_scorer,
    compute_num_tasks,
    sample_for_thresholds,
    sample_blocks_for_thresholds,
)
from hazardline.models.regression import (
    MAX_NEWTON_COEFFICIENTS,
    Regression,
    fit_regression,
)
from hazardline.models.splits import SEED, random_draw
from hazardline.operators.lookups import checkpointed
from hazardline.session import run_concurrently
from hazardline.sources import files

# Up to this many examples, MLlib's rows fit in memory on any cluster and its passes avoid the Python overhead.
LARGE_SET_ROWS = 250_000

# Boosting and regression passes are so short that a task needs this many rows to justify its startup overhead.
_SMALL_DATASET_ROWS = 30_000


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Training examples with one-hot encoded ``features``, a ``label`` and a class-balancing ``weight``.

    A small set is checkpointed in this form and reused by all models. A large set trains from ``blocks`` instead,
    which are built from the unencoded ``plain`` DataFrame: the feature columns, ``label`` and ``hash``.
    ``side_by_side`` is the number of sets fitted concurrently, including this one. Concurrent sets may use blocks
    ``derived`` from a shared RDD, in which case they never scan their own examples.
    """

    encoding: FeatureEncoding
    points: DataFrame
    share: float
    plain: DataFrame | None = None
    side_by_side: int = 1
    derived: RDD | None = None

    @classmethod
    def prepare(
        cls, examples: DataFrame, label: str = LABEL, max_rows: int | None = None
    ) -> "TrainingSet":
        """Fit the encoding on all examples, then downsample to about ``max_rows``, if given, by the fraction ``share``.

        Examples are sampled and partitioned on all columns, so duplicates should differ in one, such as a sequence
        number. MLlib samples by partition and position, and here both depend only on the data: the same examples
        produce the same model, up to rounding, on any cluster.
        """
        return cls._encoded(
            examples, FeatureEncoding.fit(examples, label), label, max_rows
        )

    @classmethod
    @contextmanager
    def for_folds(
        cls, examples: DataFrame, fold_sizes: Collection[int]
    ) -> Iterator[Callable[[int], "TrainingSet"]]:
        """Yield a function that builds the training set with one ``fold`` held out. Folds must not share zones.

        ``fold_sizes`` holds each fold's example count. Large sets are read once for all folds, but each fold's
        scaling, categories and bins are still fitted only on the other folds' rows.
        """

        def exclude_fold(fold: int) -> DataFrame:
            return examples.filter(F.col("fold") != fold)

        if sum(fold_sizes) - min(fold_sizes, default=0) <= LARGE_SET_ROWS:
            yield lambda fold: cls.prepare(exclude_fold(fold))
            return
        encodings = FeatureEncoding.without_each(examples, "fold")
        shared_encoding = FeatureEncoding.covering(encodings.values())
        with kept(
            encode_blocks(
                _select_training_columns(examples, shared_encoding, LABEL),
                shared_encoding,
            )
        ) as blocks:
            blocks.count()
            yield lambda fold: replace(
                cls._encoded(exclude_fold(fold), encodings[fold], LABEL, None),
                side_by_side=len(fold_sizes),
                derived=reencode_known_zone_blocks(
                    blocks, shared_encoding, encodings[fold]
                ),
            )

    @classmethod
    def _encoded(
        cls,
        examples: DataFrame,
        encoding: FeatureEncoding,
        label: str,
        max_rows: int | None,
    ) -> "TrainingSet":
        if not encoding.labels:
            raise ValueError("There are no labelled examples to learn from")
        num_rows = (
            encoding.example_count
            if max_rows is None
            else min(encoding.example_count, max_rows)
        )
        fraction = num_rows / encoding.example_count
        num_partitions = math.ceil(math.sqrt(num_rows / 5_000) + num_rows / 1_000_000)
        sampled_df = (
            examples.filter(random_draw(examples.columns) < fraction)
            if fraction < 1
            else examples
        )
        label_index = encoding.label_index(label).cast("double").alias("label")
        columns = (
            "features",
            label_index,
            encoding.balanced_weight(label).alias("weight"),
        )
        if num_rows > LARGE_SET_ROWS:
            raw_df = _select_training_columns(sampled_df, encoding, label)
            return cls(
                encoding,
                encoding.with_vector(encoding.encode(sampled_df)).select(*columns),
                fraction,
                raw_df,
            )
        sorted_df = sampled_df.repartition(
            num_partitions, *examples.columns
        ).sortWithinPartitions(*examples.columns)
        points = encoding.with_vector(encoding.encode(sorted_df)).select(*columns)
        # Checkpoint to truncate the lineage; otherwise every task of every pass would carry the full plan.
        return cls(encoding, checkpointed(points), fraction)

    @property
    def size(self) -> int:
        return round(self.share * self.encoding.example_count)

    @property
    def is_large(self) -> bool:
        return self.plain is not None

    @cached_property
    def blocks(self) -> RDD:
        return (
            encode_blocks(self.plain, self.encoding)
            if self.derived is None
            else self.derived
        )

    @cached_property
    def _threshold_sample(self) -> pa.Table:
        if self.derived is not None:
            return sample_blocks_for_thresholds(self.derived, self.size)
        return sample_for_thresholds(self.plain, self.size, self.encoding)

    @contextmanager
    def shared(self) -> Iterator[None]:
        """Read and encode the examples once for all models trained inside the ``with`` block."""
        if not self.is_large:
            yield
            return
        with kept(self.blocks) as blocks:
            run_concurrently(
                self.plain.sparkSession, blocks.count, lambda: self._threshold_sample
            )
            yield

    @contextmanager
    def binned(self, max_bins: int) -> Iterator[tuple[RDD, Bins]]:
        """Yield a large training set as blocks of binned rows, along with the bin definitions."""
        bins = find_bins(self._threshold_sample, self.encoding, max_bins)
        num_partitions = compute_num_tasks(
            self.plain.sparkSession, self.size, self.side_by_side
        )
        with kept(bin_blocks(self.blocks, bins, num_partitions)) as blocks:
            yield blocks, bins

    def for_short_passes(self, labels: Sequence[int]) -> DataFrame:
        """Return the points with the given label indices, with the partition count sized to the row count."""
        points = self.points.filter(F.col("label").isin(*labels))
        if self.is_large:
            return points.repartition(compute_num_tasks(points.sparkSession, self.size))
        counts = list(self.encoding.label_counts.values())
        num_partitions = math.ceil(
            self.share * sum(counts[label] for label in labels) / _SMALL_DATASET_ROWS
        )
        return points.coalesce(num_partitions)


def _select_training_columns(
    examples: DataFrame, encoding: FeatureEncoding, label: str
) -> DataFrame:
    label_index = encoding.label_index(label).cast("double").alias("label")
    return examples.select(
        *FEATURES, label_index, F.xxhash64(*examples.columns).alias("hash")
    )


@dataclass(frozen=True)
class Classifier(ABC):
    """A trained classifier. ``models`` is empty if the training data has only one label."""

    name: ClassVar[str]
    model_type: ClassVar[type]

    encoding: FeatureEncoding
    models: list[Model] | list[TreeEnsemble] | list[Regression]

    @classmethod
    def fit(cls, training: TrainingSet) -> "Classifier":
        return cls(
            training.encoding,
            cls._train(training) if len(training.encoding.labels) > 1 else [],
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "Classifier":
        metadata = files.read_json(spark, f"{folder}/classifier.json")
        classifier_cls = _CLASSIFIERS_BY_NAME[metadata["name"]]

        def load_model(path: str) -> Model | TreeEnsemble | Regression:
            if metadata.get("is_binned"):
                return TreeEnsemble.load(spark, path)
            if metadata.get("is_regression"):
                return Regression.load(spark, path)
            return classifier_cls.model_type.read().session(spark).load(path)

        loaders = [
            partial(load_model, f"{folder}/{part}") for part in metadata["parts"]
        ]
        return classifier_cls(
            FeatureEncoding.load(spark, folder), run_concurrently(spark, *loaders)
        )

    @property
    def is_binned(self) -> bool:
        return any(isinstance(model, TreeEnsemble) for model in self.models)

    @property
    def is_regression(self) -> bool:
        return any(isinstance(model, Regression) for model in self.models)

    @property
    def is_from_mllib(self) -> bool:
        return any(isinstance(model, Model) for model in self.models)

    def save(self, spark: SparkSession, folder: str, **notes: object) -> None:
        """Save the models, encoding, feature list, name and any extra metadata in ``notes`` to a new folder."""
        parts = {f"model_{i}": model for i, model in enumerate(self.models)}
        if self.is_from_mllib:
            writers = [
                partial(model.write().session(spark).save, f"{folder}/{part}")
                for part, model in parts.items()
            ]
        else:
            writers = [
                partial(model.save, spark, f"{folder}/{part}")
                for part, model in parts.items()
            ]
        run_concurrently(spark, *writers)
        self.encoding.save(spark, folder)
        metadata = {"name": self.name, "features": FEATURES, "parts": list(parts)}
        format_flags = {
            "is_binned": self.is_binned,
            "is_regression": self.is_regression,
        }
        files.write_json(
            spark, f"{folder}/classifier.json", metadata | format_flags | notes
        )

    def predict(self, df: DataFrame, null_is_unknown: bool = False) -> DataFrame:
        """Add ``probabilities`` in label order, the most probable ``predicted_label`` and its ``confidence``.

        All three are null for rows with a null or NaN numeric feature. Also supports streaming DataFrames.
        """
        is_complete = " AND ".join(
            f"{name} IS NOT NULL AND NOT isnan({name})" for name in NUMERIC_FEATURES
        )
        if self.is_from_mllib:
            encoded_df = self.encoding.encode(df, null_is_unknown).withColumn(
                "scaled",
                F.expr(
                    f"IF({is_complete}, scaled, array_repeat(0D, {len(NUMERIC_FEATURES)}))"
                ),
            )
            scored_df = self._with_probabilities(self.encoding.with_vector(encoded_df))
        else:
            scored_df = df.withColumn(
                "probabilities",
                self._chances(null_is_unknown) if self.models else F.lit([1.0]),
            )
        best_index = F.expr("int(array_position(probabilities, confidence)) - 1")
        return (
            scored_df.selectExpr(
                *df.columns, f"IF({is_complete}, probabilities, NULL) AS probabilities"
            )
            .withColumn("confidence", F.array_max("probabilities"))
            .withColumn(
                "predicted_label", F.get(F.lit(self.encoding.labels), best_index)
            )
        )

    @classmethod
    @abstractmethod
    def _train(
        cls, training: TrainingSet
    ) -> list[Model] | list[TreeEnsemble] | list[Regression]:
        """Fit the models on a training set with at least two labels."""

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return a function that maps encoded rows to class probabilities, for models trained on a large set."""

    def _chances(self, null_is_unknown: bool) -> Column:
        encoder = self.encoding.arrays
        score = self.scorer()

        @F.arrow_udf("array<double>")
        def predict_probabilities(*columns: pa.Array) -> pa.Array:
            numeric, codes = encoder.read(columns, null_is_unknown)
            probs = score(encoder.scaled(numeric), codes)
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, probs.shape[1], dtype=np.int32),
                probs.ravel(),
            )

        return predict_probabilities(*feature_columns())

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` by applying the MLlib models to the ``features`` column."""
        return (
            self.models[0]
            .transform(df)
            .withColumn("probabilities", vector_to_array(F.col("probability")))
        )


def predict_labels(classifiers: Sequence[Classifier]) -> Column:
    """Return an array of predicted labels, one per classifier fitted on the same large set. Rows are encoded once."""
    encoding = classifiers[0].encoding
    scorers = [classifier.scorer() for classifier in classifiers]
    encoder, labels = encoding.arrays, encoding.labels

    @F.arrow_udf("array<string>")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        numeric, codes = encoder.read(columns)
        scaled = encoder.scaled(numeric)
        has_missing = np.isnan(numeric).any(axis=0)
        best_indices = np.column_stack(
            [score(scaled, codes).argmax(axis=1) for score in scorers]
        )
        predictions = pa.array(labels).take(
            pa.array(best_indices.ravel(), mask=has_missing.repeat(len(scorers)))
        )
        return pa.ListArray.from_arrays(
            np.arange(0, best_indices.size + 1, len(scorers), dtype=np.int32),
            predictions,
        )

    return predict_batch(*feature_columns())


class LogisticModel(Classifier):
    """Class-balanced multinomial regression. Minimizes total cross-entropy plus half the squared coefficient norm."""

    name = "Logistic Regression"
    model_type = LogisticRegressionModel
    is_balanced = True

    @classmethod
    def _train(cls, training: TrainingSet) -> list[Model] | list[Regression]:
        encoding, max_iter = training.encoding, 800
        labels = range(len(encoding.labels))
        if (
            training.is_large
            and len(labels) * (encoding.width + 1) <= MAX_NEWTON_COEFFICIENTS
        ):
            weights = (
                encoding.label_weights if cls.is_balanced else [1.0 for _ in labels]
            )
            return [
                fit_regression(
                    training.blocks, encoding, weights, training.share, max_iter
                )
            ]
        # MLlib divides the loss by the sum of the weights, which equals the number of examples.
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / encoding.example_count,
            standardization=False,
            maxIter=max_iter,
        )
        points = training.for_short_passes(labels)
        return [
            estimator.fit(
                points if cls.is_balanced else points.withColumn("weight", F.lit(1.0))
            )
        ]

    def scorer(self) -> Scorer:
        return self.models[0].chances()


class IncidentModel(LogisticModel):
    """Logistic regression without class weights, so that probabilities of rare outcomes stay calibrated."""

    name = "Incident Regression"
    is_balanced = False


class ForestModel(Classifier):
    """A class-balanced random forest of 120 trees. Depth is capped, so model size does not grow with the data."""

    name = "Random Forest"
    model_type = RandomForestClassificationModel

    @classmethod
    def _train(cls, training: TrainingSet) -> list[Model] | list[TreeEnsemble]:
        num_trees = 120
        max_depth = 10
        min_rows = 5
        max_bins = 32
        # Most feature slots encode zones, so the default sqrt subset would rarely include a measure or a status.
        feature_fraction = 0.2
        if training.is_large:
            weights = training.encoding.label_weights
            with training.binned(max_bins) as (blocks, bins):
                return [
                    fit_random_forest(
                        blocks,
                        bins,
                        weights,
                        num_trees,
                        max_depth,
                        min_rows,
                        feature_fraction,
                        SEED,
                    )
                ]
        estimator = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=min_rows,
            maxBins=max_bins,
            featureSubsetStrategy=str(feature_fraction),
            cacheNodeIds=True,
            weightCol="weight",
            seed=SEED,
        )
        # With more than two labels, MLlib evaluates categorical splits with set lookups per row, tree and level. Marking
        # a slot as continuous gives the same splits, unless it is too rare to appear in MLlib's threshold sample.
        continuous_metadata = {"ml_attr": {"num_attrs": training.encoding.width}}
        return [
            estimator.fit(training.points.withMetadata("features", continuous_metadata))
        ]

    def scorer(self) -> Scorer:
        count_votes = build_ensemble_scorer(self.models)

        def predict_probabilities(scaled: np.ndarray, codes: np.ndarray) -> np.ndarray:
            votes = count_votes(scaled, codes)
            return votes / sum(votes.T)[:, None]

        return predict_probabilities


class BoostedModel(Classifier):
    """Gradient-boosted trees.

    MLlib only supports binary boosting, so labels are chained in descending order of frequency. Each model
    separates its label from the later ones and trains only on rows with those labels. This is much cheaper than
    one-vs-rest, and the probabilities sum to 1 without normalization.
    """

    name = "Gradient Boosting"
    model_type = GBTClassificationModel

    @classmethod
    def _train(cls, training: TrainingSet) -> list[Model] | list[TreeEnsemble]:
        rounds = 100
        max_depth = 3
        step_size = 0.1
        max_bins = 64
        chain = cls._chain(training.encoding)
        if training.is_large:
            with training.binned(max_bins) as (blocks, bins):
                return boost_chain(blocks, bins, chain, rounds, max_depth, step_size)

        def fit_first_vs_rest(labels: list[int]) -> Model:
            df = training.for_short_passes(labels).selectExpr(
                "features", f"double(label = {labels[0]}) AS label"
            )
            return GBTClassifier(
                maxIter=rounds,
                maxDepth=max_depth,
                stepSize=step_size,
                maxBins=max_bins,
                seed=SEED,
            ).fit(df)

        fit_jobs = [
            partial(fit_first_vs_rest, chain[i:]) for i in range(len(chain) - 1)
        ]
        return run_concurrently(training.points.sparkSession, *fit_jobs)

    def scorer(self) -> Scorer:
        compute_margins, (*model_labels, rarest_label) = build_ensemble_scorer(
            self.models
        ), self._chain(self.encoding)

        def predict_probabilities(scaled: np.ndarray, codes: np.ndarray) -> np.ndarray:
            probs = np.ones((len(model_labels) + 1, scaled.shape[1]))
            for label, conditional_prob in zip(
                model_labels, (1 + np.tanh(compute_margins(scaled, codes)).T) / 2
            ):
                probs[label] = probs[rarest_label] * conditional_prob
                probs[rarest_label] *= 1 - conditional_prob
            return probs.T

        return predict_probabilities

    def _with_probabilities(self, df: DataFrame) -> DataFrame:
        *model_labels, rarest_label = self._chain(self.encoding)
        prob_exprs, remainder = {}, "1D"
        for label, model in zip(model_labels, self.models):
            conditional_prob = vector_to_array(F.col("probability"))[1]
            df = model.transform(df).select(
                *df.columns, conditional_prob.alias(f"_chance_{label}")
            )
            prob_exprs[label] = f"{remainder} * _chance_{label}"
            remainder = f"{remainder} * (1 - _chance_{label})"
        prob_exprs[rarest_label] = remainder
        return df.selectExpr(
            "*",
            f"array({', '.join(prob_exprs[label] for label in sorted(prob_exprs))}) AS probabilities",
        )

    @staticmethod
    def _chain(encoding: FeatureEncoding) -> list[int]:
        counts = list(encoding.label_counts.values())
        return sorted(range(len(counts)), key=lambda label: -counts[label])


RISK_CLASSIFIERS = (LogisticModel, ForestModel, BoostedModel)

_CLASSIFIERS_BY_NAME = {cls.name: cls for cls in (*RISK_CLASSIFIERS, IncidentModel)}
