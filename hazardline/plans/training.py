"""Train, compare, save and apply the risk classifiers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.incidents import with_incident_flag
from hazardline.functions.rules import with_explanation, with_flags, with_score
from hazardline.functions.values import drop_missing_numbers
from hazardline.models.classifiers import (
    RISK_CLASSIFIERS,
    Classifier,
    IncidentModel,
    TrainingSet,
    predict_labels,
)
from hazardline.models.encoding import (
    EXAMPLE_COLUMNS,
    FEATURES,
    LABEL,
    FeatureEncoding,
    filter_labelled_examples,
)
from hazardline.models.metrics import METRICS, Outcomes
from hazardline.models.splits import exact_stratified_split
from hazardline.operators.lookups import materialize_adaptive, materialize
from hazardline.operators.ordering import count_duplicates
from hazardline.plans.dataset import get_or_build_dataset
from hazardline.plans.reports import (
    RISK_MODEL,
    to_single_sorted_partition,
    write_class_report,
    write_confusion_matrix,
    write_report,
)
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently, scratch_scope
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Dataset columns required by the train/test split and the incident model.
SPLIT_INPUT_COLUMNS = ("reading_id", "ping_id", "ts", "zone_id", LABEL, *MEASURES)
INCIDENT_MODEL_INPUT_COLUMNS = ("reading_id", "ping_id", "ts", *FEATURES)


@dataclass(frozen=True, eq=False)
class Experiment:
    """Labelled examples with a ``split`` column, and a training set whose encoding is fit on the train split only."""

    examples: DataFrame
    training: TrainingSet

    @classmethod
    def prepare(
        cls, dataset: DataFrame, max_fit_rows: int | None = None
    ) -> "Experiment":
        examples = exact_stratified_split(
            filter_labelled_examples(dataset).select(*EXAMPLE_COLUMNS)
        )
        return cls(
            examples,
            TrainingSet.prepare(
                examples.filter("split = 'train'"), max_rows=max_fit_rows
            ),
        )

    @property
    def encoding(self) -> FeatureEncoding:
        return self.training.encoding

    @property
    def test_rows(self) -> DataFrame:
        return self.examples.filter("split = 'test'").drop("split")

    def train(self, kind: type[Classifier]) -> Classifier:
        log.info(
            "Training %s on %d examples",
            kind.name,
            self.training.share * self.encoding.example_count,
        )
        return kind.fit(self.training)

    def train_all(
        self, classifier_types: Sequence[type[Classifier]]
    ) -> list[Classifier]:
        """Train the classifiers concurrently on a small training set and sequentially on a large one.

        A large fit caches its data on the executors that ran its first tasks. If other fits occupy some cores at
        that point, the cache is skewed onto a few executors, which then bottleneck hundreds of iterations.
        """
        if not self.training.is_large:
            return run_concurrently(
                self.examples.sparkSession,
                *(partial(self.train, kind) for kind in classifier_types),
            )
        with self.training.shared():
            return [self.train(kind) for kind in classifier_types]


def evaluate(classifier: Classifier, examples: DataFrame) -> Outcomes:
    return Outcomes.count(
        classifier.predict(examples),
        LABEL,
        "predicted_label",
        classifier.encoding.labels,
    )


def evaluate_all(
    classifiers: Sequence[Classifier], examples: DataFrame
) -> list[Outcomes]:
    """Evaluate classifiers fit on the same training set, in a single pass over the examples if that set was large."""
    if not all(
        classifier.is_binned or classifier.is_regression for classifier in classifiers
    ):
        return run_concurrently(
            examples.sparkSession,
            *(partial(evaluate, classifier, examples) for classifier in classifiers),
        )
    predictions = examples.select(
        LABEL, predict_labels(classifiers).alias("predictions")
    )
    prediction_counts = materialize_adaptive(count_duplicates(predictions))
    return [
        Outcomes.count(
            prediction_counts,
            LABEL,
            f"predictions[{index}]",
            classifier.encoding.labels,
        )
        for index, classifier in enumerate(classifiers)
    ]


def encode_examples(dataset: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit a feature encoding on all labelled examples, save it and return the encoded examples."""
    examples = materialize(filter_labelled_examples(dataset).select(*EXAMPLE_COLUMNS))
    encoding = FeatureEncoding.fit(examples)
    with workspace.release("feature_encoding").publish() as folder:
        encoding.save(workspace.spark, folder)
    return encoding.with_slots(encoding.encode(examples)).select(
        "reading_id",
        "ping_id",
        encoding.label_index().alias("label_index"),
        "scaled",
        "slots",
        "slot_count",
    )


def write_train_test_split(dataset: DataFrame, workspace: Workspace) -> DataFrame:
    """Write a stratified train/test split, partitioned by ``split``, and return both partitions."""
    labelled = filter_labelled_examples(dataset).select(
        "reading_id", "ping_id", "ts", "zone_id", LABEL
    )
    examples = exact_stratified_split(labelled).drop("copy_no")
    with workspace.release("example_split").publish() as folder:
        examples.write.partitionBy("split").parquet(folder)
    return workspace.spark.read.schema(examples.schema).parquet(folder)


def train_and_save_classifier(
    experiment: Experiment, kind: type[Classifier], workspace: Workspace
) -> Classifier:
    """Train a classifier of the given type and save it to a release named after that type."""
    classifier = experiment.train(kind)
    with workspace.release(release_name(kind)).publish() as folder:
        classifier.save(workspace.spark, folder)
    return classifier


def train_and_compare(
    experiment: Experiment,
    workspace: Workspace,
    classifier_types: Sequence[type[Classifier]] = RISK_CLASSIFIERS,
) -> DataFrame:
    """Train the classifiers and publish the best by weighted F1, with its reports.

    Returns the model comparison on the test set. The model, test set and reports are replaced atomically.
    """
    spark = workspace.spark
    classifiers = experiment.train_all(classifier_types)

    with workspace.release(RISK_MODEL).publish() as folder:
        # Selecting the test set scans all examples, so write it once and evaluate every model on that copy.
        experiment.test_rows.write.parquet(f"{folder}/test_rows")
        test_df = spark.read.schema(experiment.test_rows.schema).parquet(
            f"{folder}/test_rows"
        )
        test_outcomes = evaluate_all(classifiers, test_df)
        trials = {
            classifier.name: (classifier, outcomes)
            for classifier, outcomes in zip(classifiers, test_outcomes)
        }
        comparison = _build_model_comparison(trials, experiment.encoding.example_count)
        records = [row.asDict() for row in comparison.take(len(trials))]
        best_model, outcomes = trials[
            next(record["model"] for record in records if record["is_best"])
        ]
        run_concurrently(
            spark,
            lambda: best_model.save(spark, folder, scores=records),
            lambda: write_report(
                to_single_sorted_partition(comparison, F.desc("f1_score"), "model"),
                folder,
                "model_comparison",
            ),
            lambda: write_class_report(outcomes, folder),
            lambda: write_confusion_matrix(outcomes, folder),
        )
    return comparison


def _build_model_comparison(
    trials: dict[str, tuple[Classifier, Outcomes]], train_row_count: int
) -> DataFrame:
    scores = [
        outcomes.report()
        .filter("entry = 'weighted avg'")
        .selectExpr(
            f"'{name}' AS model",
            f"{train_row_count}L AS train_rows",
            "support AS test_rows",
            # Support-weighted recall equals accuracy.
            "round(recall, 3) AS accuracy",
            *(f"round({metric}, 3) AS {metric}" for metric in METRICS),
        )
        for name, (_, outcomes) in trials.items()
    ]
    is_best = "row_number() OVER (ORDER BY f1_score DESC, model) = 1 AS is_best"
    return materialize_adaptive(
        reduce(DataFrame.union, scores).selectExpr("*", is_best)
    )


def release_name(kind: type[Classifier]) -> str:
    return kind.name.lower().replace(" ", "_")


def load_classifier(workspace: Workspace, name: str = RISK_MODEL) -> Classifier:
    """Load a saved classifier, by default the best model from the latest comparison."""
    return Classifier.load(workspace.spark, workspace.release(name).folder())


def get_or_train_model_path(sources: Sources, workspace: Workspace) -> str:
    """Return the path of the best classifier, training it first if none has been saved."""
    release = workspace.release(RISK_MODEL)
    if not release.exists():
        with scratch_scope(workspace.spark):
            train_and_compare(
                Experiment.prepare(get_or_build_dataset(sources, workspace).rows()),
                workspace,
            )
    return release.folder()


def get_or_train_classifier(sources: Sources, workspace: Workspace) -> Classifier:
    return Classifier.load(workspace.spark, get_or_train_model_path(sources, workspace))


def load_classifier_with_holdout(
    sources: Sources, workspace: Workspace
) -> tuple[Classifier, DataFrame]:
    """Load the best classifier and its original holdout set, regardless of later changes to the dataset."""
    folder = get_or_train_model_path(sources, workspace)
    return Classifier.load(workspace.spark, folder), workspace.spark.read.parquet(
        f"{folder}/test_rows"
    )


def report_on_best_model(sources: Sources, workspace: Workspace) -> DataFrame:
    """Re-evaluate the saved best classifier, publish its reports and return per-label metrics."""
    classifier, test_df = load_classifier_with_holdout(sources, workspace)
    outcomes = evaluate(classifier, test_df)
    with workspace.release("best_model_report").publish() as folder:
        run_concurrently(
            workspace.spark,
            lambda: write_class_report(outcomes, folder),
            lambda: write_confusion_matrix(outcomes, folder),
        )
    return outcomes.by_label().selectExpr(
        LABEL, f"'{classifier.name}' AS model", f"* EXCEPT ({LABEL}, correct)"
    )


def score_requests(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Add the model prediction and the rule-based assessment to each request. Missing values are not imputed."""
    return with_explanation(
        with_score(classifier.predict(with_flags(requests), null_is_unknown=True))
    )


def write_predictions(
    requests: DataFrame, classifier: Classifier, workspace: Workspace
) -> DataFrame:
    """Score all requests, write the predictions and return the persisted table."""
    predictions = score_requests(requests, classifier).select(
        "request_id",
        "predicted_label",
        "confidence",
        "risk_score",
        "risk_level",
        "reasons",
        "actions",
    )
    return workspace.table("risk_predictions").replace(predictions).read()


def train_on_incidents(
    dataset: DataFrame,
    incidents: DataFrame,
    cut_off: datetime,
    workspace: Workspace,
    readings: DataFrame | None = None,
) -> DataFrame:
    """Train and save an incident model on rows before ``cut_off``, and predict incident probability for the rest."""
    valid_df = drop_missing_numbers(dataset.filter("ts IS NOT NULL"), *MEASURES).select(
        *INCIDENT_MODEL_INPUT_COLUMNS
    )
    flagged = materialize(with_incident_flag(valid_df, incidents, readings))
    examples = flagged.selectExpr(
        "*", "IF(had_incident, 'incident', 'none') AS outcome"
    )
    is_before_cut_off = f"ts < TIMESTAMP_NTZ '{cut_off}'"
    classifier = IncidentModel.fit(
        TrainingSet.prepare(examples.filter(is_before_cut_off), label="outcome")
    )
    with workspace.release("incident_model").publish() as folder:
        classifier.save(workspace.spark, folder, cut_off=str(cut_off))
    probability_expr = (
        "probabilities[0]" if "incident" in classifier.encoding.labels else "0D"
    )
    return classifier.predict(examples.filter(f"NOT ({is_before_cut_off})")).selectExpr(
        "reading_id",
        "ping_id",
        "had_incident",
        f"{probability_expr} AS incident_probability",
    )
