"""Queries for feature preparation, training and inference of the risk classifiers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hazardline.analytics.dataset import SafetyDataset
from hazardline.models import classifiers, encoding, validation
from hazardline.models.classifiers import (
    BoostedModel,
    Classifier,
    ForestModel,
    LogisticModel,
)
from hazardline.models.encoding import EXAMPLE_COLUMNS, LABEL
from hazardline.models.splits import split_by_id_hash
from hazardline.operators.lookups import materialize_job
from hazardline.plans import training
from hazardline.plans.training import Experiment
from hazardline.queries import LAST_WEEK_START
from hazardline.schemas import MEASURES
from hazardline.sources.tables import Sources
from hazardline.sources.workspace import Workspace


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the labelled dataset rows as scaled numeric and one-hot features."""
    return training.encode_examples(
        SafetyDataset.read(spark, folder).rows(EXAMPLE_COLUMNS),
        Workspace.default(spark),
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label indices and the class weights that correct for class imbalance."""
    safety_df = SafetyDataset.read(spark, folder).rows([LABEL, *MEASURES, "copies"])
    return encoding.class_weights(encoding.filter_labelled_examples(safety_df))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the examples 75/25 into training and test sets, exactly stratified by label."""
    return training.write_train_test_split(
        SafetyDataset.read(spark, folder).rows(training.SPLIT_INPUT_COLUMNS),
        Workspace.default(spark),
    )


def approx_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out about 25% of the labelled readings by ID hash, so the split is stable as readings are added."""
    return split_by_id_hash(Sources(spark, folder).read("sensor_data"))


def logistic_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each example's label probabilities with class-balanced logistic regression."""
    return _train_and_predict(spark, folder, LogisticModel, "probabilities")


def forest_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each example's label with a class-balanced random forest."""
    return _train_and_predict(spark, folder, ForestModel, "confidence")


def boosted_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each example's label with gradient-boosted trees."""
    return _train_and_predict(spark, folder, BoostedModel, "confidence")


def risk_model_training(
    spark: SparkSession, folder: str, max_fit_rows: int | None = None
) -> DataFrame:
    """Train the three classifiers, compare them on the holdout set and save the best with its reports."""
    safety_df = SafetyDataset.read(spark, folder).rows(EXAMPLE_COLUMNS)
    workspace = Workspace.default(spark)

    def compare_models() -> DataFrame:
        return training.train_and_compare(
            Experiment.prepare(safety_df, max_fit_rows), workspace
        )

    return materialize_job(spark, compare_models)


def best_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the best classifier's correct predictions and misclassifications per label."""
    return training.report_on_best_model(
        Sources(spark, folder), Workspace.default(spark)
    )


def risk_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the best classifier's features by permutation importance on the holdout set."""
    return validation.permutation_importance(
        *training.load_classifier_with_holdout(
            Sources(spark, folder), Workspace.default(spark)
        )
    )


def unseen_zone_validation(
    spark: SparkSession, folder: str, model: str = BoostedModel.name
) -> DataFrame:
    """Return out-of-fold predictions from cross-validation grouped by zone, simulating a new part of the plant."""
    classifiers_by_name = {
        classifier_cls.name: classifier_cls
        for classifier_cls in classifiers.RISK_CLASSIFIERS
    }
    if model not in classifiers_by_name:
        raise ValueError(
            f"Unknown model {model!r}; the models are {', '.join(classifiers_by_name)}"
        )
    examples_df = encoding.filter_labelled_examples(
        SafetyDataset.read(spark, folder).rows(EXAMPLE_COLUMNS)
    )
    predictions_df = validation.predict_unseen_zones(
        examples_df, classifiers_by_name[model]
    )
    return predictions_df.select(
        "reading_id", "ping_id", "zone_id", "fold", LABEL, "predicted_label"
    )


def risk_prediction_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score risk requests with the best classifier and include the rule-based score, reasons and actions."""
    sources = Sources(spark, folder)
    workspace = Workspace.default(spark)
    classifier = training.get_or_train_classifier(sources, workspace)
    return training.write_predictions(
        sources.read("risk_requests"), classifier, workspace
    )


def incident_feedback_model(
    spark: SparkSession, folder: str, cut_off: datetime = LAST_WEEK_START
) -> DataFrame:
    """Train on incidents before ``cut_off`` and predict the incident probability of each row from then on."""
    sources = Sources(spark, folder)
    safety_df = SafetyDataset.of(sources).rows(
        training.INCIDENT_MODEL_INPUT_COLUMNS, distinct=True
    )
    incidents_df = sources.read("incident_logs")
    readings_df = sources.read("sensor_data")
    return training.train_on_incidents(
        safety_df, incidents_df, cut_off, Workspace.default(spark), readings_df
    )


def _prepare_experiment(spark: SparkSession, folder: str) -> Experiment:
    return Experiment.prepare(SafetyDataset.read(spark, folder).rows(EXAMPLE_COLUMNS))


def _train_and_predict(
    spark: SparkSession,
    folder: str,
    classifier_cls: type[Classifier],
    score_column: str,
) -> DataFrame:
    experiment = _prepare_experiment(spark, folder)
    classifier = training.train_and_save_classifier(
        experiment, classifier_cls, Workspace.default(spark)
    )
    predictions_df = classifier.predict(experiment.examples)
    return predictions_df.select(
        "reading_id", "ping_id", LABEL, "split", "predicted_label", score_column
    )
