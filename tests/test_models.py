"""Test encoding, splits, metrics and classifiers, using exact results where possible and holdout metrics otherwise."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hazardline.analytics.dataset import SafetyDataset
from hazardline.models import splits, validation
from hazardline.models.classifiers import (
    RISK_CLASSIFIERS,
    Classifier,
    ForestModel,
    LogisticModel,
    TrainingSet,
)
from hazardline.models.encoding import FeatureEncoding, filter_labelled_examples
from hazardline.models.metrics import Outcomes
from hazardline.models.scaling import Scaling
from hazardline.plans import training
from hazardline.plans.reports import RISK_MODEL, read_published_report
from hazardline.plans.training import Experiment
from hazardline.queries import learning
from hazardline.schemas import LEVELS, MEASURES
from hazardline.session import session_settings
from hazardline.sources import files
from hazardline.sources.workspace import WORKSPACE_SETTING, Workspace
from tests.support import (
    assert_same_rows,
    format_schema,
    create_df,
    collect_records,
    collect_tuples,
    weighted_f1,
)

ID_AND_LABEL_COLUMNS = {
    "reading_id": "bigint",
    "ping_id": "bigint",
    "risk_label": "string",
}


@pytest.fixture(scope="module")
def experiment(medium):
    return Experiment.prepare(SafetyDataset.of(medium).rows())


@pytest.fixture(scope="module")
def odd_experiment(odd):
    return Experiment.prepare(SafetyDataset.of(odd).rows())


@pytest.fixture(scope="module")
def trained(spark, medium):
    workspace = Workspace.scratch(spark)
    return workspace, collect_records(
        run_query_in_workspace(workspace, learning.risk_model_training, medium)
    )


def run_query_in_workspace(workspace, query, sources):
    with session_settings(workspace.spark, {WORKSPACE_SETTING: workspace.folder}):
        return query(workspace.spark, sources.folder)


def test_constant_column_scales_to_zero(spark):
    df = spark.range(0, 999, 1, 7).selectExpr(
        "0.1D AS constant", "double(id % 3) AS varied"
    )
    scaled_df = Scaling.fit(df, ["constant", "varied"]).apply(df)
    assert_same_rows(
        scaled_df.distinct(), [(0.0, step * 1.5**0.5) for step in (-1, 0, 1)]
    )


@pytest.mark.parametrize("border_rows", [1, 100_000])
@pytest.mark.parametrize("draws_collide", [False, True])
def test_stratified_split_has_exact_proportions_regardless_of_row_order(
    spark, monkeypatch, draws_collide, border_rows
):
    monkeypatch.setattr(splits, "_BORDER_ROWS", border_rows)
    if draws_collide:
        monkeypatch.setattr(
            splits, "random_draw", lambda columns, seed: F.expr("reading_id % 3 / 3")
        )
    label_counts = {"one": 1, "two": 2, "five": 5, "six": 6, "many": 9001}
    rows = [
        (10_000 * count + i, None, label)
        for label, count in label_counts.items()
        for i in range(count)
    ]
    rows += [(7, 7, "copies")] * 402
    split_rows = collect_tuples(
        splits.exact_stratified_split(create_df(spark, ID_AND_LABEL_COLUMNS, rows))
    )
    assert Counter(row[:3] for row in split_rows) == Counter(rows)
    assert len({row[:4] for row in split_rows}) == len(rows)
    holdout_counts = Counter(
        label for _, _, label, _, split in split_rows if split == "test"
    )
    assert holdout_counts == {
        "two": 1,
        "five": 1,
        "six": 2,
        "many": 2250,
        "copies": 101,
    }
    assert_same_rows(
        splits.exact_stratified_split(
            create_df(spark, ID_AND_LABEL_COLUMNS, rows[::-1]).repartition(5)
        ),
        split_rows,
    )


def test_stored_split_is_balanced_across_zones_and_matches_experiment_split(
    spark, medium, experiment
):
    split_df = learning.stratified_split(spark, medium.folder)
    assert_same_rows(
        split_df.select(*ID_AND_LABEL_COLUMNS, "split"),
        experiment.examples.select(*ID_AND_LABEL_COLUMNS, "split"),
    )
    zone_stats_df = split_df.groupBy("zone_id").agg(
        F.expr("avg(int(split = 'test'))"), F.expr("count(*) AS size")
    )
    assert all(
        0.2 < test_fraction < 0.3
        for _, test_fraction, _ in collect_tuples(zone_stats_df.filter("size >= 800"))
    )


def test_hash_split_does_not_depend_on_other_readings(spark, medium):
    readings_df = medium.read("sensor_data")
    all_rows = collect_tuples(
        learning.approx_stratified_split(spark, medium.folder).select(
            "reading_id", "split"
        )
    )
    subset_rows = collect_tuples(
        splits.split_by_id_hash(readings_df.filter("zone_id = 'Zone-A'")).select(
            "reading_id", "split"
        )
    )
    assert set(subset_rows) < set(all_rows)
    assert (
        len(all_rows)
        == readings_df.dropna(subset="risk_label")
        .select("reading_id")
        .distinct()
        .count()
    )
    assert (
        abs(sum(split == "test" for _, split in all_rows) - len(all_rows) / 4)
        < 5 * (3 * len(all_rows) / 16) ** 0.5
    )


def test_metrics_match_hand_computed_values(spark):
    label_pairs = (
        [("Low", "Low")] * 6
        + [("Low", "High")] * 2
        + [("High", "High"), ("Critical", "High")]
    )
    outcomes = Outcomes.count(
        create_df(spark, {"truth": "string", "guess": "string"}, label_pairs),
        "truth",
        "guess",
    )
    expected_matrix = [
        ("Critical", 0, 1, 0, 0),
        ("High", 0, 1, 0, 0),
        ("Low", 0, 2, 6, 0),
        ("Medium", 0, 0, 0, 0),
    ]
    assert_same_rows(outcomes.confusion_matrix(), expected_matrix)
    expected_report = [
        ("Critical", 0.0, 0.0, 0.0, 1),
        ("High", 0.25, 1.0, 0.4, 1),
        ("Low", 1.0, 0.75, 6 / 7, 8),
        ("Medium", 0.0, 0.0, 0.0, 0),
        ("accuracy", 0.7, 0.7, 0.7, 10),
        ("macro avg", 1.25 / 4, 1.75 / 4, (0.4 + 6 / 7) / 4, 10),
        ("weighted avg", 0.825, 0.7, (0.4 + 48 / 7) / 10, 10),
    ]
    assert_same_rows(outcomes.report(), expected_report)


def test_saved_encoding_assigns_no_one_hot_slot_to_unseen_category(
    spark, odd_experiment, tmp_path
):
    odd_experiment.encoding.save(spark, str(tmp_path))
    encoding = FeatureEncoding.load(spark, str(tmp_path))
    assert encoding == odd_experiment.encoding
    assert encoding.categories["zone_id"][-1] is None
    for zone, null_is_unknown, num_active_slots in [
        ("Zone-A", True, 7),
        ("New", False, 6),
        (None, False, 7),
        (None, True, 6),
    ]:
        train_df = odd_experiment.examples.filter("split = 'train'").withColumn(
            "zone_id", F.lit(zone).cast("string")
        )
        encoded_df = encoding.with_vector(
            encoding.with_slots(encoding.encode(train_df, null_is_unknown))
        )
        for row in collect_records(
            encoded_df.select(
                "scaled",
                "slots",
                "slot_count",
                vector_to_array("features").alias("vector"),
            )
        ):
            assert len(row["slots"]) == num_active_slots
            assert row["vector"] == row["scaled"] + [
                float(slot in row["slots"]) for slot in range(row["slot_count"])
            ]


def test_encoding_is_fitted_on_training_rows_only(odd_experiment):
    train_rows = collect_records(odd_experiment.examples.filter("split = 'train'"))
    assert odd_experiment.encoding.label_counts == Counter(
        row["risk_label"] for row in train_rows
    )
    assert odd_experiment.encoding.scaling.means["gas_level"] == pytest.approx(
        np.mean([row["gas_level"] for row in train_rows])
    )


def test_logistic_model_converges_to_newton_method_optimum(odd_experiment):
    encoding = odd_experiment.encoding
    train_df = odd_experiment.examples.filter("split = 'train'")
    (model,) = odd_experiment.train(LogisticModel).models
    rows = collect_tuples(
        encoding.with_vector(encoding.encode(train_df)).select(
            vector_to_array("features"), encoding.label_index()
        )
    )
    features = np.array([[*vector, 1.0] for vector, _ in rows])
    targets = np.eye(len(encoding.labels))[[label for _, label in rows]]
    weights = targets @ (len(rows) / (targets.shape[1] * targets.sum(axis=0)))
    l2_mask = np.append(np.ones(features.shape[1] - 1), 0)

    def predict_proba(coefficients):
        exp_logits = np.exp(features @ coefficients.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def compute_loss(coefficients):
        return (
            -weights @ np.log((predict_proba(coefficients) * targets).sum(axis=1))
            + (l2_mask * coefficients**2).sum() / 2
        )

    newton_coefs = np.zeros((targets.shape[1], features.shape[1]))
    for _ in range(40):
        p = predict_proba(newton_coefs)
        gradient = ((p - targets).T * weights) @ features + l2_mask * newton_coefs
        hessian = sum(
            w * np.kron(np.diag(q) - np.outer(q, q), np.outer(x, x))
            for w, q, x in zip(weights, p, features)
        )
        hessian += np.diag(np.tile(l2_mask + 1e-9, targets.shape[1]))
        newton_coefs -= (
            np.linalg.solve(hessian, gradient.ravel()).reshape(newton_coefs.shape) / 2
        )

    fitted_coefs = np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )
    assert compute_loss(fitted_coefs) == pytest.approx(
        compute_loss(newton_coefs), rel=1e-4
    )
    assert (
        np.abs(predict_proba(fitted_coefs) - predict_proba(newton_coefs)).max() < 0.01
    )


@pytest.mark.parametrize("kind", RISK_CLASSIFIERS)
def test_classifier_predictions_are_unchanged_after_save_and_load(
    odd_experiment, workspace, kind
):
    original_df = training.train_and_save_classifier(
        odd_experiment, kind, workspace
    ).predict(odd_experiment.examples)
    reloaded_df = training.load_classifier(
        workspace, training.release_name(kind)
    ).predict(odd_experiment.examples)
    assert_same_rows(reloaded_df, original_df)
    for row in collect_records(reloaded_df):
        assert sum(row["probabilities"]) == pytest.approx(1)
        assert row["confidence"] == max(row["probabilities"])
        assert (
            row["predicted_label"]
            == odd_experiment.encoding.labels[np.argmax(row["probabilities"])]
        )


def test_single_class_is_always_predicted_and_empty_training_set_raises(odd):
    examples_df = filter_labelled_examples(SafetyDataset.of(odd).rows())
    classifier = LogisticModel.fit(
        TrainingSet.prepare(examples_df.filter("risk_label = 'Low'"))
    )
    assert collect_tuples(
        classifier.predict(examples_df)
        .select("predicted_label", "confidence")
        .distinct()
    ) == [("Low", 1.0)]
    with pytest.raises(ValueError, match="no labelled examples"):
        TrainingSet.prepare(examples_df.limit(0))


@pytest.mark.parametrize("kind", RISK_CLASSIFIERS)
def test_identical_features_do_not_favour_minority_class(odd_experiment, kind):
    single_row_df = odd_experiment.examples.orderBy("reading_id", "ping_id").limit(1)
    examples_df = single_row_df.withColumn(
        "risk_label", F.explode(F.lit(["Low", "Low", "Low", "High"]))
    )
    for (probabilities,) in collect_tuples(
        kind.fit(TrainingSet.prepare(examples_df))
        .predict(examples_df)
        .select("probabilities")
    ):
        assert probabilities[1] > 0.45


def test_all_classifiers_meet_minimum_holdout_f1(trained, experiment):
    _, comparison = trained
    min_f1_by_model = {
        "Logistic Regression": 0.68,
        "Random Forest": 0.72,
        "Gradient Boosting": 0.75,
    }
    assert {row["model"] for row in comparison} == set(min_f1_by_model)
    for row in comparison:
        assert row["f1_score"] >= min_f1_by_model[row["model"]]
        assert row["train_rows"] + row["test_rows"] == experiment.examples.count()


def test_best_classifier_is_published_with_its_reports(
    spark, trained, experiment, small
):
    workspace, comparison = trained
    ranked = sorted(comparison, key=lambda row: (-row["f1_score"], row["model"]))
    assert [row["is_best"] for row in ranked] == [True, False, False]
    assert (
        collect_records(read_published_report(workspace, "model_comparison")) == ranked
    )

    best_model = Classifier.load(spark, workspace.release(RISK_MODEL).folder())
    label_pairs = collect_tuples(
        best_model.predict(experiment.examples.filter("split = 'test'")).select(
            "risk_label", "predicted_label"
        )
    )
    assert (best_model.name, round(weighted_f1(label_pairs), 3)) == (
        ranked[0]["model"],
        ranked[0]["f1_score"],
    )
    expected_matrix = [
        (label, *(label_pairs.count((label, prediction)) for prediction in LEVELS))
        for label in LEVELS
    ]
    assert (
        collect_tuples(read_published_report(workspace, "confusion_matrix"))
        == expected_matrix
    )
    # The model is evaluated on its saved holdout set, even though the sources have changed since training.
    label_metrics_df = run_query_in_workspace(
        workspace, learning.best_model_report, small
    )
    assert_same_rows(
        label_metrics_df.select("risk_label", *(level.lower() for level in LEVELS)),
        expected_matrix,
    )


def test_requests_are_scored_with_saved_classifier(trained, medium, monkeypatch):
    workspace, _ = trained
    monkeypatch.delattr(training, "train_and_compare")
    requests_df = medium.read("risk_requests")
    predictions_df = run_query_in_workspace(
        workspace, learning.risk_prediction_batch, medium
    )
    rows = collect_records(predictions_df.join(requests_df, "request_id"))
    assert len(rows) == requests_df.count()

    predictions_by_input = defaultdict(set)
    for row in rows:
        has_missing_value = any(
            row[name] is None or np.isnan(row[name])
            for name in (*MEASURES, "fault_history_count")
        )
        assert (
            (row["predicted_label"] is None)
            == (row["confidence"] is None)
            == has_missing_value
        )
        predictions_by_input[repr([row[name] for name in requests_df.columns[2:]])].add(
            (row["predicted_label"], row["confidence"])
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())
    assert (
        weighted_f1(
            [
                (row["risk_level"], row["predicted_label"])
                for row in rows
                if row["predicted_label"]
            ]
        )
        >= 0.68
    )


@pytest.mark.parametrize("zone", ["Newly Built Hall", None])
def test_critical_request_in_unknown_zone_is_classified_as_alert(spark, trained, zone):
    measures = dict(zip(MEASURES, (62.0, 85.0, 8.5, 9.0, 96.0)))
    statuses = {
        "ppe_status": "No Mask",
        "risk_zone": "High-Risk",
        "entry_status": "Restricted",
    }
    register_fields = {
        "fault_history_count": 3.0,
        "maintenance_status": "Overdue",
        "permit_status": "Expired",
    }
    request_df = create_df(
        spark,
        "risk_requests",
        [{"zone_id": zone, **measures, **statuses, **register_fields}],
    )
    (prediction,) = collect_records(
        training.score_requests(request_df, training.load_classifier(trained[0]))
    )
    assert prediction["predicted_label"] in ("High", "Critical")


def test_forest_is_independent_of_partitioning_and_shuffle_settings(
    spark, odd_experiment
):
    examples_df = odd_experiment.examples
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_forest = ForestModel.fit(
            TrainingSet.prepare(examples_df.filter("split = 'train'").repartition(5))
        )
    assert_same_rows(
        repartitioned_forest.predict(examples_df),
        odd_experiment.train(ForestModel).predict(examples_df),
    )


def test_max_rows_downsamples_training_set_but_encoding_uses_all_examples(experiment):
    training_set = TrainingSet.prepare(experiment.examples, max_rows=1000)
    assert (
        900 < training_set.points.count() < 1100
        and training_set.encoding.example_count == experiment.examples.count()
    )


def test_permutation_importance_ranks_rule_inputs_above_uninformative_feature(
    trained, medium
):
    workspace, comparison = trained
    best = next(row for row in comparison if row["is_best"])
    ranking_df = run_query_in_workspace(
        workspace, learning.risk_feature_importance, medium
    )
    assert format_schema(ranking_df) == (
        "feature string, model string, test_rows bigint, base_f1 double, shuffled_f1 double, importance double, "
        "row_no int"
    )
    rows = sorted(
        collect_records(ranking_df),
        key=lambda row: (-row["importance"], row["feature"]),
    )
    assert [row["row_no"] for row in rows] == list(range(1, 14))
    baseline_scores = {
        (row["model"], row["test_rows"], round(row["base_f1"], 3)) for row in rows
    }
    assert baseline_scores == {(best["model"], best["test_rows"], best["f1_score"])}
    importance = {row["feature"]: row["importance"] for row in rows}
    min_rule_importance = min(
        importance[feature] for feature in ("gas_level", "ppe_status", "permit_status")
    )
    assert min_rule_importance > max(0.02, importance["machine_status"])


def test_constant_feature_has_zero_importance(odd_experiment):
    test_df = odd_experiment.test_rows.withColumn("gas_level", F.lit(60.0))
    ranking_df = validation.permutation_importance(
        odd_experiment.train(ForestModel), test_df
    )
    assert (
        dict(collect_tuples(ranking_df.select("feature", "importance")))["gas_level"]
        == 0
    )


def test_unseen_zone_predictions_are_null_when_training_folds_have_one_class(
    odd_experiment,
):
    examples_df = odd_experiment.examples.filter("risk_label = 'Low'").drop("copy_no")
    predictions_df = validation.predict_unseen_zones(examples_df, LogisticModel)
    assert collect_tuples(predictions_df.groupBy("predicted_label").count()) == [
        (None, examples_df.dropna(subset="zone_id").count())
    ]


def test_incident_model_ranks_future_incidents_high_without_data_leakage(
    spark, medium, workspace
):
    cutoff = datetime(2025, 5, 25)
    dataset_df = SafetyDataset.of(medium).rows(distinct=True)
    incidents_df = medium.read("incident_logs")
    result_df = run_query_in_workspace(
        workspace, learning.incident_feedback_model, medium
    )
    labelled_scores = collect_tuples(
        result_df.select("had_incident", "incident_probability")
    )
    positive_scores, negative_scores = (
        np.array([score for label, score in labelled_scores if label == target])
        for target in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68
    assert files.read_json(
        spark, f"{workspace.release('incident_model').folder()}/classifier.json"
    )["cut_off"] == str(cutoff)

    full_history_df = training.train_on_incidents(
        dataset_df, incidents_df, cutoff, workspace
    )
    past_only_df = training.train_on_incidents(
        dataset_df,
        incidents_df.filter(f"ts < TIMESTAMP_NTZ '{cutoff}'"),
        cutoff,
        workspace,
    )
    assert_same_rows(
        past_only_df.drop("had_incident"), full_history_df.drop("had_incident")
    )
