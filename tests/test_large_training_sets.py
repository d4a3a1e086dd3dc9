"""Test the classifier code path for large training sets, which fits trees on binned features."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardline.functions.rules import FLAGS, with_flags
from hazardline.models import classifiers, ensembles, residuals, validation
from hazardline.models.binned_trees import SplitBitmasks, Bins, Histogram
from hazardline.models.classifiers import BoostedModel, ForestModel, TrainingSet
from hazardline.plans import training
from hazardline.queries import reporting
from hazardline.schemas import MEASURES
from hazardline.session import session_settings
from hazardline.sources.workspace import WORKSPACE_SETTING, Workspace
from tests.support import assert_same_rows, collect_records, collect_tuples, weighted_f1


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(classifiers, "LARGE_SET_ROWS", 0)
    monkeypatch.setattr(ensembles, "BLOCK_ROWS", 1500)


@pytest.fixture(scope="module")
def examples(spark):
    """Return synthetic examples whose label depends on gas level, PPE status and noise."""

    def random_choice_expr(name, *values):
        return f"array({', '.join(values)})[int(pmod(xxhash64(id, '{name}'), {len(values)}))] AS {name}"

    df = spark.range(0, 3000, 1, 1).selectExpr(
        "id AS reading_id",
        "id AS ping_id",
        "TIMESTAMP_NTZ '2025-05-10' AS ts",
        *(
            f"double(pmod(xxhash64(id, '{name}'), 30)) AS {name}"
            for name in (*MEASURES, "fault_history_count")
        ),
        random_choice_expr("zone_id", "'A'", "'B'", "'C'", "'D'", "NULL"),
        random_choice_expr("machine_status", "'Running'", "'Idle'"),
        random_choice_expr("ppe_status", "'OK'", "'No Mask'", "'Missing Helmet'"),
        random_choice_expr("risk_zone", "'Normal'"),
        random_choice_expr("entry_status", "'Allowed'", "'Restricted'"),
        random_choice_expr("maintenance_status", "'OK'", "'Overdue'"),
        random_choice_expr("permit_status", "'Valid'", "'Expired'"),
    )
    score_expr = (
        "gas_level + IF(ppe_status = 'No Mask', 12, 0) + pmod(xxhash64(reading_id), 4)"
    )
    label_expr = f"CASE WHEN {score_expr} > 30 THEN 'High' WHEN {score_expr} > 20 THEN 'Medium' ELSE 'Low' END AS risk_label"
    return spark.createDataFrame(
        with_flags(df.selectExpr("*", label_expr)).toArrow()
    ).coalesce(1)


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the `gas_level` values read from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @F.udf("double")
    def count_read(gas_level):
        read_counter.add(1)
        return gas_level

    return (
        df.withColumn("gas_level", count_read.asNondeterministic()("gas_level")),
        read_counter,
    )


def test_tree_traversal_and_histogram_totals_match_row_wise_reference():
    bins = Bins([[0.5, 1.5, 2.5], [], [0.5]], [300, 2])
    rng = np.random.default_rng(1)
    bin_indices = np.array(
        [rng.integers(size, size=500) for size in bins.sizes], dtype=bins.dtype
    )
    values = bin_indices[bins.columns].T.astype(int)
    goes_right = (values >= bins.firsts) & (values < bins.firsts + bins.spans)
    tree = rng.integers(7, size=2**9 - 1)
    nodes = np.zeros(500, dtype=int)
    for _ in range(9):
        nodes = 2 * nodes + 1 + goes_right[np.arange(500), tree[nodes]]
    assert np.array_equal(bins.walk(bin_indices, tree), nodes - len(tree))

    groups = rng.integers(40, size=500)
    weights = rng.random(500)
    histogram = Histogram(bins, 40, float)
    histogram.add(bin_indices, groups, weights)
    assert np.allclose(
        bins.to_the_right(histogram.totals()),
        (np.eye(40)[groups].T * weights) @ goes_right,
    )


def test_deep_tree_traversal_avoids_allocating_per_leaf_bitmasks():
    bins = Bins([[0.5, 1.5, 2.5]] * 4, [3])
    rng = np.random.default_rng(2)
    depth = 12
    num_rows = 20_001
    bin_indices = rng.integers(4, size=(5, num_rows), dtype=bins.dtype)
    goes_right = bin_indices[bins.columns].T - bins.firsts < bins.spans
    tree = rng.integers(len(bins.columns), size=2**depth - 1)
    nodes = np.zeros(num_rows, dtype=int)
    for _ in range(depth):
        nodes = 2 * nodes + 1 + goes_right[np.arange(num_rows), tree[nodes]]
    leaves = nodes - len(tree)
    sides = rng.random(2 ** (depth - 1)) < 0.5

    tracemalloc.start()
    try:
        actual_leaves, (row_indices, splits) = bins.walk(
            bin_indices, tree
        ), SplitBitmasks(bins, bin_indices, tree).rows_on(tree, sides)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(actual_leaves, leaves) and np.array_equal(splits, leaves // 2)
    assert np.array_equal(row_indices, np.flatnonzero(leaves % 2 == sides[leaves // 2]))
    assert peak_bytes < 100 * num_rows


@pytest.mark.parametrize("depth", [1, 4, 5, 9])
def test_finds_rows_in_selected_children_without_row_wise_traversal(monkeypatch, depth):
    bins = Bins([[0.5, 1.5, 2.5]] * 4, [3])
    rng = np.random.default_rng(depth)
    bin_indices = rng.integers(4, size=(5, 3001), dtype=bins.dtype)
    tree = rng.integers(len(bins.columns), size=2**depth - 1)
    sides = rng.random(2 ** (depth - 1)) < 0.5
    leaves = bins.walk(bin_indices, tree).tolist()
    monkeypatch.delattr(SplitBitmasks, "_follow")
    actual = sorted(
        zip(
            *SplitBitmasks(bins, bin_indices, tree).members_on(tree, sides), strict=True
        )
    )
    assert actual == [
        (row_index, leaf // 2)
        for row_index, leaf in enumerate(leaves)
        if leaf % 2 == sides[leaf // 2]
    ]


@pytest.mark.parametrize("depth, lookups", [(1, 1), (3, 3), (10, 9)])
def test_shallow_trees_share_lookup_tables_without_changing_scores(depth, lookups):
    bins = Bins([[-1.0, 0.0, 1.0]] * 2, [3])
    rng = np.random.default_rng(depth)
    splits = rng.integers(len(bins.columns), size=(9, 2**depth - 1))
    leaf_values = rng.random((9, 2**depth, 2))
    scaled = rng.normal(size=(2, 200))
    codes = rng.integers(4, size=(1, 200))
    expected = sum(
        values[leaf_indices]
        for values, leaf_indices in zip(
            leaf_values, bins.walk(bins.cells(scaled, codes), splits)
        )
    )
    actual = ensembles.build_ensemble_scorer(
        [ensembles.TreeEnsemble(bins, splits, leaf_values)]
    )(scaled, codes)
    assert (
        actual == pytest.approx(expected, rel=1e-14)
        and len(ensembles._combine_leaf_outputs(leaf_values)) == lookups
    )


def test_large_set_forest_uses_binned_features_and_is_independent_of_partitioning(
    examples, monkeypatch
):
    monkeypatch.delattr(classifiers, "RandomForestClassifier")
    train_df = examples.filter("reading_id % 4 > 0")
    test_df = examples.filter("reading_id % 4 = 0")
    forest, repartitioned_forest = (
        ForestModel.fit(TrainingSet.prepare(df))
        for df in (train_df, train_df.repartition(3))
    )
    assert forest.models[0].leaves.shape == (120, 2**10, 3)
    assert (
        weighted_f1(
            collect_tuples(
                forest.predict(test_df).select("risk_label", "predicted_label")
            )
        )
        > 0.9
    )
    assert_same_rows(repartitioned_forest.predict(test_df), forest.predict(test_df))


def test_empty_partition_yields_zero_residual_histograms():
    histograms = residuals.compute_residual_histograms(
        Bins([[0.5]], [2]), [[]], np.array([[1]]), [[True]], []
    )
    assert histograms.shape == (1, 5, 1) and not histograms.any()


def test_binned_boosting_matches_mllib_probabilities(examples, monkeypatch):
    binned_model = BoostedModel.fit(TrainingSet.prepare(examples))
    monkeypatch.setattr(classifiers, "LARGE_SET_ROWS", examples.count())
    mllib_model = BoostedModel.fit(TrainingSet.prepare(examples))
    assert binned_model.is_binned and not mllib_model.is_binned
    assert_same_rows(binned_model.predict(examples), mllib_model.predict(examples))


def test_large_folds_do_not_checkpoint_one_hot_rows(examples, monkeypatch):
    monkeypatch.delattr(classifiers, "checkpointed")
    predictions_df = validation.predict_unseen_zones(examples, BoostedModel, folds=2)
    label_pairs = collect_tuples(predictions_df.select("risk_label", "predicted_label"))
    assert (
        len(label_pairs) == examples.dropna(subset="zone_id").count()
        and weighted_f1(label_pairs) > 0.9
    )


def test_large_folds_split_parallelism_evenly(spark, examples, monkeypatch):
    partition_counts = []
    original_boost_chain = classifiers.boost_chain

    def boost_one_round(blocks, bins, chain, rounds, depth, rate):
        partition_counts.append(blocks.getNumPartitions())
        return original_boost_chain(blocks, bins, chain, 1, depth, rate)

    monkeypatch.setattr(classifiers, "boost_chain", boost_one_round)
    validation.predict_unseen_zones(examples, BoostedModel)
    assert partition_counts == [np.ceil(spark.sparkContext.defaultParallelism / 4)] * 4


def test_large_folds_share_scans_without_data_leakage(examples):
    folds_df = examples.dropna(subset="zone_id").selectExpr(
        "* EXCEPT (pressure, machine_status, risk_label)",
        "IF(zone_id = 'A', pressure, 0.1D) AS pressure",
        "CASE zone_id WHEN 'B' THEN 'Jammed' WHEN 'C' THEN NULL ELSE machine_status END AS machine_status",
        "IF(zone_id = 'A' AND reading_id % 7 = 0, 'Critical', risk_label) AS risk_label",
        "ascii(zone_id) % 4 AS fold",
    )

    def collect_snapshot(training_set):
        with training_set.binned(64) as (blocks, bins):
            bin_indices, labels, hashes = map(np.hstack, zip(*blocks.collect()))
        return (
            training_set.encoding,
            np.hstack(bins.thresholds),
            sorted(zip(hashes.tolist(), labels.tolist(), *bin_indices.tolist())),
        )

    counted_df, read_counter = with_read_counter(folds_df)
    fold_sizes = [size for _, size in folds_df.groupBy("fold").count().collect()]
    with TrainingSet.for_folds(counted_df, fold_sizes) as get_training_set:
        snapshots = {
            fold: collect_snapshot(get_training_set(fold)) for fold in (1, 2, 3)
        }
    assert read_counter.value == 2 * sum(fold_sizes)
    for fold, (encoding, thresholds, binned_rows) in snapshots.items():
        expected_encoding, expected_thresholds, expected_rows = collect_snapshot(
            TrainingSet.prepare(folds_df.filter(f"fold != {fold}"))
        )
        assert encoding.categories == expected_encoding.categories
        assert list(encoding.label_counts.items()) == list(
            expected_encoding.label_counts.items()
        )
        assert encoding.scaling.means == pytest.approx(
            expected_encoding.scaling.means, rel=1e-12
        )
        assert encoding.scaling.deviations == pytest.approx(
            expected_encoding.scaling.deviations, rel=1e-12, abs=0
        )
        assert (
            np.allclose(thresholds, expected_thresholds)
            and binned_rows == expected_rows
        )


@pytest.fixture(scope="module")
def compared(spark, examples):
    """Return a workspace containing the best model, along with the model comparison.

    High is relabelled as Low, so Low covers both ends of the score range and only tree models can learn it.
    """
    workspace = Workspace.scratch(spark)
    relabelled_df = examples.replace("High", "Low", "risk_label")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(classifiers, "LARGE_SET_ROWS", 0)
        patch.delattr(classifiers, "checkpointed")
        comparison = collect_records(
            training.train_and_compare(
                training.Experiment.prepare(relabelled_df), workspace
            )
        )
    return workspace, sorted(comparison, key=lambda row: not row["is_best"])


def test_large_set_trains_all_models_without_checkpointing_one_hot_rows(compared):
    workspace, comparison = compared
    assert [row["train_rows"] + row["test_rows"] for row in comparison] == [3000] * 3
    assert {row["model"] for row in comparison if row["f1_score"] > 0.9} == {
        ForestModel.name,
        BoostedModel.name,
    }
    assert training.load_classifier(workspace).is_binned


def test_compared_models_share_one_encoding_pass_and_one_sample(
    spark, examples, workspace
):
    counted_df, read_counter = with_read_counter(examples)
    holdout_df = examples.limit(100).withColumn("split", F.lit("test"))
    experiment = training.Experiment(holdout_df, TrainingSet.prepare(counted_df))
    initial_reads = read_counter.value
    training.train_and_compare(
        experiment, workspace, [classifiers.LogisticModel, ForestModel]
    )
    assert read_counter.value - initial_reads == 2 * examples.count()
    assert not experiment.training.blocks.is_cached


def test_large_set_models_train_sequentially(examples, workspace, monkeypatch):
    events = []
    original_train = training.Experiment.train

    def train_and_record(experiment, kind):
        events.append("start")
        classifier = original_train(experiment, kind)
        events.append("end")
        return classifier

    monkeypatch.setattr(training.Experiment, "train", train_and_record)
    experiment = training.Experiment(
        examples.withColumn("split", F.lit("test")), TrainingSet.prepare(examples)
    )
    training.train_and_compare(
        experiment, workspace, [classifiers.LogisticModel, classifiers.IncidentModel]
    )
    assert events == ["start", "end"] * 2


def test_logistic_probabilities_match_between_large_and_small_set_paths(
    examples, monkeypatch
):
    def fit_and_predict():
        predictions_df = classifiers.LogisticModel.fit(
            TrainingSet.prepare(examples)
        ).predict(examples)
        return np.array(
            collect_tuples(predictions_df.orderBy("reading_id").select("probabilities"))
        )

    large_set_probabilities = fit_and_predict()
    monkeypatch.setattr(classifiers, "LARGE_SET_ROWS", examples.count())
    assert np.abs(large_set_probabilities - fit_and_predict()).max() < 0.01


def test_holdout_is_computed_once_for_evaluation_and_storage(examples, workspace):
    holdout_df, read_counter = with_read_counter(
        examples.limit(100).withColumn("split", F.lit("test"))
    )
    experiment = training.Experiment(holdout_df, TrainingSet.prepare(examples))
    training.train_and_compare(experiment, workspace, [classifiers.LogisticModel])
    assert (
        sum(
            row["support"]
            for row in collect_records(training.report_on_best_model(None, workspace))
        )
        == read_counter.value
        == 100
    )


def test_single_pass_evaluation_matches_per_model_evaluation(examples):
    training_set = TrainingSet.prepare(examples)
    models = [
        model_cls.fit(training_set)
        for model_cls in (classifiers.LogisticModel, classifiers.IncidentModel)
    ]
    incomplete_df = examples.withColumn(
        "pressure", F.expr("array(pressure, NULL, double('NaN'))[int(reading_id % 3)]")
    )
    counted_df, read_counter = with_read_counter(incomplete_df)
    evaluations = training.evaluate_all(models, counted_df)
    for classifier, outcomes in zip(models, evaluations, strict=True):
        assert_same_rows(
            outcomes.counts, training.evaluate(classifier, incomplete_df).counts
        )
    assert read_counter.value == examples.count()


def test_loaded_binned_model_report_reproduces_f1_score(compared):
    workspace, (best, *_) = compared
    label_metrics = collect_records(training.report_on_best_model(None, workspace))
    assert sum(row["support"] for row in label_metrics) == best["test_rows"]
    assert (
        round(
            sum(row["f1_score"] * row["support"] for row in label_metrics)
            / best["test_rows"],
            3,
        )
        == best["f1_score"]
    )


def test_loaded_binned_model_relies_on_informative_features(compared):
    ranking_df = validation.permutation_importance(
        *training.load_classifier_with_holdout(None, compared[0])
    )
    importance = dict(collect_tuples(ranking_df.select("feature", "importance")))
    assert {feature for feature, f1_drop in importance.items() if f1_drop > 0.05} == {
        "gas_level",
        "ppe_status",
    }
    assert len(importance) == 13 and importance["risk_zone"] == 0


def test_batched_permutation_importance_matches_row_based_implementation(
    compared, monkeypatch
):
    classifier, holdout_df = training.load_classifier_with_holdout(None, compared[0])
    incomplete_df = holdout_df.withColumn(
        "pressure", F.expr("IF(reading_id % 9 = 0, NULL, pressure)")
    )
    with monkeypatch.context() as patch:
        patch.delattr(classifiers.Classifier, "predict")
        batched_ranking = collect_tuples(
            validation.permutation_importance(classifier, incomplete_df)
        )
    monkeypatch.setattr(
        validation, "_variants_by_batch", validation._predict_permuted_rows
    )
    assert_same_rows(
        validation.permutation_importance(classifier, incomplete_df), batched_ranking
    )


def test_binned_model_scores_unknown_zones_but_not_requests_with_missing_values(
    compared, examples
):
    inputs_df = examples.filter("reading_id < 60").drop(*FLAGS)
    requests_df = inputs_df.selectExpr(
        "* EXCEPT (zone_id, pressure)",
        "reading_id AS request_id",
        "IF(reading_id % 2 = 0, 'New Hall', NULL) AS zone_id",
        "array(pressure, NULL, double('NaN'))[int(reading_id % 3)] AS pressure",
    )
    predictions_df = training.write_predictions(
        requests_df, training.load_classifier(compared[0]), compared[0]
    )
    actual_df = predictions_df.selectExpr(
        "request_id", "predicted_label IS NOT NULL", "confidence IS NOT NULL"
    )
    assert_same_rows(actual_df, [(i, i % 3 == 0, i % 3 == 0) for i in range(60)])


@pytest.fixture(scope="module")
def batch(spark, small):
    """Run the batch job with one-hot checkpointing unavailable and return its settings and table row counts."""
    settings = {WORKSPACE_SETTING: Workspace.scratch(spark).folder}
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(classifiers, "LARGE_SET_ROWS", 0)
        patch.delattr(classifiers, "checkpointed")
        outputs_df = reporting.safety_batch_run(spark, small.folder)
    return settings, dict(collect_tuples(outputs_df.select("output_name", "row_count")))


def test_batch_run_writes_six_tables_for_large_training_set(batch):
    _, row_counts = batch
    assert len(row_counts) == 6 and all(row_counts.values())
    assert (row_counts["model_comparison"], row_counts["confusion_matrix"]) == (3, 4)


def test_preview_lists_all_models_for_large_training_set(spark, small, batch):
    with session_settings(spark, batch[0]):
        preview_text = repr(
            collect_tuples(reporting.report_preview(spark, small.folder))
        )
    assert all(
        model_cls.name in preview_text for model_cls in classifiers.RISK_CLASSIFIERS
    )
