"""Tests for the isolation forest and the error bounds of approximate queries."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hazardline.analytics.dataset import SafetyDataset
from hazardline.models.anomalies import (
    SAMPLES_PER_TREE,
    NUM_TREES,
    IsolationForest,
    _filter_sample_candidates,
    _sample_rows_per_tree,
)
from hazardline.models.isolation_trees import (
    expected_path_length,
    build_isolation_tree,
    mean_path_lengths,
)
from hazardline.operators.lookups import materialize
from hazardline.plans import anomalies
from hazardline.plans.reports import ANOMALIES, read_report
from hazardline.queries import anomalies as anomaly_queries
from hazardline.queries import preparation, sql, workers
from hazardline.schemas import MEASURES
from hazardline.session import session_settings
from hazardline.sources import files
from hazardline.sources.workspace import WORKSPACE_SETTING, Workspace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_records,
    fetch_sql_rows,
    collect_tuples,
)

MEASURE_COLUMNS = dict.fromkeys(MEASURES, "double")


@pytest.fixture(scope="module")
def dataset(medium):
    return materialize(SafetyDataset.of(medium).rows(anomalies.REPORT_INPUT_COLUMNS))


@pytest.fixture(scope="module")
def published(spark, medium):
    workspace = Workspace.scratch(spark)
    with session_settings(spark, {WORKSPACE_SETTING: workspace.folder}):
        report_df = anomaly_queries.anomaly_report(spark, medium.folder)
    return workspace.release(ANOMALIES).folder(), report_df


def test_vectorized_traversal_matches_row_by_row_traversal():
    rng = np.random.default_rng(1)
    samples = [rng.normal(size=(40, 3)).round() for _ in range(5)]
    trees = [build_isolation_tree(sample, rng) for sample in samples]
    rows = rng.normal(size=(4200, 3)) * 2

    def compute_path_length(row, sample, split_features, thresholds):
        node = depth = 0
        while depth < 6 and (sample != sample[0]).any():
            goes_right = row[split_features[node]] > thresholds[node]
            sample = sample[
                (sample[:, split_features[node]] > thresholds[node]) == goes_right
            ]
            node, depth = 2 * node + 1 + goes_right, depth + 1
        return depth + expected_path_length(len(sample))

    expected = [
        np.mean(
            [
                compute_path_length(row, sample, *tree[:2])
                for sample, tree in zip(samples, trees)
            ]
        )
        for row in rows
    ]
    assert mean_path_lengths(rows, *map(np.stack, zip(*trees))) == pytest.approx(
        expected
    )


def test_report_keeps_all_complete_rows_and_flags_most_anomalous_six_percent(
    published, medium
):
    _, report_df = published
    complete_rows_query = sql.expand_query_references(
        f"SELECT {', '.join(anomalies.REPORT_INPUT_COLUMNS)} FROM @complete_rows"
    )
    assert_matches_sql(
        report_df.drop("anomaly_score", "is_anomaly"),
        medium.folder,
        complete_rows_query,
    )
    report_pdf = report_df.toArrow().to_pandas()
    assert (report_pdf.is_anomaly == (report_pdf.anomaly_score < 0)).all()
    assert np.percentile(report_pdf.anomaly_score, 6) == pytest.approx(0, abs=1e-12)
    assert 0.055 <= report_pdf.is_anomaly.mean() <= 0.065
    measures = report_pdf[list(MEASURES)]
    distance = np.linalg.norm(
        (measures - measures.mean()) / measures.std(ddof=0), axis=1
    )
    assert (
        distance[report_pdf.is_anomaly].mean()
        >= 1.5 * distance[~report_pdf.is_anomaly].mean()
    )


def test_report_files_list_most_anomalous_rows_first(spark, published):
    folder, report_df = published
    parts = files.glob_names(spark, f"{folder}/anomaly_report.csv/part-*")
    scores = [
        row["anomaly_score"]
        for part in parts
        for row in collect_records(read_report(spark, folder, "anomaly_report", part))
    ]
    assert scores == sorted(row["anomaly_score"] for row in collect_records(report_df))


def test_reloaded_forest_reproduces_scores(spark, published):
    folder, report_df = published
    forest = IsolationForest.load(spark, folder)
    assert (forest.trees.count(), forest.tree_rows) == (NUM_TREES, SAMPLES_PER_TREE)
    assert_same_rows(
        forest.with_verdict(
            forest.with_raw_score(report_df.drop("anomaly_score", "is_anomaly"))
        ),
        report_df,
    )


def test_scores_are_independent_of_partitioning(published, dataset):
    assert_same_rows(
        anomalies.flag_anomalies(dataset.repartition(7, "worker_name"))[1], published[1]
    )


def test_flags_single_outlier_but_not_heavily_duplicated_row(spark):
    inliers = [
        tuple(row) for row in np.random.default_rng(2).normal(size=(2000, 5)).tolist()
    ]
    duplicate, outlier = (3.0,) * 5, (-3.0,) * 5
    _, flagged_df = anomalies.flag_anomalies(
        create_df(spark, MEASURE_COLUMNS, [*inliers, *[duplicate] * 1000, outlier])
    )
    anomaly_flags = {row[:5]: row[-1] for row in collect_tuples(flagged_df)}
    assert (anomaly_flags[duplicate], anomaly_flags[outlier]) == (False, True)


def test_sampling_weights_duplicates_the_same_with_or_without_preaggregation(spark):
    df = spark.range(300_000).selectExpr(
        *(f"double(IF(id % 3 = 0, -1, id)) AS {name}" for name in MEASURES)
    )
    aggregated_df = df.groupBy(*MEASURES).count().withColumnRenamed("count", "copies")
    sampled_rows = collect_tuples(
        _sample_rows_per_tree(
            df.selectExpr("*", "1L AS copies"), 300_000, SAMPLES_PER_TREE, 1
        )
    )
    assert Counter(row[0] for row in sampled_rows) == dict.fromkeys(
        range(NUM_TREES), SAMPLES_PER_TREE
    )
    assert np.mean([row[1] == -1 for row in sampled_rows]) == pytest.approx(
        1 / 3, abs=0.01
    )
    assert sorted(
        collect_tuples(
            _sample_rows_per_tree(aggregated_df, 300_000, SAMPLES_PER_TREE, 1)
        )
    ) == sorted(sampled_rows)


def test_sample_candidate_filter_prunes_most_rows_of_large_table(spark):
    df = spark.range(1_000_000).selectExpr(
        "IF(id % 10 = 0, 0.99D, id / 1000000) AS draw", "1L AS copies"
    )
    candidate_counts = dict(
        collect_tuples(
            _filter_sample_candidates(df, 1e-6)
            .selectExpr("draw = 0.99D AS repeated")
            .groupBy("repeated")
            .count()
        )
    )
    assert candidate_counts[True] == 100_000 and candidate_counts[False] < 10_000


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_rows_are_not_flagged(spark, workspace, count):
    df = create_df(spark, "sensor_data", [dict.fromkeys(MEASURES, 1.0)] * count)
    report_df = anomalies.publish_anomaly_report(
        df.selectExpr("*", "1L AS ping_id", "'' AS worker_name"), workspace
    )
    assert (
        collect_tuples(report_df.select("anomaly_score", "is_anomaly"))
        == [(0.0, False)] * count
    )


def test_approx_thresholds_are_within_rank_error(spark, medium, dataset):
    _, scored_df = anomalies.fit_and_score(dataset)
    scores = scored_df.toArrow()["raw_score"].to_numpy()
    estimates = collect_tuples(
        anomaly_queries.approx_anomaly_threshold(spark, medium.folder)
    )
    assert [row[0] for row in estimates] == list(range(1, 11))
    for percent, total, threshold, num_below, num_at_or_below in estimates:
        assert (total, num_below, num_at_or_below) == (
            len(scores),
            (scores < threshold).sum(),
            (scores <= threshold).sum(),
        )
        assert num_below <= (percent / 100 + 0.001) * total + 1
        assert num_at_or_below >= (percent / 100 - 0.001) * total - 1


def test_anomaly_rate_is_higher_for_critical_risk_than_low_risk(spark, medium):
    overlap_df = anomaly_queries.anomaly_rule_overlap(spark, medium.folder)
    counts_query = """WITH records AS @complete_rows
                SELECT zone_id, risk_level, count(*) AS row_count
                FROM @assessed_records WHERE zone_id IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(
        overlap_df.select("zone_id", "risk_level", "row_count"),
        medium.folder,
        sql.expand_query_references(counts_query),
    )
    row_counts, anomaly_counts = Counter(), Counter()
    for row in collect_records(overlap_df):
        row_counts[row["risk_level"]] += row["row_count"]
        anomaly_counts[row["risk_level"]] += row["anomalies"]
    assert 0.05 <= anomaly_counts.total() / row_counts.total() <= 0.07
    assert (
        anomaly_counts["Critical"] / row_counts["Critical"]
        > anomaly_counts["Low"] / row_counts["Low"]
    )


@pytest.mark.parametrize("plant", ["medium", "odd"])
def test_approx_zone_quantiles_are_within_rank_error(spark, request, plant):
    sources = request.getfixturevalue(plant)
    values = defaultdict(list)
    for row in collect_records(sources.read("sensor_data").dropna(subset="zone_id")):
        for name in MEASURES:
            if row[name] is not None and not math.isnan(row[name]):
                values[row["zone_id"], name].append(row[name])
    estimates = collect_tuples(preparation.approx_zone_quantiles(spark, sources.folder))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(group)) for key, group in values.items()],
    )
    for zone, measure, count, *quantiles in estimates:
        sorted_values = sorted(values[zone, measure])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count) + 1
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_values[min(max_rank, count) - 1]
            )


@pytest.mark.parametrize("plant", ["medium", "odd", "empty"])
def test_approx_headcounts_are_close_to_exact_counts(spark, request, plant):
    folder = request.getfixturevalue(plant).folder
    query = """
        SELECT ['zone_day', 'zone', NULL, 'plant'][grouping(zone_id, day) + 1],
               coalesce(zone_id, 'All'), coalesce(day, 'All'),
               count(*), count(DISTINCT worker_id)
        FROM (SELECT *, ts::DATE::VARCHAR AS day FROM worker_location)
        WHERE day IS NOT NULL AND zone_id IS NOT NULL AND worker_id IS NOT NULL
        GROUP BY ROLLUP (zone_id, day)
    """
    exact_counts = {row[:4]: row[4] for row in fetch_sql_rows(folder, query)}
    approx_counts = {
        row[:4]: row[4]
        for row in collect_tuples(workers.approx_worker_headcount(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=1)
