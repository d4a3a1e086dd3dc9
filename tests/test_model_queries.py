"""End-to-end tests for queries that train their own models from the raw tables."""

import pytest

from hazardline.queries import learning, sql
from hazardline.schemas import LEVELS
from tests.support import (
    assert_same_rows,
    format_schema,
    fetch_sql_rows,
    collect_tuples,
    weighted_f1,
)

LABELED_ROWS_SQL = sql.expand_query_references(
    "SELECT * FROM @complete_rows WHERE risk_label IS NOT NULL"
)


@pytest.mark.parametrize(
    "query, certainty, least_f1",
    [
        (learning.logistic_risk_model, "probabilities array<double>", 0.68),
        (learning.forest_risk_model, "confidence double", 0.72),
        (learning.boosted_risk_model, "confidence double", 0.75),
    ],
    ids=["logistic", "forest", "boosted"],
)
def test_each_classifier_labels_every_example(
    spark, medium, query, certainty, least_f1
):
    result_df = query(spark, medium.folder)
    assert format_schema(result_df) == (
        f"reading_id bigint, ping_id bigint, risk_label string, split string, predicted_label string, {certainty}"
    )
    rows = collect_tuples(result_df)
    expected = fetch_sql_rows(
        medium.folder,
        f"SELECT reading_id, ping_id, risk_label FROM ({LABELED_ROWS_SQL})",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row[4] for row in rows} == set(LEVELS)
    assert (
        weighted_f1(
            [
                (label, prediction)
                for _, _, label, split, prediction, _ in rows
                if split == "test"
            ]
        )
        >= least_f1
    )


def test_classifier_detects_alerts_in_unseen_zones(spark, medium):
    result_df = learning.unseen_zone_validation(spark, medium.folder)
    assert format_schema(result_df) == (
        "reading_id bigint, ping_id bigint, zone_id string, fold int, risk_label string, predicted_label string"
    )
    rows = collect_tuples(result_df)
    folds_sql = f"""SELECT reading_id, ping_id, zone_id, (dense_rank() OVER (ORDER BY zone_id) - 1) % 4, risk_label
                FROM ({LABELED_ROWS_SQL}) WHERE zone_id IS NOT NULL"""
    assert_same_rows(
        [row[:5] for row in rows], fetch_sql_rows(medium.folder, folds_sql)
    )
    assert weighted_f1([row[4:] for row in rows]) >= 0.65
    alert_detected = [
        prediction in ("High", "Critical")
        for *_, label, prediction in rows
        if label in ("High", "Critical")
    ]
    assert sum(alert_detected) >= 0.05 * len(alert_detected)
