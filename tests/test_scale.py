"""Test query scalability: pruned and filtered scans, small shuffles, and aggregation without join explosion."""

import re

import pytest

from hazardline import queries
from hazardline.analytics.dataset import SafetyDataset
from hazardline.plans.backfill import AlertHistory
from hazardline.schemas import MEASURES
from hazardline.session import session_settings
from tests.support import timestamp_at, collect_records, write_tables

QUERIES = queries.get_queries_by_name()
LARGE_ROW_COUNT = 100_000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def crowded_moment(tmp_path_factory):
    """Write readings and pings that all share one join key, so joining them would produce ten billion rows."""
    hot_key = {"ts": timestamp_at(0), "zone_id": "Zone-A"}
    reading = {**hot_key, **dict.fromkeys(MEASURES, 80.0), "risk_label": "High"}
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        sensor_data=[reading | {"reading_id": i} for i in range(LARGE_ROW_COUNT)],
        worker_location=[
            hot_key | {"ping_id": i, "worker_id": f"W{i}"}
            for i in range(LARGE_ROW_COUNT)
        ],
        incident_logs=[hot_key | {"incident_id": 1}],
    )


@pytest.mark.parametrize(
    "name, column, values",
    [
        ("daily_summary", "total_alerts", {LARGE_ROW_COUNT**2}),
        ("overview_kpis", "total_workers", {LARGE_ROW_COUNT}),
        ("risk_distribution", "row_count", {LARGE_ROW_COUNT**2}),
        ("zone_daily_scorecard", "rule_alerts", {LARGE_ROW_COUNT**2}),
        ("label_confusion_matrix", "critical", {0, LARGE_ROW_COUNT**2}),
        ("class_weights", "examples", {LARGE_ROW_COUNT**2}),
        ("reason_frequency", "alerts", {LARGE_ROW_COUNT**2}),
        ("compound_risk_patterns", "support", {LARGE_ROW_COUNT**2}),
        ("anomaly_rule_overlap", "row_count", {LARGE_ROW_COUNT**2}),
        ("approx_anomaly_threshold", "total_rows", {LARGE_ROW_COUNT**2}),
        ("alert_threshold_sweep", "caught", {LARGE_ROW_COUNT}),
        ("worker_compliance_profile", "observations", {LARGE_ROW_COUNT}),
        ("worker_exposure_episodes", "alerts", {LARGE_ROW_COUNT}),
        ("worker_last_position", "zone_id", {"Zone-A"}),
        ("incident_context", "reading_id", {LARGE_ROW_COUNT - 1}),
        ("latest_alerts", "ping_id", set(range(15))),
        ("zone_sensor_trend", "reading_id", {LARGE_ROW_COUNT - 1}),
    ],
)
def test_queries_avoid_join_explosion_on_hot_key(
    spark, crowded_moment, name, column, values
):
    assert {
        row[column] for row in collect_records(QUERIES[name](spark, crowded_moment))
    } == values


@pytest.mark.parametrize(
    "name",
    [
        "risk_actions",
        "geofence_alerts",
        "permit_point_in_time_audit",
        "incident_lead_up",
        "alert_threshold_sweep",
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(spark, small, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        plan_of(QUERIES[name](spark, small.folder)),
    )


def test_risk_distribution_scans_only_join_keys_and_label(spark, small, plan_of):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(QUERIES["risk_distribution"](spark, small.folder)),
    )
    assert read_schemas == [
        "ts:timestamp_ntz,zone_id:string,risk_label:string",
        "ts:timestamp_ntz,zone_id:string",
    ]


def test_scoring_shuffles_findings_instead_of_raw_measures(spark, small, plan_of):
    shuffle_inputs = " ".join(
        re.findall(
            r"\) Exchange\nInput .*",
            plan_of(QUERIES["risk_scores"](spark, small.folder)),
        )
    )
    assert "reading_findings" in shuffle_inputs
    assert not any(name in shuffle_inputs for name in MEASURES)


def test_single_day_backfill_pushes_time_filter_down_to_both_scans(
    small, workspace, plan_of
):
    plan = plan_of(
        AlertHistory(SafetyDataset.of(small), workspace).alerts_of(["2025-05-10"])
    )
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(ts,2025-05-10", plan))
        == 2
    )


def test_zone_filter_is_pushed_down_to_scan(spark, small, plan_of):
    plan = plan_of(QUERIES["zone_trend_history"](spark, small.folder, "Zone-A"))
    assert re.search(r"PushedFilters: .*EqualTo\(zone_id,Zone-A\)", plan)
