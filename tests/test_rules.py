"""Test the compound-risk rules on hand-written variations of a safe baseline record."""

import pytest

from hazardline.functions.rules import (
    INPUT_DEFAULTS,
    NO_ACTION,
    NO_REASON,
    assess_risk,
    risk_level,
    with_actions,
)
from tests.support import create_df, collect_records, collect_tuples

NAN = float("nan")
COLUMNS = {
    name: "double" if isinstance(value, float) else "string"
    for name, value in INPUT_DEFAULTS.items()
}
SAFE_INPUTS = INPUT_DEFAULTS | {"zone_id": "Zone-B"}

WARM = "Temperature is slightly high"
HOT = "High temperature in work area"
SOME_GAS = "Gas level is above normal"
GAS = "High gas level detected"
SOME_VIBRATION = "Machine vibration needs attention"
VIBRATION = "High machine vibration"
OVERDUE = "Maintenance is overdue"
PPE = "PPE violation found"
RESTRICTED = "Worker entered restricted zone"
PERMIT = "Invalid or expired work permit"
FOUR_MEDIUM_RISK_INPUTS = {
    "gas_level": 55.01,
    "temperature": 45.01,
    "pressure": 7.01,
    "noise_level": 85.01,
}

CASES = [
    ({}, 10, [NO_REASON]),
    (
        {
            "gas_level": 55.0,
            "temperature": 45.0,
            "vibration": 5.5,
            "pressure": 8.0,
            "noise_level": 90.0,
        },
        10,
        [NO_REASON],
    ),
    ({"gas_level": 55.01}, 22, [SOME_GAS]),
    ({"gas_level": 70.0, "zone_id": "Zone-A"}, 22, [SOME_GAS]),
    ({"gas_level": 70.01, "zone_id": None}, 35, [GAS]),
    (
        {"gas_level": 70.01, "zone_id": "Zone-A"},
        55,
        [GAS, "Critical gas exposure risk"],
    ),
    ({"temperature": 45.01}, 19, [WARM]),
    ({"temperature": 55.0}, 19, [WARM]),
    ({"temperature": 55.01}, 28, [HOT]),
    ({"vibration": 5.51}, 18, [SOME_VIBRATION]),
    ({"vibration": 7.0}, 18, [SOME_VIBRATION]),
    ({"vibration": 7.01}, 28, [VIBRATION]),
    ({"pressure": 8.01}, 25, ["Pressure level is high"]),
    ({"noise_level": 90.01}, 20, ["Noise level may affect worker safety"]),
    ({"maintenance_status": "Overdue"}, 25, [OVERDUE]),
    (
        {"maintenance_status": "Overdue", "vibration": 7.01},
        61,
        [
            VIBRATION,
            OVERDUE,
            "Machine failure risk due to vibration and overdue maintenance",
        ],
    ),
    ({"ppe_status": "ok"}, 28, [PPE]),
    ({"ppe_status": None, "temperature": 50.0}, 37, [WARM, PPE]),
    (
        {"ppe_status": "No Mask", "temperature": 50.01},
        52,
        [WARM, PPE, "Heat safety violation because PPE is missing"],
    ),
    ({"risk_zone": "High-Risk"}, 20, ["Worker present in high-risk zone Zone-B"]),
    (
        {"risk_zone": "High-Risk", "zone_id": None},
        20,
        ["Worker present in high-risk zone Unknown Zone"],
    ),
    ({"entry_status": "Restricted"}, 22, [RESTRICTED]),
    ({"permit_status": None}, 24, [PERMIT]),
    (
        {"entry_status": "Restricted", "permit_status": "Expired"},
        54,
        [RESTRICTED, PERMIT, "Unauthorized hazardous zone entry"],
    ),
    (
        FOUR_MEDIUM_RISK_INPUTS,
        46,
        [SOME_GAS, WARM, "Multiple medium risks are happening together"],
    ),
    (FOUR_MEDIUM_RISK_INPUTS | {"pressure": 7.0}, 31, [SOME_GAS, WARM]),
    (
        {
            "gas_level": NAN,
            "temperature": NAN,
            "vibration": NAN,
            "pressure": NAN,
            "noise_level": None,
        },
        10,
        [NO_REASON],
    ),
    (
        {"risk_zone": None, "entry_status": None, "maintenance_status": None},
        10,
        [NO_REASON],
    ),
]


def assess_single_row(spark, **overrides):
    return collect_records(
        assess_risk(create_df(spark, COLUMNS, [SAFE_INPUTS | overrides]))
    )[0]


@pytest.mark.parametrize(("changes", "score", "reasons"), CASES)
def test_score_and_reasons(spark, changes, score, reasons):
    result = assess_single_row(spark, **changes)
    assert (result["risk_score"], result["reasons"]) == (score, reasons)


def test_worst_case_caps_score_and_returns_all_reasons_and_actions(spark):
    statuses = {
        "ppe_status": "No Mask",
        "risk_zone": "High-Risk",
        "entry_status": "Restricted",
    }
    measures = {name: 200.0 for name, dtype in COLUMNS.items() if dtype == "double"}
    result = assess_single_row(
        spark,
        zone_id="Zone-A",
        permit_status=None,
        maintenance_status="Overdue",
        **statuses,
        **measures
    )
    assert (result["risk_score"], result["medium_issues"]) == (100, 8)
    assert (len(result["reasons"]), len(set(result["actions"]))) == (15, 11)


def test_risk_level_lower_bounds_are_inclusive(spark):
    scores_df = create_df(
        spark, {"score": "int"}, [(39,), (40,), (64,), (65,), (84,), (85,)]
    )
    levels = [
        level for (level,) in collect_tuples(scores_df.select(risk_level("score")))
    ]
    assert levels == ["Low", "Medium", "Medium", "High", "High", "Critical"]


@pytest.mark.parametrize(
    "changes",
    [FOUR_MEDIUM_RISK_INPUTS, {"risk_zone": "High-Risk", "zone_id": "UPPER Deck"}],
)
def test_action_keywords_match_as_substrings(spark, changes):
    assert (
        "Alert the supervisor about PPE violation."
        in assess_single_row(spark, **changes)["actions"]
    )


def test_reason_without_keyword_returns_default_action(spark):
    assert assess_single_row(spark, pressure=9.0)["actions"] == [NO_ACTION]


def test_actions_are_derived_from_free_text_reasons_in_fixed_order(spark):
    (result,) = collect_records(
        with_actions(
            spark.sql("SELECT array('No PERMIT shown', 'Overheated') AS reasons")
        )
    )
    assert [action.split()[0] for action in result["actions"]] == [
        "Reduce",
        "Check",
        "Verify",
        "Record",
    ]


def test_missing_columns_use_safe_defaults(spark):
    (result,) = collect_records(
        assess_risk(create_df(spark, {"gas_level": "double"}, [(71.0,)]))
    )
    assert (result["risk_score"], result["reasons"]) == (35, [GAS])
