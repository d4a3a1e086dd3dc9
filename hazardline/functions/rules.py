"""Compound-risk rules that assign a score, a level, ordered reasons and recommended actions to each row.

The rules are declarative. All logic is generated from the ``RULES`` table as native Spark expressions, so batch
and streaming jobs share it and no row leaves the JVM.

A row's inputs are first encoded as ``findings``, a bitmask with one bit per exceeded threshold or matched status.
Each finding depends on a single column, so both sides of a join can precompute their bits and shuffle four bytes
instead of the measures and statuses.
"""

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardline.schemas import MEASURES, UNKNOWN_ZONE

BASE_SCORE = 10
MAX_SCORE = 100

# Minimum score of each level above Low, highest level first.
LEVEL_THRESHOLDS = {"Critical": 85, "High": 65, "Medium": 40}

# Alert predicates based on the rule score and on the officer-assigned label. The two often disagree.
RULE_ALERT = f"risk_score >= {LEVEL_THRESHOLDS['High']}"
LABELLED_ALERT = "risk_label IN ('High', 'Critical')"

# Rule inputs, with the default used when a record omits the field.
INPUT_DEFAULTS = {
    "zone_id": UNKNOWN_ZONE,
    **dict.fromkeys(MEASURES, 0.0),
    "ppe_status": "OK",
    "risk_zone": "Normal",
    "entry_status": "Allowed",
    "permit_status": "Valid",
    "maintenance_status": "OK",
}
RULE_INPUTS = tuple(INPUT_DEFAULTS)

# Comparisons are null-safe, so null PPE and permit statuses count as violations.
FLAGS = {
    "maintenance_overdue": "maintenance_status <=> 'Overdue'",
    "ppe_violation": "NOT (ppe_status <=> 'OK')",
    "invalid_permit": "NOT (permit_status <=> 'Valid')",
    "restricted_entry": "entry_status <=> 'Restricted'",
}


class Finding(NamedTuple):
    """A SQL predicate on a single rule input column."""

    column: str
    condition: str


class Band(NamedTuple):
    """One branch of a rule. Matches when all of its findings are present, or ``at_least`` that many if set.

    If ``names_zone`` is set, the zone name is appended to the reason.
    """

    findings: Sequence[Finding]
    points: int
    reason: str
    at_least: int | None = None
    names_zone: bool = False


def _exceeds(measure: str, threshold: float) -> Finding:
    """Build a finding for a measure above ``threshold``. Null and NaN values never match."""
    return Finding(measure, f"nanvl({measure}, NULL) > {threshold}")


OVERDUE = Finding("maintenance_status", FLAGS["maintenance_overdue"])
PPE_VIOLATION = Finding("ppe_status", FLAGS["ppe_violation"])
INVALID_PERMIT = Finding("permit_status", FLAGS["invalid_permit"])
RESTRICTED_ENTRY = Finding("entry_status", FLAGS["restricted_entry"])
HIGH_RISK_ZONE = Finding("risk_zone", "risk_zone = 'High-Risk'")
GAS_CRITICAL_ZONE = Finding("zone_id", "zone_id IN ('Zone-A', 'Chemical Storage')")

# Conditions that are tolerable individually but dangerous in combination.
_MEDIUM_ISSUES = (
    _exceeds("gas_level", 55),
    _exceeds("temperature", 45),
    _exceeds("vibration", 5.5),
    _exceeds("pressure", 7),
    _exceeds("noise_level", 85),
    OVERDUE,
    PPE_VIOLATION,
    INVALID_PERMIT,
)

# Rules keyed by number, in the order in which reasons are reported. Only a rule's first matching band applies.
RULES = {
    1: [
        Band([_exceeds("gas_level", 70)], 25, "High gas level detected"),
        Band([_exceeds("gas_level", 55)], 12, "Gas level is above normal"),
    ],
    2: [
        Band([_exceeds("temperature", 55)], 18, "High temperature in work area"),
        Band([_exceeds("temperature", 45)], 9, "Temperature is slightly high"),
    ],
    3: [
        Band([_exceeds("vibration", 7)], 18, "High machine vibration"),
        Band([_exceeds("vibration", 5.5)], 8, "Machine vibration needs attention"),
    ],
    4: [Band([_exceeds("pressure", 8)], 15, "Pressure level is high")],
    5: [
        Band([_exceeds("noise_level", 90)], 10, "Noise level may affect worker safety")
    ],
    6: [Band([OVERDUE], 15, "Maintenance is overdue")],
    7: [Band([PPE_VIOLATION], 18, "PPE violation found")],
    8: [
        Band([HIGH_RISK_ZONE], 10, "Worker present in high-risk zone", names_zone=True)
    ],
    9: [Band([RESTRICTED_ENTRY], 12, "Worker entered restricted zone")],
    10: [Band([INVALID_PERMIT], 14, "Invalid or expired work permit")],
    11: [
        Band(
            [_exceeds("gas_level", 70), GAS_CRITICAL_ZONE],
            20,
            "Critical gas exposure risk",
        )
    ],
    12: [
        Band(
            [_exceeds("vibration", 7), OVERDUE],
            18,
            "Machine failure risk due to vibration and overdue maintenance",
        )
    ],
    13: [
        Band(
            [_exceeds("temperature", 50), PPE_VIOLATION],
            15,
            "Heat safety violation because PPE is missing",
        )
    ],
    14: [
        Band(
            [RESTRICTED_ENTRY, INVALID_PERMIT], 18, "Unauthorized hazardous zone entry"
        )
    ],
    15: [
        Band(
            _MEDIUM_ISSUES,
            15,
            "Multiple medium risks are happening together",
            at_least=4,
        )
    ],
}

# Numbers of the single-hazard rules; the later rules combine hazards.
SINGLE_HAZARDS = range(1, 11)

NO_REASON = "No major issue detected"

# Recommended actions, keyed by the reason keywords that trigger them.
ACTIONS = {
    ("gas",): (
        "Evacuate workers from the affected zone.",
        "Start ventilation and stop ignition sources.",
        "Notify the safety officer immediately.",
    ),
    ("temperature", "heat"): (
        "Reduce worker exposure time in the hot area.",
        "Check cooling system and heat shields.",
    ),
    ("vibration", "maintenance"): (
        "Shut down the machine if vibration keeps increasing.",
        "Schedule urgent maintenance inspection.",
    ),
    ("ppe",): (
        "Alert the supervisor about PPE violation.",
        "Restrict worker entry until PPE is corrected.",
    ),
    ("permit", "restricted"): (
        "Verify work permit before allowing entry.",
        "Record the unauthorized entry event.",
    ),
}

NO_ACTION = "Continue monitoring and follow standard safety checklist."

_FINDINGS = dict.fromkeys(
    finding for rule in RULES.values() for band in rule for finding in band.findings
)
_FINDING_BITS = {finding: 1 << index for index, finding in enumerate(_FINDINGS)}


def bits(*findings: Finding) -> int:
    return sum(_FINDING_BITS[finding] for finding in findings)


def found(*findings: Finding) -> str:
    """Build a SQL predicate that checks whether a row's ``findings`` bitmask contains all the given findings."""
    return f"findings & {bits(*findings)} = {bits(*findings)}"


def findings_bitmask_expr(columns: Collection[str]) -> str:
    """Build the SQL findings bitmask for a subset of ``RULE_INPUTS``. Partial masks combine with bitwise OR."""
    bit_exprs = [
        f"IF({finding.condition}, {bit}, 0)"
        for finding, bit in _FINDING_BITS.items()
        if finding.column in columns
    ]
    return f"({' | '.join(bit_exprs)})"


def with_flags(df: DataFrame) -> DataFrame:
    """Add the violation flags, each 1 or 0."""
    return df.selectExpr(
        "*", *(f"int({condition}) AS {name}" for name, condition in FLAGS.items())
    )


def risk_level(score_column: str) -> Column:
    """Map the score in the named column to a risk level."""
    cases = " ".join(
        f"WHEN {score_column} >= {threshold} THEN '{level}'"
        for level, threshold in LEVEL_THRESHOLDS.items()
    )
    return F.expr(f"CASE {cases} ELSE 'Low' END")


def with_score(df: DataFrame) -> DataFrame:
    """Add ``medium_issues``, ``risk_score`` and ``risk_level`` to rows with ``findings`` or all ``RULE_INPUTS``."""
    points_expr = " + ".join(
        _first_match([(band, band.points) for band in rule], 0)
        for rule in RULES.values()
    )
    return (
        _with_findings(df)
        .selectExpr(
            "*",
            f"{_count_findings_expr(_MEDIUM_ISSUES)} AS medium_issues",
            f"least({BASE_SCORE} + {points_expr}, {MAX_SCORE}) AS risk_score",
        )
        .withColumn("risk_level", risk_level("risk_score"))
    )


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``, an array with the reason text of each matching rule."""
    reason_exprs = [
        _first_match([(band, _reason_text(band)) for band in rule], "''")
        for rule in RULES.values()
    ]
    return (
        _with_findings(df)
        .withColumn(
            "reasons", F.expr(f"array_remove(array({', '.join(reason_exprs)}), '')")
        )
        .withColumn(
            "reasons", F.expr(f"IF(size(reasons) = 0, array('{NO_REASON}'), reasons)")
        )
    )


def with_actions(df: DataFrame) -> DataFrame:
    """Add ``actions`` to rows with any list of ``reasons``.

    Keywords are matched as plain substrings, so they also match inside longer words and zone names: the "ppe"
    in "happening" or "Copper" triggers the PPE actions.
    """
    # There are only 32 possible action lists. Precompute them and index by each row's bitmask of matched groups.
    conditions = [
        " OR ".join(f"contains(_reason_text, '{keyword}')" for keyword in keywords)
        for keywords in ACTIONS
    ]
    mask_expr = " | ".join(
        f"IF({condition}, {1 << index}, 0)"
        for index, condition in enumerate(conditions)
    )
    lookup_json = json.dumps(
        [_build_action_list(group_mask) for group_mask in range(1 << len(ACTIONS))]
    )
    return (
        df.withColumn("_reason_text", F.expr("lower(concat_ws(' ', reasons))"))
        .withColumn(
            "actions",
            F.get(
                F.from_json(F.lit(lookup_json), "array<array<string>>"),
                F.expr(mask_expr),
            ),
        )
        .drop("_reason_text")
    )


def with_explanation(df: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``actions``."""
    return with_actions(with_reasons(df))


def rule_alerts(df: DataFrame) -> DataFrame:
    """Score the rows and return those rated High or Critical."""
    # Filter via explode to block predicate pushdown, which would recompute the findings for each rule.
    explode_if_alert = F.expr(f"explode(IF({RULE_ALERT}, array(true), NULL))")
    return with_score(df).withColumn("_alert", explode_if_alert).drop("_alert")


def assess_risk(df: DataFrame) -> DataFrame:
    """Score and explain arbitrary records, filling missing input columns with no-risk defaults."""
    missing_columns = {
        name: F.lit(value)
        for name, value in INPUT_DEFAULTS.items()
        if name not in df.columns
    }
    return with_explanation(with_score(df.withColumns(missing_columns))).drop(
        "findings"
    )


def hazard_bit(rule_number: int) -> int:
    return 1 << (rule_number - 1)


def with_hazards(df: DataFrame) -> DataFrame:
    """Add ``hazards``, a bitmask with the ``hazard_bit`` of each matching single-hazard rule."""
    bit_exprs = [
        _first_match([(band, hazard_bit(number)) for band in RULES[number]], 0)
        for number in SINGLE_HAZARDS
    ]
    return _with_findings(df).withColumn("hazards", F.expr(" | ".join(bit_exprs)))


def _with_findings(df: DataFrame) -> DataFrame:
    return (
        df
        if "findings" in df.columns
        else df.withColumn("findings", F.expr(findings_bitmask_expr(RULE_INPUTS)))
    )


def _count_findings_expr(findings: Sequence[Finding]) -> str:
    return f"bit_count(findings & {bits(*findings)})"


def _band_condition(band: Band) -> str:
    return (
        f"{_count_findings_expr(band.findings)} >= {band.at_least}"
        if band.at_least
        else found(*band.findings)
    )


def _first_match(cases: list[tuple[Band, object]], default: object) -> str:
    return (
        "".join(f"IF({_band_condition(band)}, {value}, " for band, value in cases)
        + f"{default}"
        + ")" * len(cases)
    )


def _reason_text(band: Band) -> str:
    return (
        f"concat('{band.reason} ', coalesce(zone_id, '{UNKNOWN_ZONE}'))"
        if band.names_zone
        else f"'{band.reason}'"
    )


def _build_action_list(group_mask: int) -> list[str]:
    matched_groups = [
        group for index, group in enumerate(ACTIONS.values()) if group_mask >> index & 1
    ]
    return [action for group in matched_groups for action in group] or [NO_ACTION]
