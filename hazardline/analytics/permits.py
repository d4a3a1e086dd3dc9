"""Work permit lookups, validity checks and status history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.clock import to_micros
from hazardline.functions.values import fill_defaults
from hazardline.operators.intervals import MAX_POSITION, join_min_covering_value
from hazardline.operators.joins import SaltedJoin
from hazardline.operators.ordering import first_per_key
from hazardline.operators.timeline import build_state_periods

PERMIT_KEYS = ["worker_id", "zone_id"]

VALID_UPDATE_CONDITION = "permit_id IS NOT NULL AND coalesce(change_type IN ('issue', 'amend', 'revoke'), false)"

# A permit with a null start or end is treated as having no time limit at all.
_HAS_VALIDITY_PERIOD = "valid_from IS NOT NULL AND valid_to IS NOT NULL"

# Audit verdicts for a ping with matching permits, ordered best to worst.
_VERDICTS = ("covered", "not_valid", "out_of_period")


def get_latest_permits(permits: DataFrame) -> DataFrame:
    """Return the permit with the latest ``valid_to`` per worker and zone, breaking ties by smallest id."""
    return first_per_key(
        permits, PERMIT_KEYS, [F.desc_nulls_last("valid_to"), "permit_id"]
    )


def with_permit(
    pings: DataFrame, latest_permits: DataFrame, salted_join: SaltedJoin | None = None
) -> DataFrame:
    """Join permits by worker and zone. The status is Expired outside the validity period and Invalid if unmatched.

    ``pings`` is sampled for hot keys unless ``salted_join`` is provided. Streaming input requires ``salted_join``.
    """
    status_expr = f"IF({_HAS_VALIDITY_PERIOD} AND (ts < valid_from OR ts > valid_to), 'Expired', permit_status)"
    joined = (salted_join or SaltedJoin.sample(PERMIT_KEYS, pings)).join(
        pings, latest_permits
    )
    return fill_defaults(
        joined.withColumn("permit_status", F.expr(status_expr)), "permit_status"
    )


def status_at(as_of: datetime) -> str:
    """Return a SQL expression for the permit status at ``as_of``, based only on ``valid_to``."""
    return f"IF(valid_to > TIMESTAMP_NTZ '{as_of}', 'Valid', 'Expired')"


def get_permit_coverage_at(
    permits: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the worker-zone pairs with a valid permit at ``as_of``, after applying each permit's latest update."""
    latest_updates = first_per_key(
        updates.filter(VALID_UPDATE_CONDITION),
        ["permit_id"],
        [F.desc("changed_at"), F.desc("update_id")],
    )
    upserts = latest_updates.filter("change_type != 'revoke'").select(*permits.columns)
    in_validity_period = f"NOT ({_HAS_VALIDITY_PERIOD}) OR TIMESTAMP_NTZ '{as_of}' BETWEEN valid_from AND valid_to"
    current_permits = permits.join(
        latest_updates, "permit_id", "left_anti"
    ).unionByName(upserts)
    return (
        current_permits.filter(f"permit_status = 'Valid' AND ({in_validity_period})")
        .select(*PERMIT_KEYS)
        .distinct()
    )


def statuses_as_of(permits: DataFrame, as_of: datetime) -> DataFrame:
    """Recompute each permit's status from ``valid_to`` alone and flag expired permits still stored as Valid."""
    return (
        permits.selectExpr(
            "permit_id",
            *PERMIT_KEYS,
            "permit_status",
            f"{status_at(as_of)} AS status_asof",
        )
        .distinct()
        .selectExpr(
            "*", "permit_status <=> 'Valid' AND status_asof = 'Expired' AS is_stale"
        )
    )


def audit_pings(pings: DataFrame, permits: DataFrame) -> DataFrame:
    """Check each ping against all permits for its worker and zone that were in effect at its timestamp.

    The verdict is covered, not_valid (in effect, but the status is not Valid), out_of_period or no_permit. For a
    covered ping, ``permit_id`` is the smallest id among the covering permits.
    """
    points = (
        pings.select("ping_id", "ts", *PERMIT_KEYS)
        .dropna()
        .distinct()
        .withColumn("position", to_micros("ts"))
    )
    # Emit two intervals per permit: its validity period and an unbounded out_of_period fallback. Lowest grade wins.
    is_bounded = F.expr(_HAS_VALIDITY_PERIOD)
    bounds = {
        "opens": F.when(is_bounded, to_micros("valid_from")).otherwise(0),
        "closes": F.when(is_bounded, to_micros("valid_to")).otherwise(MAX_POSITION),
    }
    in_period_sql = "opens, closes, IF(permit_status = 'Valid', 0, 1)"
    fallback_sql = f"0L, {MAX_POSITION}L, 2"
    graded_intervals = permits.withColumns(bounds).selectExpr(
        "*", f"stack(2, {in_period_sql}, {fallback_sql}) AS (first, last, grade)"
    )
    intervals = graded_intervals.selectExpr(
        *PERMIT_KEYS,
        "first",
        "last",
        "struct(grade, IF(grade = 0, permit_id, NULL) AS permit_id) AS value",
    )
    return join_min_covering_value(
        points, intervals, SaltedJoin.sample(PERMIT_KEYS, pings)
    ).selectExpr(
        "ping_id",
        "ts",
        *PERMIT_KEYS,
        f"coalesce(get(array{_VERDICTS}, value.grade), 'no_permit') AS verdict",
        "value.permit_id",
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each permit's status periods from its change feed, breaking timestamp ties by highest update id."""
    changes = updates.filter(VALID_UPDATE_CONDITION).selectExpr(
        "permit_id",
        "changed_at AS ts",
        "update_id",
        "IF(change_type = 'revoke', 'Revoked', permit_status) AS status",
    )
    return build_state_periods(
        first_per_key(changes, ["permit_id", "ts"], [F.desc("update_id")]),
        "permit_id",
        "status",
    )


def build_permit_codes(permits: DataFrame) -> DataFrame:
    """Build a display code for each permit with a non-null worker and zone."""
    return (
        permits.select("permit_id", *PERMIT_KEYS)
        .dropna()
        .distinct()
        .selectExpr(
            "'permit' AS kind",
            "permit_id AS source_id",
            "zone_id",
            "concat('P-', worker_id, '-', replace(zone_id, ' ', '')) AS code",
        )
    )
