"""Point-in-time zone snapshots of the data available to the control room, for incident reconstruction."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.permits import PERMIT_KEYS, get_permit_coverage_at
from hazardline.operators.ordering import first_per_key


def state_as_of(
    zones: DataFrame,
    readings: DataFrame,
    pings: DataFrame,
    permits: DataFrame,
    updates: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return each zone's latest reading, in-flight reading count, workers present and those without a valid permit.

    State uses only rows with event and arrival times up to ``as_of``. Workers are located by their latest ping.
    """
    as_of_literal = f"TIMESTAMP_NTZ '{as_of}'"
    is_available = f"ts <= {as_of_literal} AND received_at <= {as_of_literal}"
    latest_readings = first_per_key(
        readings.filter(is_available).selectExpr(
            "zone_id", "reading_id", "ts AS reading_ts", "risk_label"
        ),
        ["zone_id"],
        [F.desc("reading_ts"), F.desc("reading_id")],
    )
    pending_counts = (
        readings.filter(f"ts <= {as_of_literal} AND received_at > {as_of_literal}")
        .groupBy("zone_id")
        .agg(F.count_distinct("reading_id").alias("pending"))
    )
    permit_coverage = get_permit_coverage_at(
        permits,
        updates.filter(
            f"changed_at <= {as_of_literal} AND received_at <= {as_of_literal}"
        ),
        as_of,
    )
    available_pings = pings.filter(f"{is_available} AND worker_id IS NOT NULL").select(
        "ping_id", "ts", *PERMIT_KEYS
    )
    workers_by_zone = (
        first_per_key(available_pings, ["worker_id"], [F.desc("ts"), F.desc("ping_id")])
        .join(
            permit_coverage.withColumn("is_covered", F.lit(True)), PERMIT_KEYS, "left"
        )
        .groupBy("zone_id")
        .agg(
            F.expr("collect_list(worker_id) AS workers"),
            F.expr(
                "collect_list(IF(is_covered, NULL, worker_id)) AS uncovered_workers"
            ),
        )
    )
    return (
        zones.select("zone_id")
        .join(latest_readings, "zone_id", "left")
        .join(pending_counts, "zone_id", "left")
        .join(workers_by_zone, "zone_id", "left")
        .selectExpr(
            *latest_readings.columns,
            "coalesce(pending, 0) AS pending_readings",
            *(
                f"coalesce(sort_array({name}), array()) AS {name}"
                for name in ("workers", "uncovered_workers")
            ),
        )
    )
