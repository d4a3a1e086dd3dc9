"""Worker-level analytics: positions, compliance, exposure and geofencing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.functions.clock import time_bucket_index
from hazardline.functions.geo import distance_m, to_cartesian
from hazardline.functions.rules import (
    INVALID_PERMIT,
    PPE_VIOLATION,
    RESTRICTED_ENTRY,
    RULE_ALERT,
    found,
    rule_alerts,
    with_score,
)
from hazardline.functions.tallies import count_if_expr, with_copies
from hazardline.functions.values import fill_defaults, nan_to_null
from hazardline.operators.lookups import broadcast_if_small
from hazardline.operators.ordering import first_per_key
from hazardline.schemas import HIGH_RISK_ZONES, UNKNOWN_WORKER

# Session gap: an episode ends after two reading intervals without an alert.
EPISODE_GAP_MINUTES = 10

BADGE_STATUSES = ("ppe_status", "risk_zone", "entry_status")
POSITION_COLUMNS = (
    "worker_id",
    "worker_name",
    "ts",
    "zone_id",
    "latitude",
    "longitude",
    *BADGE_STATUSES,
)

# Dataset columns required by the latest positions, and by the profiles and episodes, respectively.
POSITION_INPUTS = ("reading_id", "ping_id", *POSITION_COLUMNS)
EXPOSURE_INPUTS = ("ts", "zone_id", "worker_id", "findings", "copies")

_KNOWN_WORKER = f"worker_id != '{UNKNOWN_WORKER}'"


def clean_pings(pings: DataFrame) -> DataFrame:
    """Replace NaN coordinates with null and fill missing statuses with no-risk defaults."""
    return fill_defaults(nan_to_null(pings), *BADGE_STATUSES)


def get_latest_positions(dataset: DataFrame) -> DataFrame:
    """Return the latest dataset row for each worker. All unknown workers count as one."""
    newest_first = [F.desc("ts"), F.desc("reading_id"), F.desc("ping_id")]
    return first_per_key(
        dataset.filter("ts IS NOT NULL"), ["worker_id"], newest_first
    ).select(*POSITION_COLUMNS)


def build_compliance_profiles(dataset: DataFrame) -> DataFrame:
    """Aggregate violations and risk exposure for each known worker, pre-aggregating by zone."""
    count_conditions = {
        "ppe_violations": found(PPE_VIOLATION),
        "permit_violations": found(INVALID_PERMIT),
        "unauthorized_entries": found(RESTRICTED_ENTRY, INVALID_PERMIT),
        "alerts": RULE_ALERT,
    }
    zone_agg_exprs = [
        f"{count_if_expr()} AS observations",
        *(
            f"{count_if_expr(condition)} AS {name}"
            for name, condition in count_conditions.items()
        ),
        "sum(risk_score * copies) AS points",
        f"max(IF({RULE_ALERT}, ts, NULL)) AS last_alert_at",
    ]
    worker_agg_exprs = [
        "sum(observations) AS observations",
        "count(zone_id) AS zones_visited",
        *(f"sum({name}) AS {name}" for name in count_conditions),
        "sum(points) / sum(observations) AS mean_score",
        "min(IF(alerts > 0, struct(-alerts, zone_id), NULL)).zone_id AS top_alert_zone",
        "max(last_alert_at) AS last_alert_at",
    ]
    return (
        with_score(with_copies(dataset.filter(_KNOWN_WORKER)))
        .groupBy("worker_id", "zone_id")
        .agg(*map(F.expr, zone_agg_exprs))
        .groupBy("worker_id")
        .agg(*map(F.expr, worker_agg_exprs))
    )


def sessionize_exposures(
    dataset: DataFrame, gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Sessionize each known worker's rule alerts into episodes, splitting on gaps longer than ``gap_minutes``.

    Such a gap cannot fit inside a time bucket of that length, so alerts are pre-aggregated by bucket and zone.
    Each worker's window partition then scales with the time range rather than the number of alerts.
    """
    bucket_agg_exprs = [
        "min(ts) AS since",
        "max(ts) AS until",
        f"{count_if_expr()} AS alerts",
        "max(risk_score) AS peak",
    ]
    buckets_df = (
        rule_alerts(with_copies(dataset.filter(_KNOWN_WORKER)))
        .groupBy("worker_id", time_bucket_index("ts", gap_minutes), "zone_id")
        .agg(*map(F.expr, bucket_agg_exprs))
    )
    worker_window = "PARTITION BY worker_id ORDER BY since, zone_id"
    previous_alert_ts = f"max(until) OVER ({worker_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    episode_agg_exprs = [
        "min(since) AS started_at",
        "max(until) AS ended_at",
        "sum(alerts) AS alerts",
        "count(DISTINCT zone_id) AS zones",
        "max(peak) AS peak_score",
    ]
    return (
        buckets_df.selectExpr(
            "*",
            f"since > {previous_alert_ts} + INTERVAL {gap_minutes} MINUTES AS after_gap",
        )
        .selectExpr(
            "*",
            f"count_if(after_gap) OVER ({worker_window} ROWS UNBOUNDED PRECEDING) AS episode",
        )
        .groupBy("worker_id", "episode")
        .agg(*map(F.expr, episode_agg_exprs))
        .drop("episode")
    )


def geofence_alerts(pings: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pings that are outside their badged zone's geofence but inside another zone's.

    Most pings are inside their badged zone and are filtered out first. The rest are joined to zones on a
    spatial grid cell, which avoids a cross join of pings and zones.
    """
    geofences_df = zones.selectExpr(
        "zone_id",
        "latitude AS centre_latitude",
        "longitude AS centre_longitude",
        "radius_m",
    )
    distance = distance_m(
        "latitude", "longitude", "centre_latitude", "centre_longitude"
    )
    ping_columns = ("ping_id", "ts", "worker_id", "zone_id")
    out_of_zone_df = (
        pings.filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
        .join(broadcast_if_small(geofences_df), "zone_id", "left")
        .filter(F.col("radius_m").isNull() | (distance > F.col("radius_m")))
        .select(*ping_columns, "latitude", "longitude")
    )

    # A chord is shorter than its arc, so a geofence fits in a bounding cube of its own diameter: at most eight cells.
    padded_radius = F.abs("radius_m") + 1
    cell_size_m = 2 * (geofences_df.agg(F.max(padded_radius)).first()[0] or 1)
    zone_cells_df = geofences_df.withColumnRenamed("zone_id", "located_zone")
    for axis, centre in to_cartesian("centre_latitude", "centre_longitude").items():
        cells = F.sequence(
            F.floor((centre - padded_radius) / cell_size_m),
            F.floor((centre + padded_radius) / cell_size_m),
        )
        zone_cells_df = zone_cells_df.withColumn(axis, F.explode(cells))
    ping_cell = {
        axis: F.floor(coord / cell_size_m)
        for axis, coord in to_cartesian("latitude", "longitude").items()
    }

    return (
        out_of_zone_df.withColumns(ping_cell)
        .join(broadcast_if_small(zone_cells_df), list(ping_cell))
        .withColumn("distance_m", distance)
        .filter("distance_m <= radius_m")
        .groupBy(*ping_columns)
        .agg(F.expr("min(struct(distance_m, located_zone)) AS nearest"))
        .selectExpr(
            *ping_columns,
            "nearest.located_zone",
            "nearest.distance_m",
            f"nearest.located_zone IN {HIGH_RISK_ZONES} AS is_high_risk",
        )
    )
