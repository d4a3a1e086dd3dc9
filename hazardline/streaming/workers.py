"""Streaming jobs on the badge feed: permit checks, latest positions and notifications."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from hazardline.analytics.machines import aggregate_zone_maintenance
from hazardline.analytics.permits import PERMIT_KEYS, get_latest_permits, with_permit
from hazardline.analytics.workers import clean_pings
from hazardline.functions.clock import as_instant, from_unix_micros
from hazardline.functions.rules import FLAGS
from hazardline.functions.values import fill_defaults
from hazardline.operators.lookups import (
    cached,
    broadcast_if_small,
    materialize,
    prefilter_by_keys,
)
from hazardline.operators.merges import UpsertTable, insert_if_absent
from hazardline.schemas import ARRIVAL_TOLERANCE_MINUTES
from hazardline.streaming import throttle
from hazardline.streaming.feeds import (
    filter_out_of_tolerance,
    on_time,
    deduplicate_within_batches,
    drop_heartbeats,
)
from hazardline.streaming.jobs import StreamJob

# Pickle the state function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(throttle)

COOLDOWN_MINUTES = 30

# Spark builds several pandas DataFrames per state key, which costs far more than processing a worker's few
# violations. Workers therefore share keys, with enough keys that each remains a small part of its task.
GROUPS_PER_PARTITION = 16

# Number of candidate keys generated per group. Groups that no candidate hashes to share the null key.
_NAMES_PER_GROUP = 20

_MICROS_PER_MINUTE = 60_000_000


def check_permits(
    pings: DataFrame, permits: DataFrame, maintenance_logs: DataFrame, job: StreamJob
) -> StreamJob:
    """Append each ping without a valid permit to table ``violations`` exactly once, however late it arrives."""
    violations_table = job.table("violations", "ping_date")
    latest_permits = materialize(get_latest_permits(permits))
    maintenance = broadcast_if_small(aggregate_zone_maintenance(maintenance_logs))

    def process_batch(batch_df: DataFrame) -> None:
        enriched_df = with_permit(
            batch_df, prefilter_by_keys(latest_permits, batch_df, PERMIT_KEYS)
        )
        invalid_permit_df = enriched_df.where(FLAGS["invalid_permit"]).join(
            maintenance, "zone_id", "left"
        )
        violations = fill_defaults(invalid_permit_df, "maintenance_status").selectExpr(
            "ping_id",
            "ts",
            "worker_id",
            "zone_id",
            "permit_id",
            "permit_status",
            f"{FLAGS['restricted_entry']} AS unauthorized_entry",
            "maintenance_status",
            "date(ts) AS ping_date",
        )
        with cached(violations):
            insert_if_absent(violations_table, violations, "ping_id")

    job.for_each_batch(
        drop_heartbeats(pings).select(
            "ping_id", "ts", "worker_id", "zone_id", "entry_status"
        ),
        process_batch,
    )
    return job


def position_register(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.table("positions"), "worker_id", [F.desc("ts"), F.desc("ping_id")]
    )


def track_positions(pings: DataFrame, job: StreamJob) -> StreamJob:
    """Upsert each worker's latest ping into the job's ``position_register``. Older pings never replace newer ones."""
    valid_df = pings.dropna(subset=["ts", "worker_id"]).selectExpr(
        "worker_id",
        "ping_id",
        "worker_name",
        "* EXCEPT (worker_id, ping_id, worker_name, received_at)",
    )
    job.for_each_batch(clean_pings(valid_df), position_register(job).merge)
    return job


def notify_workers(pings: DataFrame, job: StreamJob) -> StreamJob:
    """Append PPE and restricted-entry violations to table ``outbox``, at most one per worker per cooldown period.

    Pings outside the arrival tolerance go to table ``set_aside``.
    """
    restricted_expr = f"{FLAGS['restricted_entry']} AS is_restricted"
    is_violation = "worker_id IS NOT NULL AND (is_restricted OR ppe_status != 'OK')"
    flagged_df = pings.selectExpr(
        "ping_id",
        "ts",
        "worker_id",
        "zone_id",
        "received_at",
        "ppe_status",
        restricted_expr,
    )
    violations = deduplicate_within_batches(
        on_time(flagged_df, is_violation).drop("ppe_status"), ["worker_id", "ts"]
    ).select(
        "worker_id",
        "event_time",
        F.unix_micros("event_time").alias("time"),
        F.unix_micros(as_instant("received_at")).alias("arrival"),
        "ping_id",
        "zone_id",
        "is_restricted",
    )
    notifications = (
        _with_worker_group(violations, job)
        .groupBy("worker_group")
        .applyInPandasWithState(
            partial(
                throttle.throttle,
                COOLDOWN_MINUTES * _MICROS_PER_MINUTE,
                ARRIVAL_TOLERANCE_MINUTES * _MICROS_PER_MINUTE,
            ),
            throttle.OUTPUT_SCHEMA,
            throttle.STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    cause = F.expr("IF(is_restricted, 'restricted_entry', 'ppe') AS cause")
    outbox = notifications.select(
        "ping_id", "worker_id", from_unix_micros("time").alias("ts"), "zone_id", cause
    )
    job.append(outbox, "outbox")
    job.append(filter_out_of_tolerance(pings), "set_aside")
    return job


def _with_worker_group(df: DataFrame, job: StreamJob) -> DataFrame:
    """Add ``worker_group``, a key that hashes to the same partition as its workers, so grouping adds no skew."""
    num_groups = GROUPS_PER_PARTITION * job.state_partitions()
    group_keys = (
        df.sparkSession.range(_NAMES_PER_GROUP * num_groups)
        .groupBy(F.expr(f"pmod(hash(string(id)), {num_groups}) AS slot"))
        .agg(F.expr("string(min(id)) AS worker_group"))
    )
    lookup_df = broadcast_if_small(job.snapshot("worker_groups", lambda: group_keys))
    return (
        df.selectExpr("*", f"pmod(hash(worker_id), {num_groups}) AS slot")
        .join(lookup_df, "slot", "left")
        .drop("slot")
    )
