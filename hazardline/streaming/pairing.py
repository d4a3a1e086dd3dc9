"""Streaming left join of the reading feed and the ping feed.

Spark's stream-stream join writes every row to the state store and later evicts it, with time and disk overhead far
beyond the row's size. Here the state holds only the one-minute windows that the watermark has not passed. Rows are
buffered in Parquet files, and each window is joined as a batch once it is finalized.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardline.analytics.dataset import TIME_ZONE_ID_KEYS
from hazardline.functions.clock import from_unix_micros, to_micros, time_bucket_start
from hazardline.operators import joins
from hazardline.operators.lookups import broadcast_if_small
from hazardline.session import scratch_scope
from hazardline.sources.workspace import Table
from hazardline.streaming.feeds import ON_TIME_PREDICATE, on_time, drop_heartbeats
from hazardline.streaming.jobs import StreamJob


def get_finalized_minutes(readings: DataFrame, pings: DataFrame) -> DataFrame:
    """Emit each ``minute`` and its on-time ``row_count`` once, after both feeds' watermarks have passed it."""
    left_df, right_df = (
        on_time(feed.select(feed.columns[0], "ts", "received_at"))
        for feed in (readings, pings)
    )
    minute_counts = (
        left_df.union(right_df)
        .groupBy(F.window("event_time", "1 minute"))
        .agg(F.expr("count(*) AS row_count"))
    )
    return minute_counts.select(
        from_unix_micros("unix_micros(window.start)").alias("minute"), "row_count"
    )


def append_joined_readings(
    readings: DataFrame,
    pings: DataFrame,
    finalized_minutes: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    job: StreamJob,
    table: str,
) -> None:
    """Left join on-time readings to on-time pings, apply ``transform`` and append the result to ``table``.

    ``finalized_minutes`` comes from ``get_finalized_minutes``. Rows are deduplicated before the join, so a replayed
    micro-batch can safely write to the buffer table ``waiting`` twice. Results are committed with their batch id.
    """
    buffer_table = job.table("waiting")
    output_table = job.table(table)
    sides = {
        name: drop_heartbeats(feed).filter(ON_TIME_PREDICATE).drop("received_at")
        for name, feed in {"reading": readings, "ping": pings}.items()
    }
    combined_df = finalized_minutes.withColumn("kind", F.lit("closed"))
    for name, side_df in sides.items():
        tagged_df = side_df.withColumns(
            {"minute": time_bucket_start("ts", 1), "kind": F.lit(name)}
        )
        combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
    # Spark pushes range filters down to Parquet for numeric columns, but not for TIMESTAMP_NTZ.
    combined_df = combined_df.withColumn("minute", to_micros("minute"))

    def split_sides(df: DataFrame) -> list[DataFrame]:
        return [
            df.filter(F.col("kind") == name).select(side_df.columns)
            for name, side_df in sides.items()
        ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buffer_table.replace(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")), partitions=()
        )
        if output_table.latest().get("batch") == batch_id:
            return
        # Read with the micro-batch's session, which has the job's shuffle partition count.
        buffered_df = Table(batch_df.sparkSession, buffer_table.path).read(
            entry=buffer_table.latest()
        )
        with scratch_scope(batch_df.sparkSession):
            minutes = broadcast_if_small(
                buffered_df.filter(f"kind = 'closed' AND batch = {batch_id}").select(
                    finalized_minutes.columns
                )
            )
            first_minute, last_minute = minutes.agg(
                F.min("minute"), F.max("minute")
            ).first()
            if last_minute is None and output_table.exists():
                return
            # Minutes are finalized in order, and a hot join key can only occur in a minute with a high row count.
            ready_df = buffered_df.filter(
                F.col("minute").between(first_minute, last_minute)
            )
            skew_candidates = ready_df.join(
                minutes.filter(f"row_count > {joins.ROWS_PER_SALT}"),
                "minute",
                "left_semi",
            )
            salted_join = joins.SaltedJoin.sample(
                TIME_ZONE_ID_KEYS, *split_sides(skew_candidates)
            )
            left_df, right_df = split_sides(ready_df)
            output_table.append(
                transform(
                    salted_join.reduced_join(
                        salted_join.distinct(left_df), salted_join.distinct(right_df)
                    )
                ),
                batch=batch_id,
            )
        if last_minute is not None:
            buffer_table.keep_folders_with(f"minute > {last_minute}")

    job.for_each_numbered_batch(combined_df, process_batch)
