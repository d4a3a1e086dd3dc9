"""Live feed helpers: stream readers, arrival tolerance filters, deduplication and heartbeats.

Stateful jobs (the join, the hourly counts, the notifications) expect a feed ordered by ``received_at`` and
emit a result once the watermark has passed it. An idle or finished feed advances its watermark with
heartbeats: rows with a null id, whose ``ts`` and ``received_at`` hold the current time.
"""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.functions.clock import as_instant
from hazardline.schemas import ARRIVAL_TOLERANCE_MINUTES, TABLE_SCHEMAS, to_ddl

ON_TIME_PREDICATE = f"coalesce(abs(ts - received_at) <= INTERVAL {ARRIVAL_TOLERANCE_MINUTES} MINUTES, false)"

# One on-time row may be early and the next late by the full tolerance. Twice the tolerance plus a second ensures
# that the watermark never drops an on-time row, and that lateness does not depend on micro-batch boundaries.
_WATERMARK_DELAY = f"{2 * ARRIVAL_TOLERANCE_MINUTES} minutes 1 second"

# A heartbeat this long after the last arrival flushes all pending results, including the last hourly window.
_CLOSING_DELAY = "INTERVAL 2 HOURS"

# A backlog is processed in micro-batches of this size, which also limits the rows a hot key sends to one task.
FILES_PER_BATCH = 200


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, oldest first, using the table's declared schema."""
    return (
        spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def send_heartbeat(
    spark: SparkSession, folder: str, table: str, time: datetime
) -> None:
    """Write a heartbeat signalling that everything received before ``time`` has been delivered."""
    _write_heartbeat(
        spark.range(1, numPartitions=1).selectExpr(f"TIMESTAMP_NTZ '{time}' AS time"),
        folder,
        table,
    )


def close_feed(spark: SparkSession, folder: str, table: str) -> None:
    """Write a final heartbeat marking the end of the feed, so that consumers flush all pending results."""
    df = drop_heartbeats(
        spark.read.schema(to_ddl(TABLE_SCHEMAS[table])).parquet(folder)
    )
    _write_heartbeat(
        df.selectExpr(f"max(received_at) + {_CLOSING_DELAY} AS time").dropna(),
        folder,
        table,
    )


def drop_heartbeats(feed: DataFrame) -> DataFrame:
    return feed.filter(f"{feed.columns[0]} IS NOT NULL")


def filter_out_of_tolerance(feed: DataFrame) -> DataFrame:
    return feed.filter(f"NOT {ON_TIME_PREDICATE}")


def on_time(feed: DataFrame, condition: str = "true") -> DataFrame:
    """Return on-time rows matching ``condition``, with an ``event_time`` watermark advanced by all on-time rows."""
    on_time_df = feed.filter(ON_TIME_PREDICATE).withColumn(
        "event_time", as_instant("ts")
    )
    watermarked_df = on_time_df.withWatermark("event_time", _WATERMARK_DELAY)
    # The event time is never null here. Referencing it prevents predicate pushdown below the watermark,
    # which would drop the heartbeats before they could advance it.
    return watermarked_df.filter(
        f"({feed.columns[0]} IS NOT NULL AND ({condition})) OR event_time IS NULL"
    )


def deduplicate_on_time(feed: DataFrame) -> DataFrame:
    """Apply ``on_time`` and drop redelivered rows. Ids stay in state only until the watermark passes them."""
    id_column = feed.columns[0]
    return on_time(
        deduplicate_within_batches(feed.filter(ON_TIME_PREDICATE), [id_column, "ts"])
    ).dropDuplicates([id_column, "event_time"])


def deduplicate_within_batches(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate each Arrow batch by ``keys``, keeping the row with the smallest id.

    Stateful operators have no partial aggregation, so a burst of duplicates would otherwise all reach one task.
    """
    id_column = feed.columns[0]

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (unsorted.sort_by(id_column) for unsorted in batches):
            indexed_keys = pa.table(
                {**{name: batch[name] for name in keys}, "place": np.arange(len(batch))}
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("place", "min")])["place_min"]
                .combine_chunks()
            )

    # Reusing the schema preserves the metadata that marks the watermark column, if there is one.
    return feed.mapInArrow(deduplicate, feed.schema)


def _write_heartbeat(times_df: DataFrame, folder: str, table: str) -> None:
    values = {"ts": F.col("time"), "received_at": F.col("time"), "zone_id": F.lit("")}
    heartbeat_df = times_df.select(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in TABLE_SCHEMAS[table].items()
        )
    )
    heartbeat_df.write.mode("append").parquet(folder)
