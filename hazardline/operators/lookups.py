"""Helpers to materialize DataFrames for reuse and broadcast them based on measured size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.session import (
    new_scratch_path,
    get_scratch_root,
    scratch_scope,
    session_settings,
)

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 16 * 1024 * 1024


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Persist rows on the executors for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a new folder in shared scratch storage and read them back. The result survives executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, store its result like ``materialize`` and clean up its intermediate scratch data."""
    folder = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_back(job(), folder)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint rows. Unlike ``materialize``, this preserves their exact partitioning and order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_by_join_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Checkpoint rows partitioned and sorted by the join keys, so that a later join does not reshuffle them."""
    # Checkpointing an adaptive plan loses its output partitioning.
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpointed(rows.repartition(*keys).sortWithinPartitions(*keys))


def materialize_adaptive(rows: DataFrame) -> DataFrame:
    """Materialize a likely small result in memory if it fits the broadcast limits, otherwise in scratch storage."""
    local_df = _cache_if_small(rows)
    return materialize(rows) if local_df is None else local_df


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the small side of a join, and add a broadcast hint if it fits the broadcast limits.

    Spark estimates an aggregate's size from its input, so it would shuffle a whole fact table to join a few
    dozen zone totals. Results that exceed the limits fall back to a shuffle join.
    """
    materialized_df = materialize_adaptive(rows)
    return (
        F.broadcast(materialized_df) if materialized_df.isLocal() else materialized_df
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the rows whose keys appear in ``keys_df``. The semi join needs no shuffle if the keys can be broadcast."""
    return rows.join(
        broadcast_if_small(keys_df.select(*keys).distinct()), keys, "left_semi"
    )


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _cache_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect rows into a local DataFrame, or return None if they exceed the broadcast limits.

    An executor measures the first rows and sends the driver only a single null row if they exceed the limits.
    """
    within_byte_limit = (
        f"sum(octet_length(string(row))) OVER (PARTITION BY task) <= {BROADCAST_BYTES}"
    )
    arrow_table = (
        rows.limit(BROADCAST_ROWS + 1)
        .coalesce(1)
        .select(F.struct("*").cast(rows.schema.toNullable()).alias("row"))
        .selectExpr(
            "row",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS place",
        )
        .selectExpr(
            f"IF(count(*) OVER (PARTITION BY task) <= {BROADCAST_ROWS} AND {within_byte_limit}, row, NULL) AS row",
            "place",
        )
        .filter("row IS NOT NULL OR place = 0")
        .selectExpr("row.*", "row IS NULL")
        .toArrow()
    )
    if not arrow_table.num_rows:
        return rows.limit(0)
    if arrow_table.column(-1)[0].as_py():
        return None
    return rows.sparkSession.createDataFrame(
        arrow_table.remove_column(arrow_table.num_columns - 1), rows.schema
    )
