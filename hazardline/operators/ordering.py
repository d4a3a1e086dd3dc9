"""Top-N selection and row numbering that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardline.operators.lookups import broadcast_if_small, materialize

# Maximum number of duplicates of one row that a single task explodes.
COPIES_PER_TASK = 50_000

SortOrder = Sequence[Column | str]


def top_n(
    df: DataFrame, order_by: SortOrder, limit: int, name: str = "row_no"
) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1. Null keys form their own group.

    For limits below 1,000, Spark truncates every group in each task before the shuffle (a partial
    ``WindowGroupLimit``), so hot keys are reduced map-side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefixed_keys(keys)).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).filter(f"{name} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def hash_prefixed_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prefix the grouping keys with their hash. This leaves the groups unchanged and has two benefits.

    Sorts compare one number instead of IDs with long common prefixes. A downstream join on the same keys also
    gets its own shuffle on this side, which adaptive query execution needs in order to split a hot key.
    """
    return [F.xxhash64(*keys), *keys]


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given order to a DataFrame of any size, restarting for each non-null key.

    Rows are range-partitioned and sorted, then each partition is offset by the row counts of the preceding ones.
    """
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last_place"))
        .select(
            *keys,
            "_range",
            (F.sum("size").over(cumulative_window) - F.col("last_place")).alias(
                "_offset"
            ),
        )
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets), [*keys, "_range"])
    return joined_df.selectExpr(*df.columns, f"_place + _offset AS {name}")


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``copies``."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def explode_duplicates(counts_df: DataFrame) -> DataFrame:
    """Expand each row into ``copies`` rows, made unique by a 1-based ``copy_no`` that is independent of input order.

    Heavily duplicated rows are exploded in chunks across many tasks. ``counts_df`` is read twice.
    """
    columns = [name for name in counts_df.columns if name != "copies"]
    single_chunk_df = counts_df.filter(f"copies <= {COPIES_PER_TASK}").selectExpr(
        "*", "1L AS _from"
    )
    multi_chunk_df = (
        counts_df.filter(f"copies > {COPIES_PER_TASK}")
        .selectExpr("*", f"explode(sequence(1L, copies, {COPIES_PER_TASK}L)) AS _from")
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism, "_from", *columns
        )
    )
    copy_numbers = f"sequence(_from, least(_from + {COPIES_PER_TASK - 1}, copies))"
    return single_chunk_df.union(multi_chunk_df).selectExpr(
        *columns, f"explode({copy_numbers}) AS copy_no"
    )
