"""Shared helpers for corpus operators: deduplication, hash partitioning and staging of intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.operators.lookups import materialize, materialize_job
from hazardline.session import session_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the minimum ``order_col`` for each id.

    Checks the ids for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    sort_key = F.struct(F.col("row")[order_col], F.col("row").cast("string"))
    nested_df = df.select(id_col, F.struct("*").alias("row"))
    return (
        nested_df.groupBy(id_col)
        .agg(F.min_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id. Null ids are dropped and null text becomes empty."""
    return deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "ifnull(text, '') AS text")
    )


def assign_hash_blocks(
    docs: DataFrame, block_bytes: int, keys: tuple[str, ...] = ("doc_id",)
) -> tuple[DataFrame, int]:
    """Hash documents into blocks of about ``block_bytes``. Return them with a ``block`` column, and the block count.

    Assignment depends only on a hash of the unique keys, so each block is a uniform sample of the corpus regardless
    of the table's layout, and no source or group of duplicates can cause skew.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1
    return with_block(docs, num_blocks, keys), num_blocks


def with_block(
    df: DataFrame, num_blocks: int, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    return df.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(num_blocks)))


def replace_text(docs: DataFrame, text: Column) -> list[Column]:
    """Project the columns of ``docs`` from the ``row`` struct, replacing ``text`` and updating any ``n_chars``."""
    row, types = F.col("row"), dict(docs.dtypes)
    updates = {"text": text}
    if "n_chars" in types:
        updates["n_chars"] = F.when(
            text != row.text, F.length(text).cast(types["n_chars"])
        ).otherwise(row.n_chars)
    return [updates.get(name, row[name]).alias(name) for name in docs.columns]


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def staged_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a multi-step job like ``staged``, keeping only its final result in scratch storage."""
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_job(spark, job)
