"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns. Stages tolerate dirty input: null and empty texts fail the quality rules and are
never sampled into the mixture, rows with a null or duplicate id are dropped by the first stage that compares
documents, and empty input produces no sequences.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardline.llm.corpus import staged_job
from hazardline.llm.quality import filter_by_quality
from hazardline.llm.queries import (
    build_balanced_mixture,
    build_packed_pieces,
    read_table,
)
from hazardline.llm.repeats import remove_repeats
from hazardline.llm.similarity import JaccardJoin


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return JaccardJoin().deduplicate(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes and drop any documents left empty."""
    return remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, without replacement, the largest mixture that meets the target domain and source weights."""
    labels = read_table(spark, sf_dir, "labels")
    return build_balanced_mixture(docs, labels, budget=None, max_rate=1.0).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return the pieces of each packed sequence, including token ids."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each output as Parquet and releasing it once the next is written."""

    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        docs = (
            staged_job(spark, partial(run_stages, upstream))
            if upstream
            else read_table(spark, sf_dir, "documents")
        )
        return stage(spark, docs, sf_dir)

    return staged_job(spark, partial(run_stages, STAGES))
