"""Anomaly detection for sensor readings using an isolation forest.

Spark samples each tree's training rows from the full table, fits the trees in parallel and scores every row in Arrow
batches. The model size is fixed at about 0.5 MB regardless of the data size. If present, the ``copies`` column is
used as a frequency weight throughout.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.functions.tallies import count_if_expr, with_copies
from hazardline.models import isolation_trees
from hazardline.models.isolation_trees import (
    LeafLookupTables,
    expected_path_length,
    build_isolation_tree,
)
from hazardline.models.scaling import Scaling
from hazardline.models.splits import SEED, random_draw
from hazardline.operators.lookups import materialize_adaptive, broadcast_if_small
from hazardline.operators.ranks import exact_quantiles, locate_rank
from hazardline.schemas import MEASURES
from hazardline.session import run_concurrently
from hazardline.sources import files

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(isolation_trees)

NUM_TREES = 100
SAMPLES_PER_TREE = 256
CONTAMINATION = 0.06

# Expected number of times a heavy hitter (a highly duplicated row) appears in the sample used to detect it.
_SAMPLE_HITS = 40

_TREE_SCHEMA = (
    "tree int, columns array<int>, limits array<double>, lengths array<double>"
)


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """Isolation trees fitted on standardized measures. Rows with a raw score below ``threshold`` are anomalies."""

    scaling: Scaling
    trees: DataFrame
    tree_rows: int
    threshold: float | None = None

    @classmethod
    def fit(cls, df: DataFrame, seed: int = SEED) -> "IsolationForest":
        """Fit the forest. Every row must have all five measures, and the input is scanned several times."""
        measures_df = with_copies(df).select(*MEASURES, "copies")
        scaling, total_rows = run_concurrently(
            df.sparkSession,
            lambda: Scaling.fit(measures_df, MEASURES),
            lambda: _total(df),
        )
        rows_per_tree = min(SAMPLES_PER_TREE, total_rows)
        feature_columns = list(MEASURES)

        def fit_tree(key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
            tree_id = int(key[0])
            return pd.DataFrame(
                [
                    (
                        tree_id,
                        *build_isolation_tree(
                            sample_pdf[feature_columns].to_numpy(),
                            np.random.default_rng([seed, tree_id]),
                        ),
                    )
                ]
            )

        samples_df = scaling.apply(
            _sample_rows_per_tree(measures_df, total_rows, rows_per_tree, seed)
        )
        return cls(
            scaling,
            materialize_adaptive(
                samples_df.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA)
            ),
            rows_per_tree,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "IsolationForest":
        metadata = files.read_json(spark, f"{folder}/forest.json")
        trees_df = spark.read.schema(_TREE_SCHEMA).parquet(f"{folder}/trees")
        return cls(
            Scaling(**metadata["scaling"]),
            trees_df,
            metadata["tree_rows"],
            metadata["threshold"],
        )

    def save(self, folder: str) -> None:
        self.trees.coalesce(1).write.parquet(f"{folder}/trees")
        metadata = {
            "columns": MEASURES,
            "scaling": asdict(self.scaling),
            "tree_rows": self.tree_rows,
            "threshold": self.threshold,
        }
        files.write_json(self.trees.sparkSession, f"{folder}/forest.json", metadata)

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ranging from -1 (most anomalous) to 0.

        Every row must have all measures. Supports streaming DataFrames.
        """
        trees = self.trees.toArrow().sort_by("tree")
        leaf_tables = LeafLookupTables(
            *(
                np.array(trees[name].to_pylist())
                for name in ("columns", "limits", "lengths")
            )
        )
        expected_length = expected_path_length(self.tree_rows)

        @F.pandas_udf("double")
        def raw_score(*measures: pd.Series) -> pd.Series:
            path_lengths = leaf_tables.mean_path_lengths(np.column_stack(measures))
            return pd.Series(
                -np.exp2(-path_lengths / expected_length)
                if expected_length
                else np.full(len(path_lengths), -0.5)
            )

        return df.withColumn(
            "raw_score", raw_score(*map(F.expr, self.scaling.expressions().values()))
        )

    def calibrated(
        self, scored_df: DataFrame, contamination: float = CONTAMINATION
    ) -> "IsolationForest":
        """Return a copy with the threshold set to the exact ``contamination`` quantile of materialized raw scores."""
        quantile_df = exact_quantiles(
            scored_df, [], ["raw_score"], contamination, expected=(-1.0, 0.0)
        )
        return replace(self, threshold=quantile_df.first().raw_score)

    def with_verdict(self, scored_df: DataFrame) -> DataFrame:
        """Replace ``raw_score`` with ``anomaly_score`` (the raw score minus the threshold) and ``is_anomaly``."""
        shifted_df = scored_df.withColumn(
            "anomaly_score", F.col("raw_score") - F.lit(self.threshold)
        )
        return shifted_df.selectExpr(
            "* EXCEPT (raw_score)", "anomaly_score < 0 AS is_anomaly"
        )


def estimate_thresholds(
    scored_df: DataFrame,
    percents: Sequence[int] = range(1, 11),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate a raw score threshold for each contamination rate using histograms.

    The result includes the exact number of rows below, and at or below, each threshold.
    """
    scored_df = with_copies(scored_df).select("raw_score", "copies")
    exploded_df = scored_df.withColumn("percent", F.explode(F.lit(list(percents))))
    rank_tolerance = math.ceil(rank_error * _total(scored_df))
    bounds_df = locate_rank(
        exploded_df,
        ["percent"],
        ["raw_score"],
        "ceil(total * percent / 100)",
        (-1.0, 0.0),
        rank_tolerance,
    )
    thresholds = {
        row.percent: f"double('{row.raw_score_high!r}')" for row in bounds_df.collect()
    }
    structs_sql = ", ".join(
        f"struct({percent}, {count_if_expr()}, {threshold}, {count_if_expr(f'raw_score < {threshold}')}, {count_if_expr(f'raw_score <= {threshold}')})"
        for percent, threshold in (
            dict.fromkeys(percents, "double(NULL)") | thresholds
        ).items()
    )
    return scored_df.selectExpr(f"array({structs_sql}) AS cuts").selectExpr(
        "inline(cuts) AS (contamination_pct, total_rows, threshold, rows_below, rows_at_most)"
    )


def compute_rule_overlap(flagged_df: DataFrame) -> DataFrame:
    """Compute the anomaly rate per zone and ``risk_level``. A high rate at Low indicates anomalies the rules miss."""
    return (
        with_copies(flagged_df.where("zone_id IS NOT NULL"))
        .groupBy("zone_id", "risk_level")
        .agg(
            F.expr(f"{count_if_expr()} AS row_count"),
            F.expr(f"{count_if_expr('is_anomaly')} AS anomalies"),
        )
        .selectExpr("*", "anomalies / row_count AS anomaly_share")
    )


def _total(df: DataFrame) -> int:
    return with_copies(df).selectExpr(count_if_expr()).first()[0]


def _sample_rows_per_tree(
    measures_df: DataFrame, total_rows: int, rows_per_tree: int, seed: int
) -> DataFrame:
    """Sample ``rows_per_tree`` rows for each ``tree``, independently of the input's partitioning and order.

    The n rows with identical measures share one random draw d and get the sort keys d / n, (d + 1) / n and so on.
    The rows with the lowest keys form a pool that is shuffled and distributed across the trees. If the pool is too
    small, it is reused, but each tree still samples without replacement.
    """
    total_samples = NUM_TREES * rows_per_tree
    pool_size = max(1, min(total_samples, total_rows))
    max_sort_key = min(1.1 * pool_size / max(total_rows, 1), 1.0)
    return (
        _filter_sample_candidates(
            measures_df.withColumn("draw", random_draw(list(MEASURES), seed)),
            max_sort_key,
        )
        .groupBy(*MEASURES, "draw")
        .agg(F.sum("copies").alias("copies"))
        .where(f"draw < copies * {max_sort_key}D")
        .selectExpr(
            "*",
            f"explode(sequence(0L, ceil(copies * {max_sort_key}D - draw) - 1)) AS copy_no",
        )
        .orderBy(F.expr("(draw + copy_no) / copies"), *MEASURES)
        .limit(pool_size)
        .selectExpr(
            "*", "row_number() OVER (ORDER BY xxhash64(draw, copy_no)) AS place"
        )
        .selectExpr(
            "*",
            f"explode(sequence(place - 1, {total_samples - 1}, {pool_size})) AS seat",
        )
        .selectExpr(f"int(seat div {max(1, rows_per_tree)}) AS tree", *MEASURES)
        .repartition(
            min(NUM_TREES, measures_df.sparkSession.sparkContext.defaultParallelism),
            "tree",
        )
    )


def _filter_sample_candidates(df: DataFrame, max_sort_key: float) -> DataFrame:
    """Filter to rows that could get a sort key of at most ``max_sort_key``, before the table is aggregated.

    A candidate either has a low draw or is a heavy hitter, with enough duplicates to show up reliably in a small
    sample. Both the candidate set and that sample grow only with the square root of the table size.
    """
    heavy_hitter_threshold = math.sqrt(_SAMPLE_HITS / max_sort_key)
    hits = F.floor(
        F.col("copies") * (_SAMPLE_HITS / heavy_hitter_threshold) + F.rand(SEED)
    ).alias("hits")
    hit_counts_df = (
        df.select("draw", hits)
        .where("hits > 0")
        .groupBy("draw")
        .agg(F.sum("hits").alias("hits"))
    )
    heavy_hitters_df = broadcast_if_small(
        hit_counts_df.where(F.col("hits") >= _SAMPLE_HITS / 4)
    )
    return df.join(heavy_hitters_df, "draw", "left").where(
        f"hits IS NOT NULL OR draw < {heavy_hitter_threshold * max_sort_key}D"
    )
