"""Approximate nearest neighbour search with learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier learns to route any
vector to them. Each vector is stored in its most probable partition. A query probes its top-ranked partitions and
reranks the candidates by exact distance. The probe count is calibrated by running a brute-force search for held-out
vectors against the full table and choosing the fewest probes that reach the target recall.

Input rows have an integer ``vec_id`` and an ``embedding``. A row is dropped if its id is null, or if its embedding
is null, is all zeros, contains a null or non-finite value, or does not have the most common dimension. Rows are
deduplicated by id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardline.llm.arrays import Values
from hazardline.llm.corpus import deduplicate_by_id, staged
from hazardline.llm.routing import Router, partition_graph
from hazardline.operators.ordering import top_n_per_key

# Maximum sizes of the training sample and of the held-out set used to measure recall.
SAMPLE_ROWS = 16_384
HELD_OUT_ROWS = 400
SAMPLE_ROWS_PER_PARTITION = 32
MAX_PARTITIONS = 256
GRAPH_DEGREE = 10
TARGET_RECALL = 0.97

# Target numbers of indexed vectors and queries that a task compares at a time, regardless of partition skew.
CELL_ROWS = 16_384
BLOCK_QUERIES = 16_384

_DISTANCES_PER_BATCH = 1 << 20
_CANDIDATE_SCHEMA = (
    "query_id long, vec_ids array<long>, scores array<double>, partitions array<long>"
)


@dataclass(frozen=True, eq=False)
class NeighbourIndex:
    """Indexed vectors with their ``partition``, the partition sizes, and the calibrated probe count and recall."""

    vectors: DataFrame
    router: Router | None
    sizes: np.ndarray
    k: int
    probes: int = 1
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int = 10,
        target_recall: float = TARGET_RECALL,
        sample_rows: int = SAMPLE_ROWS,
        max_partitions: int = MAX_PARTITIONS,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Build an index for top-``k`` search, learning the partitions from up to ``sample_rows`` vectors."""
        vectors = _filter_valid_vectors(df)
        modal_dim = (
            vectors.groupBy(F.size("embedding").alias("n"))
            .count()
            .orderBy(F.desc("count"), "n")
            .first()
        )
        if modal_dim is None:
            return cls(vectors, None, np.zeros(0), k)
        vectors = vectors.filter(F.size("embedding") == modal_dim.n)
        sampled = _sample_vectors(
            vectors, modal_dim["count"], sample_rows + HELD_OUT_ROWS, seed
        )
        n_held_out = min(HELD_OUT_ROWS, len(sampled) // 4)
        train_vectors = np.unique(
            _to_matrix(sampled["embedding"][n_held_out : n_held_out + sample_rows]),
            axis=0,
        )
        router = _train_router(
            df.sparkSession, train_vectors, max_partitions, np.random.default_rng(seed)
        )

        @F.arrow_udf("long")
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(router.home(_to_matrix(embeddings)))

        vectors = staged(vectors.withColumn("partition", assign_partition("embedding")))
        sizes = _count_partition_rows(vectors, router)
        if not n_held_out:
            return cls(vectors, router, sizes, k)
        required_probes = _count_required_probes(
            vectors, router, sampled.take(np.arange(n_held_out)), k
        )
        probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
        return cls(
            vectors, router, sizes, k, probes, float(np.mean(required_probes <= probes))
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the Euclidean distance. Ties are broken by the smaller id, and the query's own id is excluded.
        Additional partitions are probed until there are ``k`` candidates, so a query returns fewer results only if
        the index is too small.
        """
        if self.router is None:
            return self.vectors.selectExpr(
                "vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score"
            )
        routed = self._routed(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == self.router.dimensions
            )
        )
        return _merge_top_k(self._rerank(routed), self.k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _routed(self, queries: DataFrame) -> DataFrame:
        router = self.router
        sizes = self.sizes
        probes = self.probes
        k = self.k

        @F.arrow_udf("array<long>")
        def select_partitions(embeddings: pa.Array) -> pa.Array:
            ranking = router.ranking(_to_matrix(embeddings))
            min_probes = 1 + np.count_nonzero(
                np.cumsum(sizes[ranking], axis=1) <= k, axis=1
            )
            return pa.array(
                [row[: max(probes, n)] for row, n in zip(ranking, min_probes)],
                pa.list_(pa.int64()),
            )

        routes = staged(
            queries.withColumn("partitions", select_partitions("embedding"))
        )
        return routes.selectExpr(
            "vec_id", "embedding", "explode(partitions) AS partition"
        )

    def _rerank(self, routed: DataFrame) -> DataFrame:
        """Salt each partition into tiles of vector cells by query blocks, and run an exact search in each tile."""
        k, n_cells = self.k, self.sizes // CELL_ROWS + 1
        n_blocks = _count_partition_rows(routed, self.router) // BLOCK_QUERIES + 1

        def search_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
            return _find_nearest(queries, indexed, k)

        tile_key = ["partition", "cell", "block"]
        queries = routed.withColumn("block", _assign_salt(n_blocks)).withColumn(
            "cell", _explode_salts(n_cells)
        )
        indexed = self.vectors.withColumn("cell", _assign_salt(n_cells)).withColumn(
            "block", _explode_salts(n_blocks)
        )
        return (
            queries.groupBy(tile_key)
            .cogroup(indexed.groupBy(tile_key))
            .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = deduplicate_by_id(
        df.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id", "embedding"
    )
    return vectors.filter(f"{is_finite} AND exists(embedding, x -> x != 0)")


def _sample_vectors(
    vectors: DataFrame, total: int, n_samples: int, seed: int
) -> pa.Table:
    """Sample the rows with the lowest seeded hashes. A hash threshold prunes rows before the sort."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2**53
    return (
        vectors.filter(unit_hash < 2 * n_samples / total)
        .orderBy(unit_hash, "vec_id")
        .limit(n_samples)
        .toArrow()
    )


def _to_matrix(lists: Values) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def _count_partition_rows(df: DataFrame, router: Router) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )


def _assign_salt(counts: np.ndarray) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(counts)[F.col("partition")])


def _explode_salts(counts: np.ndarray) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(counts)[F.col("partition")] - 1))


def _train_router(
    spark: SparkSession,
    sample: np.ndarray,
    max_partitions: int,
    generator: np.random.Generator,
) -> Router:
    """Build the k-NN graph of the distinct sample vectors on the executors, partition it, and fit the router."""
    build_graph = partial(
        _build_knn_graph,
        spark.sparkContext.broadcast(sample),
        min(GRAPH_DEGREE + 1, len(sample)),
    )
    graph = (
        spark.range(len(sample))
        .mapInArrow(build_graph, "id long, nearest array<long>")
        .toArrow()
        .sort_by("id")
    )
    neighbours = _to_matrix(graph["nearest"]).astype(np.int64)
    levels = (
        max(
            min(len(sample) // SAMPLE_ROWS_PER_PARTITION, max_partitions), 1
        ).bit_length()
        - 1
    )
    return Router.fit(
        sample, partition_graph(neighbours, levels, generator)[neighbours], generator
    )


def _build_knn_graph(
    sample: Broadcast, degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``degree`` nearest neighbours of each sample index in ``batches``, including the vector itself."""
    vectors = sample.value
    half_sq_norms = (vectors**2).sum(axis=1) / 2
    step = max(_DISTANCES_PER_BATCH // len(vectors), 1)
    for nodes in (
        batch["id"][start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        dist_scores = half_sq_norms - vectors[nodes.to_numpy()] @ vectors.T
        yield pa.record_batch(
            {
                "id": nodes,
                "nearest": np.argpartition(dist_scores, degree - 1)[
                    :, :degree
                ].tolist(),
            }
        )


def _count_required_probes(
    vectors: DataFrame, router: Router, held_out: pa.Table, k: int
) -> np.ndarray:
    """Return the number of probes needed to find each ground-truth neighbour of the held-out vectors."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(held_out, batch, k).to_batches()

    exact_knn = _merge_top_k(
        vectors.mapInArrow(search_batches, _CANDIDATE_SCHEMA), k
    ).toArrow()
    ranks = np.argsort(router.ranking(_to_matrix(held_out["embedding"])), axis=1) + 1
    return ranks[
        pc.index_in(exact_knn["query_id"], held_out["vec_id"]).to_numpy(),
        exact_knn["partition"].to_numpy(),
    ]


def _merge_top_k(results: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a global top ``k``. Each task emits only its local top ``k``."""
    df = results.selectExpr(
        "query_id",
        "inline(arrays_zip(vec_ids, scores, partitions)) AS (vec_id, score, partition)",
    )
    return top_n_per_key(df, ["query_id"], ["score", "vec_id"], k, "rank")


def _find_nearest(
    queries: pa.Table, indexed: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours in ``indexed``.

    Candidates are prefiltered with a matrix product, using a tolerance for floating-point error.
    """
    queries = queries if len(indexed) else queries[:0]
    query_ids, ids, partitions = (
        c.to_numpy()
        for c in (queries["vec_id"], indexed["vec_id"], indexed["partition"])
    )
    neighbour_indices, scores = [], []
    if len(queries):
        query_vectors = _to_matrix(queries["embedding"])
        vectors = _to_matrix(indexed["embedding"])
        sq_norms = (vectors**2).sum(axis=1)
        step = max(_DISTANCES_PER_BATCH // len(vectors), 1)
        rtol = 4 * vectors.shape[1] * np.finfo(float).eps
        kth = min(k, len(vectors) - 1)
        for start in range(0, len(query_vectors), step):
            batch = query_vectors[start : start + step]
            sq_norm_sums = sq_norms + (batch**2).sum(axis=1, keepdims=True)
            approx_sq_dists = sq_norm_sums - 2 * batch @ vectors.T
            tolerance = rtol * sq_norm_sums
            prune_mask = (
                approx_sq_dists - tolerance
                > np.partition(approx_sq_dists + tolerance, kth)[:, kth, None]
            )
            for query_id, query_vector, is_pruned in zip(
                query_ids[start:], batch, prune_mask
            ):
                candidates = np.flatnonzero(~is_pruned)
                candidates = candidates[ids[candidates] != query_id]
                distances = np.sqrt(
                    ((vectors[candidates] - query_vector) ** 2).sum(axis=1)
                )
                top_k = np.lexsort((ids[candidates], distances))[:k]
                neighbour_indices.append(candidates[top_k])
                scores.append(distances[top_k])
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": pa.array(
                [ids[indices] for indices in neighbour_indices], pa.list_(pa.int64())
            ),
            "scores": pa.array(scores, pa.list_(pa.float64())),
            "partitions": pa.array(
                [partitions[indices] for indices in neighbour_indices],
                pa.list_(pa.int64()),
            ),
        }
    )
