from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hazardline.llm import neighbours
from hazardline.llm.neighbours import NeighbourIndex
from hazardline.llm.routing import partition_graph
from tests.llm.corpora import with_clashing_columns
from tests.support import assert_same_rows, collect_tuples


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows)
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int = 10
) -> float:
    """Return recall@k and check result counts, ordering and exact distances. Vector ids are row indices."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(collect_tuples(result_df)):
        results_by_query[query_id].append((score, vec_id))
        assert rank == len(results_by_query[query_id])
    assert list(results_by_query) == list(query_ids)
    for query_id, results in results_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert len(results) == k and results == sorted(results)
        assert all(
            score == pytest.approx(distances[vec_id], abs=1e-12)
            for score, vec_id in results
        )
        hits += len(
            {vec_id for _, vec_id in results}
            & set(np.argsort(distances, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_ring_graph_partitions_are_balanced_with_small_edge_cut():
    ring = (np.arange(400)[:, None] + np.arange(-4, 5)) % 400
    partition_ids = partition_graph(ring, 3, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [50] * 8
    assert (partition_ids[ring] != partition_ids[:, None]).mean() < 0.2


def test_clustered_vectors_meet_recall_target_with_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = (
        4 * rng.normal(size=(40, 16))[rng.integers(40, size=6000)]
        + rng.normal(size=(6000, 16))
    ).astype("f4")
    vector_df = make_vector_df(spark, enumerate(vectors))
    index = NeighbourIndex.build(vector_df, sample_rows=2048)
    assert index.sizes.sum() == 6000 and index.probes <= len(index.sizes) / 8
    assert (
        brute_force_recall(
            index.search(vector_df.filter("vec_id % 50 = 0")),
            vectors,
            range(0, 6000, 50),
        )
        >= 0.9
    )


def test_tiles_duplicate_vectors_and_breaks_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(1).normal(size=(1500, 8)).astype("f4")
    vectors[::3] = vectors[0]
    vector_df = make_vector_df(spark, enumerate(vectors))
    result_df = NeighbourIndex.build(vector_df).search(
        vector_df.filter("vec_id % 25 = 0")
    )
    assert brute_force_recall(result_df, vectors, range(0, 1500, 25)) >= 0.9
    assert_same_rows(
        result_df.filter("query_id = 0"),
        [(0, rank, 3 * rank, 0.0) for rank in range(1, 11)],
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_for_small_input(spark):
    valid_rows = [(1, [1, 0]), (1, [1, 0]), (2, [4, 4]), (3, [-2, 4])]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, np.nan], [-np.inf, 1]]
    invalid_rows = [(4, [1, 2, 3]), (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    vector_df = with_clashing_columns(make_vector_df(spark, valid_rows + invalid_rows))
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 6.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 6.0),
    ]
    index = NeighbourIndex.build(vector_df)
    assert_same_rows(index.search(vector_df), expected)
    assert index.search(vector_df.limit(0)).collect() == []
    for subset_df in (
        vector_df.limit(0),
        vector_df.filter("vec_id >= 10"),
        vector_df.filter("vec_id = 2"),
    ):
        result_df = NeighbourIndex.build(subset_df).search(subset_df)
        assert result_df.collect() == [] and [
            dtype for _, dtype in result_df.dtypes
        ] == ["bigint", "int", "bigint", "double"]
