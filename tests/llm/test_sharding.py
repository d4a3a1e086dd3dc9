from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from hazardline.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpora import make_edge_case_rows
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    positions = permutation.positions(range(size))
    assert sorted(positions) == list(range(size))
    assert permutation.row_numbers(positions).tolist() == list(range(size))


def test_permutation_is_uncorrelated_across_adjacent_rows_and_seeds():
    first, second = (
        FeistelPermutation(20_000, seed).positions(range(20_000)) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [first, second, np.roll(first, 1), np.arange(20_000)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(10**15)
    row_numbers = [0, 10**15 - 1, 123_456_789_012]
    assert (
        permutation.row_numbers(permutation.positions(row_numbers)).tolist()
        == row_numbers
    )
    with pytest.raises(ValueError):
        permutation.positions([10**15])


def test_assigns_shards_by_row_number_regardless_of_partitioning(spark, scattered):
    df = spark.range(1003).selectExpr("id * 7 AS doc_id")
    positions = FeistelPermutation(1003, seed=5).positions(range(1003)).tolist()
    expected = [
        (7 * row_number, row_number, position % 16, position // 16)
        for row_number, position in enumerate(positions)
    ]
    assert_same_rows(assign_shards(df, 16, seed=5), expected)
    assert_same_rows(assign_shards(df.repartition(3), 16, seed=5), expected)


def test_assigns_unique_shard_slot_to_each_edge_case_row(odd_docs, no_docs):
    slots = defaultdict(list)
    for row in collect_records(assign_shards(odd_docs, 3)):
        assert row["position"] == row["odd.name"] == "extra"
        slots[row["shard"]].append(row["slot"])
    assert [sorted(slots[shard]) for shard in range(3)] == [
        list(range(len(make_edge_case_rows()[n::3]))) for n in range(3)
    ]
    assert assign_shards(no_docs, 3).collect() == []


def test_written_shards_are_in_slot_order(spark, scattered, tmp_path):
    write_shards(spark.range(500).toDF("doc_id"), str(tmp_path / "shards"), 2)
    for shard in range(2):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(250))
