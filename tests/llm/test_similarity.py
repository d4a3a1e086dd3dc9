import random
import re
from itertools import combinations

import numpy as np
import pytest

from hazardline.llm import shingles, similarity
from hazardline.llm.components import connected_components
from hazardline.llm.similarity import AdaptivePrefixes, JaccardJoin
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def shingle_set(text: str, size: int = 5) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int = 75
) -> list[tuple]:
    return [
        (left_id, right_id, len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_component_roots(nodes, edges: list[tuple]) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(texts: dict[int, str], join: JaccardJoin) -> list[tuple]:
    shingle_sets = {
        doc_id: shingle_set(text, join.words) for doc_id, text in texts.items()
    }
    roots = find_component_roots(
        shingle_sets, brute_force_similar_pairs(shingle_sets, join.percent)
    )
    return [(doc_id, len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()]


def make_near_threshold_texts() -> dict[int, str]:
    """Generate clusters of edited, truncated and shifted texts with similarities on both sides of the threshold."""
    rng = random.Random(0)
    texts = ["Short TEXT", "short\ttext ", "short text two", "É", "é"]
    for cluster_id in range(12):
        base_text = generate_text(cluster_id, rng.randrange(20, 160))
        words = base_text.split(" ")
        texts += [
            replace_words(base_text, rng.randrange(4), seed) for seed in range(12)
        ]
        texts += [
            " ".join(
                words[rng.randrange(8) : len(words) * rng.randrange(60, 101) // 100]
            )
            for _ in range(10)
        ]
    chain_words = generate_text(99, 200).split(" ")
    texts += [
        " ".join(chain_words[start : start + 74]) for start in (0, 10, 20, 30, 41, 51)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(5, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(percent=90, words=2, max_matches=3)]
)
def test_components_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(similarity, "MATCHES_AT_ONCE", 50)
    texts = make_near_threshold_texts()
    assert_same_rows(
        join.components(documents(spark, texts)), brute_force_components(texts, join)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_threshold_texts()
    set_ids = {shingle_set(text): doc_id for doc_id, text in reversed(texts.items())}
    edges_df, members_df = JaccardJoin().links(documents(spark, texts))
    assert_same_rows(
        edges_df,
        brute_force_similar_pairs(
            {doc_id: doc_shingles for doc_shingles, doc_id in set_ids.items()}
        ),
    )
    assert_same_rows(
        members_df.drop("n_shingles"),
        [(doc_id, set_ids[shingle_set(text)]) for doc_id, text in texts.items()],
    )


def test_prefix_extends_while_next_shingles_are_rare():
    prefixes = AdaptivePrefixes(percent=75, max_matches=8)
    assert prefixes.choose_matches(400, np.full(400, 2)) == (8, 108)
    assert prefixes.choose_matches(400, np.repeat([2, 10_000], [103, 297])) == (3, 103)
    assert prefixes.choose_matches(400, np.repeat([2, 10_000], [101, 299])) == (1, 101)
    assert prefixes.choose_matches(1, np.array([5])) == (1, 1)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(self, matches, sets):
        candidate_counts.append(
            matches.selectExpr("doc_id", "explode(partners.doc_id)").distinct().count()
        )
        return original_verified(self, matches, sets)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_text = generate_text(1, 150)
    texts = {
        seed: replace_words(base_text, 3, seed) for seed in range(1500)
    } | dict.fromkeys(range(1500, 2500), base_text)
    assert collect_tuples(
        JaccardJoin()
        .components(documents(spark, texts))
        .groupBy("component_id")
        .count()
    ) == [(0, 2500)]
    assert sum(candidate_counts) < 10 * 1500


def test_deduplicate_keeps_one_edge_case_row_per_component(odd_docs, no_docs):
    texts = get_texts_by_id(make_edge_case_rows())
    deduplicated_df = JaccardJoin().deduplicate(odd_docs)
    roots = {root for _, _, root in brute_force_components(texts, JaccardJoin())}
    assert (
        deduplicated_df.dtypes == odd_docs.dtypes
        and {0, 1, 2, 8} <= roots
        and 9 not in roots
    )
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "ifnull(text, '')"),
        [(root, texts[root]) for root in roots],
    )
    assert JaccardJoin().components(no_docs).collect() == []


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )
