import random
from collections import Counter

import pytest

from hazardline.llm import repeats
from hazardline.llm.repeats import (
    strip_repeated_bytes,
    remove_repeats,
    find_repeated_spans,
)
from hazardline.llm.suffix_samples import SuffixSampler
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_same_rows, collect_records


def brute_force_spans(texts: dict[int, str], window: int = 200) -> list[tuple]:
    def get_byte_ngrams(text: str) -> list[bytes]:
        data = text.encode()
        return [data[start : start + window] for start in range(len(data) - window + 1)]

    counts = Counter(
        ngram for text in texts.values() for ngram in get_byte_ngrams(text)
    )
    spans = []
    for doc_id, text in texts.items():
        for start in (
            start
            for start, ngram in enumerate(get_byte_ngrams(text))
            if counts[ngram] > 1
        ):
            extends_last_span = (
                spans and spans[-1][0] == doc_id and spans[-1][2] >= start
            )
            spans.append(
                (doc_id, spans.pop()[1] if extends_last_span else start, start + window)
            )
    return spans


def make_overlapping_texts(window: int) -> dict[int, str]:
    """Generate near-duplicates, periodic texts and shared substrings just below, at and above the window size."""
    rng = random.Random(window)
    base_text = generate_text(0, 3 * window, "abcdefgh")
    texts = [
        base_text,
        base_text[: window - 1],
        base_text[-window:],
        *(replace_words(base_text, 12, seed) for seed in range(2)),
    ]
    texts += [
        base_text[start:][: rng.randrange(window, 4 * window)]
        for start in rng.choices(range(5 * window), k=9)
    ]
    texts += [generate_text(77, window)] * 3
    for seed in range(1, 60):
        shared = generate_text(1000 + seed, window, "abcdefgh")[
            : window + rng.randint(-3, 3)
        ]
        texts += [
            f"{generate_text(seed, rng.randrange(9))}{delimiter}{shared}{delimiter}{generate_text(-seed, seed % 7)}"
            for delimiter in "[]"
        ]
    for period in (1, 2, 3, 7, window // 3, window):
        for extra_length in (-1, 0, 30):
            pattern = "".join(chr(rng.randrange(33, 91)) for _ in range(period))
            texts.append(
                f"é{(pattern * 3 * window)[: window + period + extra_length]}ö"
            )
    texts += ["".join(rng.choices("ab", [30, 1], k=3 * window)) for _ in range(8)]
    return dict(enumerate(texts))


@pytest.mark.parametrize(("window", "seed"), [(200, None), (61, 7), (23, 11)])
def test_spans_match_brute_force(spark, scattered, monkeypatch, window, seed):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 10_000)
    texts = make_overlapping_texts(window)
    assert_same_rows(
        find_repeated_spans(documents(spark, texts), window, seed),
        brute_force_spans(texts, window),
    )


def test_resolves_shared_substring_just_below_window_size_across_batches(
    spark, scattered
):
    shared = generate_text(1, 60, "abcdefgh")[:197]
    texts = {i: f"{i:03d}{shared}{i * 7 % 400:03d}" for i in range(400)}
    texts |= {400 + i: f"{chr(0x4E00 + i)}{shared}{chr(65 + i)}yz" for i in range(26)}
    assert_same_rows(
        find_repeated_spans(documents(spark, texts)), brute_force_spans(texts)
    )


def test_prunes_duplicates_before_prefix_doubling_regardless_of_position(
    spark, scattered
):
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id % 7)} {generate_text(doc_id // 2, 900)}"
        for doc_id in range(20)
    }
    seeds_df = repeats.staged(
        repeats._rank_seeds(
            documents(spark, texts).repartition(7), SuffixSampler(200, 50)
        )
    )
    assert seeds_df.filter("rank IS NOT NULL").count() < 0.15 * seeds_df.count()


def test_hot_key_is_split_across_partitions_with_single_rank(spark, scattered):
    skewed_df = spark.range(5000).selectExpr(
        "if(id % 10 = 0, id, -1) AS seed", "id AS doc_id", "0 AS offset"
    )
    ranked_df = repeats._merge_boundary_ranks(
        repeats.staged(repeats._sort_and_rank(skewed_df, ["seed"]))
    )
    hot_key_rows = [row for row in collect_records(ranked_df) if row["doc_id"] % 10]
    assert len(hot_key_rows) == 4500 and len({row["rank"] for row in hot_key_rows}) == 1
    assert (
        max(
            Counter(row["batch"] >> repeats._RANK_BITS for row in hot_key_rows).values()
        )
        < 1500
    )


def test_preserves_bytes_outside_repeated_spans_in_edge_case_rows(odd_docs, no_docs):
    texts = get_texts_by_id(make_edge_case_rows())
    remaining_bytes = {
        doc_id: bytearray(text.encode()) for doc_id, text in texts.items()
    }
    for doc_id, start, stop in reversed(brute_force_spans(texts)):
        del remaining_bytes[doc_id][start:stop]
    expected = [
        (doc_id, len(text.encode()), bytes(remaining_bytes[doc_id]))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(strip_repeated_bytes(odd_docs).drop("spans"), expected)
    assert strip_repeated_bytes(no_docs).collect() == []


def test_remove_repeats_leaves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(1, 60)
    docs = documents(
        spark,
        {
            1: f"one{passage}é!",
            2: f"two{passage}è?",
            3: f" {passage}",
            4: None,
            5: "clean",
        },
    )
    expected = [(1, "one!", 4), (2, "two?", 4), (4, None, None), (5, "clean", 5)]
    assert_same_rows(remove_repeats(docs).select("doc_id", "text", "n_chars"), expected)
