"""Tests for the predefined corpus queries and the pipeline, run against a provided corpus."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hazardline.llm import queries
from hazardline.llm.corpus import staged
from tests.llm.corpora import documents, replace_words, generate_text
from tests.llm.test_neighbours import brute_force_recall
from tests.llm.test_repeats import brute_force_spans
from tests.support import (
    assert_same_rows,
    get_data_folder,
    collect_records,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.quality_verdicts, queries.QUALITY_VERDICTS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["quality_verdicts", "near_duplicate_groups"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        actual = query(spark, folder)
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_nearest_neighbours_meet_recall_target(spark):
    folder = get_data_folder("sf0.1")
    vectors = np.array(
        pq.read_table(f"{folder}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        brute_force_recall(
            queries.nearest_neighbours(spark, folder),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.9
    )


def test_shuffled_shards_contain_every_document(spark, folder, docs):
    rows = collect_tuples(queries.shuffled_shards(spark, folder))
    assert sorted(16 * slot + shard for *_, shard, slot, _ in rows) == list(
        range(len(docs))
    )
    bytes_by_doc = {doc_id: row["text"].encode() for doc_id, row in docs.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in bytes_by_doc.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_token_queries_match_reference_tokenizer(spark, folder, docs, library_ids):
    tokens_by_doc = {doc_id: library_ids(row["text"]) for doc_id, row in docs.items()}
    expected_counts = [
        (doc_id, len(docs[doc_id]["text"].encode()), len(tokens), len(tokens) > 1024)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    assert_same_rows(queries.token_counts(spark, folder), expected_counts)

    offsets = accumulate(
        (len(tokens) + 1 for tokens in tokens_by_doc.values()), initial=0
    )
    expected_stored = [
        (doc_id, start, len(tokens) + 1, checksum([*tokens, 0]))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert_same_rows(queries.stored_tokens(spark, folder), expected_stored)

    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, digest, total, sequence_id, _, _ in collect_tuples(
        queries.packed_sequences(spark, folder)
    ):
        assert (
            digest == checksum([*tokens_by_doc[doc_id], 1][start : start + length])
            and total == len(tokens_by_doc[doc_id]) + 1
        )
        doc_lengths[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(tokens) + 1 for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_predicts_languages_of_held_out_documents(spark, folder, docs):
    predictions = collect_records(queries.predicted_languages(spark, folder))
    held_out = [row for row in predictions if row["held_out"]]
    assert len(predictions) == len(docs)
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out])
        >= 0.95
    )


def test_mixed_sources_upsample_low_resource_languages(spark, folder, docs):
    rows = collect_records(queries.mixed_sources(spark, folder))
    rates = {
        lang: np.mean([row["rate"] for row in rows if row["domain"] == lang])
        for lang in ("en", "es")
    }
    assert len(rows) == len(docs) and rates["en"] < 1 < rates["es"]
    expected_tokens = sum(row["n_tokens"] * row["rate"] for row in rows)
    assert expected_tokens == pytest.approx(
        sum(row["n_tokens"] for row in rows), rel=0.01
    )


def test_repeated_passages_match_brute_force(spark, folder, docs):
    texts = {doc_id: row["text"] for doc_id, row in docs.items()}
    spans, expected = brute_force_spans(texts), []
    for doc_id, text in texts.items():
        remaining_bytes = bytearray(text.encode())
        doc_spans = [span[1:] for span in spans if span[0] == doc_id]
        for start, stop in reversed(doc_spans):
            del remaining_bytes[start:stop]
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(doc_spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_cleaning_stages_remove_low_quality_text_duplicates_and_repeats(spark, folder):
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(5)}
    passage = generate_text(50, 55)
    dirty_texts = {
        10: "too short",
        11: clean_texts[0],
        12: replace_words(clean_texts[1], 2, 0),
        13: f"{generate_text(51, 90)}[{passage}]",
    }
    df = documents(
        spark,
        clean_texts
        | dirty_texts
        | {14: f"({passage}){generate_text(52, 90)}\nAll rights reserved."},
    )
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [{11, 12, 13, 14}, {13, 14}, {13, 14}]
    ):
        df = staged(stage(spark, df, folder))
        assert {row.doc_id for row in df.collect()} == clean_texts.keys() | expected_ids
    stripped_texts = {
        13: f"{generate_text(51, 90)}[]",
        14: f"(){generate_text(52, 90)}",
    }
    assert (
        dict(collect_tuples(df.select("doc_id", "text")))
        == clean_texts | stripped_texts
    )


def test_mixing_stage_keeps_all_documents_when_corpus_matches_target_weights(
    spark, folder
):
    unlabelled_df = documents(spark, {-i: generate_text(i, 20) for i in range(1, 101)})
    assert corpus_pipeline.mix_sources(spark, unlabelled_df, folder).count() == 100


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = staged(stage(spark, odd_docs, folder))
    assert result_df.count() > 0 and (
        name == "packing" or result_df.dtypes == odd_docs.dtypes
    )
    assert staged(stage(spark, no_docs, folder)).count() == 0


def test_pipeline_packs_complete_documents_without_duplicates(spark, folder, docs):
    pieces = collect_records(corpus_pipeline.run(spark, folder))
    doc_lengths = Counter()
    for piece in pieces:
        doc_lengths[piece["doc_id"]] += piece["length"]
    assert doc_lengths == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert (
        len({docs[doc_id]["text"] for doc_id in doc_lengths})
        == len(doc_lengths)
        > len(docs) / 4
    )
