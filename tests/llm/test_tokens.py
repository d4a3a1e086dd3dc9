import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from hazardline.llm import token_counts, tokenization
from hazardline.llm.token_counts import count_tokens
from hazardline.llm.token_files import TokenPart, read_token_files, write_token_files
from hazardline.llm.tokenization import Encoder
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_same_rows, collect_records

# Synthetic fragments that produce error-prone token boundaries when concatenated.
FRAGMENTS = [
    *" \n\t\r'.,<|>!1aé日😀\x00\x1c\x85\xa0   　́",
    *[
        "  ",
        " ",
        "\n\n",
        "'ll",
        "'s",
        "'",
        "ll",
        "the",
        "The",
        "2024",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


def make_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, file_name):
    monkeypatch.setattr(tokenization, "_PORTION_BYTES", 5000)
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 30_000)
    encoder = Encoder.named(file_name)
    texts = make_edge_case_texts(5000, 30)
    expected = [
        encoder.library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [*tokens, 7] for tokens in expected
    ]
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_token_counts_match_full_text_counts(spark, file_name):
    texts = make_edge_case_texts(300, 600)
    tokenizer = Encoder.named(file_name).library
    actual_df = count_tokens(
        documents(spark, enumerate(texts)),
        Encoder.named(file_name),
        chunk_chars=70,
        overlap_chars=64,
    )
    expected_counts = [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert_same_rows(actual_df.select("doc_id", "n_tokens"), enumerate(expected_counts))


def test_shared_encoder_is_consistent_across_worker_tasks(spark, encoder):
    texts = make_edge_case_texts(400, 30)
    shared_encoder = encoder.shared(spark)

    def encode_batches(batches):
        for batch in batches:
            ids, offsets = shared_encoder.encode(batch["text"], end_id=7)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": np.split(ids.astype(np.int64), offsets[1:-1]),
                }
            )

    actual_df = (
        documents(spark, enumerate(texts))
        .repartition(40)
        .mapInArrow(encode_batches, "doc_id long, ids array<long>")
    )
    expected = [
        [*encoding.ids, 7]
        for encoding in encoder.library.encode_batch(texts, add_special_tokens=False)
    ]
    assert dict(actual_df.collect()) == dict(enumerate(expected))


def test_retries_only_misaligned_documents_with_larger_overlap(
    spark, encoder, library_ids, monkeypatch
):
    attempts = []
    original_encode = token_counts._encoded_chunks

    def encode_spy(texts, encoder, stride, overlap):
        attempts.append((overlap, sorted(row.doc_id for row in texts.collect())))
        return original_encode(texts, encoder, stride, overlap)

    monkeypatch.setattr(token_counts, "_encoded_chunks", encode_spy)
    texts = {
        1: generate_text(1, 400),
        2: f"{generate_text(2, 200)}{' ' * 300}{generate_text(3, 300)}",
        3: "ab" * 2000,
    }
    actual_df = count_tokens(
        documents(spark, texts), encoder, chunk_chars=100, overlap_chars=64
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, len(text.encode()), len(library_ids(text)))
            for doc_id, text in texts.items()
        ],
    )
    assert attempts == [(64, [1, 2, 3]), (512, [2, 3]), (4096, [3])]


def test_counts_tokens_for_edge_case_and_empty_corpora(
    odd_docs, no_docs, encoder, library_ids
):
    expected = [
        (doc_id, len(text.encode()), len(library_ids(text)))
        for doc_id, text in get_texts_by_id(make_edge_case_rows()).items()
    ]
    assert_same_rows(count_tokens(odd_docs, encoder), expected)
    assert count_tokens(no_docs, encoder).collect() == []


def test_token_files_round_trip(
    spark, odd_docs, encoder, library_ids, scattered, tmp_path
):
    folder = tmp_path / "token files"
    write_token_files(odd_docs, str(folder), encoder, end_id=0)
    expected = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in get_texts_by_id(make_edge_case_rows()).items()
    }
    flat_ids = [token for ids in expected.values() for token in ids]

    parts = collect_records(
        spark.read.parquet(str(folder / "parts")).orderBy("token_base")
    )
    assert len(parts) > 1
    assert (
        np.concatenate(
            [np.memmap(folder / f"{part['name']}.ids", "<u2", "r") for part in parts]
        ).tolist()
        == flat_ids
    )
    assert (
        TokenPart(folder.as_uri(), parts[-1]["name"], parts[-1]["id_type"])[-1].tolist()
        == expected[2**40]
    )

    # Simulate an orphaned file left by a lost task.
    (folder / "part-000001-lost.ids").write_bytes(b"\xff" * 7)
    actual = collect_records(read_token_files(spark, str(folder)).orderBy("start"))
    assert [row["doc_id"] for row in actual] == list(expected)
    for row in actual:
        stored_ids = flat_ids[row["start"] : row["start"] + row["n_tokens"]]
        assert (
            np.frombuffer(row["ids"], "<u4").tolist()
            == stored_ids
            == expected[row["doc_id"]]
        )
    with pytest.raises(AnalysisException):
        write_token_files(odd_docs, str(folder), encoder, end_id=0)


def test_token_files_support_large_ids_and_empty_corpora(
    spark, no_docs, encoder, tmp_path
):
    write_token_files(
        documents(spark, {1: ""}), str(tmp_path / "wide"), encoder, end_id=70_000
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "wide")),
        [(1, 0, 1, (70_000).to_bytes(4, "little"))],
    )
    write_token_files(no_docs, str(tmp_path / "empty"), encoder, end_id=0)
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
