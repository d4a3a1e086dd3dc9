from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardline.llm.packing import Packer, assemble_sequences, pack_documents
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_texts_by_id,
)
from tests.support import assert_same_rows, collect_records


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), max_size=40))
def test_packs_each_token_once_into_fewest_sequences(lengths):
    sequence_lengths, tokens = defaultdict(int), []
    for sequence_id, offset, doc_index, start, length in Packer(capacity=16).place(
        lengths
    ):
        assert offset == sequence_lengths[sequence_id] and 0 < length <= 16 - offset
        sequence_lengths[sequence_id] += length
        tokens += [(doc_index, position) for position in range(start, start + length)]
    assert sorted(tokens) == [
        (doc_index, position)
        for doc_index, size in enumerate(lengths)
        for position in range(size)
    ]
    assert len(sequence_lengths) == -(-sum(lengths) // 16)


def test_assigns_document_by_lowest_cost_rather_than_free_capacity():
    def get_last_doc_sequence_id(packer: Packer) -> int:
        return next(
            sequence_id
            for sequence_id, _, doc_index, _, _ in packer.place([7, 4, 4, 2])
            if doc_index == 3
        )

    assert get_last_doc_sequence_id(Packer(capacity=10, break_even=1)) == 1
    assert get_last_doc_sequence_id(Packer(capacity=10, break_even=1e9)) == 0


def test_balances_costs_better_than_first_fit_decreasing():
    packer = Packer()
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.5, 0.8, 1500)
        .astype(int)
        .clip(1, 2048)
        .tolist()
    )
    bins = []
    for length in sorted(lengths, reverse=True):
        first_fit = next(
            (
                bin_lengths
                for bin_lengths in bins
                if sum(bin_lengths) + length <= packer.capacity
            ),
            None,
        )
        bins.append([length]) if first_fit is None else first_fit.append(length)
    placements = packer.place(lengths)
    cost_std = np.bincount(placements[:, 0], packer.cost(placements[:, 4])).std()
    assert cost_std < 0.9 * np.std(
        [sum(map(packer.cost, bin_lengths)) for bin_lengths in bins]
    )


def test_pieces_and_sequences_preserve_token_ids_of_edge_case_rows(
    odd_docs, no_docs, encoder, library_ids
):
    packer = Packer(capacity=256)
    pieces = pack_documents(odd_docs, encoder, 1, packer, pool_bytes=30_000)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(pieces, 99_999, packer))
    }
    reconstructed = defaultdict(list)
    for piece in collect_records(pieces.orderBy("start")):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")[
            piece["offset"] :
        ][: piece["length"]]
        assert token_ids.tobytes() == piece["ids"] and piece["start"] == len(
            reconstructed[piece["doc_id"]]
        )
        reconstructed[piece["doc_id"]] += token_ids.tolist()
    assert reconstructed == {
        doc_id: [*library_ids(text), 1]
        for doc_id, text in get_texts_by_id(make_edge_case_rows()).items()
    }
    for row in sequences.values():
        num_tokens = sum(row["lengths"])
        assert np.frombuffer(row["ids"], "<u4")[num_tokens:].tolist() == [99_999] * (
            256 - num_tokens
        )
    assert pack_documents(no_docs, encoder, 1).collect() == []


def test_packs_requested_copies_regardless_of_partitioning(spark, encoder):
    docs = documents(
        spark, {doc_id: generate_text(doc_id, 20) for doc_id in range(30)}
    ).withColumn("times", F.col("doc_id") % 3)
    packed_df, repartitioned_df = (
        pack_documents(df, encoder, 1, copies="times")
        for df in (docs, docs.repartition(3))
    )
    assert_same_rows(packed_df, repartitioned_df)
    expected = [(doc_id, copy) for doc_id in range(30) for copy in range(doc_id % 3)]
    assert_same_rows(packed_df.filter("start = 0").select("doc_id", "copy"), expected)
