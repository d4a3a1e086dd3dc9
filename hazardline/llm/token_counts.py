"""Exact token counts, with very large documents split into overlapping chunks and encoded across executors.

A tokenizer pre-tokenizes text into words from left to right, then encodes each word independently. Chunking only
affects words near a boundary: within one special token's length of a chunk's end, and at its start until the
pre-tokenizer resynchronizes. Adjacent chunks are therefore merged at a splice point: a position in their overlap, away
from both boundaries, where both chunks start a word. The left chunk is correct up to that point, and because the
pre-tokenizer carries no state across it, the right chunk is correct from that point on.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardline.llm.arrays import mark_run_starts
from hazardline.llm.corpus import staged, select_texts_by_id
from hazardline.llm.tokenization import Encoder
from hazardline.operators.lookups import broadcast_if_small

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
OVERLAP_GROWTH_FACTOR = 8

# Lookahead the pre-tokenizer regex needs past a word to detect a contraction or the end of a run of spaces.
_LOOKAHEAD_CHARS = 4

# Maps the document offset of each word start in an overlap to the number of preceding tokens in the chunk.
_SPLICE_POINTS_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs_df: DataFrame,
    encoder: Encoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document, as if it were encoded without chunking.

    Null or empty texts have zero tokens. If an overlap has no splice point (for example, inside a very long word),
    the document is retried with larger overlaps, until it fits in a single chunk if necessary. Chunk and overlap
    sizes never affect the counts.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk")
    encoder = encoder.shared(docs_df.sparkSession)

    @F.arrow_udf("long")
    def count_unchunked(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.count(texts))

    texts = select_texts_by_id(docs_df).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "make_valid_utf8(text) AS text",
    )
    is_single_chunk = F.col("n_bytes") <= chunk_chars + overlap_chars
    count_dfs = [
        texts.filter(is_single_chunk).select(
            "doc_id", "n_bytes", count_unchunked("text").alias("n_tokens")
        )
    ]
    pending_df = long_texts_df = texts.filter(~is_single_chunk)
    while True:
        merged_df = staged(
            _merge_chunk_counts(
                _encoded_chunks(pending_df, encoder, chunk_chars, overlap_chars)
            )
        )
        count_dfs.append(merged_df.filter("n_tokens IS NOT NULL"))
        unaligned_df = merged_df.filter("n_tokens IS NULL").select("doc_id")
        if unaligned_df.isEmpty():
            return reduce(DataFrame.union, count_dfs)
        pending_df = long_texts_df.join(
            broadcast_if_small(unaligned_df), "doc_id", "left_semi"
        )
        overlap_chars *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _encoded_chunks(
    texts: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    key_schema = "doc_id long, n_bytes long, start long"
    return (
        texts.mapInArrow(
            partial(_split_into_chunks, stride, overlap), f"{key_schema}, text string"
        )
        .repartition("doc_id", "start")
        .mapInArrow(
            partial(_encode_chunks, encoder, stride, overlap),
            f"{key_schema}, n_tokens long, head map<long, long>, tail map<long, long>",
        )
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, value in enumerate(batch["text"]):
            text = value.as_py()
            starts = range(0, max(len(text) - overlap, 1), stride)
            chunks = batch.select(["doc_id", "n_bytes"]).take([row_idx] * len(starts))
            chunks = chunks.append_column("start", pa.array(starts))
            yield chunks.append_column(
                "text",
                pa.array(text[start : start + stride + overlap] for start in starts),
            )


def _encode_chunks(
    encoder: Encoder, stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    margin = encoder.longest_special + _LOOKAHEAD_CHARS
    for batch in batches:
        token_counts, heads, tails = [], [], []
        for start, text in zip(batch["start"].to_pylist(), batch["text"]):
            encoding = encoder.library.encode(text.as_py(), add_special_tokens=False)
            offsets = np.array([offset for offset, _ in encoding.offsets], np.int64)
            is_word_start = mark_run_starts(
                np.array(encoding.word_ids)
            ) & mark_run_starts(offsets)
            token_counts.append(len(encoding))
            for splice_points, overlap_start in ((heads, 0), (tails, stride)):
                candidates = np.flatnonzero(
                    is_word_start
                    & (offsets >= overlap_start + margin)
                    & (offsets < overlap_start + overlap - margin)
                )
                splice_points.append(
                    list(
                        zip((start + offsets[candidates]).tolist(), candidates.tolist())
                    )
                )
        key_columns = {name: batch[name] for name in ("doc_id", "n_bytes", "start")}
        overlap_columns = {
            "head": pa.array(heads, _SPLICE_POINTS_TYPE),
            "tail": pa.array(tails, _SPLICE_POINTS_TYPE),
        }
        yield pa.record_batch(
            {
                **key_columns,
                "n_tokens": pa.array(token_counts, pa.int64()),
                **overlap_columns,
            }
        )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Sum each document's token counts between splice points. The total is null if any overlap has no splice point."""
    next_head = F.lead("head").over(Window.partitionBy("doc_id").orderBy("start"))
    return (
        chunks_df.withColumn("next_head", next_head)
        .selectExpr(
            "*",
            "array_min(array_intersect(map_keys(tail), map_keys(next_head))) AS seam",
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "if(next_head IS NULL, n_tokens, tail[seam] - next_head[seam]) AS share",
        )
        .groupBy("doc_id", "n_bytes")
        .agg(F.expr("if(count(share) = count(*), sum(share), NULL) AS n_tokens"))
    )
