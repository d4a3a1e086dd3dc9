"""Build word shingle sets for a corpus and compute each shingle's document frequency.

A corpus has nearly one shingle per word, too many to shuffle as rows. Instead, each block of documents pre-aggregates
its counts and shuffles them to hash buckets as packed arrays, at four bytes per key. Even a shingle found in a third
of the corpus is sent only once per block, and only counts above one are shuffled back.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazardline.llm.arrays import (
    GOLDEN_GAMMA,
    Values,
    to_binary_array,
    sizes_to_offsets,
    sliding_uint64,
    flatten_bytes,
    low_bytes_mask,
    concat_ranges,
    mark_run_starts,
    splitmix64_finalize,
    chunk_by_text_size,
)
from hazardline.llm.corpus import assign_hash_blocks

BLOCK_BYTES = 8 << 20

_PORTION_BYTES = 256 << 10
_COUNT_SCHEMA = "block long, bucket long, keys binary, counts binary"

# Takes a block's document IDs, shingle hashes, per-document offsets, and each shingle's document frequency.
DescribeFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def build_shingle_sets(texts: Values, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-grams (n = ``words``) as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than n words yields one shingle containing all of them, and a text
    with no words yields none.
    """
    shingle_sets = [np.zeros(0, np.uint64)]
    set_sizes = [np.zeros(0, np.int64)]
    for chunk in chunk_by_text_size(texts, _PORTION_BYTES):
        hashes, word_offsets = _hash_words(*flatten_bytes(pc.ascii_lower(texts[chunk])))
        n_words = np.diff(word_offsets)
        counts = np.maximum(n_words - words + 1, np.minimum(n_words, 1))
        padded = np.insert(hashes, np.repeat(word_offsets[1:], words), 0)
        starts = concat_ranges(
            word_offsets[:-1] + words * np.arange(len(counts)), counts
        )
        shingles = np.zeros(len(starts), np.uint64)
        for word_index in range(words):
            shingles = splitmix64_finalize(shingles + padded[starts + word_index])
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_distinct = mark_run_starts(
            shingles, np.repeat(np.arange(len(counts)), counts)
        )
        shingle_sets.append(shingles[is_distinct])
        set_sizes.append(np.diff(sizes_to_offsets(is_distinct)[offsets]))
    return np.concatenate(shingle_sets), sizes_to_offsets(np.concatenate(set_sizes))


def describe_sets(
    texts: DataFrame, words: int, describe: DescribeFn, schema: str
) -> DataFrame:
    """Compute corpus-wide document frequencies and apply ``describe`` to each block's shingle sets and frequencies.

    A shingle has the same frequency in every block. Frequencies are never underestimated, and are overestimated only
    in the rare case of a key collision within a bucket.
    """
    # Use as many buckets as blocks, so each bucket receives about as many keys as one block emits.
    texts, n_buckets = assign_hash_blocks(texts, BLOCK_BYTES)

    def compute_composite_keys(shingles: np.ndarray) -> np.ndarray:
        """Pack the bucket ID into the high 32 bits and the key within the bucket into the low 32 bits."""
        return ((shingles >> 32) * n_buckets >> 32 << 32 | shingles & 0xFFFFFFFF).view(
            np.int64
        )

    def count_block_shingles(docs: pa.Table) -> pa.Table:
        composite_keys, counts = np.unique(
            compute_composite_keys(build_shingle_sets(docs["text"], words)[0]),
            return_counts=True,
        )
        starts = np.flatnonzero(mark_run_starts(composite_keys >> 32))
        block_ids = pa.repeat(docs["block"][0], len(starts))
        return _pack_counts(
            block_ids,
            composite_keys[starts] >> 32,
            composite_keys,
            counts,
            np.append(starts, len(composite_keys)),
        )

    def describe_block(docs: pa.Table, packed_counts: pa.Table) -> pa.Table:
        packed_counts = packed_counts.sort_by("bucket")
        keys, counts, key_offsets = _unpack_counts(packed_counts)
        shared_keys = (
            np.repeat(packed_counts["bucket"].to_numpy() << 32, np.diff(key_offsets))
            | keys
        )
        shingles, offsets = build_shingle_sets(docs["text"], words)
        composite_keys = compute_composite_keys(shingles)
        indices = np.searchsorted(shared_keys, composite_keys)
        frequencies = np.where(
            np.append(shared_keys, -1)[indices] == composite_keys,
            np.append(counts, 1)[indices],
            1,
        )
        return describe(docs["doc_id"].to_numpy(), shingles, offsets, frequencies)

    by_block = texts.repartition("block").groupBy("block")
    local_counts = by_block.applyInArrow(count_block_shingles, _COUNT_SCHEMA)
    shared_counts = local_counts.groupBy("bucket").applyInArrow(
        _aggregate_bucket, _COUNT_SCHEMA
    )
    return by_block.cogroup(shared_counts.groupBy("block")).applyInArrow(
        describe_block, schema
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the per-text word offsets. Words are read eight bytes at a time."""
    in_word = np.concatenate(
        [[False], (data != 32) & ((data < 9) | (data > 13)), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    stops = np.flatnonzero(is_boundary & in_word[:-1])
    n_chunks = (stops - starts + 7) // 8
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    remaining = np.repeat(stops, n_chunks) - chunk_starts
    chunks = sliding_uint64(data)[chunk_starts] & low_bytes_mask(
        np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        splitmix64_finalize(
            splitmix64_finalize(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA
        ),
        sizes_to_offsets(n_chunks)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def _aggregate_bucket(local: pa.Table) -> pa.Table:
    keys, counts, offsets = _unpack_counts(local)
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(key_ids, counts), 0xFFFFFFFF).astype(np.uint32)[
        key_ids
    ]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    return _pack_counts(
        local["block"],
        local["bucket"],
        keys[shared_indices],
        totals[shared_indices],
        offsets,
    ).filter(np.diff(offsets) > 0)


def _pack_counts(
    blocks: Values,
    buckets: Values,
    keys: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    keys, counts = (
        to_binary_array(values.astype("<u4"), offsets) for values in (keys, counts)
    )
    return pa.table(
        {"block": blocks, "bucket": buckets, "keys": keys, "counts": counts}
    )


def _unpack_counts(
    packed_counts: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (keys, offsets), (counts, _) = flatten_bytes(packed_counts["keys"]), flatten_bytes(
        packed_counts["counts"]
    )
    return keys.view("<u4"), counts.view("<u4"), offsets // 4
