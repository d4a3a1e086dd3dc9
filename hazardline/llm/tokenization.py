"""Batch tokenization inside Spark tasks, producing exactly the same token ids as the ``tokenizers`` library."""

import copy
import json
import os
import string
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hazardline.llm.arrays import (
    Values,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    chunk_by_text_size,
)

# Token ids are packed into Spark binary columns using this dtype.
ID_TYPE = np.dtype("<u4")

# A worker clears its word cache once the cached words exceed this many bytes.
_MEMORY_BYTES = 16 << 20
_PORTION_BYTES = 2 << 20
_MAX_TOKENIZER_INPUT_BYTES = 16 << 10
_WORDS_PER_CHUNK = 64

# Cache layout: (words, concatenated token ids, each word's offsets into those ids).
_EMPTY_WORD_CACHE = (
    pa.array([], pa.binary()),
    np.zeros(0, ID_TYPE),
    np.zeros(1, np.int64),
)


class Encoder:
    """A serializable tokenizer wrapper with BOS/EOS tokens, truncation and padding disabled.

    The tokenizer file is read on the driver, so executors do not need it. Most words in a corpus are repeats, so
    when the tokenizer provably encodes words independently, a task encodes each distinct word once and caches it.
    Texts must be non-null, valid UTF-8.
    """

    def __init__(self, path: str | Path):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        special_lengths = {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self.id_count = max(vocabulary.values()) + 1
        self.longest_special = max(special_lengths.values(), default=0)
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.id_count, np.int32)
        self._token_bytes[[*vocabulary.values(), *special_lengths]] = [
            *map(len, vocabulary),
            *special_lengths.values(),
        ]
        self._word_starts, self._word_ends = _build_safe_split_masks(config)
        self._held: SimpleNamespace | Broadcast = SimpleNamespace(
            definition=definition, library=None, known=_EMPTY_WORD_CACHE
        )

    @classmethod
    def named(cls, file_name: str, folder: str | None = None) -> "Encoder":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"]) / file_name)

    def shared(self, spark: SparkSession) -> "Encoder":
        """Return a broadcast copy. Each Python worker loads it once and reuses its word cache across tasks."""
        encoder = copy.copy(self)
        initial_state = SimpleNamespace(
            definition=self._state.definition, library=None, known=_EMPTY_WORD_CACHE
        )
        encoder._held = spark.sparkContext.broadcast(initial_state)
        return encoder

    @property
    def library(self) -> Tokenizer:
        if self._state.library is None:
            # Disable tokenizer parallelism by default because Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._state.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.post_processor = None
            self._state.library = tokenizer
        return self._state.library

    def count(self, texts: Values) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = [np.zeros(0, np.int64)]
        for chunk in chunk_by_text_size(texts, _PORTION_BYTES):
            _, sizes, text_offsets = self._look_up(texts[chunk])
            counts.append(np.diff(sizes_to_offsets(sizes)[text_offsets]))
        return np.concatenate(counts)

    def encode(self, texts: Values, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        ids = [np.zeros(0, ID_TYPE)]
        counts = [np.zeros(0, np.int64)]
        for chunk in chunk_by_text_size(texts, _PORTION_BYTES):
            starts, sizes, text_offsets = self._look_up(texts[chunk])
            offsets = sizes_to_offsets(sizes)[text_offsets]
            _, cached_ids, _ = self._state.known
            ids.append(
                np.insert(cached_ids[concat_ranges(starts, sizes)], offsets[1:], end_id)
            )
            counts.append(np.diff(offsets) + 1)
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

    @property
    def _state(self) -> SimpleNamespace:
        return self._held.value if isinstance(self._held, Broadcast) else self._held

    def _look_up(self, texts: Values) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's offset into the cached ids, its token count, and the per-text offsets in words."""
        data, offsets = flatten_bytes(texts)
        byte_pairs = (data[:-1].astype(np.uint16) << 8 | data[1:]).astype(np.intp)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = self._word_starts.take(byte_pairs)
        is_boundary[1 : len(byte_pairs) + 1] |= self._word_ends.take(byte_pairs)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        word_indices = words.indices.to_numpy()
        _, _, cached_offsets = self._state.known
        starts = cached_offsets[cache_indices]
        return (
            starts[word_indices],
            (cached_offsets[cache_indices + 1] - starts)[word_indices],
            np.searchsorted(word_offsets, offsets),
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. ``words`` must be distinct."""
        is_cache_full = self._state.known[0].nbytes > _MEMORY_BYTES
        cached_words, cached_ids, cached_offsets = (
            _EMPTY_WORD_CACHE if is_cache_full else self._state.known
        )
        matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids, offsets = self._ask_library(new_words)
        # Update in a single assignment so that a failed task leaves a consistent cache for the next one.
        self._state.known = (
            pa.concat_arrays([cached_words, new_words]),
            np.concatenate([cached_ids, ids]),
            np.concatenate([cached_offsets, len(cached_ids) + offsets[1:]]),
        )
        return cache_indices

    def _ask_library(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the underlying tokenizer and return their token ids and per-word offsets.

        Words are concatenated where it is safe to do so, to reduce the tokenizer's per-input overhead.
        """
        data, offsets = flatten_bytes(words)
        first_pairs = (
            data[offsets[:-1]].astype(np.uint16) << 8
            | np.append(data, 0)[offsets[:-1] + 1]
        )
        joins_previous = self._word_starts[first_pairs] & (np.diff(offsets) > 1)
        joins_previous[::_WORDS_PER_CHUNK] = False
        texts = to_binary_array(data, offsets[np.append(~joins_previous, True)]).cast(
            pa.string()
        )
        ids, sizes = [], []
        for chunk in chunk_by_text_size(texts, _MAX_TOKENIZER_INPUT_BYTES):
            for encoding in self.library.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            ):
                ids += encoding.ids
                sizes.append(len(encoding))
        ids = np.array(ids, ID_TYPE)
        return ids, (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            if joins_previous.any()
            else sizes_to_offsets(sizes)
        )


def _build_safe_split_masks(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two masks indexed by byte pair: safe to split before the pair, and safe to split between its bytes.

    A split is safe if it does not change the tokenization. The byte-level pre-tokenizer regex always starts a new
    match at a space followed by non-whitespace, and at punctuation or a newline after a letter. No split is known to
    be safe for other tokenizer types.
    """
    starts, ends = np.zeros((2, 256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    ):
        # Exclude C2, E1, E2 and E3, the UTF-8 lead bytes of non-ASCII whitespace.
        starts[
            ord(" "), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
        ] = True
        ends[
            np.ix_(
                list(string.ascii_letters.encode()),
                list(f"{string.punctuation}\n".encode()),
            )
        ] = True
        for content in (token["content"].encode() for token in added_tokens):
            starts[:, content[0]] = False
            ends[list(content[:-1]), list(content[1:])] = False
    return starts.ravel(), ends.ravel()
