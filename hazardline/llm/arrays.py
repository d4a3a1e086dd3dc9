"""NumPy and Arrow helpers for use inside tasks.

Many short sequences are held as one flat array with ``bounds``: sequence i is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads nearby numbers far apart.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Values = pa.Array | pa.ChunkedArray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every pair, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Marks the first row and every row that differs from the one before it in any key."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes, without the run's last row, add up to less than ``limit``."""
    cuts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(*ends) for ends in pairwise([*cuts, len(sizes)]))


def chunk_by_text_size(texts: Values, limit: int) -> Iterator[slice]:
    """``portions`` of about ``limit`` bytes of text. No text may be null."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def flatten_bytes(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binary values, none of which may be null."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = (
        texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    ).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each sequence, holding its elements as they lie in memory."""
    offsets = (bounds * flat.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray, extra: int = 0) -> np.ndarray:
    """The eight bytes from each position as one number, first byte lowest. Zeros follow, for ``extra`` positions."""
    padded = np.concatenate([data, np.zeros(extra + 8, np.uint8)])
    return np.ndarray(len(data) + extra, "<u8", padded, strides=(1,))


def low_bytes_mask(count: int | np.ndarray) -> np.ndarray:
    """The mask that keeps the first 1 to 8 of such bytes."""
    return ~np.uint64(0) >> np.asarray(64 - 8 * count).astype(np.uint64)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of 64-bit numbers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
