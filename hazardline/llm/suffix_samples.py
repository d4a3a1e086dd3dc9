"""Suffix sampling for a sparse suffix array that finds every repeated byte window.

A window is ``window`` consecutive bytes at any position. Each window is assigned to one sample near its start: the
minimizer of its first ``seed`` bytes (Schleimer et al., "Winnowing", 2003). The minimizer depends only on those bytes,
so identical windows are sampled at the same relative offset. The same holds for the chain of subsequent samples whose
seeds cover the middle of the window. That span is the sample's core, and the remaining bytes on either side are its
flanks. Identical windows have identical cores.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hazardline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sliding_uint64,
    low_bytes_mask,
    splitmix64_finalize,
)

# Compute minimizers in chunks that fit in the CPU cache.
_CHUNK_SIZE = 15_000
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Samples(NamedTuple):
    """Sampled suffixes of a batch of texts. A sample's windows start ``nearest`` to ``farthest`` bytes before it."""

    text: np.ndarray
    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    core: np.ndarray
    # For each prefix-doubling round, the byte offset to the sample whose rank is paired with this sample's rank.
    steps: np.ndarray

    def take(self, rows: np.ndarray) -> "Samples":
        return self._make(values[rows] for values in self)


@dataclass(frozen=True)
class SuffixSampler:
    """Minimizer sampler with a density of about 2 / ``seed``.

    A shorter seed needs more samples and more rounds but finds the same repeated windows.
    """

    window: int
    seed: int

    def __post_init__(self):
        if not 1 <= self.seed <= self.window // 2:
            raise ValueError(
                "The seed must have at least one byte and at most half the window"
            )

    @property
    def choices(self) -> int:
        """Number of candidate positions for a window's minimizer."""
        return self.seed - self._hashed_bytes + 1

    @property
    def rounds(self) -> int:
        """Number of doubling rounds to cover the longest chain. Any two consecutive hops span more than a seed."""
        double_hops, remainder = divmod(self._last_hop, self.seed + 1)
        return (
            (2 * double_hops + 1 + (remainder >= self._hashed_bytes)).bit_length()
            if self._last_hop >= 0
            else 0
        )

    @property
    def _hashed_bytes(self) -> int:
        return min(8, (self.seed + 1) // 2)

    @property
    def _last_hop(self) -> int:
        """Maximum offset from which a chain can advance while keeping its last seed inside every window."""
        return self.window - (self.choices - 1) - 2 * self.seed

    @property
    def _shortest_core(self) -> int:
        return self.seed + max(self._last_hop + 1, 0)

    def sample(self, data: np.ndarray, offsets: np.ndarray) -> Samples:
        """Return the samples of all texts that are at least one window long, ordered by position."""
        minimizers = self._minimizers(data)
        is_run_start = np.ones(len(data) + 1, bool)
        is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
        is_run_start[offsets] = True
        run_offsets = np.flatnonzero(is_run_start)
        first, last = run_offsets[:-1], run_offsets[1:] - 1
        text_idx = np.searchsorted(offsets, first, "right") - 1
        position, text_end = minimizers[first].astype(np.int64), offsets[text_idx + 1]
        is_valid = (position + self.seed <= text_end) & (
            text_end - offsets[text_idx] >= self.window
        )
        text_idx, position, first, last, text_end = (
            values[is_valid] for values in (text_idx, position, first, last, text_end)
        )
        nearest = position - np.minimum(last, text_end - self.window)
        return Samples(
            text_idx,
            position,
            nearest,
            position - first,
            *self._chains(position, text_end),
        )

    def seed_names(self, data: np.ndarray, samples: Samples) -> np.ndarray:
        """Return a 64-bit hash of each sample's seed."""
        words = sliding_uint64(data)
        hashes = np.zeros(len(samples.position), np.uint64)
        for start in range(0, self.seed, 8):
            hashes = splitmix64_finalize(
                hashes
                + (
                    words[samples.position + start]
                    & low_bytes_mask(min(8, self.seed - start))
                )
            )
        return hashes.view(np.int64)

    def contexts(
        self, data: np.ndarray, offsets: np.ndarray, samples: Samples
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sample's context and the distance from the sample to the context's end.

        The context is the byte range covered by all windows that contain the sample's seed.
        """
        start = np.maximum(
            samples.position + self.seed - self.window, offsets[samples.text]
        )
        stop = np.minimum(samples.position + self.window, offsets[samples.text + 1])
        # Polynomial hash from prefix sums, normalized by dividing by the power at the start of the context.
        powers = np.cumprod(np.full(len(data) + 1, GOLDEN_GAMMA))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers[:-1] * data, out=prefix_sums[1:])
        inverses = powers[len(data) - start] * np.uint64(
            pow(int(GOLDEN_GAMMA), -len(data), 2**64)
        )
        extent = (
            (samples.position - start) * (self.window + 1) + stop - samples.position
        )
        return (
            splitmix64_finalize(
                (prefix_sums[stop] - prefix_sums[start]) * inverses
            ).view(np.int64)
            ^ extent,
            stop - samples.position,
        )

    def flanks(self, data: np.ndarray, samples: Samples) -> np.ndarray:
        """Return one zero-padded row per sample with its windows' bytes outside the core, at fixed offsets."""
        left_width = self.choices - 1
        right_offsets = np.arange(self._shortest_core, self.window)
        padded = np.concatenate(
            [np.zeros(left_width, np.uint8), data, np.zeros(self.window, np.uint8)]
        )
        left = sliding_window_view(padded, left_width)[samples.position]
        left *= np.arange(left_width, 0, -1) <= samples.farthest[:, None]
        right = sliding_window_view(padded, len(right_offsets))[
            samples.position + left_width + self._shortest_core
        ]
        right *= (right_offsets >= samples.core[:, None]) & (
            right_offsets < self.window - samples.nearest[:, None]
        )
        return np.hstack([left, right])

    def window_keys(
        self, ranks: np.ndarray, flanks: np.ndarray, distance: int
    ) -> pa.Array:
        """Build a key for the window starting ``distance`` bytes before each sample.

        Two keys are equal if and only if their windows are equal.
        """
        start = self.choices - 1 - distance
        window_flanks = flanks[:, start : start + self.window - self._shortest_core]
        keys = np.hstack([ranks.view(np.uint8).reshape(-1, 8), window_flanks])
        return to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimum hash in each sliding window of ``choices`` positions."""
        words = sliding_uint64(data, self.choices - 1)
        minimizers = np.empty(len(data), np.uint32)
        for start in range(0, len(data), _CHUNK_SIZE):
            keys = (
                words[start : start + _CHUNK_SIZE + self.choices - 1]
                & low_bytes_mask(self._hashed_bytes)
            ) * GOLDEN_GAMMA
            keys = keys & ~_LOW_32_MASK | np.arange(
                start, start + len(keys), dtype=np.uint64
            )
            span = 1
            while span < self.choices:
                step = min(span, self.choices - span)
                keys = np.minimum(keys[:-step], keys[step:])
                span = span + step
            minimizers[start : start + _CHUNK_SIZE] = keys & _LOW_32_MASK
        return minimizers

    def _chains(
        self, position: np.ndarray, text_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's core length and prefix-doubling steps.

        Each hop in a chain goes to the last sample that overlaps or directly follows the current seed.
        """
        next_idx = (
            np.searchsorted(
                position, np.minimum(position + self.seed, text_end - 1), "right"
            )
            - 1
        )
        chain = [np.arange(len(position))]
        for _ in range(2**self.rounds - 1):
            chain.append(
                np.where(
                    position[chain[-1]] - position <= self._last_hop,
                    next_idx[chain[-1]],
                    chain[-1],
                )
            )
        distances = position[np.column_stack(chain)] - position[:, None]
        num_seeds = 1 + np.count_nonzero(np.diff(distances), axis=1, keepdims=True)
        # A rank covering h seeds is paired with the rank h seeds ahead, or fewer if the chain ends sooner.
        seeds_per_rank = 2 ** np.arange(self.rounds)
        steps = np.take_along_axis(
            distances, np.clip(num_seeds - seeds_per_rank, 0, seeds_per_rank), axis=1
        )
        return distances[:, -1] + self.seed, steps
