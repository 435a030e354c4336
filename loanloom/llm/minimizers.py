"""Minimizers: positions selected by their surrounding bytes, so they match in every copy of a text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from loanloom.llm import arrays
from loanloom.llm.batches import CHUNK_BYTES

_SEED_BYTES = 4
_SEED_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinimizerParams:
    """Minimizer sampling parameters.

    Each window of `window` bytes selects a position within its first `span` bytes. That position is
    identified by the prefix of `head` bytes that starts there.
    """

    window: int
    span: int
    head: int


@dataclass(frozen=True)
class Minimizers:
    """Minimizers of the texts concatenated in `data`, limited to those followed by a full prefix.

    The windows starting in [`first`, `stop`) selected the position `start`; this range may be empty.
    `jump` is the last minimizer position that can be determined from the prefix alone.
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    jump: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, sampling: MinimizerParams) -> Self:
        """Compute the minimizers of binary `texts`, ordered by position."""
        data, offsets = arrays.concat_texts(texts)
        window_starts, positions = _find_minimizers(data, sampling.span)
        window_stops = np.append(window_starts[1:], len(data))
        jumps = positions[
            np.searchsorted(
                window_starts, positions + sampling.head - sampling.span, "right"
            )
            - 1
        ]
        text_ids = arrays.find_group_ids(offsets, positions)
        text_start = offsets[text_ids]
        text_end = offsets[text_ids + 1] - 1
        in_bounds = (window_stops > text_start) & (
            positions + sampling.head <= text_end
        )
        window_starts, window_stops = np.maximum(window_starts, text_start), np.minimum(
            window_stops, text_end - sampling.window + 1
        )
        return cls(
            data,
            offsets,
            *(
                values[in_bounds]
                for values in (text_ids, positions, window_starts, window_stops, jumps)
            )
        )

    def fingerprints(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of the `length` bytes at each minimizer. Requires `length` >= 8."""
        uint64_view = arrays.sliding_uint64_view(self.data)
        hashes = np.zeros(len(self.start), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = arrays.mix64(hashes + uint64_view[self.start + offset])
        return hashes.view(np.int64)


def _find_minimizers(data: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first window that selects each minimizer, and the minimizer positions.

    Each window selects the four-byte seed with the lowest hash in its first `span` bytes. Ties go to
    the leftmost seed.
    """
    padded = np.concatenate([data, np.zeros(span, np.uint8)])
    seeds = np.ndarray(len(padded) - _SEED_BYTES, "<u4", padded, strides=(1,))
    seeds_per_span = span - _SEED_BYTES + 1
    window_starts = []
    positions = []
    prev_position = -1
    for chunk_start in range(0, len(data), CHUNK_BYTES):
        hashes = (
            seeds[chunk_start : chunk_start + CHUNK_BYTES + seeds_per_span - 1]
            * _SEED_MULTIPLIER
        )
        min_keys = np.arange(chunk_start, chunk_start + len(hashes), dtype=np.uint64)
        min_keys |= hashes.astype(np.uint64) << np.uint64(32)
        width = 1
        while width < seeds_per_span:
            step = min(width, seeds_per_span - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        selected = min_keys.astype(np.int32)
        change_points = np.flatnonzero(
            selected != np.append(np.int32(prev_position), selected[:-1])
        )
        window_starts.append(chunk_start + change_points)
        positions.append(selected[change_points].astype(np.int64))
        prev_position = selected[-1]
    return np.concatenate(window_starts), np.concatenate(positions)
