"""Vectorized NumPy helpers for processing batches of texts without looping over their words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_WORD_BYTE_TABLE = bytes(
    byte if byte > 0x7F else ord(chr(byte).lower()) if chr(byte).isalnum() else 0
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit `values`."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group ID of every element, given the `offsets` of contiguous groups."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_group_ids(offsets: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like `offsets_to_group_ids`, but only for the elements at `indices`."""
    return np.searchsorted(offsets[:-1], indices, "right") - 1


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts` consecutive integers that begin at `starts`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_size` and return the chunks' starts and ends."""
    chunk_counts = (ends - starts + max_size - 1) // max_size
    starts = np.repeat(starts, chunk_counts) + max_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return starts, np.minimum(np.repeat(ends, chunk_counts), starts + max_size)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position of `data` as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mask_prefix_bytes(values: np.ndarray, byte_counts: np.ndarray | int) -> np.ndarray:
    """Keep only the first `byte_counts` bytes of each value from `sliding_uint64_view`."""
    return values & _PREFIX_MASKS[np.minimum(byte_counts, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64_view(data)
    hashes = (
        mask_prefix_bytes(windows[starts], lengths)
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        blocks = mask_prefix_bytes(
            windows[starts[span_ids] + byte_offsets], lengths[span_ids] - byte_offsets
        )
        blocks = mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(blocks, counts_to_offsets(counts)[:-1])
    return mix64(hashes)


def hash_sequences(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute an order-sensitive hash of the `length` consecutive `hashes` at each of `starts`."""
    combined = hashes[starts]
    for step in range(1, length):
        combined = combined * GOLDEN_GAMMA + hashes[starts + step]
    return mix64(combined)


def concat_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary `texts`, each followed by a newline, and return the bytes and offsets."""
    data = b"\n".join([*texts.to_pylist(), b""])
    return np.frombuffer(data, np.uint8), counts_to_offsets(
        pc.binary_length(texts).to_numpy() + 1
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Replace every byte of `data` with its entry in the lookup `table`."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting `data` at `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Extract the bytes of each span of `data`."""
    return to_binary_array(
        counts_to_offsets(lengths), data[concat_ranges(starts, lengths)]
    )


def slice_fixed_spans(
    data: np.ndarray, starts: np.ndarray, length: int
) -> pa.BinaryArray:
    """Extract spans of a fixed `length`. Much faster than `slice_spans`."""
    spans = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    return to_binary_array(np.arange(len(starts) + 1) * length, spans.ravel())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def group_into_lists(
    group_ids: np.ndarray, num_groups: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Collect `values` into one list per group. The values must be sorted by `group_ids`."""
    return to_list_array(np.searchsorted(group_ids, np.arange(num_groups + 1)), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words: runs of ASCII letters, digits and non-ASCII characters.

    `data` holds the output of `concat_texts` with ASCII letters lowercased. Words begin at `starts`,
    and text i contains the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, text_offsets: np.ndarray) -> Self:
        """Tokenize the output of `concat_texts`."""
        normalized = translate_bytes(data, _WORD_BYTE_TABLE)
        starts, ends = find_runs(normalized != 0)
        return cls(
            normalized, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `indices`."""
        return slice_spans(self.data, self.starts[indices], self.lengths[indices])
