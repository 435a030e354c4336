"""Conversions between Arrow span lists and boolean masks over concatenated texts."""

import numpy as np
import pyarrow as pa

from loanloom.llm import arrays

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true within any of the ranges, which may overlap."""
    boundaries = np.concatenate([starts, ends])
    order = np.argsort(boundaries)
    is_inside = np.cumsum(np.where(order < len(starts), 1, -1)) > 0
    return np.repeat(
        np.append(False, is_inside), np.diff(boundaries[order], prepend=0, append=size)
    )


def spans_to_mask(span_lists: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert per-text `SPANS_SCHEMA` lists to a mask. A null list is treated as empty."""
    base_offsets = np.repeat(offsets[:-1], span_lists.value_lengths().fill_null(0))
    spans = span_lists.flatten()
    return ranges_to_mask(
        offsets[-1],
        *(base_offsets + spans.field(name).to_numpy() for name in ("start", "end"))
    )


def mask_to_spans(
    mask: np.ndarray, offsets: np.ndarray, origins: np.ndarray | int = 0
) -> pa.ListArray:
    """Convert the maximal runs in `mask` to per-text `SPANS_SCHEMA` lists, shifted by `origins`."""
    starts, ends = arrays.find_runs(mask)
    text_ids = arrays.find_group_ids(offsets, starts)
    starts, ends = (
        (positions + (origins - offsets[:-1])[text_ids]).astype(np.int32)
        for positions in (starts, ends)
    )
    return arrays.group_into_lists(
        text_ids, len(offsets) - 1, arrays.records(start=starts, end=ends)
    )
