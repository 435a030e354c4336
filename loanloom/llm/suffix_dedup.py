"""Exact substring deduplication with a suffix array built in Spark by prefix doubling.

One row per byte would make the shuffles dozens of times larger than the corpus, so the suffix array
is sparse: it holds only the suffixes at minimizers, which are the same in every copy of a passage.
The result is still exact. Below, a window is a substring of `min_length` bytes, and a head is a
fixed-length prefix of a suffix.

1. Prefilter. A window can't be a duplicate if its minimizer's fingerprint occurs only once. The
   remaining windows form candidate segments (`stretches`). Identical segments are already known to
   be duplicates, so only one copy moves on to the next step.
2. Rank. `prefix_doubling` sorts and reranks the segments' suffixes until each is unique or tied
   over a full window length. This locates the duplicates.
3. Resolve boundaries. A duplicate starts and ends between minimizers. Windows that the ranks leave
   unresolved (`open`) are compared byte for byte with all others whose suffix has the same head.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays, prefix_doubling, spans
from loanloom.llm.batches import map_chunks, map_groups, to_utf8
from loanloom.llm.minimizers import Minimizers, MinimizerParams
from loanloom.llm.prefix_doubling import (
    START_BITS,
    HotKeys,
    run_prefix_doubling,
    find_hot_keys,
)
from loanloom.llm.spans import SPANS_SCHEMA
from loanloom.llm.staging import StagingArea, ensure_unique_key

MIN_LENGTH = 200
SHORTEST_MIN_LENGTH, LONGEST_MIN_LENGTH = 25, 1000

# Maximum windows per segment. Longer segments are split to bound the row count of each.
STRETCH_WINDOWS = 2 ** (START_BITS - 1)
# Windows per piece when a block with a hot-key head is split for comparison.
PIECE_WINDOWS = 8

_SEGMENTS_PER_TASK = 2**26


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs elsewhere.

    Texts are encoded as UTF-8, and null is treated as empty. Occurrences may be in the same text
    and may overlap, but never cross text boundaries. All occurrences are removed, so copies of a
    long text end up empty. Each row is a separate text, even if its `doc_id` is null or duplicated.
    Other columns are ignored, and empty input gives empty output.

    Returns, for each row, `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and exclusive
    `end`) and the `kept` bytes. `kept` is binary because a span may end inside a character.
    """
    if not SHORTEST_MIN_LENGTH <= min_length <= LONGEST_MIN_LENGTH:
        limits = f"at least {SHORTEST_MIN_LENGTH} and at most {LONGEST_MIN_LENGTH}"
        raise ValueError(f"min_length must be {limits} bytes")
    coarse_params = MinimizerParams(
        min_length, span=min_length * 3 // 5, head=min_length * 2 // 5
    )
    fine_params = MinimizerParams(
        min_length, span=min_length * 7 // 25, head=min_length * 2 // 5
    )

    docs, key = ensure_unique_key(docs)
    texts = docs.select(
        F.col(key).cast("long").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        to_utf8("text").alias("bytes"),
    )
    with StagingArea(docs.sparkSession) as staging:
        all_segments = staging.write(
            _find_candidate_segments(texts.drop("doc_id"), coarse_params)
        )
        segments = staging.write(
            _distinct(all_segments, ["bytes"], ["stretch", "row", "start"])
        )
        hot_keys = find_hot_keys(staging, segments, fine_params)
        ranked_suffixes = run_prefix_doubling(staging, segments, fine_params, hot_keys)
        classified = staging.write(
            _classify_segments(segments, ranked_suffixes, fine_params, hot_keys)
        )
        unique_windows = _find_unique_windows(staging, segments, classified, min_length)

        unique_segments = classified.filter("copies = 1")
        duplicate_segments = all_segments.join(
            unique_segments.select("stretch"), "stretch", "left_anti"
        )
        duplicate_spans, unresolved_windows = (
            unique_segments.select("row", F.inline(name)) for name in ("proven", "open")
        )
        duplicate_spans = duplicate_spans.union(
            duplicate_segments.select("row", "start", "end")
        )
        spans_by_row = _collect_spans(
            "row", proven=duplicate_spans, open=unresolved_windows, lone=unique_windows
        )
        spans_by_row = staging.kept(staging.write(spans_by_row))
    return map_chunks(
        texts.join(spans_by_row, "row", "left"),
        "bytes",
        partial(_cut, window=min_length),
        f"doc_id long, n_bytes long, spans {SPANS_SCHEMA}, kept binary",
    )


def _find_candidate_segments(texts: DataFrame, sampling: MinimizerParams) -> DataFrame:
    """Return the segments that may contain duplicates, with IDs. No two segments share a window."""
    fingerprints = map_chunks(
        texts,
        "bytes",
        partial(_fingerprint_minimizers, sampling=sampling),
        "fingerprint long, row long, start int, end int",
    )
    unique_spans = _distinct(
        fingerprints, ["fingerprint"], ["row", "start", "end"]
    ).filter("copies = 1")
    segments = map_chunks(
        texts.join(_collect_spans("row", cleared=unique_spans), "row", "left"),
        "bytes",
        partial(
            _extract_candidate_bytes,
            window=sampling.window,
            most_windows=STRETCH_WINDOWS,
        ),
        "row long, start int, end int, bytes binary",
    )
    # Repack Spark's IDs: their 33-bit row index within a partition won't fit in a suffix position.
    row_index = F.col("stretch") % 2**33
    partition_id = F.shiftright("stretch", 33)
    segment_id = F.when(
        row_index < _SEGMENTS_PER_TASK, partition_id * _SEGMENTS_PER_TASK + row_index
    )
    segment_id = segment_id.otherwise(
        F.raise_error("raise spark.sql.shuffle.partitions")
    )
    with_ids = segments.withColumn("stretch", F.monotonically_increasing_id())
    return with_ids.withColumn("stretch", segment_id)


def _classify_segments(
    stretches: DataFrame,
    ranked_suffixes: DataFrame,
    sampling: MinimizerParams,
    crowds: HotKeys,
) -> DataFrame:
    """Return each segment's `proven` duplicate spans, unresolved (`open`) windows and `blocks`."""
    resolved_spans = _collect_spans(
        "stretch",
        proven=ranked_suffixes.filter("repeated"),
        unique=ranked_suffixes.filter("NOT repeated"),
    )
    block_fields = (
        "head: long, crowded: boolean, open: boolean, lead: int, first: int, stop: int"
    )
    blocks_schema = f"array<struct<{block_fields}>>"
    return map_chunks(
        stretches.join(resolved_spans, "stretch", "left"),
        "bytes",
        partial(_classify_segment_batch, sampling=sampling, crowds=crowds),
        f"stretch long, row long, copies long, proven {SPANS_SCHEMA}, open {SPANS_SCHEMA}, blocks {blocks_schema}",
    )


def _find_unique_windows(
    steps: StagingArea, stretches: DataFrame, classified: DataFrame, window: int
) -> DataFrame:
    """Return the `row`, `start` and `end` of runs of unresolved windows that occur only once.

    A match may lie inside a proven duplicate, so all blocks that share a head with an unresolved
    block are compared. Blocks with the same head go to one task, unless the head is a hot key: then
    `_pieces` splits them and rekeys them on much longer heads. Windows are counted individually
    only where the longer head is also a hot key.
    """
    blocks = classified.select("stretch", F.inline("blocks"))
    unresolved_heads = steps.write(blocks.filter("open").select("head").distinct())
    candidate_blocks = (
        blocks.drop("open")
        .join(unresolved_heads, "head", "left_semi")
        .groupBy("stretch")
        .agg(
            F.collect_list(F.struct("head", "crowded", "lead", "first", "stop")).alias(
                "blocks"
            )
        )
    )
    blocks_with_bytes = stretches.join(candidate_blocks, "stretch").select(
        "*", F.inline("blocks")
    )
    blocks_with_bytes = _trim_blocks(
        blocks_with_bytes, F.col("first"), F.col("stop"), window
    )
    blocks = steps.write(
        _distinct(
            blocks_with_bytes, ["head", "crowded", "lead", "bytes"], ["row", "start"]
        )
    )

    pieces = steps.write(_pieces(blocks.filter("crowded"), window))
    hot_heads = (
        pieces.groupBy("head")
        .count()
        .filter(F.col("count") > prefix_doubling.PART_SUFFIXES)
    )
    hot_heads = steps.write(hot_heads.select("head"))
    unskewed = blocks.filter("NOT crowded").select(pieces.columns)
    unskewed = unskewed.unionByName(pieces.join(hot_heads, "head", "left_anti"))
    by_head = unskewed.repartition("head").sortWithinPartitions("head")
    unique_runs = map_groups(
        by_head,
        "head",
        partial(_find_unique_runs, window=window),
        "row long, start int, end int",
    )
    shifts = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    hot_windows = pieces.join(hot_heads, "head", "left_semi").withColumn(
        "shift", shifts
    )
    hot_windows = _trim_blocks(hot_windows, F.col("shift"), F.col("shift") + 1, window)
    unique_windows = _distinct(hot_windows, ["bytes"], ["row", "start"]).filter(
        "copies = 1"
    )
    return unique_runs.union(unique_windows.select("row", "start", F.col("start") + 1))


def _pieces(blocks: DataFrame, window: int) -> DataFrame:
    """Split `blocks` into distinct pieces, with a hash of the bytes their windows share as `head`.

    A block's first window starts `lead` bytes before its suffix. Windows are bucketed by their
    distance to the suffix, which is the same for identical windows, so these get the same head.
    """
    lead = F.col("lead")
    window_count = F.length("bytes") - window + 1
    piece_range = (
        F.floor(distance / PIECE_WINDOWS).cast("int")
        for distance in (lead - window_count + 1, lead)
    )
    last = lead - F.col("piece") * PIECE_WINDOWS
    shared_bytes = F.substring("bytes", last + 1, window - PIECE_WINDOWS + 1)
    pieces = blocks.withColumn("piece", F.explode(F.sequence(*piece_range)))
    pieces = pieces.withColumn("head", F.xxhash64("piece", shared_bytes))
    first = F.greatest(last + 1 - PIECE_WINDOWS, F.lit(0))
    stop = F.least(last + 1, window_count)
    return _distinct(
        _trim_blocks(pieces, first, stop, window), ["head", "bytes"], ["row", "start"]
    )


def _trim_blocks(
    blocks: DataFrame, first: Column, stop: Column, window: int
) -> DataFrame:
    """Trim each block to the windows in [`first`, `stop`), updating `bytes` and `start`."""
    trimmed_bytes = F.substring("bytes", first + 1, stop - first + window - 1)
    return blocks.withColumns({"bytes": trimmed_bytes, "start": F.col("start") + first})


def _distinct(rows: DataFrame, keys: list[str], facts: list[str]) -> DataFrame:
    """Deduplicate on `keys`, counting `copies` and taking the minimum of each column in `facts`.

    The `facts` values are only guaranteed to come from one row when `copies` is 1. Locating just
    the unique keys needs no join, so a key may have any number of duplicates.
    """
    copies = F.sum("copies") if "copies" in rows.columns else F.count("*")
    return rows.groupBy(*keys).agg(
        copies.alias("copies"), *(F.min(c).alias(c) for c in facts)
    )


def _collect_spans(key: str, **span_dfs: DataFrame) -> DataFrame:
    """Group by `key`, collecting one array column of (`start`, `end`) spans per named DataFrame."""
    struct_dfs = (
        df.select(key, F.struct("start", "end").alias(name))
        for name, df in span_dfs.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return unioned.groupBy(key).agg(
        *(F.collect_list(name).alias(name) for name in span_dfs)
    )


def _fingerprint_minimizers(texts: pa.RecordBatch, sampling: MinimizerParams) -> dict:
    """Return the hash of each minimizer's head and the range of windows that selected it."""
    minimizers = Minimizers.of(texts["bytes"], sampling)
    is_selected = minimizers.first < minimizers.stop
    fingerprints = {"fingerprint": minimizers.fingerprints(sampling.head)[is_selected]}
    return fingerprints | _to_row_spans(
        texts,
        minimizers.offsets,
        minimizers.first[is_selected],
        minimizers.stop[is_selected],
    )


def _extract_candidate_bytes(
    texts: pa.RecordBatch, window: int, most_windows: int
) -> dict:
    """Extract the bytes covered by each run of windows that the prefilter did not rule out."""
    data, offsets = arrays.concat_texts(texts["bytes"])
    is_candidate = _window_start_mask(offsets, window) & ~spans.spans_to_mask(
        texts["cleared"], offsets
    )
    starts, stops = arrays.split_ranges(*arrays.find_runs(is_candidate), most_windows)
    ends = stops - 1 + window
    return _to_row_spans(texts, offsets, starts, ends) | {
        "bytes": arrays.slice_spans(data, starts, ends - starts)
    }


def _classify_segment_batch(
    stretches: pa.RecordBatch, sampling: MinimizerParams, crowds: HotKeys
) -> dict:
    """Compute the proven duplicate spans, unresolved windows and blocks for a batch of segments.

    A block is the windows that selected the same suffix, excluding those that contain the head of a
    unique suffix. It is unresolved (`open`) if it covers a byte not yet proven to be a duplicate.
    """
    minimizers = Minimizers.of(stretches["bytes"], sampling)
    offsets = minimizers.offsets
    unique_spans = stretches["unique"]
    unique_ends = np.repeat(offsets[:-1], unique_spans.value_lengths().fill_null(0))
    unique_ends = np.sort(
        np.append(unique_ends + unique_spans.flatten().field("end"), offsets[-1])
    )
    next_unique_end = unique_ends[
        np.searchsorted(unique_ends, minimizers.start + sampling.head)
    ]
    stop = np.minimum(minimizers.stop, next_unique_end - sampling.window)
    may_repeat = minimizers.first < stop
    heads = minimizers.fingerprints(sampling.head)
    heads, text_ids, first, stop = (
        values[may_repeat]
        for values in (heads, minimizers.text, minimizers.first, stop)
    )

    is_proven = spans.spans_to_mask(stretches["proven"], offsets)
    proven_starts, proven_ends = arrays.find_runs(is_proven)
    proven_until = np.append(0, proven_ends)[
        np.searchsorted(proven_starts, first, "right")
    ]
    is_unresolved = proven_until < stop - 1 + sampling.window
    blocks = arrays.records(
        head=heads,
        crowded=crowds.parts_of(heads) > 1,
        open=is_unresolved & (stretches["copies"].to_numpy() == 1)[text_ids],
        lead=(minimizers.start[may_repeat] - first).astype(np.int32),
        first=(first - offsets[text_ids]).astype(np.int32),
        stop=(stop - offsets[text_ids]).astype(np.int32),
    )
    unresolved_windows = spans.ranges_to_mask(
        offsets[-1], first[is_unresolved], stop[is_unresolved]
    )
    return {name: stretches[name] for name in ("stretch", "row", "copies")} | {
        "proven": spans.mask_to_spans(
            is_proven, offsets, stretches["start"].to_numpy()
        ),
        "open": spans.mask_to_spans(
            unresolved_windows, offsets, stretches["start"].to_numpy()
        ),
        "blocks": arrays.group_into_lists(text_ids, len(stretches), blocks),
    }


def _find_unique_runs(blocks: pa.RecordBatch, window: int) -> dict:
    """Find the runs of windows that occur exactly once, counting each block `copies` times."""
    data, offsets = arrays.concat_texts(blocks["bytes"])
    is_unique = _window_start_mask(offsets, window)
    starts = np.flatnonzero(is_unique)
    window_ids = (
        arrays.slice_fixed_spans(data, starts, window)
        .dictionary_encode()
        .indices.to_numpy()
    )
    copies = np.repeat(blocks["copies"].to_numpy(), np.diff(offsets) - window)
    is_unique[starts] = np.bincount(window_ids, copies)[window_ids] == 1
    return _to_row_spans(
        blocks, offsets, *arrays.find_runs(is_unique), blocks["start"].to_numpy()
    )


def _cut(texts: pa.RecordBatch, window: int) -> dict:
    """Remove duplicate spans from each text, returning the spans and the remaining bytes."""
    data, offsets = arrays.concat_texts(texts["bytes"])
    is_proven, is_unresolved, is_unique = (
        spans.spans_to_mask(texts[name], offsets) for name in ("proven", "open", "lone")
    )
    starts, stops = arrays.find_runs(is_unresolved & ~is_unique)
    remove_mask = is_proven | spans.ranges_to_mask(
        len(data), starts, stops - 1 + window
    )
    keep_mask = ~remove_mask
    keep_mask[offsets[1:] - 1] = False
    kept_sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    return {
        "doc_id": texts["doc_id"],
        "n_bytes": np.diff(offsets) - 1,
        "spans": spans.mask_to_spans(remove_mask, offsets),
        "kept": arrays.to_binary_array(
            arrays.counts_to_offsets(kept_sizes), data[keep_mask]
        ),
    }


def _window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    return spans.ranges_to_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - window, offsets[:-1])
    )


def _to_row_spans(
    texts: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base_offsets: np.ndarray | int = 0,
) -> dict:
    """Convert ranges in the concatenated texts to `row` and text-relative `start` and `end`."""
    text_ids = arrays.find_group_ids(offsets, starts)
    start, end = (
        (pos + (base_offsets - offsets[:-1])[text_ids]).astype(np.int32)
        for pos in (starts, ends)
    )
    return {"row": texts["row"].take(text_ids), "start": start, "end": end}
