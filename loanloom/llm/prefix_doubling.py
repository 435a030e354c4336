"""Sparse suffix array construction by prefix doubling, run just far enough to find repeated prefixes.

Only suffixes that start at minimizers are included. Spark sorts them by their initial bytes and
gives equal prefixes the same rank. Each suffix is then paired with the rank of the suffix that
starts near the end of its known prefix, and Spark sorts and reranks the pairs, so the offset roughly
doubles every round. A suffix drops out once it is unique, or once it is still tied at the target
length.

A single tie group may hold a third of all suffixes, so hot keys are salted and ranked in several
parts. This can hide a repeat from later rounds, but never produces a false positive.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays
from loanloom.llm.batches import map_chunks, map_groups
from loanloom.llm.minimizers import Minimizers, MinimizerParams
from loanloom.llm.staging import StagingArea

# A position packs a text segment ID (`stretch`) with this many low bits for the byte offset in it.
START_BITS = 16
# A key is hot if it has more than this many suffixes and more than 1 / `MAX_HOT_KEYS` of the total.
# Hot keys are salted into parts of about this size.
PART_SUFFIXES = 512
MAX_HOT_KEYS = 100_000

_SAMPLES_PER_PART = 8
_UNIQUE_RANK = -1
_RANKED_SCHEMA = "position long, rank long, length int, jump int"


@dataclass(frozen=True)
class HotKeys:
    """Sorted `fingerprints` of the most frequent prefixes, and the number of salted `parts` for each.

    Both are estimated from a sample, which only determines how the work is partitioned.
    """

    fingerprints: np.ndarray
    parts: np.ndarray

    def parts_of(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the number of salted parts for each fingerprint, or 1 if it is not a hot key."""
        indices = np.searchsorted(self.fingerprints, fingerprints)
        is_hot = np.append(self.fingerprints, 0)[indices] == fingerprints
        return np.where(is_hot, np.append(self.parts, 1)[indices], 1)


def find_hot_keys(
    steps: StagingArea, stretches: DataFrame, sampling: MinimizerParams
) -> HotKeys:
    """Estimate the hot keys among the suffixes of a DataFrame with `stretch` and `bytes` columns."""
    one_in = max(PART_SUFFIXES // _SAMPLES_PER_PART, 1)
    sample_fn = partial(_sample_prefix_fingerprints, sampling=sampling, one_in=one_in)
    fingerprints = map_chunks(
        stretches.select("stretch", "bytes"), "bytes", sample_fn, "fingerprint long"
    )
    sample, sample_size = steps.counted(fingerprints)
    hot_keys_df = (
        sample.groupBy("fingerprint")
        .count()
        .filter(
            F.col("count") > max(PART_SUFFIXES / one_in, sample_size / MAX_HOT_KEYS)
        )
        .withColumn("parts", F.col("count") * one_in / PART_SUFFIXES)
    )
    hot_keys = hot_keys_df.toArrow().sort_by("fingerprint")
    # Round up to powers of two, so segments that share a salt for one key also do for smaller keys.
    num_parts = 2 ** np.ceil(np.log2(hot_keys["parts"].to_numpy()))
    return HotKeys(hot_keys["fingerprint"].to_numpy(), num_parts.astype(np.int64))


def run_prefix_doubling(
    steps: StagingArea, stretches: DataFrame, sampling: MinimizerParams, crowds: HotKeys
) -> DataFrame:
    """Return spans of the `bytes` in `stretches` as `stretch`, `start`, `end` and `repeated`.

    A repeated span consists of window-length substrings that occur at least twice. The other spans
    are the initial prefixes of all suffixes that tie with no other.
    """
    initial_pairs = map_chunks(
        stretches.select("stretch", "bytes"),
        "bytes",
        partial(_build_initial_pairs, sampling=sampling, crowds=crowds),
        "position long, rank long, next binary, length int, jump int, crowded boolean",
    )
    build_pairs = partial(_build_next_pairs, window=sampling.window)
    ranked = _rerank_suffixes(initial_pairs)
    round_results = []
    while True:
        sorted_by_position = (
            ranked.withColumn("stretch", F.shiftright("position", START_BITS))
            .repartition("stretch")
            .sortWithinPartitions("position")
        )
        paired = map_groups(
            sorted_by_position, "stretch", build_pairs, f"{_RANKED_SCHEMA}, next long"
        )
        paired, num_pairs = steps.counted(paired, F.isnotnull("next"))
        round_results.append(paired)
        if not num_pairs:
            break
        ranked = _rerank_suffixes(paired.filter("next IS NOT NULL")).filter(
            F.col("rank") != _UNIQUE_RANK
        )

    start = F.col("position").bitwiseAND(2**START_BITS - 1).cast("int")
    return (
        reduce(DataFrame.union, round_results)
        .filter("next IS NULL")
        .select(
            F.shiftright("position", START_BITS).alias("stretch"),
            start.alias("start"),
            (start + F.col("length")).alias("end"),
            (F.col("rank") != _UNIQUE_RANK).alias("repeated"),
        )
    )


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Sort suffixes by (`rank`, `next`) and assign the same new rank to equal pairs."""
    sorted_pairs = pairs.repartition("rank").sortWithinPartitions("rank", "next")
    return map_groups(sorted_pairs, "rank", _assign_ranks, _RANKED_SCHEMA)


def _encode_positions(stretches: pa.RecordBatch, minimizers: Minimizers) -> np.ndarray:
    segment_ids = stretches["stretch"].to_numpy()[minimizers.text]
    return (
        segment_ids << START_BITS
        | minimizers.start - minimizers.offsets[minimizers.text]
    )


def _sample_prefix_fingerprints(
    stretches: pa.RecordBatch, sampling: MinimizerParams, one_in: int
) -> dict:
    minimizers = Minimizers.of(stretches["bytes"], sampling)
    is_sampled = (
        arrays.mix64(_encode_positions(stretches, minimizers).view(np.uint64)) % one_in
        == 0
    )
    return {"fingerprint": minimizers.fingerprints(sampling.head)[is_sampled]}


def _build_initial_pairs(
    stretches: pa.RecordBatch, sampling: MinimizerParams, crowds: HotKeys
) -> dict:
    """Build the first round's pairs: each prefix's fingerprint, salted for hot keys, and its bytes."""
    minimizers = Minimizers.of(stretches["bytes"], sampling)
    fingerprints = minimizers.fingerprints(sampling.head)
    num_parts = crowds.parts_of(fingerprints)
    salts = arrays.mix64(stretches["stretch"].to_numpy().view(np.uint64)).view(np.int64)
    return {
        "position": _encode_positions(stretches, minimizers),
        "rank": fingerprints + (salts[minimizers.text] & num_parts - 1),
        "next": arrays.slice_fixed_spans(
            minimizers.data, minimizers.start, sampling.head
        ),
        "length": np.full(len(num_parts), sampling.head, np.int32),
        "jump": (minimizers.jump - minimizers.start).astype(np.int32),
        "crowded": num_parts > 1,
    }


def _assign_ranks(pairs: pa.RecordBatch) -> dict:
    """Rank each run of equal sorted pairs by its minimum position.

    A run with a single suffix is marked unique instead, unless it belongs to a hot key.
    """
    positions = pairs["position"].to_numpy()
    sort_keys = (pairs["rank"], pairs["next"])
    is_boundary = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in sort_keys))
    run_starts = np.flatnonzero(np.append(True, is_boundary))
    run_lengths = np.diff(run_starts, append=len(pairs))
    is_tie = run_lengths > 1
    if "crowded" in pairs.column_names:
        is_tie |= np.asarray(pairs["crowded"])[run_starts]
    new_ranks = np.where(
        is_tie, np.minimum.reduceat(positions, run_starts), _UNIQUE_RANK
    )
    return {
        "position": positions,
        "rank": np.repeat(new_ranks, run_lengths),
        "length": pairs["length"],
        "jump": pairs["jump"],
    }


def _build_next_pairs(suffixes: pa.RecordBatch, window: int) -> dict:
    """Build the next round's pairs. Suffixes resolved as unique or repeated get a null `next`.

    A suffix's `rank` identifies its first `length` bytes. The suffix `jump` bytes ahead starts within
    that prefix, so the two ranks together identify all bytes up to the end of the second prefix.
    """
    column_names = ("position", "rank", "length", "jump")
    position, rank, length, jump = (suffixes[name].to_numpy() for name in column_names)
    is_tied = rank != _UNIQUE_RANK
    is_repeat = (rank != _UNIQUE_RANK) & (length >= window)
    next_idx = np.minimum(np.searchsorted(position, position + jump), len(position) - 1)
    is_active = (
        is_tied
        & ~is_repeat
        & is_tied[next_idx]
        & (position[next_idx] == position + jump)
    )
    new_length = np.where(is_active, jump + length[next_idx], length)

    # Merge overlapping repeats: emit only the first, extended to cover all of them.
    repeat_indices = np.flatnonzero(is_repeat)
    max_end = np.maximum.accumulate(
        np.append(-1, position[repeat_indices] + length[repeat_indices])
    )
    is_first = position[repeat_indices] > max_end[:-1]
    first_indices = repeat_indices[is_first]
    new_length[first_indices] = (
        max_end[1:][np.roll(is_first, -1)] - position[first_indices]
    )

    keep_mask = is_active | ~is_tied
    keep_mask[first_indices] = True
    columns = (
        values[keep_mask]
        for values in (position, rank, new_length, jump + jump[next_idx])
    )
    return dict(zip(column_names, columns)) | {
        "next": pa.array(rank[next_idx][keep_mask], mask=~is_active[keep_mask])
    }
