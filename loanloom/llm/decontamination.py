"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

The patterns are the word n-grams of the benchmark items. A shift table maps the last block of words
in the search window to the distance the search can skip before a pattern could end. When the shift
is zero, that block's bucket supplies the candidate patterns, which are filtered by prefix hash and
then verified against the text word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays
from loanloom.llm.arrays import TokenizedTexts
from loanloom.llm.batches import make_text_udf, to_utf8
from loanloom.llm.staging import (
    StagingArea,
    filter_by_keys,
    columns_except,
    ensure_unique_key,
)

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are matched.
WORDS_PER_HIT = 20
# Approximate size of the items whose patterns are shipped to each task. A larger benchmark is split
# into partitions, each of which takes one pass over the documents.
PART_BYTES = 8 * 2**20

_BLOCK_WORDS = 3
_SLOTS_PER_WORD = 16
# Texts are split into chunks of this many words, which are scanned together in vectorized steps.
_LANE_WORDS = 128
# Approximate number of (position, pattern) pairs compared per batch, regardless of bucket size.
_PAIRS_AT_ONCE = 2**18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Search the `text` of `docs` for n-grams from `benchmark`, which has `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is `window` consecutive words of an item, or the whole item if it is shorter. Null texts
    have no words and never match. Items that share an ID count as one, and an item with a null ID
    still matches but is not listed. Every row of `docs` gets its own result, regardless of its
    `doc_id`. Other columns are ignored, and an empty benchmark matches nothing.

    Returns `doc_id`, `n_words`, `hit_words` (sorted indices of the matched words), `items` (sorted
    IDs of the matched items, as strings) and the `contaminated` flag.
    """
    partitions = _partition_benchmark(benchmark)
    if len(partitions) == 1:
        matches = docs.select(
            "doc_id", _search_partition(partitions[0], window).alias("found")
        )
    else:
        matches = _search_partitions(*ensure_unique_key(docs), partitions, window)
    is_contaminated = _is_contaminated(F.col("found"), words_per_hit)
    return matches.select("doc_id", "found.*", is_contaminated.alias("contaminated"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Return the rows that `find_contamination` does not flag, with all their columns."""
    partitions = _partition_benchmark(benchmark)
    if len(partitions) == 1:
        return docs.filter(
            ~_is_contaminated(_search_partition(partitions[0], window), words_per_hit)
        )
    keyed_docs, key = ensure_unique_key(docs)
    matches = _search_partitions(keyed_docs, key, partitions, window)
    contaminated_docs = matches.filter(_is_contaminated(F.col("found"), words_per_hit))
    return filter_by_keys(keyed_docs, key, contaminated_docs, "left_anti").select(
        columns_except(docs)
    )


def _is_contaminated(matches: Column, words_per_hit: int) -> Column:
    num_hits = F.size(matches["hit_words"]).cast("long")
    return words_per_hit * num_hits >= F.greatest(matches["n_words"], F.lit(1))


def _partition_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the distinct benchmark items into DataFrames of up to about `PART_BYTES`."""
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8("text").alias("text")
    )
    size = F.length("text") + F.zeroifnull(F.octet_length("item_id"))
    num_partitions = items.agg(F.zeroifnull(F.sum(size))).first()[0] // PART_BYTES + 1
    partition_id = F.pmod(F.xxhash64("item_id", "text"), num_partitions)
    return [items.filter(partition_id == i).distinct() for i in range(num_partitions)]


def _search_partition(items: DataFrame, window: int) -> Column:
    """Return a column that matches `text` against the n-grams of one benchmark partition."""
    items_table = items.toArrow()
    patterns = PatternIndex.of(items_table["text"].combine_chunks(), window)
    kernel = partial(_match_texts, patterns, items_table["item_id"].combine_chunks())
    return_type = "struct<n_words: long, hit_words: array<int>, items: array<string>>"
    return make_text_udf(kernel, return_type)("text")


def _search_partitions(
    docs: DataFrame, key: str, partitions: list[DataFrame], window: int
) -> DataFrame:
    """Merge all partitions' matches per `row`, with one partition's patterns in memory at a time."""

    def merge_arrays(field: str) -> Column:
        values = F.flatten(F.collect_list(f"found.{field}"))
        return F.array_sort(F.array_distinct(values)).alias(field)

    texts = docs.select(F.col(key).alias("row"), "doc_id", "text")
    with StagingArea(docs.sparkSession) as staging:
        partition_results = [
            staging.write(
                texts.select(
                    "row", "doc_id", _search_partition(partition, window).alias("found")
                )
            )
            for partition in partitions
        ]
        n_words = F.max("found.n_words").alias("n_words")
        matches = F.struct(
            n_words, merge_arrays("hit_words"), merge_arrays("items")
        ).alias("found")
        merged = (
            reduce(DataFrame.union, partition_results)
            .groupBy("row", "doc_id")
            .agg(matches)
        )
        return staging.kept(staging.write(merged))


@dataclass(frozen=True)
class ShiftTable:
    """Wu-Manber lookup tables for all patterns of one `length`.

    `keys` is sorted, and each key is a pattern's suffix block hash followed by its prefix block
    hash. Patterns in the same suffix bucket are therefore contiguous and ordered by prefix.
    `firsts` holds the index of each pattern's first word.
    """

    length: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, starts: np.ndarray, length: int) -> Self:
        """Build the tables for the patterns of `length` words that begin at `starts`."""
        block_size = min(_BLOCK_WORDS, length)
        max_shift = min(length - block_size + 1, np.iinfo(np.uint8).max)
        min_slots = _SLOTS_PER_WORD * min(len(hashes), len(starts) * length)
        shifts = np.full(2 ** min_slots.bit_length(), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            block_hashes = arrays.hash_sequences(
                hashes, starts + length - block_size - shift, block_size
            )
            shifts[block_hashes % len(shifts)] = shift
        keys = _bucket_keys(hashes, starts, length, block_size)
        order = np.argsort(keys)
        return cls(length, block_size, shifts, keys[order], starts[order])

    def stops(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word positions where a pattern might start, skipping all others."""
        limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        cursors, limits = arrays.split_ranges(offsets[:-1], limits, _LANE_WORDS)
        positions = [cursors[:0]]
        while len(cursors):
            block_hashes = arrays.hash_sequences(
                hashes, cursors + self.length - self.block, self.block
            )
            shifts = self.shifts[block_hashes % len(self.shifts)]
            positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(positions)

    def candidates(
        self, hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (position, pattern start) pairs whose prefix and suffix hashes match."""
        keys = _bucket_keys(hashes, positions, self.length, self.block)
        low, high = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(high - low) // _PAIRS_AT_ONCE)) + 1
        )
        for batch_positions, starts, counts in np.split(
            np.stack([positions, low, high - low]), split_points, axis=1
        ):
            yield np.repeat(batch_positions, counts), self.firsts[
                arrays.concat_ranges(starts, counts)
            ]


@dataclass(frozen=True)
class PatternIndex:
    """The words of the benchmark items and the shift tables for their distinct n-grams.

    Each n-gram length has its own table, since a table's shortest pattern limits its shifts. A
    pattern's ID is the word index of its first occurrence. `holders` is an inverted index of sorted
    (pattern, item) pairs, each packed into one integer.
    """

    words: pa.Array
    holders: np.ndarray
    tables: list[ShiftTable]

    @classmethod
    def of(cls, items: pa.Array, window: int) -> Self:
        """Build the index from an array of binary texts."""
        tokenized = TokenizedTexts.of(*arrays.concat_texts(items))
        hashes = tokenized.hashes()
        word_counts = np.diff(tokenized.offsets)
        words = tokenized.spelled(np.arange(len(hashes)))
        codes = words.dictionary_encode().indices.to_numpy()
        lengths = np.minimum(word_counts, window)
        tables = []
        postings = [np.empty(0, np.int64)]
        for length in np.unique(lengths[lengths > 0]).tolist():
            has_length = lengths == length
            starts = arrays.concat_ranges(
                tokenized.offsets[:-1][has_length], word_counts[has_length] - length + 1
            )
            pattern_ids = _find_first_occurrences(codes, starts, length)
            tables.append(ShiftTable.of(hashes, starts[starts == pattern_ids], length))
            postings.append(
                pattern_ids << 32 | arrays.find_group_ids(tokenized.offsets, starts)
            )
        return cls(words, np.unique(np.concatenate(postings)), tables)

    def occurrences(
        self, texts: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, length and pattern ID of every match in `texts`, by position."""
        hashes = texts.hashes()
        matches = [np.empty((3, 0), np.int64)]
        for table in self.tables:
            for positions, pattern_ids in table.candidates(
                hashes, table.stops(hashes, texts.offsets)
            ):
                for offset in range(table.length):
                    if not len(positions):
                        break
                    is_match = pc.equal(
                        texts.spelled(positions + offset),
                        self.words.take(pattern_ids + offset),
                    )
                    is_match = is_match.to_numpy(zero_copy_only=False)
                    positions = positions[is_match]
                    pattern_ids = pattern_ids[is_match]
                matches.append(
                    np.stack(
                        [positions, np.full_like(positions, table.length), pattern_ids]
                    )
                )
        matches = np.hstack(matches)
        return tuple(matches[:, np.argsort(matches[0])])

    def items_with(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any of `patterns`."""
        patterns = np.unique(patterns)
        low, high = (
            np.searchsorted(self.holders, (patterns + offset) << 32)
            for offset in (0, 1)
        )
        return np.unique(
            self.holders[arrays.concat_ranges(low, high - low)] & 0xFFFFFFFF
        )


def _find_first_occurrences(
    codes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Map each of `starts` to the first start with the same n-gram of `length` codes."""
    itemsize = codes.itemsize
    ngrams = arrays.slice_fixed_spans(
        codes.view(np.uint8), starts * itemsize, length * itemsize
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    return starts[np.unique(ngram_ids, return_index=True)[1][ngram_ids]]


def _bucket_keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    suffix = arrays.hash_sequences(hashes, starts + length - block_size, block_size)
    prefix = arrays.hash_sequences(hashes, starts, block_size)
    return (suffix << np.uint64(32)) | (prefix >> np.uint64(32))


def _match_texts(
    patterns: PatternIndex, item_ids: pa.Array, texts: pa.Array
) -> pa.Array:
    """Return each text's word count, matched word indices and matched item IDs."""
    tokenized = TokenizedTexts.of(*arrays.concat_texts(texts))
    positions, lengths, pattern_ids = patterns.occurrences(tokenized)
    hit_positions = np.unique(arrays.concat_ranges(positions, lengths))
    hit_text_ids, match_text_ids = (
        np.searchsorted(tokenized.offsets, idx, "right") - 1
        for idx in (hit_positions, positions)
    )
    unique_text_ids, starts = np.unique(match_text_ids, return_index=True)
    items_per_text = [
        patterns.items_with(text_patterns)
        for text_patterns in np.split(pattern_ids, starts)[1:]
    ]
    item_text_ids = np.repeat(
        unique_text_ids, np.fromiter(map(len, items_per_text), np.int64)
    )
    text_items = pa.table(
        {
            "text": item_text_ids,
            "id": item_ids.take(np.hstack([positions[:0], *items_per_text])),
        }
    ).drop_null()
    text_items = text_items.group_by(["text", "id"], use_threads=False).aggregate([])
    text_items = text_items.sort_by([("text", "ascending"), ("id", "ascending")])
    hit_words = (hit_positions - tokenized.offsets[hit_text_ids]).astype(np.int32)
    matched_item_ids = text_items["id"].combine_chunks()
    return arrays.records(
        n_words=np.diff(tokenized.offsets),
        hit_words=arrays.group_into_lists(hit_text_ids, len(texts), hit_words),
        items=arrays.group_into_lists(
            text_items["text"].to_numpy(), len(texts), matched_item_ids
        ),
    )
