"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Texts that match in a band share an LSH bucket, and buckets with the same minimum row ID are merged
into one (the `circle` column). A large bucket is never loaded into a single task, and its pairs are
never materialized. Texts are compared in cells of bounded size, which emit only the edges that
merge clusters (the `class` column).

1. Each text is assigned to a random cell of its first bucket, its home bucket. This merges almost
   every group of duplicates, however large, while shuffling each text about once.
2. Buckets that still contain unresolved pairs are compared exhaustively, block by block. Only their
   texts are shuffled again. This is quadratic in the bucket size, so oversized buckets are first
   pruned of texts that have too many unique shingles to be a near duplicate of any other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm import arrays
from loanloom.llm.batches import map_chunks, make_text_udf, to_utf8
from loanloom.llm.components import connected_components
from loanloom.llm.probminhash import Shingles
from loanloom.llm.staging import (
    StagingArea,
    filter_by_keys,
    columns_except,
    ensure_unique_key,
)

# Target load per block. A text's load is its byte size plus a fixed overhead that caps the row count.
BLOCK_LOAD = 2**21
ROW_LOAD = 2**14
# One in this many texts of a large bucket is replicated to a second cell to connect the cells.
_ROWS_PER_BRIDGE_ROW = 8
# A bucket's texts are shuffled once per minority block. Pruning isolated rows reads them twice and
# still leaves about one shuffle, so it only pays off above this many blocks.
_MAX_MINORITY_BLOCKS = 3
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are compared if their signatures match in at least `least_bands` of the `bands`. With the
    defaults, the false negative rate is 3 in a million for a pair at the `threshold`, and 4 in a
    billion at similarity 0.85. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_slots: int = 4
    least_bands: int = 4


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster the rows into connected components of similar texts.

    Two texts are similar if the probability Jaccard similarity of their weighted word shingles
    reaches the threshold, ignoring ASCII case and ASCII punctuation. A text shorter than a shingle
    only matches texts with the same words, and a text without words only matches identical texts.
    Null text is treated as empty. The row with the smallest `doc_id` in each cluster is kept. Null
    IDs sort last, and only one row is kept on an exact tie. Other columns are ignored, and an empty
    input gives an empty result.

    Returns `doc_id`, `class_id` (the kept `doc_id`), `class_size` and `kept` for each row.
    """
    docs, key = ensure_unique_key(docs)
    row_ids = docs.select(F.col(key).cast("long").alias("row"), "doc_id")
    with StagingArea(docs.sparkSession) as steps:
        clustered = steps.write(
            _with_cluster_id(row_ids, _find_cluster_parents(steps, docs, key, likeness))
        )
        agg_exprs = F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
        cluster_stats = steps.write(clustered.groupBy("class").agg(*agg_exprs))
        result = steps.kept(clustered).join(steps.kept(cluster_stats), "class")
    is_kept = (F.col("row") == F.col("class")).alias("kept")
    return result.select("doc_id", "class_id", "class_size", is_kept)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns."""
    keyed_docs, key = ensure_unique_key(docs)
    with StagingArea(docs.sparkSession) as steps:
        duplicates = steps.kept(
            steps.write(
                _find_cluster_parents(steps, keyed_docs, key, likeness).select("row")
            )
        )
    return filter_by_keys(keyed_docs, key, duplicates, "left_anti").select(
        columns_except(docs)
    )


def _find_cluster_parents(
    steps: StagingArea, docs: DataFrame, key: str, likeness: SimilarityConfig
) -> DataFrame:
    """Map each non-root `row` to its `parent`, the minimum row ID of its cluster."""
    texts = docs.select(F.col(key).cast("long").alias("row"), "text")
    bands = make_text_udf(
        partial(_compute_band_hashes, likeness=likeness), "array<long>"
    )("text")
    load = F.zeroifnull(F.octet_length("text")).cast("long") + ROW_LOAD
    sketches = steps.write(
        texts.select("row", load.alias("load"), bands.alias("bands"))
    )
    candidates = steps.write(
        sketches.drop("bands").join(
            _find_candidate_buckets(steps, sketches, likeness), "row"
        )
    )
    candidate_texts = steps.write(
        filter_by_keys(texts, "row", candidates).select(
            "row", to_utf8("text").alias("bytes")
        )
    )
    steps.release(sketches)

    def cluster_cells(assignments: DataFrame, assigned_texts: DataFrame) -> DataFrame:
        def merge_cell(cell: pa.Table) -> pa.Table:
            return _merge_similar_clusters(cell, likeness)

        cells = assignments.join(assigned_texts, "row").groupBy("circle", "cell")
        return connected_components(
            steps, cells.applyInArrow(merge_cell, "row long, parent long")
        )

    with_home = _with_home_bucket(steps, candidates)
    parents = cluster_cells(_assign_initial_cells(with_home), candidate_texts).select(
        "row", "parent"
    )
    members = steps.write(_get_bucket_members(_with_cluster_id(with_home, parents)))
    is_oversized = F.col("stray_blocks") > _MAX_MINORITY_BLOCKS
    mixed, num_oversized = steps.counted(_find_mixed_buckets(members), is_oversized)
    if num_oversized:
        oversized_members = members.join(mixed.filter(is_oversized), "circle").select(
            "circle", "row"
        )
        isolated_rows = steps.write(
            _find_isolated_rows(
                steps, steps.write(oversized_members), candidate_texts, likeness
            )
        )
        members = steps.write(
            members.join(isolated_rows, ["circle", "row"], "left_anti")
        )
        mixed = steps.write(_find_mixed_buckets(members))
    assignments, num_assignments = steps.counted(_final_seats(members, mixed))
    if not num_assignments:
        return parents
    merged = cluster_cells(
        assignments, filter_by_keys(candidate_texts, "row", assignments)
    ).select("row", "parent")
    with_roots = parents.join(merged.toDF("parent", "root"), "parent", "left")
    return merged.union(with_roots.select("row", F.coalesce("root", "parent")))


def _with_cluster_id(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents, "row", "left")
    return joined.withColumn("class", F.coalesce("parent", "row")).drop("parent")


def _find_candidate_buckets(
    steps: StagingArea, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the bucket IDs (`circles`) of each row that may have a near duplicate.

    A candidate pair shares at least `least_bands` buckets. Each row can therefore skip its
    `least_bands` - 1 largest buckets and still be compared with every candidate in the smallest
    bucket they share. This keeps texts that only share boilerplate out of the buckets.
    """
    bands = sketches.select("row", F.explode("bands").alias("band"))
    buckets = steps.write(
        bands.groupBy("band")
        .agg(F.count("*").alias("size"), F.min("row").alias("circle"))
        .filter("size > 1")
    )
    num_needed = F.size("buckets") - likeness.least_bands + 1
    return (
        bands.join(buckets, "band")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("size", "circle"))).alias("buckets"))
        .filter(num_needed > 0)
        .select(
            "row",
            F.array_distinct(F.slice("buckets.circle", 1, num_needed)).alias("circles"),
        )
    )


def _with_home_bucket(steps: StagingArea, candidates: DataFrame) -> DataFrame:
    """Add each row's `home` bucket, with its cell count (`cells`) and minimum row ID (`head`)."""
    with_home = candidates.withColumn("home", F.array_min("circles"))
    agg_exprs = _block_count(F.sum("load")).alias("cells"), F.min("row").alias("head")
    return with_home.join(
        steps.write(with_home.groupBy("home").agg(*agg_exprs)), "home"
    )


def _assign_initial_cells(candidates: DataFrame) -> DataFrame:
    """Assign each row to a random `cell` of its home bucket, and bridge rows to a second cell too."""
    is_bridge = _hash_choice("bridge", F.lit(_ROWS_PER_BRIDGE_ROW)) == 0
    cells = F.array(
        _hash_choice("cell", F.col("cells")),
        F.when(is_bridge, _hash_choice("more", F.col("cells"))),
    )
    cell = F.explode(F.array_distinct(F.array_compact(cells))).alias("cell")
    return candidates.select(
        "row", F.col("row").alias("class"), F.col("home").alias("circle"), cell
    )


def _get_bucket_members(clustered: DataFrame) -> DataFrame:
    """Explode rows by bucket, adding a group ID (`party`) shared by rows that need no comparison.

    Rows with the same home bucket form a group, because they are compared in that bucket. The
    exception is within a home bucket split across several cells, where those comparisons are still
    incomplete and each cluster is its own group.
    """
    in_split_home = (F.col("circle") == F.col("home")) & (F.col("cells") > 1)
    group_id = (
        F.when(in_split_home, F.col("class")).otherwise(F.col("head")).alias("party")
    )
    exploded = clustered.withColumn("circle", F.explode("circles"))
    return exploded.select("row", "class", "load", "circle", group_id)


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple groups, with block counts for the largest (`main`) and the rest."""
    return (
        members.groupBy("circle", "party")
        .agg(F.sum("load").alias("load"))
        .groupBy("circle")
        .agg(F.sum("load").alias("all"), F.max(F.struct("load", "party")).alias("main"))
        .filter("all > main.load")
        .select(
            "circle",
            F.col("main.party").alias("main"),
            _block_count(F.col("all") - F.col("main.load")).alias("stray_blocks"),
            _block_count(F.col("main.load")).alias("main_blocks"),
        )
    )


def _find_isolated_rows(
    steps: StagingArea,
    crowds: DataFrame,
    candidate_texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return the rows of oversized buckets (`crowds`) that can't match any other row in the bucket.

    A text can only share shingles that also occur in another text. If it has too few of those to
    reach even the lowest overlap required in its bucket, no comparison is needed.
    """
    threshold = likeness.threshold - 2 * _FLOAT_TOLERANCE

    def compute_shingle_stats(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["bytes"], likeness.shingle_words)
        sizes = np.diff(shingles.offsets)
        return {"row": batch["row"], "size": sizes, "due": shingles.dues(threshold)}

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        shingles = Shingles.of(batch["bytes"], likeness.shingle_words)
        hashes, first_indices, doc_counts = np.unique(
            shingles.hashes, return_index=True, return_counts=True
        )
        row_ids = batch["row"].take(
            arrays.find_group_ids(shingles.offsets, first_indices)
        )
        return {"shingle": hashes.view(np.int64), "holders": doc_counts, "row": row_ids}

    texts = filter_by_keys(candidate_texts, "row", crowds)
    shingle_stats = map_chunks(
        texts, "bytes", compute_shingle_stats, "row long, size long, due double"
    )
    member_stats = steps.write(crowds.join(shingle_stats, "row"))
    min_overlaps = steps.write(
        member_stats.groupBy("circle").agg(F.min("due").alias("least_due"))
    )
    unique_shingle_counts = (
        map_chunks(
            texts,
            "bytes",
            count_doc_frequencies,
            "shingle long, holders long, row long",
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("row").alias("row"))
        .filter("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("private"))
    )
    return (
        member_stats.join(unique_shingle_counts, "row")
        .join(min_overlaps, "circle")
        .filter("size - private < due + least_due")
        .select("circle", "row")
    )


def _final_seats(members: DataFrame, mixed: DataFrame) -> DataFrame:
    """Assign rows of `mixed` buckets to cells so that any two from different groups share a `cell`.

    A bucket's minority rows, those outside its largest group, fill the first blocks, and the largest
    group fills the rest. A cell is a pair of blocks, at least one of which is a minority block.
    """
    minority_blocks = F.col("stray_blocks")
    majority_blocks = F.col("main_blocks")
    block = F.col("block")
    is_minority = F.col("party") != F.col("main")
    assigned_block = F.when(
        is_minority, _hash_choice("block", minority_blocks)
    ).otherwise(minority_blocks + _hash_choice("block", majority_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_minority, minority_blocks + majority_blocks).otherwise(
            minority_blocks
        )
        - 1,
    )
    cell = F.greatest(block, "partner") * minority_blocks + F.least(block, "partner")
    return (
        members.join(mixed, "circle")
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.array_remove(partner_blocks, block)))
        .select("row", "class", "circle", cell.alias("cell"))
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_LOAD)


def _hash_choice(purpose: str, num_choices: Column) -> Column:
    return F.pmod(F.xxhash64("row", F.lit(purpose)), num_choices)


def _compute_band_hashes(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    """Return one hash per LSH band of each text's signature."""
    shingles = Shingles.of(texts, likeness.shingle_words)
    signatures = shingles.signatures(likeness.bands * likeness.band_slots).ravel()
    band_starts = np.arange(0, len(signatures), likeness.band_slots)
    band_hashes = arrays.hash_sequences(
        signatures, band_starts, likeness.band_slots
    ).reshape(len(texts), -1)
    band_hashes += np.arange(likeness.bands, dtype=np.uint64)
    return arrays.to_list_array(
        np.arange(len(texts) + 1) * likeness.bands, band_hashes.view(np.int64).ravel()
    )


def _merge_similar_clusters(cell: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Merge a cell's clusters that have similar texts, mapping each merged ID to the minimum one."""
    initial_ids = cell["class"].to_numpy()
    threshold = likeness.threshold - _FLOAT_TOLERANCE
    cluster_ids = initial_ids.copy()

    def union(*rows: int) -> None:
        low, high = sorted(cluster_ids[row] for row in rows)
        cluster_ids[cluster_ids == high] = low

    texts = cell["bytes"].combine_chunks().dictionary_encode()
    _, first_rows, text_ids = np.unique(
        texts.indices, return_index=True, return_inverse=True
    )
    for row, text_id in enumerate(text_ids):
        union(row, first_rows[text_id])
    if cluster_ids.min() < cluster_ids.max():
        shingles = Shingles.of(texts.dictionary, likeness.shingle_words)
        for text_id, bounds in enumerate(shingles.upper_bounds()):
            in_other_cluster = (
                cluster_ids[first_rows[:text_id]] != cluster_ids[first_rows[text_id]]
            )
            candidates = np.flatnonzero(
                in_other_cluster & (bounds[:text_id] >= threshold)
            )
            for other_id in candidates[np.argsort(-bounds[candidates])].tolist():
                is_unmerged = (
                    cluster_ids[first_rows[text_id]]
                    != cluster_ids[first_rows[other_id]]
                )
                if is_unmerged and shingles.similarity(text_id, other_id) >= threshold:
                    union(first_rows[text_id], first_rows[other_id])

    old_ids, first_indices = np.unique(initial_ids, return_index=True)
    is_merged = cluster_ids[first_indices] != old_ids
    return pa.table(
        {"row": old_ids[is_merged], "parent": cluster_ids[first_indices][is_merged]}
    )
