"""Read a directory tree of CSV files as numbered records, in parallel and without copying them.

Spark's CSV reader uses one header for all files, and reads each file in a single task when fields
may contain newlines. Files are therefore read as splittable text. A task can't know whether its
split starts inside a quoted field, so one scan summarizes every split for both initial quote
states. The actual state is then resolved by walking each file's splits in order.

Records are numbered in place; only multiline records are shuffled. The Python UDF that tracks quote
state runs only if such records exist, and receives two flags per line rather than the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.columns import (
    preceding_window,
    cumulative_window,
    sum_preceding,
)
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.sinks import folders
from loanloom.workspace import observe_metrics, stage_to_parquet

# A record is reassembled in a single task, so a file is rejected if any record exceeds this limit.
MOST_LINES_PER_RECORD = 100_000

# A double quote opens a quoted field only as the field's first character. The two patterns match a
# line that ends inside a quoted field, when it starts outside one and inside one respectively.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UP_TO_OPEN_CELL = rf'(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}'
_OPENS_QUOTE_PATTERN = rf"\A{_UP_TO_OPEN_CELL}\z"
_STAYS_IN_QUOTE_PATTERN = rf'\A{_QUOTED_CONTENT}(?:"[^,]*+,{_UP_TO_OPEN_CELL})?\z'

_PARSE_STATE_SCHEMA = (
    "struct<inside: boolean, id: long, continued: long, run: long, longest: long>"
)
_FILE_KEY = ("file_id",)
_RECORD_KEY = ("file_id", "record_no")
_SPLITS_CHANGED_MESSAGE = "the files or their splits changed during the job; set spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class CsvFiles:
    """Unparsed CSV files, keyed by `file_id`.

    `headers` has one row per file, with its first `record_text` and, if the file is unreadable, the
    reason in `flaw`. `records` has `record_no` (0 for the header) and `record_text`.
    """

    headers: DataFrame
    records: DataFrame
    is_split_evenly: bool = True


def csv_files_from_records(records: DataFrame) -> CsvFiles:
    """Build `CsvFiles` from a table with one row per CSV record."""
    first_records = records.filter("record_no = 0").select("file_id", "record_text")
    headers = (
        records.select("file_id").distinct().join(first_records, "file_id", "left")
    )
    headers = headers.withColumn("flaw", F.lit(None).cast("string"))
    return CsvFiles(headers, records, is_split_evenly=False)


def read_csv_files(spark: SparkSession, path: str, row_cap: int = 0) -> CsvFiles:
    """Read a CSV file, or a directory recursively, using relative paths as file IDs.

    A malformed file yields no records; its `flaw` is `unclosed_quote` if it ends inside a quoted
    field, or `overlong_record`. With `row_cap`, each file yields only enough records to guarantee
    that many rows after excluding its header and legal notices.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    file_id = _relative_path(spark, path)
    lines = _annotate_lines(text)
    splits = _resolve_split_states(
        _summarize_splits(lines, row_cap).withColumn("file_id", file_id)
    )
    splits, observation = observe_metrics(splits, continued=F.sum("continued"))
    splits = stage_to_parquet(splits)

    valid_splits = splits.filter("flaw IS NULL")
    max_record_no = F.col("notices") + row_cap if row_cap else F.lit(2**62)
    max_record_no = F.when(F.isnull("flaw"), max_record_no).otherwise(-1)
    offset_cols = ["split", "file_id", "before", max_record_no.alias("last")]
    if observation.get["continued"]:
        line_state = F.col("cases")[F.col("inside")]
        numbered = _assign_record_numbers(
            _add_quote_state_cases(lines),
            splits.select(*offset_cols, "inside"),
            line_state["count"],
        )
        multiline_records = stage_to_parquet(
            _merge_multiline_records(numbered.filter(~line_state["whole"]))
        )
        records = (
            numbered.filter(line_state["whole"])
            .select(*_RECORD_KEY, "line")
            .union(multiline_records)
        )
        first_records = valid_splits.filter("start = 0 AND NOT first_opens").select(
            "file_id", "line"
        )
        first_records = first_records.union(
            multiline_records.filter("record_no = 0").select("file_id", "line")
        )
    else:
        count = F.col("id") - F.col("first_id") + 1
        records = _assign_record_numbers(
            lines, splits.select(*offset_cols, "first_id"), count
        )
        first_records = valid_splits.filter("start = 0").select("file_id", "line")

    record_text = F.expr(r"trim(TRAILING '\r' FROM coalesce(line, ''))").alias(
        "record_text"
    )
    input_files = spark.createDataFrame(
        pa.table({"path": pa.array(text.inputFiles(), pa.string())})
    )
    headers = (
        input_files.select(file_id)
        .join(splits.select("file_id", "flaw").distinct(), "file_id", "left")
        .join(first_records, "file_id", "left")
        .select("file_id", record_text, "flaw")
    )
    records = records.select(*_RECORD_KEY, record_text)
    return CsvFiles(headers, stage_to_parquet(records) if row_cap else records)


def _relative_path(spark: SparkSession, path: str) -> Column:
    """Derive `file_id` from the `path` column, relative to the requested directory."""
    base_dir = "/".join(takewhile(set("*?[{").isdisjoint, path.split("/")))
    prefix_pattern = rf"\A(?:[^:/]+:)?(?://[^/]*)?(?:/[^/]+){{{folders.depth(spark, base_dir or '.')}}}/"
    encoded_path = F.replace(
        F.regexp_replace("path", prefix_pattern, ""), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_path).alias("file_id")


def _annotate_lines(text: DataFrame) -> DataFrame:
    """Tag each line with its split, an `id` sequential within its task, and quote-state flags."""
    line = F.col("value")
    has_quote = F.col("value").contains('"')
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "block_start", "block_length")
    ]
    return text.select(
        F.col(metadata_cols[0]).alias("path"),
        F.col(metadata_cols[1]).alias("start"),
        F.xxhash64(*metadata_cols, F.spark_partition_id()).alias("split"),
        F.monotonically_increasing_id().alias("id"),
        line.alias("line"),
        (has_quote & line.rlike(_OPENS_QUOTE_PATTERN)).alias("opens"),
        (~has_quote | line.rlike(_STAYS_IN_QUOTE_PATTERN)).alias("stays_open"),
    )


def _summarize_splits(lines: DataFrame, row_cap: int) -> DataFrame:
    """Aggregate lines by split, with a summary for each initial quote state in `courses`."""
    transition = F.when(
        F.col("opens") | ~F.col("stays_open"), F.struct("id", "opens", "stays_open")
    )
    is_notice = (
        cells.is_legal_notice(cells.get_first_csv_cell("line"))
        if row_cap
        else F.lit(False)
    )
    splits = lines.groupBy("path", "start", "split").agg(
        F.count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.min_by("line", "id").alias("line"),
        F.min_by("opens", "id").alias("first_opens"),
        F.count_if(is_notice).alias("notices"),
        F.sort_array(F.collect_list(transition)).alias("turns"),
    )
    return splits.withColumn(
        "courses", F.array(_split_quote_summary(False), _split_quote_summary(True))
    ).drop("turns")


def _split_quote_summary(starts_in_quote: bool) -> Column:
    """Compute a split's final quote state, continuation line count and longest continuation run."""

    def make_state(*fields: Column) -> Column:
        return F.struct(*fields).cast(_PARSE_STATE_SCHEMA)

    def apply_transition(acc: Column, transition: Column) -> Column:
        added_lines = F.when(acc["inside"], transition["id"] - acc["id"]).otherwise(0)
        in_quote = F.when(acc["inside"], transition["stays_open"]).otherwise(
            transition["opens"]
        )
        run_length = F.when(acc["inside"], acc["run"] + added_lines).otherwise(0)
        longest_run = F.greatest(acc["longest"], run_length)
        return make_state(
            in_quote,
            transition["id"],
            acc["continued"] + added_lines,
            run_length,
            longest_run,
        )

    last_line = F.struct(
        (F.col("first_id") + F.col("lines") - 1).alias("id"),
        F.lit(False).alias("opens"),
        F.lit(True).alias("stays_open"),
    )
    initial_state = make_state(
        F.lit(starts_in_quote), F.col("first_id") - 1, *[F.lit(0)] * 3
    )
    return F.aggregate(
        "turns",
        initial_state,
        apply_transition,
        lambda acc: apply_transition(acc, last_line),
    )


def _resolve_split_states(splits: DataFrame) -> DataFrame:
    """Add each split's initial quote state (`inside`), record offset (`before`) and file `flaw`."""
    end_from_outside, end_from_inside = (
        F.col("courses")[state]["inside"] for state in (0, 1)
    )
    is_toggle = (end_from_outside & ~end_from_inside).cast("int")
    preceding = preceding_window(_FILE_KEY, "start")
    cumulative = cumulative_window(_FILE_KEY, "start")
    # A split either resets the quote state to a fixed value, preserves it, or toggles it.
    reset_parity = F.when(
        end_from_outside == end_from_inside,
        end_from_outside.cast("int") + F.col("swaps"),
    )
    starts_in_quote = (
        F.zeroifnull(F.last(reset_parity, ignorenulls=True).over(preceding))
        + F.col("swaps")
    ) % 2
    records_started = F.col("lines") - F.col("continued")
    file_window = Window.partitionBy(*_FILE_KEY)
    # Consecutive splits in which no record starts all belong to the same record.
    spanned_lines = F.sum(F.when(records_started == 0, F.col("lines"))).over(
        Window.partitionBy(*_FILE_KEY, "before")
    )
    file_error = F.when(
        F.max_by("course.inside", "start").over(file_window), "unclosed_quote"
    ).when(
        F.max("longest").over(file_window) >= MOST_LINES_PER_RECORD, "overlong_record"
    )
    return (
        splits.withColumn("swaps", sum_preceding(is_toggle, _FILE_KEY, "start"))
        .withColumn("inside", starts_in_quote.cast("int"))
        .withColumn("course", F.col("courses")[F.col("inside")])
        .withColumn("continued", F.col("course.continued"))
        .withColumn("before", sum_preceding(records_started, _FILE_KEY, "start"))
        .withColumn("longest", F.greatest("course.longest", spanned_lines))
        .withColumns({"flaw": file_error, "notices": F.sum("notices").over(cumulative)})
        .withColumn("continued", F.when(F.isnull("flaw"), F.col("continued")))
    )


def _add_quote_state_cases(lines: DataFrame) -> DataFrame:
    """Add `cases`, holding a line's `count` and `whole` for each initial quote state of its split.

    `count` is the running count of records started in the split, and `whole` is true if the line
    is a complete record.
    """

    @F.arrow_udf("array<struct<count: long, whole: boolean>>")
    def track_quote_state(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        initial_states = np.array([[0], [1]])
        prev_split = None
        prev_state = initial_states
        prev_count = initial_states
        for batch in batches:
            splits, opens, stays_open = (
                np.asarray(column).astype(np.int64) for column in batch
            )
            row_indices = np.arange(len(splits))
            is_split_start = np.append(
                splits[0] != prev_split, splits[1:] != splits[:-1]
            )
            is_reset = is_split_start | (opens == stays_open)
            toggle_counts = np.cumsum(opens * ~is_reset)
            reset_parity = np.hstack(
                [
                    prev_state,
                    np.where(initial_states, stays_open, opens) + toggle_counts,
                ]
            )
            end_states = (
                reset_parity[:, np.maximum.accumulate(is_reset * (row_indices + 1))]
                + toggle_counts
            ) % 2
            starts_record = 1 - np.where(
                is_split_start,
                initial_states,
                np.hstack([prev_state, end_states[:, :-1]]),
            )
            records_started = np.cumsum(starts_record, axis=1)
            offsets = np.hstack([prev_count, starts_record - records_started])
            counts = (
                records_started
                + offsets[:, np.maximum.accumulate(is_split_start * (row_indices + 1))]
            )
            fields = counts.T.ravel(), (starts_record > end_states).T.ravel()
            structs = pa.StructArray.from_arrays(fields, ["count", "whole"])
            yield pa.ListArray.from_arrays(
                np.arange(0, len(structs) + 1, 2, np.int32), structs
            )
            prev_split = splits[-1]
            prev_state = end_states[:, -1:]
            prev_count = counts[:, -1:]

    return lines.withColumn(
        "cases", track_quote_state.asNondeterministic()("split", "opens", "stays_open")
    )


def _assign_record_numbers(
    lines: DataFrame, split_offsets: DataFrame, count: Column
) -> DataFrame:
    """Add `record_no` from the split's offset and running `count`, and drop lines past the limit."""
    required_cols = {
        name: F.coalesce(name, F.raise_error(_SPLITS_CHANGED_MESSAGE))
        for name in split_offsets.columns
    }
    joined = (
        SkewAwareLookup.stored(split_offsets, ["split"])
        .attach(lines)
        .withColumns(required_cols)
    )
    return joined.withColumn("record_no", F.col("before") + count - 1).filter(
        "record_no <= last"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records by concatenating their lines in file order."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "id", "line")))
    return lines.groupBy(*_RECORD_KEY).agg(
        F.array_join(sorted_lines["line"], "\n").alias("line")
    )
