"""Load CSV export files whose column layouts differ from file to file.

`sources.csv_files` provides the files, from a folder or from a table of their records. Records are
never grouped by file, since one file may hold most of them: each record is joined to its file's
column positions and parsed in place.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.columns import alias_columns
from loanloom.ingest.cleaning import parse_loan_fields, write_finished_loans
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.running import first_n_per_group
from loanloom.operators.spreading import repartition_if_skewed
from loanloom.schema import LABEL, LOAN_COLUMNS, LOAN_FIELDS
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.csv_files import CsvFiles
from loanloom.workspace import observe_metrics, run_concurrently

log = logging.getLogger(__name__)

RECORD_KEYS = ("file_id", "record_no")

# The text columns that an export may have.
RAW_COLUMNS = tuple(
    """remark id loan_amnt term int_rate grade emp_title emp_length home_ownership annual_inc
    issue_d loan_status description purpose dti delinq_2yrs fico_range_low fico_range_high open_acc
    pub_rec revol_util""".split()
)

_SOURCE_COLUMNS = (*LOAN_COLUMNS, "fico_range_high")
# Source columns for the credit score, in order of preference.
_FICO_SOURCES = ["fico_range_low", "fico_range_high", "grade"]
_MAX_FILES_TO_LOG = 20

_IS_ACCEPTED = "verdict = 'ok'"
_IS_DATA_RECORD = "verdict = 'ok' AND record_no > 0"


def detect_file_layouts(
    files: CsvFiles, columns: Sequence[str] = _SOURCE_COLUMNS
) -> SkewAwareLookup:
    """Return a lookup of each file's `verdict` and, if accepted, the `positions` of `columns`.

    A file is rejected if its `flaw` is set, its header or status column is missing, or it has
    duplicate column names.
    """
    header = F.transform(cells.split_csv_record("record_text"), cells.unquoted)
    header = F.transform(header, lambda name: F.lower(cells.trim_whitespace(name)))
    verdict = (
        F.when(F.isnotnull("flaw"), F.col("flaw"))
        .when(F.isnull("names"), "no_header")
        .when(~F.array_contains("names", LABEL), "no_status")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated_name")
        .otherwise("ok")
    )
    best_fico_source = F.get(F.array_intersect(F.lit(_FICO_SOURCES), "names"), 0)
    positions = [
        F.nullifzero(F.array_position("names", name)).cast("int").alias(name)
        for name in columns
    ]
    layout_columns = _mask_rejected(
        absent_columns=F.array_join(
            F.array_except(F.lit(sorted(LOAN_FIELDS)), "names"), ","
        ),
        fico_source=F.coalesce(best_fico_source, F.lit("constant")),
        positions=F.struct(positions),
    )
    layouts = (
        files.headers.withColumn("names", header)
        .withColumn("verdict", verdict)
        .select("file_id", "verdict", *layout_columns)
    )
    return SkewAwareLookup.stored(layouts, ["file_id"])


def parse_file_cells(
    records: DataFrame, layouts: SkewAwareLookup, row_cap: int = 0
) -> DataFrame:
    """Parse the records of accepted files into named columns, skipping headers and banners.

    `row_cap` limits the number of records per file, including open loans; 0 means no limit.
    """
    if row_cap < 0:
        raise ValueError("row_cap can't be negative")
    data_df = (
        layouts.attach(records)
        .filter(_IS_DATA_RECORD)
        .filter(~_is_banner(_status_cell()))
    )
    if row_cap:
        data_df = first_n_per_group(data_df, ["file_id"], "record_no", row_cap)
    cell_exprs = {
        name: cells.get_csv_cell("cells", f"positions.{name}")
        for name in _SOURCE_COLUMNS
    }
    return data_df.withColumn(
        "cells", cells.split_csv_record("record_text")
    ).withColumns(cell_exprs)


def load_files(
    files: CsvFiles, output: OutputFolder, row_cap: int = 0, strict: bool = False
) -> DataFrame:
    """Load export files into the `loans` table and return it.

    Also writes the `files` table, with each file's verdict and missing columns, and logs the files
    that have issues. With `strict`, an unparseable percentage fails the load.
    """
    layouts = detect_file_layouts(files)
    records = files.records

    def write_loans() -> DataFrame:
        skip_repartition = row_cap or files.is_split_evenly
        input_df = (
            records if skip_repartition else repartition_if_skewed(records, RECORD_KEYS)
        )
        parsed_df = parse_file_cells(input_df, layouts, row_cap)
        return write_finished_loans(
            parsed_df, RECORD_KEYS, _parse_file_fields(parsed_df), output, strict
        )

    jobs = {"loans": write_loans, "files": lambda: _log_file_issues(layouts, output)}
    return run_concurrently(records.sparkSession, jobs)["loans"]


def ingest_raw_files(
    files: CsvFiles, output: OutputFolder, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Write every data record of the accepted files to the `raw_exports` table and return it.

    Cells remain untrimmed strings, and open loans, banners and duplicates are retained, so cleaning
    rules can change without rereading the files. A cell is null if it holds a missing-value marker
    or its file lacks the column. Also writes the `files` table, like `load_files`.
    """
    layouts = detect_file_layouts(files, columns)
    cell_exprs = {
        name: cells.get_csv_cell("cells", f"positions.{name}") for name in columns
    }
    raw_df = (
        layouts.attach(files.records)
        .filter(_IS_DATA_RECORD)
        .withColumn("cells", cells.split_csv_record("record_text"))
        .select(
            F.col("file_id").alias("file_path"), "record_no", *alias_columns(cell_exprs)
        )
        .withColumns({name: cells.unless_blank(name) for name in columns})
    )
    _log_file_issues(layouts, output)
    return output.table("raw_exports", raw_df)


def audit_files(files: CsvFiles) -> DataFrame:
    """Return each file's verdict and, if accepted, its missing columns and load statistics."""
    is_data_record = F.expr(_IS_DATA_RECORD)
    metrics = _mask_rejected(
        banner_records=F.count_if("is_banner"),
        raw_records=F.count_if(~F.col("is_banner")),
        kept_records=F.count("label"),
        default_rate=F.avg("label"),
    )
    return (
        detect_file_layouts(files)
        .attach(files.records)
        .withColumn("status", F.when(is_data_record, _status_cell()))
        .withColumn("is_banner", F.when(is_data_record, _is_banner(F.col("status"))))
        .withColumn("label", cells.outcome("status"))
        .groupBy("file_id", "verdict", "absent_columns", "fico_source")
        .agg(*metrics)
    )


def _parse_file_fields(df: DataFrame) -> dict[str, Column]:
    """Build the loan field expressions for the output of `parse_file_cells`.

    Columns missing from a file are null, except for the credit score, which is estimated from the
    upper bound of its band, falling back to the grade.
    """
    fields = parse_loan_fields(df)
    fico_source = F.col("fico_source")
    for name in ("emp_length", "home_ownership"):
        fields[name] = F.when(F.isnotnull(f"positions.{name}"), fields[name])
    uses_fico_high = fico_source == "fico_range_high"
    score_cell = F.when(uses_fico_high, F.col("fico_range_high")).otherwise(
        F.col("fico_range_low")
    )
    fields["fico_range_low"] = F.coalesce(
        cells.number(score_cell)
        - F.when(uses_fico_high, cells.FICO_BAND_WIDTH).otherwise(0),
        F.when(
            fico_source.isin("grade", "constant"),
            cells.fico_from_grade(fields["grade"]),
        ),
    )
    return fields


def _status_cell() -> Column:
    return cells.get_csv_cell(
        cells.split_csv_record("record_text"), f"positions.{LABEL}"
    )


def _is_banner(status: Column) -> Column:
    return cells.is_banner(cells.get_first_csv_cell("record_text"), status)


def _mask_rejected(**exprs: Column) -> list[Column]:
    return [
        F.when(F.expr(_IS_ACCEPTED), expr).alias(name) for name, expr in exprs.items()
    ]


def _log_file_issues(layouts: SkewAwareLookup, output: OutputFolder) -> None:
    is_accepted = F.expr(_IS_ACCEPTED)
    has_missing_columns = F.col("absent_columns") != ""
    conditions = {
        "rejected": ~is_accepted,
        "lacking": has_missing_columns,
        "all": F.lit(True),
    }
    files_df, metrics = observe_metrics(
        layouts.table.drop("positions"),
        **{name: F.count_if(cond) for name, cond in conditions.items()},
    )
    issues_df = output.table("files", files_df).filter(
        ~is_accepted | has_missing_columns
    )
    for file in issues_df.orderBy(is_accepted, "file_id").take(_MAX_FILES_TO_LOG):
        if file.verdict == "ok":
            log.warning(
                "file %s lacks these columns: %s", file.file_id, file.absent_columns
            )
        else:
            log.warning("file %s is rejected: %s", file.file_id, file.verdict)
    if metrics.get["rejected"] or metrics.get["lacking"]:
        summary = "%d files are rejected and %d lack columns, of %d; %s lists them all"
        log.warning(summary, *metrics.get.values(), output.location("files"))
