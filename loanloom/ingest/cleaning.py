"""Clean raw export strings into typed loan records with a binary label."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import cells
from loanloom.functions.columns import alias_columns
from loanloom.schema import LABEL, LOAN_FIELDS, DataError, require_columns
from loanloom.sinks.outputs import OutputFolder
from loanloom.tuning import CODEGEN_SETTINGS, default_settings
from loanloom.workspace import observe_metrics, create_small_dataframe

log = logging.getLogger(__name__)

EXPORT_KEYS = ("row_id", "loan_id")

_TEXT_CLEANERS = {
    "term": cells.text,
    "grade": cells.grade,
    "emp_length": cells.job_length,
    "home_ownership": cells.home,
    "purpose": cells.unless_blank,
}
_LOAD_COUNTS_SCHEMA = "raw_rows bigint, cleaned_rows bigint, default_rate double"


def parse_loan_fields(
    exports: DataFrame, names: Sequence[str] = tuple(LOAN_FIELDS)
) -> dict[str, Column]:
    """Return a parsing expression per loan field, or a typed null if the export lacks its column."""
    if missing_fields := [name for name in names if name not in exports.columns]:
        log.warning(
            "the export lacks these fields, which will be null: %s",
            ", ".join(missing_fields),
        )

    def parse_field(name: str) -> Column:
        if name in missing_fields:
            return F.lit(None).cast(LOAN_FIELDS[name])
        return _TEXT_CLEANERS.get(name, cells.field_number)(name)

    return {name: parse_field(name) for name in names}


def parse_records(
    exports: DataFrame,
    keep: Sequence[str] = EXPORT_KEYS,
    names: Sequence[str] = tuple(LOAN_FIELDS),
) -> DataFrame:
    """Parse each record into the `keep` columns, typed loan fields and a label (null if no outcome).

    Also supports streaming DataFrames. Raises an error if the status column is missing.
    """
    require_columns(exports, [*keep, LABEL])
    fields = alias_columns(parse_loan_fields(exports, names))
    return exports.select(*keep, *fields, cells.outcome(LABEL).alias(LABEL))


def write_finished_loans(
    records: DataFrame,
    keys: Sequence[str],
    fields: Mapping[str, Column],
    output: OutputFolder,
    strict: bool = False,
) -> DataFrame:
    """Write the `fields` of raw `records` with an outcome to `loans`, and metrics to `load_counts`.

    Open loans, banners and footers are filtered out before their other cells are parsed. Metrics
    are collected during the write, so the export is scanned once. With `strict`, an invalid percent
    value raises an error before anything is written, even in a record that would be dropped.
    """
    if strict:
        _validate_percents(records, keys)
    spark = records.sparkSession
    labeled_records, observation = observe_metrics(
        records.withColumn(LABEL, cells.outcome(LABEL)),
        raw_rows=F.count("*"),
        cleaned_rows=F.count(LABEL),
        default_rate=F.avg(LABEL),
    )
    closed_loans = labeled_records.filter(F.col(LABEL).isNotNull()).select(
        *keys, *alias_columns(fields), LABEL
    )
    with default_settings(spark, CODEGEN_SETTINGS):
        loans = output.table("loans", closed_loans)
    metrics = list(observation.get.values())
    log.info("read %s records and kept %s loans, with a default rate of %s", *metrics)
    output.json(
        "load_counts", create_small_dataframe(spark, [metrics], _LOAD_COUNTS_SCHEMA)
    )
    return loans


def clean_exports(
    exports: DataFrame,
    output: OutputFolder,
    strict: bool = False,
    names: Sequence[str] = tuple(LOAN_FIELDS),
) -> DataFrame:
    """Clean export rows and write the fields in `names` to the `loans` table."""
    require_columns(exports, [*EXPORT_KEYS, LABEL])
    fields = parse_loan_fields(exports, names)
    return write_finished_loans(exports, EXPORT_KEYS, fields, output, strict)


def _validate_percents(records: DataFrame, keys: Sequence[str]) -> None:
    names = [name for name in cells.PERCENT_FIELDS if name in records.columns]
    is_invalid = F.lit(False)
    for name in names:
        is_invalid |= cells.is_invalid_number(name)
    if row := records.filter(is_invalid).select(*keys, *names).first():
        raise DataError(f"unreadable percent cell in {row.asDict()}")
