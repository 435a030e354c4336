"""Table schemas, categorical value mappings and input validation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAN_FIELDS = {
    "loan_amnt": "double",
    "term": "string",
    "int_rate": "double",
    "grade": "string",
    "emp_length": "string",
    "home_ownership": "string",
    "annual_inc": "double",
    "purpose": "string",
    "dti": "double",
    "delinq_2yrs": "double",
    "fico_range_low": "double",
    "open_acc": "double",
    "pub_rec": "double",
    "revol_util": "double",
}
NUMERIC_FIELDS = tuple(name for name, dtype in LOAN_FIELDS.items() if dtype == "double")

LOAN_KEY = ("loan_id",)
LABEL = "loan_status"
LOAN_COLUMNS = (*LOAN_FIELDS, LABEL)

# Model inputs, in the order of the feature vector.
FEATURES = (
    "loan_amnt",
    "term_num",
    "int_rate",
    "grade_num",
    "emp_length_num",
    "home_enc",
    "annual_inc",
    "purpose_enc",
    "dti",
    "delinq_2yrs",
    "fico_range_low",
    "open_acc",
    "pub_rec",
    "revol_util",
    "inc_to_loan",
    "monthly_payment_est",
)

# Grouping key for evaluating and aggregating scores.
MODEL_KEY = ("model_name",)

# Reports and pricing use the raw values of these features, never imputed ones.
RAW_VALUE_COLUMNS = ("loan_amnt", "int_rate", "annual_inc")

GRADES = ("A", "B", "C", "D", "E", "F", "G")

# Maps terminal loan statuses to labels: 1 defaulted, 0 paid. Any other status is unlabeled.
STATUS_TO_LABEL = {
    "Charged Off": 1,
    "Default": 1,
    "Late (31-120 days)": 1,
    "Late (16-30 days)": 1,
    "Does not meet the credit policy. Status:Charged Off": 1,
    "Fully Paid": 0,
    "Does not meet the credit policy. Status:Fully Paid": 0,
}

# Display names of the two labels in reports.
STATUS_LABELS = {0: "Fully paid", 1: "Default"}

# Strings treated as null in raw exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Read schema of each stored table. The underlying data may have additional columns.
TABLES = {
    "loan_exports": {
        "row_id": "bigint",
        "portfolio_id": "bigint",
        "export_date": "date",
        "loan_id": "bigint",
        **dict.fromkeys((*LOAN_COLUMNS, "fico_range_high", "issue_d"), "string"),
    },
    "export_records": {
        "file_id": "bigint",
        "record_no": "bigint",
        "record_text": "string",
    },
    "loans": {
        "loan_id": "bigint",
        "portfolio_id": "bigint",
        "issue_date": "date",
        **LOAN_FIELDS,
        LABEL: "int",
    },
    "loan_scores": {
        "loan_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "default_prob": "double",
    },
    "applications": {
        "application_id": "bigint",
        "portfolio_id": "bigint",
        "submitted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **LOAN_FIELDS,
    },
    "status_updates": {
        "update_id": "bigint",
        "loan_id": "bigint",
        "status_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        LABEL: "string",
    },
    "portfolios": {
        "portfolio_id": "bigint",
        "portfolio_name": "string",
        "low_cut": "double",
        "medium_cut": "double",
        "recovery_rate": "double",
    },
    "recovery_rates": {
        "purpose": "string",
        "valid_from": "date",
        "recovery_rate": "double",
    },
}


class DataError(ValueError):
    """Raised to fail fast when the input data cannot produce a meaningful result."""


def table_schema(table: str) -> str:
    """Return the declared schema of a stored table as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `DataError` listing any of `columns` that are missing from `df`."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise DataError(f"the input lacks these columns: {', '.join(missing_cols)}")


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise a `DataError` unless `keys` are unique and non-null, as sampling depends on them."""
    require_columns(df, keys)
    row_count, key_count = df.select(F.count("*"), F.count_distinct(*keys)).first()
    if key_count < row_count:
        message = f"{', '.join(keys)} is null or repeated in {row_count - key_count} of {row_count} rows"
        raise DataError(f"{message}, so it can't serve as their key")
