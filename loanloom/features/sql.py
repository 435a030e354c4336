"""DuckDB reference queries for the feature jobs, written independently to verify the Spark code."""

NUMERIC_COLUMNS = (
    "loan_amnt int_rate annual_inc dti delinq_2yrs fico_range_low open_acc pub_rec revol_util"
).split()
FEATURES = (
    "loan_amnt term_num int_rate grade_num emp_length_num home_enc annual_inc purpose_enc dti "
    "delinq_2yrs fico_range_low open_acc pub_rec revol_util inc_to_loan monthly_payment_est"
).split()


def nan_to_null_sql(value: str) -> str:
    """Return SQL that converts NaN to null in a double. Stored doubles are never infinite.

    DuckDB's `isnan` can miss a NaN in a Parquet column whose statistics don't show it.
    """
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def replace_nans_sql(table: str) -> str:
    """Return SQL that replaces NaN with null in a table of typed loan fields."""
    replacements = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in NUMERIC_COLUMNS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


LOAN_BOOK = replace_nans_sql("loans")
APPLICATIONS = replace_nans_sql(
    "(SELECT DISTINCT ON (application_id) * FROM applications)"
)


def _category_codes_sql(train_table: str, column: str) -> str:
    return f"""(SELECT '{column}' AS column_name, coalesce({column}, 'nan') AS category,
        (row_number() OVER (ORDER BY coalesce({column}, 'nan')) - 1)::INT AS code,
        count(*) AS loan_count
    FROM {train_table} GROUP BY coalesce({column}, 'nan'))"""


def with_gaps(table: str, train_table: str = LOAN_BOOK) -> str:
    """Return SQL for `table` with its features before final imputation, fitted on `train_table`."""
    return rf"""(SELECT r.*,
        CASE term WHEN '36 months' THEN 36 WHEN '60 months' THEN 60 END::DOUBLE AS term_num,
        list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G'], coalesce(grade, ''))::DOUBLE
            AS grade_num,
        CASE WHEN emp_length = '< 1 year' THEN 0 WHEN emp_length = '10+ years' THEN 10
            WHEN regexp_full_match(emp_length, '1 year|[2-9] years') THEN emp_length[1]::INT
            ELSE -1 END::DOUBLE AS emp_length_num,
        coalesce(home.code, -1)::DOUBLE AS home_enc,
        coalesce(use.code, -1)::DOUBLE AS purpose_enc,
        coalesce(annual_inc, (SELECT median(annual_inc) FROM {train_table})) / nullif(loan_amnt, 0)
            AS inc_to_loan,
        loan_amnt * (int_rate / 100) / 12 AS monthly_payment_est
    FROM {table} r
    LEFT JOIN {_category_codes_sql(train_table, "home_ownership")} home
        ON home.category = coalesce(home_ownership, 'nan')
    LEFT JOIN {_category_codes_sql(train_table, "purpose")} use ON use.category = coalesce(purpose, 'nan'))"""


def features(table: str, train_table: str = LOAN_BOOK) -> str:
    """Return SQL for `table` with its imputed features, fitted on `train_table`."""
    imputed_columns = ", ".join(
        f"coalesce({name}, (SELECT median({name}) FROM fitted)) AS {name}"
        for name in FEATURES
    )
    return f"""(WITH fitted AS MATERIALIZED {with_gaps(train_table, train_table)}
    SELECT * REPLACE ({imputed_columns}) FROM {with_gaps(table, train_table)})"""


CATEGORY_CODES = f"{_category_codes_sql('loans', 'home_ownership')} UNION ALL {_category_codes_sql('loans', 'purpose')}"

FEATURE_TABLE = (
    f"SELECT loan_id, {', '.join(FEATURES)}, loan_status FROM {features(LOAN_BOOK)}"
)

_IMPUTATION_CTES = (
    f"WITH gaps AS {with_gaps(LOAN_BOOK)}, filled AS {features(LOAN_BOOK)} "
)

FEATURE_STATISTICS = _IMPUTATION_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature,
        (SELECT count(*) - count({name}) FROM gaps) AS filled_count,
        (SELECT median({name}) FROM gaps) AS fill_value,
        avg({name}) AS mean_value, stddev_pop({name}) AS std_value,
        min({name}) AS min_value, max({name}) AS max_value,
        count(*) - count({name}) AS residual_missing
    FROM filled""" for name in FEATURES
)

STANDARDIZE_FEATURES = f"""SELECT loan_id, {", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in FEATURES
)}, loan_status FROM {features(LOAN_BOOK)}"""

APPLICATION_FEATURES = f"""
SELECT application_id, {", ".join(FEATURES)},
    (home_enc = -1)::INT + (purpose_enc = -1)::INT AS unseen_count
FROM {features(APPLICATIONS)}
"""
