"""Independent DuckDB SQL reference queries used to validate the Spark profiles."""

from loanloom.features.sql import (
    APPLICATIONS,
    LOAN_BOOK,
    FEATURES,
    NUMERIC_COLUMNS,
    features,
    nan_to_null_sql,
)
from loanloom.ingest.sql import (
    LATEST_EXPORT_RECORDS,
    TYPED_EXPORTS,
    label,
    grade_or_other_sql,
    trim_sql,
)

STRING_FIELDS = ["term", "grade", "emp_length", "home_ownership", "purpose"]
STATUS_LABEL = (
    "CASE loan_status WHEN 0 THEN 'Fully paid' ELSE 'Default' END AS status_label"
)

_MONITORED_FIELDS = "loan_amnt, int_rate, annual_inc, dti, fico_range_low, revol_util"


def histogram(relation: str, group_by: str) -> str:
    """Build SQL for a 40-bin histogram of `x` in `relation`, comparing against every bin edge."""
    return f"""(WITH known AS (SELECT {group_by}, x FROM {relation} WHERE x IS NOT NULL),
    ranges AS (
        SELECT {group_by}, count(*) AS n, min(x) - 0.5 * (min(x) = max(x))::INT AS low,
            max(x) + 0.5 * (min(x) = max(x))::INT AS high
        FROM known GROUP BY {group_by}),
    bins AS (
        SELECT {group_by}, n, bin::INT AS bin, low + bin * ((high - low) / 40) AS bin_low,
            CASE WHEN bin = 39 THEN high ELSE low + (bin + 1) * ((high - low) / 40) END AS bin_high
        FROM (SELECT *, unnest(range(40)) AS bin FROM ranges))
    SELECT {group_by}, bin, bin_low, bin_high,
        count(*) FILTER (x >= bin_low AND (x < bin_high OR bin = 39)) AS loan_count,
        loan_count / n / (bin_high - bin_low) AS density
    FROM bins JOIN known USING ({group_by}) GROUP BY {group_by}, n, bin, bin_low, bin_high)"""


def income_histogram(loans: str) -> str:
    """Build SQL for the annual income histogram."""
    clipped_income = """CASE WHEN annual_inc < 0 THEN 0 WHEN annual_inc > 200000 THEN 200000
        ELSE annual_inc END"""
    return histogram(
        f"(SELECT {STATUS_LABEL}, {clipped_income} AS x FROM {loans})", "status_label"
    )


def amount_histogram(loans: str) -> str:
    """Build SQL for the loan amount histogram."""
    return histogram(
        f"(SELECT {STATUS_LABEL}, loan_amnt AS x FROM {loans})", "status_label"
    )


def _with_outlier_fences(loans: str) -> str:
    return f"""(SELECT *, CASE WHEN int_rate < low - 1e-9 THEN 'low'
            WHEN int_rate > high + 1e-9 THEN 'high' END AS side
        FROM (SELECT *, {STATUS_LABEL} FROM {loans} WHERE int_rate IS NOT NULL)
        JOIN (SELECT loan_status, quantile_cont(int_rate, 0.25) AS q1, median(int_rate) AS median,
                quantile_cont(int_rate, 0.75) AS q3,
                q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
            FROM {loans} GROUP BY loan_status) USING (loan_status))"""


def rate_boxplot(loans: str) -> str:
    """Build SQL for the interest rate box plot statistics."""
    return f"""(SELECT status_label, count(*) AS loan_count, q1, median, q3,
        least(min(int_rate) FILTER (side IS NULL), q1) AS whisker_low,
        greatest(max(int_rate) FILTER (side IS NULL), q3) AS whisker_high,
        count(*) FILTER (side = 'low') AS outliers_low,
        count(*) FILTER (side = 'high') AS outliers_high
    FROM {_with_outlier_fences(loans)} GROUP BY status_label, q1, median, q3)"""


def rate_by_emp_length(loans: str) -> str:
    """Build SQL for the default rate by employment length."""
    return f"""(SELECT emp_length, (row_number() OVER (ORDER BY emp_length))::INT AS position,
        count(*) AS loan_count, sum(loan_status)::BIGINT AS default_count,
        avg(loan_status) AS default_rate, (SELECT avg(loan_status) FROM {loans}) AS overall_rate
    FROM {loans} WHERE emp_length IS NOT NULL GROUP BY emp_length)"""


def rate_by_grade(loans: str) -> str:
    """Build SQL for the default rate by grade."""
    return f"""(SELECT grade, count(*) AS loan_count, sum(loan_status)::BIGINT AS default_count,
        avg(loan_status) AS default_rate, (SELECT avg(loan_status) FROM {loans}) AS overall_rate
    FROM {loans} WHERE {grade_or_other_sql("grade")} <> 'other' GROUP BY grade)"""


def correlation(loans: str) -> str:
    """Build SQL for the pairwise correlations among the features and the label."""
    columns = [*FEATURES, "loan_status"]
    pairs = ", ".join(
        f"{{feature_a: '{a}', feature_b: '{b}', correlation: {nan_to_null_sql(f'corr({a}, {b})')}}}"
        for i, a in enumerate(columns)
        for b in columns[:i]
    )
    return (
        f"(SELECT unnest([{pairs}], recursive := true) FROM {features(loans, loans)})"
    )


INCOME_HISTOGRAM = f"FROM {income_histogram(LOAN_BOOK)}"
LOAN_AMOUNT_HISTOGRAM = f"FROM {amount_histogram(LOAN_BOOK)}"
RATE_BOXPLOT = f"FROM {rate_boxplot(LOAN_BOOK)}"
DEFAULT_RATE_BY_EMP_LENGTH = f"FROM {rate_by_emp_length(LOAN_BOOK)}"
DEFAULT_RATE_BY_GRADE = f"FROM {rate_by_grade(LOAN_BOOK)}"
FEATURE_CORRELATION = f"FROM {correlation(LOAN_BOOK)}"

RATE_OUTLIERS = f"""
SELECT loan_id, status_label, int_rate, side, CASE side WHEN 'low' THEN low ELSE high END AS fence
FROM {_with_outlier_fences(LOAN_BOOK)} WHERE side IS NOT NULL
"""

MISSING_VALUE_REPORT = f"""
SELECT column_name, missing_count,
    round_even(10000 * missing_count / n, 0) / 100 AS missing_pct,
    (row_number() OVER (ORDER BY missing_pct DESC, column_name))::INT AS position
FROM ({" UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n, n - count({name}) AS missing_count FROM {LOAN_BOOK}"
    for name in [*NUMERIC_COLUMNS, *STRING_FIELDS, "loan_status"]
)})
WHERE missing_count > 0
"""

DEFAULT_RATE_BY_VINTAGE = f"""
WITH latest AS (
    SELECT CASE WHEN regexp_full_match({trim_sql("issue_d")}, '[A-Za-z]{{3}}-(19|[2-9][0-9])[0-9]{{2}}')
            THEN date_trunc('quarter', try_strptime({trim_sql("issue_d")}, '%b-%Y'))::DATE END
                AS issue_quarter,
        {grade_or_other_sql(f"upper({trim_sql('grade')})")} AS grade, {label("loan_status")} AS outcome
    FROM ({LATEST_EXPORT_RECORDS}))
SELECT issue_quarter, grade, count(*) AS loan_count, count(outcome) AS finished_count,
    count(*) FILTER (outcome = 1) AS default_count, avg(outcome) AS default_rate,
    1 - count(outcome) / count(*) AS open_share
FROM latest GROUP BY issue_quarter, grade
"""

PORTFOLIO_PROFILE = f"""
SELECT portfolio_id, portfolio_name, count(*) AS row_count, count(DISTINCT loan_id) AS loan_count,
    avg(loan_status) AS default_rate, coalesce(sum(loan_amnt), 0) AS total_amount,
    median(loan_amnt) AS median_amount, median(int_rate) AS median_rate,
    median(annual_inc) AS median_income, median(dti) AS median_dti
FROM ({TYPED_EXPORTS}) LEFT JOIN portfolios USING (portfolio_id)
WHERE loan_status IS NOT NULL GROUP BY portfolio_id, portfolio_name
"""

APPLICATION_DRIFT = f"""
WITH cells AS (
    FROM (
        SELECT NULL::DATE AS submit_month, {_MONITORED_FIELDS} FROM {LOAN_BOOK}
        UNION ALL
        SELECT date_trunc('month', submitted_at)::DATE, {_MONITORED_FIELDS} FROM {APPLICATIONS}
        WHERE submitted_at IS NOT NULL)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN ({_MONITORED_FIELDS}))),
cuts AS (
    SELECT column_name, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])
        AS cuts
    FROM (SELECT column_name, list(x ORDER BY x) AS sorted FROM cells
        WHERE submit_month IS NULL AND x IS NOT NULL GROUP BY column_name)),
binned AS (
    SELECT column_name, submit_month,
        CASE WHEN x IS NULL THEN 10 ELSE coalesce(len(list_filter(cuts, lambda c: c < x)), 0) END
            AS own
    FROM cells LEFT JOIN cuts USING (column_name)),
shares AS (
    SELECT column_name, submit_month, bin, count(*) AS n, avg((own = bin)::INT) AS share
    FROM (SELECT *, unnest(range(11)) AS bin FROM binned) GROUP BY column_name, submit_month, bin)
SELECT now.column_name, now.submit_month, now.n AS application_count,
    max(now.share) FILTER (now.bin = 10) AS missing_share,
    sum((greatest(now.share, 0.0001) - greatest(book.share, 0.0001))
        * ln(greatest(now.share, 0.0001) / greatest(book.share, 0.0001))) AS psi
FROM shares now JOIN shares book ON book.column_name = now.column_name AND book.bin = now.bin
WHERE now.submit_month IS NOT NULL AND book.submit_month IS NULL
GROUP BY now.column_name, now.submit_month, now.n
"""

FIELD_INFORMATION_VALUE = f"""
WITH cells AS (
    SELECT loan_status, column_name, value
    FROM {LOAN_BOOK} UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(NUMERIC_COLUMNS)}))),
cuts AS (
    SELECT column_name, list_transform(range(1, 10), lambda k: sorted[(k * n + 9) // 10]) AS cuts
    FROM (SELECT column_name, list_sort(list(value)) AS sorted, count(value) AS n
        FROM cells GROUP BY column_name)),
bands AS (
    SELECT column_name,
        greatest(count(*) FILTER (loan_status = 0)
            / (SELECT count(*) FROM loans WHERE loan_status = 0), 0.0001) AS paid,
        greatest(count(*) FILTER (loan_status = 1)
            / (SELECT count(*) FROM loans WHERE loan_status = 1), 0.0001) AS defaulted
    FROM cells JOIN cuts USING (column_name)
    GROUP BY column_name, value IS NULL, len(list_filter(cuts, lambda cut: cut < value)))
SELECT column_name, sum((paid - defaulted) * ln(paid / defaulted)) AS information_value
FROM bands GROUP BY column_name
"""
