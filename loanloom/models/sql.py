"""Independent DuckDB SQL implementation of the scorecard, used to verify the Spark code."""

from loanloom.decisions.sql import TIER
from loanloom.features.sql import APPLICATIONS, LOAN_BOOK


def scorecard(source: str, loan_book: str, intercept: float) -> str:
    """Build SQL that adds log-odds and probability to `source`, imputing `loan_book` medians."""

    def impute(column: str) -> str:
        return f"coalesce({column}, (SELECT median({column}) FROM fitted))"

    return f"""(WITH fitted AS MATERIALIZED (FROM {loan_book})
    SELECT *, 1 / (1 + exp(-log_odds)) AS default_prob FROM (
        SELECT *, {intercept} + 0.05 * ({impute("int_rate")} - 12) + 0.02 * {impute("dti")}
            - 0.003 * ({impute("fico_range_low")} - 650) + 0.01 * ({impute("revol_util")} - 50)
            + 0.3 * {impute("pub_rec")} + 0.2 * {impute("delinq_2yrs")}
            - 0.5 * ln(1 + greatest({impute("annual_inc")}, 0) / 10000)
            + CASE WHEN term = '60 months' THEN 0.3 ELSE 0 END AS log_odds
        FROM {source}))"""


SCORECARD_PD = f"""
SELECT loan_id, log_odds, default_prob, {TIER} AS risk_tier FROM {scorecard(LOAN_BOOK, LOAN_BOOK, -3.5)}
"""

DECLINE_REASONS = f"""
WITH usual AS (SELECT median(COLUMNS('rate|dti|fico|revol|pub|delinq|inc')) FROM {LOAN_BOOK}),
added AS (
    SELECT application_id, default_prob,
        0.05 * (int_rate - (SELECT int_rate FROM usual)) AS int_rate,
        0.02 * (dti - (SELECT dti FROM usual)) AS dti,
        0.003 * ((SELECT fico_range_low FROM usual) - fico_range_low) AS fico_range_low,
        0.01 * (revol_util - (SELECT revol_util FROM usual)) AS revol_util,
        0.3 * (pub_rec - (SELECT pub_rec FROM usual)) AS pub_rec,
        0.2 * (delinq_2yrs - (SELECT delinq_2yrs FROM usual)) AS delinq_2yrs,
        0.5 * ln((10000 + (SELECT greatest(annual_inc, 0) FROM usual))
            / (10000 + CASE WHEN annual_inc < 0 THEN 0 ELSE annual_inc END)) AS annual_inc,
        CASE WHEN term = '60 months' THEN 0.3::DOUBLE END AS term
    FROM {scorecard(APPLICATIONS, LOAN_BOOK, -1.5)} WHERE default_prob >= 0.23)
SELECT application_id, default_prob,
    (row_number() OVER worst_first)::INT AS position, column_name, added AS added_log_odds
FROM (UNPIVOT added ON * EXCLUDE (application_id, default_prob) INTO NAME column_name VALUE added)
WHERE round(added, 9) > 0
WINDOW worst_first AS (PARTITION BY application_id ORDER BY round(added, 9) DESC, column_name)
QUALIFY position <= 3
"""
