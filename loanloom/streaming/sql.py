"""DuckDB reference queries that compute each streaming job's expected result over all rows."""

from loanloom.decisions.sql import PRICED, marked_sweep_sql, priced_sql
from loanloom.features.sql import APPLICATIONS, LOAN_BOOK, NUMERIC_COLUMNS
from loanloom.ingest import sql as ingest
from loanloom.ingest.sql import label, grade_or_other_sql, trim_sql, marker_to_null_sql
from loanloom.models.sql import scorecard
from loanloom.profiling.sql import STRING_FIELDS

_PRICED_APPLICATIONS = priced_sql(scorecard(APPLICATIONS, LOAN_BOOK, -1.5))

STREAM_CLEAN_EXPORTS = f"""
SELECT row_id, portfolio_id, export_date, cleaned.* EXCLUDE (row_id)
FROM ({ingest.CLEAN_LOANS}) cleaned JOIN loan_exports USING (row_id)
"""

STREAM_APPLICATION_DECISIONS = f"""
SELECT application_id, submitted_at, default_prob, risk_tier, default_prob < 0.23 AS approved, el,
    revenue_est
FROM {_PRICED_APPLICATIONS}
"""

STREAM_WEEKLY_TIER_EXPOSURE = f"""
SELECT submitted_at::DATE - days_before AS window_start, risk_tier, count(*) AS application_count,
    avg(default_prob) AS avg_pd, coalesce(sum(loan_amnt), 0) AS total_amount,
    coalesce(sum(el), 0) AS total_el
FROM (SELECT *, unnest(range(7))::INT AS days_before FROM {_PRICED_APPLICATIONS})
WHERE submitted_at IS NOT NULL GROUP BY window_start, risk_tier
"""

STREAM_MISSING_MONITOR = " UNION ALL ".join(
    f"""SELECT submitted_at::DATE AS submit_day, '{name}' AS column_name,
        count(*) AS application_count,
        count(*) - count({name}) AS missing_count, missing_count / count(*) AS missing_share
    FROM {APPLICATIONS} GROUP BY submit_day HAVING missing_count > 0"""
    for name in [*NUMERIC_COLUMNS, *STRING_FIELDS]
)

STREAM_LATEST_STATUS = f"""
WITH updates AS (
    SELECT DISTINCT loan_id, update_id, status_at, {trim_sql("loan_status")} AS status_text,
        {label("loan_status")} AS loan_status
    FROM status_updates
    WHERE loan_id IS NOT NULL AND status_at IS NOT NULL
        AND {marker_to_null_sql("status_updates.loan_status")} IS NOT NULL)
SELECT *, min(status_at) FILTER (loan_status = 1) OVER loan AS first_default_at,
    count(*) OVER loan AS update_count
FROM updates WINDOW loan AS (PARTITION BY loan_id)
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY status_at DESC, update_id DESC) = 1
"""

STREAM_DEFAULT_RATE_BY_GRADE = f"""
SELECT {grade_or_other_sql(f"upper({trim_sql('record.grade')})")} AS grade, count(*) AS loan_count,
    count(now.loan_status) AS finished_count,
    count(*) FILTER (now.loan_status = 1) AS default_count,
    avg(now.loan_status) AS default_rate
FROM ({ingest.APPLY_STATUS_UPDATES}) now JOIN ({ingest.LATEST_EXPORT_RECORDS}) record
    USING (loan_id)
GROUP BY 1
"""

STREAM_THRESHOLD_SWEEP = (
    f"SELECT * EXCLUDE (scored_count) FROM {marked_sweep_sql(PRICED)}"
)
