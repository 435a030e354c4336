"""DuckDB SQL reference queries that validate the Spark pipelines without model training."""

from loanloom.decisions.sql import PRICED, marked_sweep_sql, priced_sql, round_sql
from loanloom.ingest.sql import CLEAN_LOANS
from loanloom.models.sql import scorecard
from loanloom.profiling import sql as charts

DECISION_LAYER_RUN = f"""
SELECT * FROM (
    SELECT model_name, risk_tier, count(*) AS tier_count,
        {round_sql("avg(default_prob)", 4)} AS tier_avg_pd,
        {round_sql("coalesce(sum(el), 0)", 2)} AS tier_total_el
    FROM {PRICED} GROUP BY model_name, risk_tier)
JOIN (
    SELECT model_name, scored_count, threshold AS optimal_threshold,
        {round_sql("approval_rate", 4)} AS optimal_approval_rate,
        {round_sql("net_profit", 2)} AS estimated_net_profit
    FROM {marked_sweep_sql(PRICED)} WHERE is_optimal) USING (model_name)
"""

SCORECARD_RISK_RUN = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_LOANS})
SELECT risk_tier, count(*) AS row_count, count(loan_amnt) AS loan_count, avg(loan_amnt) AS avg_loan,
    avg(default_prob) AS avg_pd, avg(el) AS avg_el, avg(loan_status) AS actual_default_rate,
    coalesce(sum(el), 0) AS total_el, coalesce(sum(revenue_est), 0) AS est_revenue,
    est_revenue - total_el AS net_profit
FROM {priced_sql(scorecard("cleaned", "cleaned", -1.5))} GROUP BY risk_tier
"""

EXPORT_PROFILE_REPORT = f"""
WITH cleaned AS MATERIALIZED ({CLEAN_LOANS})
SELECT 'income_histogram' AS chart, status_label AS series, bin::VARCHAR AS item, density AS value
FROM {charts.income_histogram("cleaned")}
UNION ALL
SELECT 'loan_amount_histogram', status_label, bin::VARCHAR, density
FROM {charts.amount_histogram("cleaned")}
UNION ALL
SELECT 'rate_boxplot', status_label, item, value FROM {charts.rate_boxplot("cleaned")}
    UNPIVOT (value FOR item IN (q1, median, q3, whisker_low, whisker_high))
UNION ALL
SELECT 'default_rate_by_emp_length', 'default_rate', emp_length, default_rate
FROM {charts.rate_by_emp_length("cleaned")}
UNION ALL
SELECT 'default_rate_by_grade', 'default_rate', grade, default_rate
    FROM {charts.rate_by_grade("cleaned")}
UNION ALL
SELECT unnest(['default_rate_by_emp_length', 'default_rate_by_grade']), 'overall', 'all',
    avg(loan_status)
FROM cleaned
UNION ALL
SELECT 'feature_correlation', feature_a, feature_b, correlation FROM {charts.correlation("cleaned")}
"""
