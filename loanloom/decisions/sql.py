"""DuckDB SQL reference queries for the decision results, written independently to verify Spark's.

The sweeps here cross join every score with every threshold, which the Spark code avoids.
"""

from loanloom.features.sql import LOAN_BOOK, FEATURES, features, nan_to_null_sql

SCORES = f"(SELECT * REPLACE ({nan_to_null_sql('default_prob')} AS default_prob) FROM loan_scores)"
SCORED = f"(SELECT * FROM {SCORES} JOIN {LOAN_BOOK} USING (loan_id))"

TIER = """CASE WHEN default_prob < 0.15 THEN 'Low' WHEN default_prob < 0.35 THEN 'Medium'
    ELSE 'High' END"""
_TIER_ORDER = "list_position(['Low', 'Medium', 'High'], risk_tier)"
_MONTHS = "(CASE WHEN term = '60 months' THEN 60 ELSE 36 END)::DOUBLE"


def priced_sql(scored: str, recovery: str = "0.4::DOUBLE", tier: str = TIER) -> str:
    """Return SQL that adds risk tier, expected loss and expected revenue to scored loans."""
    return f"""(SELECT *, {tier} AS risk_tier, {_MONTHS} AS term_num, 1 - {recovery} AS lgd,
        default_prob * (1 - {recovery}) * loan_amnt AS el,
        loan_amnt * (int_rate / 100) * ({_MONTHS} / 12) * (1 - default_prob) AS revenue_est
    FROM {scored})"""


def round_sql(expr: str, digits: int) -> str:
    """Return SQL that rounds half to even, ignoring float error beyond `digits` + 6 decimals."""
    return f"round_even(round(({expr}) * 1e{digits + 6}) / 1e6, 0) / {10**digits}"


def _expand_thresholds_sql(relation: str) -> str:
    threshold = (
        "if(step = 49, 0.6, 0.05::DOUBLE + step * ((0.6::DOUBLE - 0.05::DOUBLE) / 49))"
    )
    return f"""(SELECT *, {round_sql(threshold, 4)} AS threshold,
        coalesce(default_prob < {threshold}, false) AS approved
    FROM (SELECT *, unnest(range(50))::INT AS step FROM {relation}))"""


def _approved_sum_sql(expr: str) -> str:
    """Sum over approved loans in a fixed order, so thresholds with equal approvals tie exactly."""
    return f"coalesce(sum({expr} ORDER BY loan_id) FILTER (approved), 0)"


def _sweep_sql(relation: str, by: str) -> str:
    return f"""(SELECT {by}, count(*) AS scored_count, step, threshold,
        count(*) FILTER (approved) AS n_approved, n_approved / count(*) AS approval_rate,
        count(*) FILTER (approved AND loan_status = 1) AS n_defaults,
        {_approved_sum_sql("el")} AS total_el, {_approved_sum_sql("revenue_est")} AS total_revenue,
        total_revenue - total_el AS net_profit
    FROM {_expand_thresholds_sql(relation)} GROUP BY {by}, step, threshold)"""


def marked_sweep_sql(relation: str, by: str = "model_name") -> str:
    """Return SQL for a threshold sweep with each group's best row flagged by `is_optimal`."""
    return f"""(SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY net_profit DESC, step) = 1
        AS is_optimal FROM {_sweep_sql(relation, by)})"""


PRICED = priced_sql(SCORED)

ASSIGN_RISK_TIERS = f"""
SELECT loan_id, model_name, default_prob, {TIER} AS risk_tier,
    loan_id IN (SELECT loan_id FROM loans) AS loan_known,
    loan_amnt, int_rate, annual_inc, loan_status AS actual_default
FROM {SCORES} LEFT JOIN {LOAN_BOOK} USING (loan_id)
"""

EXPECTED_LOSS = f"""
SELECT loan_id, model_name, default_prob, loan_amnt, int_rate, term_num, lgd, el, revenue_est
FROM {PRICED}
"""

RISK_TIER_SUMMARY = f"""
SELECT model_name, risk_tier, {_TIER_ORDER} AS tier_order, count(loan_amnt) AS loan_count,
    {round_sql("avg(loan_amnt)", 3)} AS avg_loan, {round_sql("avg(default_prob)", 3)} AS avg_pd,
    {round_sql("avg(loan_status)", 3)} AS actual_default_rate
FROM {PRICED} GROUP BY model_name, risk_tier
"""

TIER_BUSINESS_SUMMARY = f"""
SELECT model_name, risk_tier, {_TIER_ORDER} AS tier_order, count(loan_amnt) AS loan_count,
    {round_sql("avg(loan_amnt)", 2)} AS avg_loan, {round_sql("avg(default_prob)", 2)} AS avg_pd,
    {round_sql("avg(el)", 2)} AS avg_el, {round_sql("coalesce(sum(el), 0)", 2)} AS total_el,
    {round_sql("coalesce(sum(revenue_est), 0)", 2)} AS est_revenue,
    {round_sql("coalesce(sum(revenue_est), 0) - coalesce(sum(el), 0)", 2)} AS net_profit
FROM {PRICED} GROUP BY model_name, risk_tier
"""

THRESHOLD_SWEEP = (
    f"SELECT * EXCLUDE (scored_count) FROM {_sweep_sql(PRICED, 'model_name')}"
)

OPTIMAL_THRESHOLD = f"""
SELECT * EXCLUDE (scored_count, is_optimal) FROM {marked_sweep_sql(PRICED)} WHERE is_optimal
"""

OPTIMAL_THRESHOLD_BY_PORTFOLIO = f"""
SELECT * EXCLUDE (step, total_el, total_revenue, is_optimal)
FROM {marked_sweep_sql(PRICED, "model_name, portfolio_id")} WHERE is_optimal
"""

_SCENARIOS = priced_sql(
    f"(SELECT *, unnest(range(0, 90, 10))::INT AS recovery_pct FROM {SCORED})",
    "recovery_pct / 100",
)

RECOVERY_RATE_SENSITIVITY = f"""
SELECT model_name, recovery_pct, threshold, approval_rate, total_el, total_revenue, net_profit
FROM {marked_sweep_sql(_SCENARIOS, "model_name, recovery_pct")} WHERE is_optimal
"""

BUSINESS_CHART_SERIES = f"""
WITH sweep AS {marked_sweep_sql(PRICED)}
SELECT model_name, 'profit_millions' AS series, step AS position, threshold,
    NULL::VARCHAR AS risk_tier, net_profit / 1e6 AS value, is_optimal FROM sweep
UNION ALL
SELECT model_name, 'approval_rate', step, threshold, NULL, approval_rate, is_optimal FROM sweep
UNION ALL
SELECT model_name, 'el_thousands', tier_order, NULL, risk_tier, total_el / 1e3, false
FROM ({TIER_BUSINESS_SUMMARY})
"""

EXACT_OPTIMAL_CUTOFF = f"""
WITH candidates AS (
    SELECT DISTINCT model_name, default_prob AS cutoff, count(*) OVER approved AS n_approved,
        sum(loan_status) OVER approved AS n_defaults,
        sum((coalesce(revenue_est, 0) - coalesce(el, 0))::DECIMAL(38, 12)) OVER approved
            AS net_profit
    FROM {PRICED} WHERE default_prob IS NOT NULL
    WINDOW approved AS (PARTITION BY model_name ORDER BY default_prob)
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 0 FROM {PRICED})
SELECT model_name, cutoff, n_approved, n_approved / scored_count AS approval_rate,
    n_defaults::BIGINT AS n_defaults, net_profit::DOUBLE AS net_profit
FROM candidates JOIN (SELECT model_name, count(*) AS scored_count FROM {PRICED} GROUP BY 1)
    USING (model_name)
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY candidates.net_profit DESC, n_approved) = 1
"""

THRESHOLD_BACKTEST = f"""
WITH dated AS (SELECT *, year(issue_date)::INT AS issued FROM {PRICED}
    WHERE issue_date IS NOT NULL),
history AS (
    SELECT * FROM dated JOIN (SELECT DISTINCT model_name, issued AS test_year FROM dated)
        USING (model_name)
    WHERE issued < test_year),
chosen AS (
    SELECT model_name, test_year AS issued, step
    FROM {marked_sweep_sql("history", "model_name, test_year")} WHERE is_optimal)
SELECT model_name, issued AS test_year, threshold, count(*) AS scored_count,
    count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (approved AND loan_status = 1) AS n_defaults,
    {_approved_sum_sql("revenue_est")} - {_approved_sum_sql("el")} AS expected_profit,
    {_approved_sum_sql("loan_amnt * (int_rate / 100) * (term_num / 12) * (1 - loan_status)")}
        - {_approved_sum_sql("loan_status * lgd * loan_amnt")} AS realised_profit
FROM {_expand_thresholds_sql("dated")} JOIN chosen USING (model_name, issued, step)
GROUP BY model_name, issued, threshold
"""

_PRICED_BY_PORTFOLIO = priced_sql(
    f"(SELECT * FROM {SCORED} LEFT JOIN portfolios USING (portfolio_id))",
    f"coalesce({nan_to_null_sql('recovery_rate')}, 0.4)",
    f"""CASE WHEN default_prob < coalesce({nan_to_null_sql("low_cut")}, 0.15) THEN 'Low'
        WHEN default_prob < coalesce({nan_to_null_sql("medium_cut")}, 0.35) THEN 'Medium'
        ELSE 'High' END""",
)

PORTFOLIO_POLICY_TIERS = f"""
SELECT model_name, portfolio_id, risk_tier, count(*) AS scored_count,
    avg(loan_status) AS actual_default_rate, coalesce(sum(el), 0) AS total_el,
    coalesce(sum(revenue_est), 0) AS est_revenue, est_revenue - total_el AS net_profit
FROM {_PRICED_BY_PORTFOLIO} GROUP BY model_name, portfolio_id, risk_tier
"""

EXPECTED_LOSS_BY_LOAN_TYPE = f"""
WITH rated AS (
    SELECT s.*, {nan_to_null_sql("r.recovery_rate")} AS rate
    FROM {PRICED} s LEFT JOIN recovery_rates r
        ON r.purpose = s.purpose AND r.valid_from <= s.issue_date
    QUALIFY row_number() OVER (PARTITION BY loan_id, model_name ORDER BY valid_from DESC) = 1)
SELECT model_name, purpose, count(*) AS scored_count, count(*) - count(rate) AS flat_rate_count,
    coalesce(sum(default_prob * (1 - coalesce(rate, 0.4)) * loan_amnt), 0) AS total_el,
    coalesce(sum(el), 0) AS flat_el
FROM rated GROUP BY model_name, purpose
"""

TOP_EXPECTED_LOSSES = f"""
SELECT model_name, portfolio_id,
    (row_number() OVER (PARTITION BY model_name, portfolio_id ORDER BY el DESC, loan_id))::INT
        AS position,
    loan_id, default_prob, loan_amnt, el,
    el / nullif(sum(el) OVER (PARTITION BY model_name, portfolio_id), 0) AS el_share
FROM {PRICED} WHERE el IS NOT NULL QUALIFY position <= 10
"""

SCORED_LOANS_EXTRACT = f"""
SELECT loan_id, {", ".join(
    f"own.{name}" if name in ("loan_amnt", "int_rate", "annual_inc") else f"filled.{name}"
    for name in FEATURES
)},
    own.loan_status AS actual_default, default_prob, risk_tier, lgd, el,
    own.loan_amnt * (own.int_rate / 100) * (filled.term_num / 12) * (1 - default_prob)
        AS revenue_est
FROM {PRICED} own JOIN {features(LOAN_BOOK)} filled USING (loan_id)
WHERE model_name = 'champion' ORDER BY loan_id LIMIT 500
"""

_STRESSED = priced_sql(f"""(SELECT * REPLACE (
        odds_factor * default_prob / (1 + (odds_factor - 1) * default_prob) AS default_prob)
    FROM (SELECT *, unnest([1, 1.5, 2, 3])::DOUBLE AS odds_factor FROM {SCORED}))""")

DOWNTURN_STRESS_TEST = f"""
SELECT model_name, odds_factor, risk_tier, count(*) AS row_count, avg(default_prob) AS avg_pd,
    coalesce(sum(el), 0) AS total_el, coalesce(sum(revenue_est), 0) AS est_revenue,
    est_revenue - total_el AS net_profit
FROM {_STRESSED} GROUP BY model_name, odds_factor, risk_tier
"""

PORTFOLIO_LOSS_SURPRISES = f"""
SELECT model_name, portfolio_id, count(*) AS loan_count, sum(el) AS expected_loss,
    0.6 * sum(loan_status * loan_amnt) AS realised_loss,
    0.6 * sqrt(sum(default_prob * (1 - default_prob) * loan_amnt ** 2)) AS loss_deviation,
    (realised_loss - expected_loss) / nullif(loss_deviation, 0) AS surprise
FROM {PRICED} WHERE el IS NOT NULL GROUP BY model_name, portfolio_id
"""
