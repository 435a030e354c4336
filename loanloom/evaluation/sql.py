"""Independent DuckDB SQL implementations of the model metrics, used to verify the Spark code."""

from loanloom.decisions.sql import PRICED, SCORED
from loanloom.profiling.sql import STATUS_LABEL, histogram

NON_NULL_SCORED = f"(SELECT * FROM {SCORED} WHERE default_prob IS NOT NULL)"


def _mean_rank_sql(by: str) -> str:
    """Build SQL for a score's rank within its group, assigning tied scores their mean rank."""
    return f"""(rank() OVER (PARTITION BY {by} ORDER BY default_prob)
        + (count(*) OVER (PARTITION BY {by}, default_prob) - 1) / 2)"""


def _rank_sum_auc_sql(by: str) -> str:
    """Build a subquery that computes the AUC with the Mann-Whitney rank-sum formula."""
    return f"""(SELECT {by}, count(*) AS scored_count, sum(loan_status)::BIGINT AS default_count,
        scored_count - default_count AS paid_count, avg(default_prob) AS mean_prob,
        avg(loan_status) AS actual_default_rate,
        (sum(mean_rank * loan_status) - default_count * (default_count + 1) / 2)
            / nullif(default_count * paid_count, 0) AS auc
    FROM (SELECT *, {_mean_rank_sql(by)} AS mean_rank FROM {NON_NULL_SCORED})
    GROUP BY {by})"""


ROC_AUC = f"SELECT model_name, default_count, paid_count, auc FROM {_rank_sum_auc_sql('model_name')}"

AUC_BY_PORTFOLIO = f"SELECT * EXCLUDE (paid_count) FROM {_rank_sum_auc_sql('model_name, portfolio_id')}"

AUC_CONFIDENCE_INTERVAL = f"""
WITH placed AS (
    SELECT model_name, loan_status,
        ({_mean_rank_sql("model_name")} - {_mean_rank_sql("model_name, loan_status")})
            / (count(*) OVER model - count(*) OVER outcome) AS share_outranked
    FROM {NON_NULL_SCORED}
    WINDOW model AS (PARTITION BY model_name), outcome AS (PARTITION BY model_name, loan_status)
    QUALIFY count(*) OVER outcome < count(*) OVER model)
SELECT model_name, avg(share_outranked) FILTER (loan_status = 1) AS auc,
    sqrt(var_samp(share_outranked) FILTER (loan_status = 1) / sum(loan_status)
        + var_samp(share_outranked) FILTER (loan_status = 0) / sum(1 - loan_status))
        AS standard_error,
    if(auc < 1.959963985 * standard_error, 0, auc - 1.959963985 * standard_error) AS auc_low,
    if(auc > 1 - 1.959963985 * standard_error, 1, auc + 1.959963985 * standard_error) AS auc_high
FROM placed GROUP BY model_name
"""

PROBABILITY_ACCURACY = f"""
SELECT model_name, count(*) AS scored_count,
    -avg(ln(greatest(abs(1 - loan_status - default_prob), 1e-15))) AS log_loss,
    avg((default_prob - loan_status) ** 2) AS brier_score,
    1 - brier_score / nullif(var_pop(loan_status), 0) AS brier_skill
FROM {NON_NULL_SCORED} GROUP BY model_name
"""

AVERAGE_PRECISION = f"""
SELECT model_name, count(*) AS scored_count, avg(loan_status) AS base_rate,
    avg(hit_rate) FILTER (loan_status = 1) AS avg_precision
FROM (SELECT *, avg(loan_status) OVER (PARTITION BY model_name ORDER BY default_prob DESC)
    AS hit_rate
    FROM {NON_NULL_SCORED})
GROUP BY model_name
"""

ROC_CURVE_POINTS = f"""
WITH steps AS (
    SELECT model_name, default_prob AS threshold, sum(loan_status) AS bad,
        sum(1 - loan_status) AS good
    FROM {NON_NULL_SCORED} GROUP BY model_name, default_prob),
points AS (
    SELECT model_name, threshold, sum(good) OVER down / sum(good) OVER whole AS fpr,
        sum(bad) OVER down / sum(bad) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name),
        down AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY sum(good) OVER whole > 0 AND sum(bad) OVER whole > 0 AND (row_number() OVER down = 1
        OR lead(bad, 1, -1) OVER down <> bad OR lead(good, 1, -1) OVER down <> good))
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no,
    threshold, fpr, tpr FROM points
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points
"""

SCORE_CALIBRATION_DECILES = f"""
WITH banded AS (
    SELECT *, (10 * (row_number() OVER (PARTITION BY model_name
        ORDER BY default_prob DESC, loan_id) - 1)
        // count(*) OVER (PARTITION BY model_name) + 1)::INT AS decile
    FROM {NON_NULL_SCORED})
SELECT model_name, decile, count(*) AS loan_count, min(default_prob) AS min_prob,
    max(default_prob) AS max_prob, avg(default_prob) AS mean_prob,
    sum(loan_status)::BIGINT AS default_count, avg(loan_status) AS actual_default_rate,
    sum(sum(loan_status)) OVER (PARTITION BY model_name ORDER BY decile)
        / nullif(sum(sum(loan_status)) OVER (PARTITION BY model_name), 0) AS captured_share
FROM banded GROUP BY model_name, decile
"""

CLASSIFICATION_REPORT = f"""
WITH predicted AS (SELECT model_name, loan_status, (default_prob > 0.5)::INT AS guess
    FROM {NON_NULL_SCORED}),
classes AS (
    SELECT model_name, class, coalesce(avg((loan_status = class)::INT) FILTER (guess = class), 0)
        AS p,
        coalesce(avg((guess = class)::INT) FILTER (loan_status = class), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (loan_status = class) AS n
    FROM (SELECT *, unnest([0, 1]) AS class FROM predicted) GROUP BY model_name, class)
SELECT model_name, ['Paid', 'Default'][class + 1] AS row_label, p AS precision_score,
    r AS recall_score, f AS f1_score, n AS support FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((guess = loan_status)::INT), count(*)
FROM predicted GROUP BY 1
"""

SCORE_HISTOGRAM = "FROM " + histogram(
    f"(SELECT model_name, {STATUS_LABEL}, default_prob AS x FROM {SCORED})",
    "model_name, status_label",
)

TIER_MIGRATION = f"""
SELECT a.model_name AS model_a, b.model_name AS model_b, a.risk_tier AS tier_a,
    b.risk_tier AS tier_b,
    count(*) AS loan_count, avg(a.loan_status) AS actual_default_rate,
    coalesce(sum(a.loan_amnt), 0) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY a.model_name, b.model_name, a.risk_tier)
        AS share_of_tier_a
FROM {PRICED} a JOIN {PRICED} b ON a.loan_id = b.loan_id AND a.model_name < b.model_name
GROUP BY a.model_name, b.model_name, a.risk_tier, b.risk_tier
"""

SCORE_SEPARATION = f"""
WITH points AS (
    SELECT model_name, default_prob AS threshold,
        sum(loan_status) OVER riskier / sum(loan_status) OVER model AS tpr,
        sum(1 - loan_status) OVER riskier / sum(1 - loan_status) OVER model AS fpr
    FROM {NON_NULL_SCORED}
    WINDOW model AS (PARTITION BY model_name),
        riskier AS (PARTITION BY model_name ORDER BY default_prob DESC))
SELECT model_name, 2 * auc - 1 AS gini, tpr - fpr AS ks_statistic, threshold, tpr, fpr
FROM points JOIN ({ROC_AUC}) USING (model_name) WHERE auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tpr - fpr DESC, threshold DESC) = 1
"""
