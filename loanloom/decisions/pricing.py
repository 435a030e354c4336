"""Compute and aggregate risk tiers, expected loss and expected revenue for scored loans."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import risk
from loanloom.functions.columns import ColumnOrName, map_values
from loanloom.functions.numeric import (
    Number,
    present,
    round_half_even,
    total,
    replace_nans,
)
from loanloom.schema import LABEL, MODEL_KEY


@dataclass(frozen=True)
class Policy:
    """Lending policy: the upper bounds of the Low and Medium tiers, and the recovery rate."""

    low_limit: float = 0.15
    medium_limit: float = 0.35
    recovery_rate: float = 0.40


def join_loans(
    scores: DataFrame, loans: DataFrame, how: str = "inner", on: str = "loan_id"
) -> DataFrame:
    """Join scores to their loans' unimputed fields, renaming the label to `actual_default`.

    A loan has one score per model, so the join has no hot key. `scores` may be a streaming
    DataFrame. If each row of `loans` holds several loans, pass that table's row key as `on`.
    """
    renamed_loans = loans.withColumnRenamed(LABEL, "actual_default")
    return replace_nans(scores.join(renamed_loans, on, how))


def price(scored: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add `risk_tier`, `lgd`, `el` and `revenue_est` columns using a single `policy`."""
    return price_with_settings(
        scored, policy.low_limit, policy.medium_limit, policy.recovery_rate
    )


def price_with_settings(
    scored: DataFrame, low_limit: Number, medium_limit: Number, recovery_rate: Number
) -> DataFrame:
    """Price loans like `price`, with settings that may be columns and so vary per loan.

    Loss and revenue are each null if a required input is missing. The term in months comes from
    `term_num` if that column exists, else from the string column `term`, else from the default.
    """
    term_months = F.lit(risk.DEFAULT_TERM_MONTHS)
    if "term_num" in scored.columns:
        term_months = F.coalesce(present("term_num"), term_months)
    elif "term" in scored.columns:
        term_months = map_values("term", risk.TERM_MONTHS, risk.DEFAULT_TERM_MONTHS)
    input_columns = {
        name: present(name) for name in ("default_prob", "loan_amnt", "int_rate")
    }
    input_columns |= {"term_num": term_months, "lgd": F.lit(1.0 - recovery_rate)}
    pricing_columns = {
        "risk_tier": risk.risk_tier(F.col("default_prob"), low_limit, medium_limit),
        "el": risk.expected_loss("default_prob", F.col("lgd")),
        "revenue_est": risk.expected_revenue("default_prob"),
    }
    return scored.withColumns(input_columns).withColumns(pricing_columns)


def aggregate_subtotals(
    priced: DataFrame, by: Sequence[ColumnOrName], *extra_aggs: Column
) -> DataFrame:
    """Aggregate priced loans into the counts and sums that all reports are built from.

    These are additive across groups and batches, so one fine-grained pass serves several reports.
    """
    mean_columns = ("loan_amnt", "default_prob", "el")
    return priced.groupBy(*by).agg(
        F.count("*").alias("scores"),
        F.sum("actual_default").alias("defaults"),
        *(F.count(name).alias(f"{name}_count") for name in mean_columns),
        *(total(name).alias(name) for name in (*mean_columns, "revenue_est")),
        *extra_aggs,
    )


def compute_economics(subtotals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `aggregate_subtotals` into unrounded means and sums, ignoring nulls per metric."""

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(name), F.sum(f"{name}_count"))

    return subtotals.groupBy(*by).agg(
        F.sum("scores").alias("row_count"),
        F.sum("loan_amnt_count").alias("loan_count"),
        mean("loan_amnt").alias("avg_loan"),
        mean("default_prob").alias("avg_pd"),
        mean("el").alias("avg_el"),
        (F.sum("defaults") / F.sum("scores")).alias("actual_default_rate"),
        F.sum("el").alias("total_el"),
        F.sum("revenue_est").alias("est_revenue"),
        (F.sum("revenue_est") - F.sum("el")).alias("net_profit"),
    )


def tier_economics(priced: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Return the `compute_economics` metrics for each risk tier present in each group."""
    group_keys = [*by, "risk_tier"]
    return compute_economics(aggregate_subtotals(priced, group_keys), group_keys)


def summarize_risk(economics: DataFrame, by: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Report predicted vs. actual risk per tier from `tier_economics`, rounded to 3 decimals."""
    return _build_tier_report(
        economics, by, ["avg_loan", "avg_pd", "actual_default_rate"], digits=3
    )


def summarize_business(
    economics: DataFrame, by: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Report loss, revenue and profit per tier from `tier_economics`, rounded to 2 decimals."""
    metrics = ["avg_loan", "avg_pd", "avg_el", "total_el", "est_revenue", "net_profit"]
    return _build_tier_report(economics, by, metrics, digits=2)


def _build_tier_report(
    economics: DataFrame, by: Sequence[str], metrics: Sequence[str], digits: int
) -> DataFrame:
    tier_order = risk.tier_order("risk_tier").alias("tier_order")
    rounded_metrics = [round_half_even(name, digits).alias(name) for name in metrics]
    return economics.select(
        *by, "risk_tier", tier_order, "loan_count", *rounded_metrics
    )
