"""Pricing with per-portfolio or per-loan-type settings, and the expected loss watch list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.decisions.pricing import Policy, price_with_settings
from loanloom.functions import risk
from loanloom.functions.columns import position
from loanloom.functions.numeric import present, total
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.schema import MODEL_KEY

WATCH_LIST_LENGTH = 10


def price_by_portfolio(
    scored: DataFrame, portfolios: DataFrame, fallback: Policy = Policy()
) -> DataFrame:
    """Tier and price each loan with its portfolio's settings, filling missing ones from `fallback`."""
    defaults = {
        "low_cut": fallback.low_limit,
        "medium_cut": fallback.medium_limit,
        "recovery_rate": fallback.recovery_rate,
    }
    settings_lookup = SkewAwareLookup.of(
        portfolios.select("portfolio_id", *defaults), ["portfolio_id"]
    )
    return price_with_settings(
        settings_lookup.attach(scored).fillna(defaults), *map(F.col, defaults)
    )


def loss_by_loan_type(
    scored: DataFrame,
    recovery_rates: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    flat_rate: float = Policy.recovery_rate,
) -> DataFrame:
    """Compute expected loss per purpose at the recovery rate as of issue, and at `flat_rate`.

    Loans are pre-aggregated by issue date, so both sides of the range join to the rate periods are
    small, however skewed the purposes are.
    """
    daily_totals = scored.groupBy(*by, "purpose", "issue_date").agg(
        F.count("*").alias("scores"),
        total(present(risk.expected_loss("default_prob", 1))).alias("at_risk"),
    )
    purpose_window = Window.partitionBy("purpose").orderBy("valid_from")
    rate_periods = recovery_rates.select(
        F.col("purpose").alias("rate_purpose"),
        "valid_from",
        F.lead("valid_from").over(purpose_window).alias("replaced_on"),
        present("recovery_rate").alias("rate"),
    )
    issue_date = F.col("issue_date")
    at_risk = F.col("at_risk")
    join_condition = [
        F.col("purpose") == F.col("rate_purpose"),
        issue_date >= F.col("valid_from"),
        F.isnull("replaced_on") | (issue_date < F.col("replaced_on")),
    ]
    return (
        daily_totals.join(rate_periods, join_condition, "left")
        .groupBy(*by, "purpose")
        .agg(
            F.sum("scores").alias("scored_count"),
            total(F.when(F.isnull("rate"), F.col("scores"))).alias("flat_rate_count"),
            F.sum(at_risk * (1 - F.coalesce("rate", F.lit(flat_rate)))).alias(
                "total_el"
            ),
            F.sum(at_risk * (1 - flat_rate)).alias("flat_el"),
        )
    )


def build_watch_list(
    priced: DataFrame, by: Sequence[str], top_n: int = WATCH_LIST_LENGTH
) -> DataFrame:
    """Return each group's `top_n` loans by expected loss, with their share of the group total.

    Spark applies the rank limit within each partition before the shuffle, so a large group is never
    sent to a single task in full. The totals use a separate aggregation for the same reason.
    """
    loan_columns = ("loan_id", "default_prob", "loan_amnt", "el")
    losses = priced.filter("el IS NOT NULL").select(*by, *loan_columns)
    ranked = losses.withColumn("position", position(by, F.desc("el"), "loan_id"))
    totals = losses.groupBy(*by).agg(F.sum("el").alias("group_el"))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*by).alias("group")
    return (
        ranked.filter(F.col("position") <= top_n)
        .select("*", join_key)
        .join(totals.select(join_key, "group_el"), "group")
        .select(
            *by,
            "position",
            *loan_columns,
            F.try_divide("el", "group_el").alias("el_share")
        )
    )
