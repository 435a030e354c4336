"""Downturn stress tests and z-scores of realised vs. expected loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.decisions.pricing import Policy, price, tier_economics
from loanloom.functions import risk
from loanloom.functions.numeric import scale_odds
from loanloom.schema import MODEL_KEY

ODDS_FACTORS = (1.0, 1.5, 2.0, 3.0)


def compute_stressed_economics(
    scored: DataFrame,
    by: Sequence[str] = MODEL_KEY,
    odds_factors: Sequence[float] = ODDS_FACTORS,
    policy: Policy = Policy(),
) -> DataFrame:
    """Compute `tier_economics` with every loan's odds of default multiplied by each `odds_factor`.

    Scaling the odds rather than the probability keeps it below 1 and preserves the loans' ranking.
    """
    scenarios = scored.withColumn("odds_factor", F.explode(F.lit(list(odds_factors))))
    stressed_prob = scale_odds(F.col("default_prob"), F.col("odds_factor"))
    priced = price(scenarios.withColumn("default_prob", stressed_prob), policy)
    return tier_economics(priced, [*by, "odds_factor"])


def compute_loss_z_scores(priced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the z-score of realised vs. expected loss per group, as the `surprise` column.

    The standard deviation assumes independent defaults. An absolute z-score above about 3 is
    unlikely to be due to chance.
    """
    probability = F.col("default_prob")
    loss_on_default = F.col("lgd") * F.col("loan_amnt")
    variance = probability * (1 - probability) * loss_on_default * loss_on_default
    excess_loss = F.col("realised_loss") - F.col("expected_loss")
    return (
        priced.filter("el IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.count("*").alias("loan_count"),
            F.sum("el").alias("expected_loss"),
            F.sum(risk.expected_loss("actual_default", F.col("lgd"))).alias(
                "realised_loss"
            ),
            F.sqrt(F.sum(variance)).alias("loss_deviation"),
        )
        .withColumn("surprise", F.try_divide(excess_loss, "loss_deviation"))
    )
