"""Column expressions for risk tiers, expected loss and expected revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, column, map_values
from loanloom.functions.numeric import Number

TIERS = ("Low", "Medium", "High")

# The two available loan terms, in months. A loan with an unknown term is priced at the shorter one.
TERM_MONTHS = {"36 months": 36.0, "60 months": 60.0}
DEFAULT_TERM_MONTHS = 36.0


def risk_tier(probability: Column, low_cutoff: Number, medium_cutoff: Number) -> Column:
    """Assign Low below `low_cutoff`, Medium below `medium_cutoff`, and High otherwise or if missing."""
    return (
        F.when(probability < low_cutoff, "Low")
        .when(probability < medium_cutoff, "Medium")
        .otherwise("High")
    )


def tier_order(tier: ColumnOrName) -> Column:
    """Return the sort order of a tier: 1 for Low, 2 for Medium, 3 for High."""
    return map_values(tier, {name: rank for rank, name in enumerate(TIERS, 1)})


def predicted_default(probability: ColumnOrName) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0. A null probability gives null."""
    return (column(probability) > 0.5).cast("int")


def expected_loss(probability: ColumnOrName, loss_given_default: Number) -> Column:
    """Compute expected loss as probability of default * loss given default * `loan_amnt`."""
    return column(probability) * loss_given_default * F.col("loan_amnt")


def expected_revenue(probability: ColumnOrName) -> Column:
    """Compute simple interest on `loan_amnt` over `term_num` months, times the repayment probability."""
    interest = F.col("loan_amnt") * (F.col("int_rate") / 100) * (F.col("term_num") / 12)
    return interest * (1 - column(probability))
