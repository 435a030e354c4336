"""Generate a synthetic loan portfolio of any size, for test runs and cluster sizing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.draws import DEFAULT_SEED, KeyedRandom
from loanloom.functions.numeric import clip, logistic
from loanloom.models import scorecard
from loanloom.schema import LABEL, LOAN_FIELDS

DEFAULT_SIZE = 15_000

# Value distributions of the low-cardinality fields.
CATEGORY_PROPORTIONS = {
    "term": {"36 months": 0.70, "60 months": 0.30},
    "grade": {
        "A": 0.20,
        "B": 0.25,
        "C": 0.22,
        "D": 0.15,
        "E": 0.10,
        "F": 0.05,
        "G": 0.03,
    },
    "emp_length": {
        "< 1 year": 0.10,
        "1 year": 0.08,
        "2 years": 0.10,
        "3 years": 0.09,
        "4 years": 0.08,
        "5 years": 0.10,
        "6 years": 0.07,
        "7 years": 0.08,
        "8 years": 0.07,
        "9 years": 0.08,
        "10+ years": 0.15,
    },
    "home_ownership": {"RENT": 0.45, "OWN": 0.15, "MORTGAGE": 0.37, "OTHER": 0.03},
    "purpose": {
        "debt_consolidation": 0.42,
        "credit_card": 0.22,
        "home_improvement": 0.13,
        "other": 0.10,
        "major_purchase": 0.08,
        "medical": 0.05,
    },
    "delinq_2yrs": {0: 0.75, 1: 0.15, 2: 0.07, 3: 0.03},
    "pub_rec": {0: 0.80, 1: 0.12, 2: 0.05, 3: 0.03},
}
# Fraction of loans in which each field is null.
MISSING_RATES = {
    "emp_length": 0.05,
    "annual_inc": 0.02,
    "dti": 0.03,
    "revol_util": 0.04,
}
# Standard deviation, in log-odds, of the risk that the scorecard does not capture.
LATENT_RISK = 0.1

_LOANS_PER_TASK = 2_000_000


def synthetic_loans(
    spark: SparkSession,
    num_loans: int = DEFAULT_SIZE,
    seed: int = DEFAULT_SEED,
    intercept: float = scorecard.STANDARD_INTERCEPT,
) -> DataFrame:
    """Generate `num_loans` finished loans whose defaults follow the scorecard's probabilities.

    Each loan depends only on its ID and the seed, so a smaller dataset is a prefix of a larger one.
    Nulls are injected after the outcome is sampled, mirroring real exports.
    """
    rng = KeyedRandom(["loan_id"], seed)
    fields = {
        name: rng.choice(name, proportions)
        for name, proportions in CATEGORY_PROPORTIONS.items()
    } | {
        "loan_amnt": clip(F.exp(rng.normal("loan_amnt", 9.4, 0.6)), 1_000, 40_000),
        "annual_inc": clip(F.exp(rng.normal("annual_inc", 10.8, 0.6)), 20_000, 300_000),
        "dti": 40 * rng.beta("dti", 2, 5),
        "fico_range_low": 450 + 400 * rng.beta("fico_range_low", 5, 3),
        "open_acc": F.greatest(rng.poisson("open_acc", 11, most=40), F.lit(1)),
        "revol_util": 100 * rng.beta("revol_util", 2, 3),
    }
    interest_rate = clip(rng.normal("int_rate", 6.0, 1.5) + 0.4 * F.col("dti"), 5, 30)
    log_odds = scorecard.log_odds(intercept) + rng.normal(
        "unseen_risk", 0.0, LATENT_RISK
    )
    fields_with_nulls = {
        name: F.when(rng.uniform(f"{name}/missing") >= missing_rate, F.col(name))
        for name, missing_rate in MISSING_RATES.items()
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_loans // _LOANS_PER_TASK
    )
    return (
        spark.range(num_loans, numPartitions=num_partitions)
        .toDF("loan_id")
        .withColumns(fields)
        .withColumn("int_rate", interest_rate)
        .withColumn(LABEL, (rng.uniform("outcome") < logistic(log_odds)).cast("int"))
        .withColumns(fields_with_nulls)
        .select(
            "loan_id",
            *(F.col(name).cast(dtype) for name, dtype in LOAN_FIELDS.items()),
            LABEL,
        )
    )
