"""Decision queries over external model scores, run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.decisions import portfolios, pricing, stress, thresholds
from loanloom.decisions.pricing import Policy
from loanloom.decisions.thresholds import SWEEP_COLUMNS
from loanloom.features.preprocessing import Preprocessor
from loanloom.schema import MODEL_KEY, RAW_VALUE_COLUMNS
from loanloom.sinks.outputs import OutputFolder
from loanloom.sources.tables import read_table
from loanloom.workspace import materialize

MODEL_PORTFOLIO_KEYS = (*MODEL_KEY, "portfolio_id")


def load_scored_loans(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Load scores joined to their loans. By default, scores with no matching loan are dropped."""
    scores, loans = (
        read_table(spark, data_dir, table) for table in ("loan_scores", "loans")
    )
    return pricing.join_loans(scores, loans, how)


def load_priced_loans(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Return `load_scored_loans` with risk tier, expected loss and expected revenue added."""
    return pricing.price(load_scored_loans(spark, data_dir), policy)


def assign_risk_tiers(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Assign each score a tier, adding the amount, rate, income and outcome of any matching loan."""
    return pricing.price(load_scored_loans(spark, data_dir, "left"), policy).select(
        "loan_id",
        *MODEL_KEY,
        "default_prob",
        "risk_tier",
        F.isnotnull("actual_default").alias("loan_known"),
        *RAW_VALUE_COLUMNS,
        "actual_default",
    )


def expected_loss(
    spark: SparkSession, data_dir: str, policy: Policy = Policy()
) -> DataFrame:
    """Compute loss given default, expected loss and expected revenue for every scored loan."""
    columns = (
        "default_prob",
        "loan_amnt",
        "int_rate",
        "term_num",
        "lgd",
        "el",
        "revenue_est",
    )
    return load_priced_loans(spark, data_dir, policy).select(
        "loan_id", *MODEL_KEY, *columns
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan count, mean amount, and predicted vs. actual default rate by model and tier."""
    return pricing.summarize_risk(
        pricing.tier_economics(load_priced_loans(spark, data_dir))
    )


def tier_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expected loss, revenue and net profit by model and tier."""
    return pricing.summarize_business(
        pricing.tier_economics(load_priced_loans(spark, data_dir))
    )


def optimal_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes expected profit for each model."""
    optimal = thresholds.select_optimal(
        thresholds.sweep(load_priced_loans(spark, data_dir))
    )
    return optimal.select(*MODEL_KEY, *SWEEP_COLUMNS)


def optimal_threshold_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most profitable threshold for each model and portfolio."""
    sweep = thresholds.sweep(load_priced_loans(spark, data_dir), MODEL_PORTFOLIO_KEYS)
    return thresholds.select_optimal(sweep, MODEL_PORTFOLIO_KEYS).drop(
        "step", "total_el", "total_revenue"
    )


def exact_optimal_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's most profitable cutoff over all its scores, not just the threshold grid."""
    return thresholds.find_exact_cutoff(load_priced_loans(spark, data_dir))


def recovery_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the optimal threshold and its profit for each assumed recovery rate."""
    metrics = ("threshold", "approval_rate", "total_el", "total_revenue", "net_profit")
    scenarios = thresholds.compute_recovery_sensitivity(
        load_priced_loans(spark, data_dir)
    )
    return scenarios.select(*MODEL_KEY, "recovery_pct", *metrics)


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and realised profit per year, using the threshold chosen on prior years."""
    return thresholds.backtest_thresholds(load_priced_loans(spark, data_dir))


def portfolio_policy_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier economics using each portfolio's own tier limits and recovery rate."""
    settings = read_table(spark, data_dir, "portfolios")
    priced = portfolios.price_by_portfolio(load_scored_loans(spark, data_dir), settings)
    return pricing.tier_economics(priced, MODEL_PORTFOLIO_KEYS).select(
        *MODEL_PORTFOLIO_KEYS,
        "risk_tier",
        F.col("row_count").alias("scored_count"),
        "actual_default_rate",
        "total_el",
        "est_revenue",
        "net_profit",
    )


def expected_loss_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected loss under recovery rates by purpose and period with the flat rate."""
    rates = read_table(spark, data_dir, "recovery_rates")
    return portfolios.loss_by_loan_type(load_scored_loans(spark, data_dir), rates)


def top_expected_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten loans by expected loss for each model and portfolio."""
    return portfolios.build_watch_list(
        load_priced_loans(spark, data_dir), MODEL_PORTFOLIO_KEYS
    )


def downturn_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute tiers, loss and profit with the odds of default scaled by up to 3x."""
    metrics = ("row_count", "avg_pd", "total_el", "est_revenue", "net_profit")
    scenarios = stress.compute_stressed_economics(load_scored_loans(spark, data_dir))
    return scenarios.select(*MODEL_KEY, "odds_factor", "risk_tier", *metrics)


def portfolio_loss_surprises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of realised vs. expected loss for each model and portfolio."""
    return stress.compute_loss_z_scores(
        load_priced_loans(spark, data_dir), MODEL_PORTFOLIO_KEYS
    )
