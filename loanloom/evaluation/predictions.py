"""Classification and probability metrics, and score and risk tier comparisons across models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.evaluation.ranking import drop_missing_scores
from loanloom.functions.numeric import clip, total
from loanloom.functions.risk import predicted_default
from loanloom.operators.distributions import histogram
from loanloom.profiling.book import with_status_label
from loanloom.workspace import stage_to_parquet

# Lower clipping bound: a zero probability for the actual outcome would make log loss infinite.
PROBABILITY_EPSILON = 1e-15

_REPORT_COLUMNS = (
    "row_label",
    "precision_score",
    "recall_score",
    "f1_score",
    "support",
)


def compute_confusion_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix counts for each group."""
    is_predicted_default = predicted_default("default_prob") == 1
    is_default = F.col("actual_default") == 1
    grouped = drop_missing_scores(scored_df).groupBy(*by)
    return grouped.agg(
        F.count_if(is_predicted_default & is_default).alias("true_defaults"),
        F.count_if(is_predicted_default & ~is_default).alias("false_defaults"),
        F.count_if(~is_predicted_default & ~is_default).alias("true_paid"),
        F.count_if(~is_predicted_default & is_default).alias("false_paid"),
    )


def classification_report(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy.

    Metrics are computed per group and are 0 when the denominator is zero. Accuracy is reported in
    the `f1_score` column.
    """

    def compute_class_metrics(
        correct: Column, predicted: Column, actual: Column
    ) -> list[Column]:
        ratios = [
            (correct, predicted),
            (correct, actual),
            (2 * correct, predicted + actual),
        ]
        return [
            F.zeroifnull(F.try_divide(numerator, denominator))
            for numerator, denominator in ratios
        ]

    def build_row(
        label: str, metrics: Sequence[Column | None], support: Column
    ) -> Column:
        fields = zip(_REPORT_COLUMNS, [label, *metrics, support])
        return F.struct([F.lit(value).alias(name) for name, value in fields])

    true_paid = F.col("true_paid")
    false_paid = F.col("false_paid")
    true_defaults = F.col("true_defaults")
    false_defaults = F.col("false_defaults")
    paid_count = true_paid + false_defaults
    default_count = true_defaults + false_paid
    paid_metrics = compute_class_metrics(true_paid, true_paid + false_paid, paid_count)
    default_metrics = compute_class_metrics(
        true_defaults, true_defaults + false_defaults, default_count
    )
    total_count = paid_count + default_count
    metric_pairs = list(zip(paid_metrics, default_metrics))
    report_rows = F.array(
        build_row("Paid", paid_metrics, paid_count),
        build_row("Default", default_metrics, default_count),
        build_row(
            "accuracy",
            [None, None, (true_paid + true_defaults) / total_count],
            total_count,
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total_count),
        build_row(
            "weighted avg",
            [
                (a * paid_count + b * default_count) / total_count
                for a, b in metric_pairs
            ],
            total_count,
        ),
    )
    return compute_confusion_counts(scored_df, by).select(*by, F.inline(report_rows))


def compute_probability_errors(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute log loss, Brier score and Brier skill score for each group.

    Expected loss relies on calibrated probabilities, which ranking metrics don't assess.
    `brier_skill` is negative when a model does worse than predicting the group's default rate for
    every loan, regardless of how well it ranks.
    """
    score = F.col("default_prob")
    label = F.col("actual_default")
    true_class_prob = clip(
        F.when(label == 1, score).otherwise(1 - score), PROBABILITY_EPSILON, 1
    )
    brier_score = F.avg((score - label) ** 2)
    base_rate = F.avg(label)
    grouped = drop_missing_scores(scored_df).groupBy(*by)
    return grouped.agg(
        F.count("*").alias("scored_count"),
        F.avg(-F.ln(true_class_prob)).alias("log_loss"),
        brier_score.alias("brier_score"),
        (1 - F.try_divide(brier_score, base_rate * (1 - base_rate))).alias(
            "brier_skill"
        ),
    )


def score_histogram(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute a density histogram of default probabilities per group and actual outcome."""
    group_cols = [*by, "actual_default"]
    staged_df = stage_to_parquet(scored_df.select(*group_cols, "default_prob"))
    return with_status_label(
        histogram(staged_df, group_cols, "default_prob"), "actual_default"
    )


def compute_tier_migration(priced_df: DataFrame) -> DataFrame:
    """Compute the tier migration matrix, with actual default rates, for each pair of models.

    Each pair covers the loans scored by both models. Loans are pre-aggregated by their combination
    of tier assignments (one per model), so model pairs are generated from that small result rather
    than per loan.
    """
    tier_combinations_df = (
        priced_df.groupBy("loan_id", "actual_default", "loan_amnt")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "risk_tier"))).alias(
                "verdicts"
            )
        )
        .groupBy("verdicts")
        .agg(
            F.count("*").alias("loans"),
            F.sum("actual_default").alias("defaults"),
            F.sum("loan_amnt").alias("amount"),
        )
    )
    remaining_assignments = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    tier_a_count = F.sum("loan_count").over(
        Window.partitionBy("model_a", "model_b", "tier_a")
    )
    return (
        tier_combinations_df.select("*", F.posexplode("verdicts").alias("place", "a"))
        .withColumn("b", F.explode(remaining_assignments))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
            F.col("a.risk_tier").alias("tier_a"),
            F.col("b.risk_tier").alias("tier_b"),
        )
        .agg(
            F.sum("loans").alias("loan_count"),
            (F.sum("defaults") / F.sum("loans")).alias("actual_default_rate"),
            total("amount").alias("total_amount"),
        )
        .withColumn("share_of_tier_a", F.col("loan_count") / tier_a_count)
    )
