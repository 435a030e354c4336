"""Ranking metrics: how well default probabilities rank defaulted loans above paid ones.

All functions take rows with `default_prob` and `actual_default`, evaluate each `by` group
independently, and exclude missing probabilities. Scores are compared exactly, whereas MLlib's
evaluator bins them by default, interpolates precision, and handles only one group at a time.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import cumulative_window
from loanloom.functions.numeric import clip, present, total
from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.running import with_rank, with_running_totals
from loanloom.workspace import materialize

MAX_AUC_GAP = 0.002

# Bins per unit of log-odds in `compute_auc_bounds`. Doubles span fewer than 800 such units.
_BINS_PER_UNIT = 1024
_HAS_BOTH_OUTCOMES = "defaults_total > 0 AND paid_total > 0"
_POINT_TYPE = "struct<point_no: bigint, threshold: double, fpr: double, tpr: double>"


def drop_missing_scores(scored_df: DataFrame) -> DataFrame:
    """Drop rows whose probability is null or NaN."""
    return scored_df.filter(present("default_prob").isNotNull())


def build_score_curve(
    scored_df: DataFrame,
    by: Sequence[str],
    weight: str | None = None,
    peek: Column | None = None,
) -> DataFrame:
    """Count `defaults` and `paid` per distinct score, with running totals by descending score."""
    counts_df = (
        drop_missing_scores(scored_df)
        .groupBy(*by, "default_prob")
        .agg(*_outcome_counts(weight))
    )
    return with_running_totals(
        counts_df, by, F.negative("default_prob"), ["defaults", "paid"], peek
    )


def compute_ranking_metrics(
    scored_df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute counts, `mean_prob`, `base_rate`, and exact `auc` and `avg_precision` per group.

    Tied scores get half credit in the AUC and share one threshold for precision. `weight`
    optionally names a column of frequency weights.
    """
    defaults = F.col("defaults")
    true_positives = F.col("defaults_running")
    loan_count = defaults + F.col("paid")
    precision = true_positives / (true_positives + F.col("paid_running"))
    grouped = build_score_curve(scored_df, by, weight).groupBy(*by)
    return grouped.agg(
        F.sum(loan_count).alias("scored_count"),
        F.sum(defaults).alias("default_count"),
        F.sum("paid").alias("paid_count"),
        (F.sum(F.col("default_prob") * loan_count) / F.sum(loan_count)).alias(
            "mean_prob"
        ),
        (F.sum(defaults) / F.sum(loan_count)).alias("base_rate"),
        _auc().alias("auc"),
        F.try_divide(F.sum(defaults * precision), F.sum(defaults)).alias(
            "avg_precision"
        ),
    )


def compute_auc_interval(
    scored_df: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute the AUC and its confidence interval for each group with both classes.

    `standard_error` follows DeLong et al. (1988) and is null unless each class has at least two
    loans. It is derived from each loan's placement value (the fraction of opposite-class loans it
    is correctly ranked against), which the score curve already provides.
    """
    defaults, paid = F.col("defaults"), F.col("paid")
    default_placement = 1 - (F.col("paid_running") - paid / 2) / F.col("paid_total")
    paid_placement = (F.col("defaults_running") - defaults / 2) / F.col(
        "defaults_total"
    )

    def variance_of_mean(placement: Column, loan_count: Column) -> Column:
        population_variance = (
            F.sum(loan_count * placement**2) / F.sum(loan_count) - _auc() ** 2
        )
        return F.try_divide(
            F.greatest(population_variance, F.lit(0)), F.sum(loan_count) - 1
        )

    variance = variance_of_mean(default_placement, defaults) + variance_of_mean(
        paid_placement, paid
    )
    auc = F.col("auc")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    return (
        build_score_curve(scored_df, by)
        .filter(_HAS_BOTH_OUTCOMES)
        .groupBy(*by)
        .agg(_auc().alias("auc"), F.sqrt(variance).alias("standard_error"))
        .withColumns(
            {"auc_low": clip(auc - margin, 0, 1), "auc_high": clip(auc + margin, 0, 1)}
        )
    )


def roc_points(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve of each group with both classes, from the origin (point 0) to (1, 1).

    An intermediate point is dropped if its class counts equal those of the next lower score.
    """
    class_counts = F.struct("defaults", "paid")
    is_first = F.expr("defaults_running + paid_running = defaults + paid")
    vertices_df = (
        _add_roc_rates(build_score_curve(scored_df, by, peek=class_counts))
        .filter(is_first | ~class_counts.eqNullSafe(F.col("next")))
        .select(*by, "default_prob", "fpr", "tpr", F.lit(1).alias("points"))
    )
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0)).cast(_POINT_TYPE)
    point = F.struct("points_running", "default_prob", "fpr", "tpr").cast(_POINT_TYPE)
    points = F.when(F.col("points_running") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    numbered_df = with_running_totals(
        vertices_df, by, F.negative("default_prob"), ["points"]
    )
    return numbered_df.select(*by, F.inline(points))


def compute_separation(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Gini coefficient and Kolmogorov-Smirnov statistic per group with both classes.

    `ks_statistic` is the maximum of `tpr - fpr`, reached at `threshold`. Declining scores at or
    above it rejects a fraction `tpr` of the defaulted loans and a fraction `fpr` of the paid loans.
    """
    ks_distance = (F.col("tpr") - F.col("fpr")).alias("ks_statistic")
    point = F.struct(
        ks_distance, F.col("default_prob").alias("threshold"), "tpr", "fpr"
    )
    return (
        _add_roc_rates(build_score_curve(scored_df, by))
        .groupBy(*by)
        .agg((2 * _auc() - 1).alias("gini"), F.max(point).alias("widest"))
        .select(*by, "gini", "widest.*")
    )


def compute_calibration_deciles(
    scored_df: DataFrame, by: Sequence[str], tie_break: str
) -> DataFrame:
    """Compare predicted and actual default rates by score decile, with decile 1 the riskiest.

    `captured_share` is the cumulative share of all defaults up to and including each decile.
    """
    valid_df = drop_missing_scores(scored_df).select(
        *by, "default_prob", tie_break, "actual_default"
    )
    cumulative_defaults = F.sum("default_count").over(cumulative_window(by, "decile"))
    total_defaults = F.sum("default_count").over(Window.partitionBy(*by))
    return (
        with_rank(valid_df, by, [F.desc("default_prob"), tie_break])
        .groupBy(*by, F.expr("int(10 * rank div group_size) + 1").alias("decile"))
        .agg(
            F.count("*").alias("loan_count"),
            F.min("default_prob").alias("min_prob"),
            F.max("default_prob").alias("max_prob"),
            F.avg("default_prob").alias("mean_prob"),
            F.sum("actual_default").alias("default_count"),
            F.avg("actual_default").alias("actual_default_rate"),
        )
        .withColumn("captured_share", F.try_divide(cumulative_defaults, total_defaults))
    )


def compute_auc_bounds(
    scored_df: DataFrame, by: Sequence[str], max_gap: float = MAX_AUC_GAP
) -> DataFrame:
    """Estimate each group's AUC with guaranteed bounds at most `max_gap` apart.

    Scores are counted in narrow bins, so one aggregation is usually enough. Only pairs within the
    same bin have an ambiguous order, and only if that bin holds more than one distinct score.
    Groups whose bounds are too wide fall back to the exact, sort-based computation.
    """
    score = F.col("default_prob")
    log_odds_bin = F.floor(F.ln(F.try_divide(score, 1 - score)) * _BINS_PER_UNIT)
    # Log-odds are undefined for scores of 0 and 1, so assign them sentinel bins at either end.
    bin_index = F.coalesce(log_odds_bin, F.floor((score - 0.5) * 1e12))
    ambiguous_pairs = F.when(
        F.col("is_mixed"), F.col("defaults").cast("double") * F.col("paid")
    )
    estimates_df = materialize(
        drop_missing_scores(scored_df)
        .groupBy(*by, bin_index.alias("bin"))
        .agg(*_outcome_counts(), (F.min(score) < F.max(score)).alias("is_mixed"))
        .withColumn(
            "defaults_running",
            F.sum("defaults").over(cumulative_window(by, F.desc("bin"))),
        )
        .groupBy(*by)
        .agg(
            F.sum("defaults").alias("default_count"),
            F.sum("paid").alias("paid_count"),
            _auc().alias("auc"),
            _normalize_pair_count(ambiguous_pairs).alias("gap"),
        )
    )
    exceeds_max_gap = F.zeroifnull("gap") > max_gap
    fallback_groups_df = estimates_df.filter(exceeds_max_gap)
    if not fallback_groups_df.isEmpty():
        exact_df = compute_ranking_metrics(
            SkewAwareLookup.of(fallback_groups_df, by).attach(scored_df, "left_semi"),
            by,
        )
        exact_df = exact_df.withColumn("gap", F.lit(0.0)).select(*estimates_df.columns)
        estimates_df = estimates_df.filter(~exceeds_max_gap).union(exact_df)
    auc, margin = F.col("auc"), F.col("gap") / 2
    return estimates_df.withColumns(
        {"auc_low": auc - margin, "auc_high": auc + margin}
    ).drop("gap")


def _outcome_counts(weight: str | None = None) -> list[Column]:
    row_weight = F.col(weight) if weight else 1
    label = F.col("actual_default")
    return [
        F.sum(row_weight * label).alias("defaults"),
        F.sum(row_weight * (1 - label)).alias("paid"),
    ]


def _add_roc_rates(curve_df: DataFrame) -> DataFrame:
    """Add `tpr` and `fpr` to `build_score_curve` output, dropping single-class groups."""
    return (
        curve_df.filter(_HAS_BOTH_OUTCOMES)
        .withColumn("tpr", F.col("defaults_running") / F.col("defaults_total"))
        .withColumn("fpr", F.col("paid_running") / F.col("paid_total"))
    )


def _auc() -> Column:
    """Return the AUC: the fraction of (default, paid) pairs ranked correctly, ties counting half."""
    return _normalize_pair_count(
        F.col("paid") * (F.col("defaults_running") - F.col("defaults") / 2)
    )


def _normalize_pair_count(pair_count: Column) -> Column:
    """Divide the summed `pair_count` by all (default, paid) pairs, as doubles to avoid overflow."""
    return F.try_divide(
        total(pair_count), F.sum("defaults").cast("double") * F.sum("paid")
    )
