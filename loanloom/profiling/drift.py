"""Data drift monitoring of new applications against the training loans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.bands import (
    MISSING_BAND,
    compute_band_shares,
    compute_decile_cuts,
    jeffreys_divergence,
)
from loanloom.sources.tables import deduplicate_applications

MONITORED_FIELDS = (
    "loan_amnt",
    "int_rate",
    "annual_inc",
    "dti",
    "fico_range_low",
    "revol_util",
)


def monthly_drift(
    applications: DataFrame, loans: DataFrame, fields: Sequence[str] = MONITORED_FIELDS
) -> DataFrame:
    """Compute the population stability index (PSI) of applications per field and month.

    The baseline is `loans`, binned by decile with an extra bin for missing values. By convention,
    a PSI below 0.1 is stable and one above 0.25 indicates significant drift.
    """
    cuts = compute_decile_cuts(loans, fields)
    month = F.trunc(F.to_date("submitted_at"), "month").alias("submit_month")
    submitted_df = applications.filter("submitted_at IS NOT NULL").select(
        "application_id", month, *fields
    )
    monthly_df = compute_band_shares(
        deduplicate_applications(submitted_df), cuts, ["submit_month"]
    )
    baseline_df = compute_band_shares(loans, cuts, []).select(
        "column_name", F.col("shares").alias("book_shares")
    )
    return monthly_df.join(baseline_df, "column_name", "left").select(
        "column_name",
        "submit_month",
        F.col("row_count").alias("application_count"),
        F.col("shares")[MISSING_BAND].alias("missing_share"),
        jeffreys_divergence("shares", "book_shares").alias("psi"),
    )
