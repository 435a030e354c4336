"""Single-pass approximate quantiles with a bounded rank error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import present, replace_nans
from loanloom.operators.distributions import QUARTILES
from loanloom.schema import LABEL, NUMERIC_FIELDS

# A single task merges a group's sketches, one per input partition. This partition limit is high
# enough for thousands of executors and low enough to keep that merge manageable.
MAX_SKETCHES = 2**15


def approx_medians(
    loans: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS, rank_error: float = 0.001
) -> DataFrame:
    """Compute exact counts and an approximate median, within `rank_error`, for each field."""
    field_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.count_if(F.isnull(name)).alias("missing_count"),
            F.percentile_approx(name, 0.5, _sketch_accuracy(rank_error)).alias(
                "approx_median"
            ),
        )
        for name in fields
    ]
    summary_df = replace_nans(loans.coalesce(MAX_SKETCHES)).agg(
        F.array(field_stats).alias("figures")
    )
    return summary_df.select(F.inline("figures"))


def estimated_rate_quartiles(loans: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Compute the exact rate range and quartiles within `rank_error` per portfolio and status."""
    quartiles = F.percentile_approx(
        "int_rate", list(QUARTILES.values()), _sketch_accuracy(rank_error)
    )
    valid_df = loans.filter(present("int_rate").isNotNull()).coalesce(MAX_SKETCHES)
    return valid_df.groupBy("portfolio_id", LABEL).agg(
        F.count("*").alias("loan_count"),
        F.min("int_rate").alias("min_rate"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("int_rate").alias("max_rate"),
    )


def _sketch_accuracy(rank_error: float) -> int:
    """Return the `percentile_approx` accuracy (1 / relative error), doubled as a safety margin."""
    return round(2 / rank_error)
