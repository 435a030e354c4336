"""Pairwise Pearson correlation for a small set of columns, computed in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import stack_columns
from loanloom.functions.numeric import clip


def compute_correlations(df: DataFrame, centres: Mapping[str, float]) -> DataFrame:
    """Return the strict lower triangle of the correlation matrix of columns with no missing values.

    `centres` maps each column, in order, to one of its typical values, such as its median. Centring
    on that value avoids catastrophic cancellation with large offsets, and gives a constant column
    a variance of exactly 0 and therefore a null correlation.
    """
    names = list(centres)
    # One row of the matrix per group keeps the aggregate narrow enough for whole-stage codegen.
    sums_df = (
        df.select([(F.col(name) - float(centres[name])).alias(name) for name in names])
        .select("*", stack_columns(names))
        .groupBy("place")
        .agg(
            F.sum("value").alias("total"),
            F.avg("value").alias("mean"),
            F.array([F.sum(F.col("value") * F.col(name)) for name in names]).alias(
                "products"
            ),
        )
        .select(F.sort_array(F.collect_list(F.struct("*"))).alias("sums"))
    )

    def comoment(i: Column, j: Column) -> Column:
        sums_i = F.get("sums", i)
        sums_j = F.get("sums", j)
        return sums_i["products"][j] - sums_i["total"] * sums_j["mean"]

    a, b = F.col("a"), F.col("b")
    pearson = F.try_divide(
        comoment(a, b), F.sqrt(comoment(a, a)) * F.sqrt(comoment(b, b))
    )
    return (
        sums_df.withColumn("a", F.explode(F.sequence(F.lit(1), F.lit(len(names) - 1))))
        .withColumn("b", F.explode(F.sequence(F.lit(0), a - 1)))
        .select(
            F.lit(names)[a].alias("feature_a"),
            F.lit(names)[b].alias("feature_b"),
            clip(pearson, -1, 1).alias("correlation"),
        )
    )
