"""Label-encode categorical columns with a code table that can be reused on new data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.lookup import SkewAwareLookup
from loanloom.operators.running import with_label_rank

# Maps each categorical column to its encoded feature column.
ENCODED_FEATURES = {"home_ownership": "home_enc", "purpose": "purpose_enc"}
NULL_CATEGORY = "nan"
UNSEEN_CODE = -1

_CODE_KEY = ("column_name", "category")


def build_code_table(loans_df: DataFrame) -> DataFrame:
    """Return each category's zero-based code, assigned in code point order, and its loan count.

    Values are not normalized: differences in case, whitespace or Unicode form are significant.
    """
    return build_codes_from_counts(count_categories(loans_df))


def count_categories(loans_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `loan_count` per categorical column and category, within optional `by` groups."""
    return (
        loans_df.select(
            *by,
            *(
                _fill_null_category(col_name).alias(col_name)
                for col_name in ENCODED_FEATURES
            )
        )
        .unpivot(list(by), list(ENCODED_FEATURES), *_CODE_KEY)
        .groupBy(*by, *_CODE_KEY)
        .agg(F.count("*").alias("loan_count"))
    )


def build_codes_from_counts(counts_df: DataFrame) -> DataFrame:
    """Build a code table by re-aggregating any subset of `count_categories` rows."""
    counts_df = counts_df.groupBy(*_CODE_KEY).agg(
        F.sum("loan_count").alias("loan_count")
    )
    ranked_df = with_label_rank(counts_df, ["column_name"], "category")
    return ranked_df.select(
        *_CODE_KEY, F.col("rank").cast("int").alias("code"), "loan_count"
    )


def build_code_lookup(codes_df: DataFrame) -> SkewAwareLookup:
    """Wrap the output of `build_code_table` in a lookup for `encode`."""
    return SkewAwareLookup.of(codes_df, _CODE_KEY)


def encode(loans_df: DataFrame, code_lookup: SkewAwareLookup) -> DataFrame:
    """Add the encoded feature columns. Categories missing from the lookup get `UNSEEN_CODE`."""
    code = F.coalesce("code", F.lit(UNSEEN_CODE)).cast("double")
    for col_name, feature_name in ENCODED_FEATURES.items():
        keyed_df = loans_df.withColumns(
            {"column_name": F.lit(col_name), "category": _fill_null_category(col_name)}
        )
        loans_df = code_lookup.attach(keyed_df).select(
            *loans_df.columns, code.alias(feature_name)
        )
    return loans_df


def _fill_null_category(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(NULL_CATEGORY))
