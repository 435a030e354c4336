"""Constant lookups and window specifications shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [expr.alias(name) for name, expr in columns.items()]


def map_values(
    key: ColumnOrName, mapping: Mapping, default: str | float | None = None
) -> Column:
    """Look up `key` in a small constant `mapping`, falling back to `default`."""
    map_col = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    value = F.try_element_at(map_col, key)
    return value if default is None else F.coalesce(value, F.lit(default))


def stack_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Explode `columns` into one row each, with its 0-based index as `place` and its `value`.

    Unlike `unpivot`, this yields an integer grouping key, which is much cheaper than a string.
    """
    return F.posexplode(F.array(*columns)).alias("place", "value")


def constant_at_position(constants: Iterable) -> Column:
    """Return the element of `constants` at the `place` index of a row from `stack_columns`."""
    return F.lit(list(constants))[F.col("place")]


def cumulative_window(
    partition_by: Sequence[str], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_window(
    partition_by: Sequence[str], *order_by: ColumnOrName
) -> WindowSpec:
    """Return a window from the start of the partition up to, but excluding, the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(
    weight: ColumnOrName, partition_by: Sequence[str], order_by: str
) -> Column:
    """Sum `weight` over `preceding_window`, returning 0 for the first row of a partition."""
    return F.coalesce(
        F.sum(weight).over(preceding_window(partition_by, order_by)), F.lit(0)
    )


def position(partition_by: Sequence[str], *order_by: ColumnOrName) -> Column:
    """Return the 1-based row number within the partition."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
