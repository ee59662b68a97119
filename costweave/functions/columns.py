"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over rows matching `condition`, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, to_column(value))))


def entry_count(entries: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce_zero(F.array_size(entries))


def median_of_sorted(values: ColumnOrName) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.array_size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower + upper) / 2
