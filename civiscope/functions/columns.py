"""General-purpose column expressions and aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty."""
    return as_column(text) != ""


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a number is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_true(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    return least(greatest(value, lit(float(low))), lit(float(high)))


def int_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond double precision."""
    return call_function("div", as_column(dividend), lit(divisor))


def row_count() -> Column:
    """Count the rows in a group."""
    return count(lit(1))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in a group that match the condition."""
    return count_if(condition) / row_count()


def stable_mean(value: ColumnOrName) -> Column:
    """Return the group mean, avoiding floating-point summation error when all values are equal."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))
