"""Numeric helpers that handle nulls, NaN and values of any magnitude."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.schemas import quoted


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above all numbers. Propagates null."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_sum(numbers: Column | str) -> Column:
    """Sum an array's elements as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NOT NULL)" for name in columns))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
