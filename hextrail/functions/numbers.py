"""Arithmetic helpers shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that stays exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))
