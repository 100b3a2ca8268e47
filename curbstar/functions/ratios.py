"""Null-safe ratios for counts that are null rather than zero when no reports match."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(count: Column | str) -> Column:
    """Return the count, or zero if it is null."""
    return F.coalesce(count, F.lit(0))


def sum_where(column: str, condition: Column) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning zero if none match."""
    return coalesce_zero(F.sum(F.when(condition, F.col(column))))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, treating a null numerator as zero. Return null if the denominator is null or zero."""
    return F.try_divide(coalesce_zero(numerator), denominator)


def change_ratio(before: Column | str, after: Column | str) -> Column:
    """Return the relative change from ``before`` to ``after``, treating nulls as zero.

    A drop to zero gives -1, and a zero baseline gives null.
    """
    return safe_ratio(coalesce_zero(after) - coalesce_zero(before), before)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage with two decimal places, using half-even rounding."""
    return F.rint(safe_ratio(coalesce_zero(numerator) * 10_000, denominator)) / 100
