"""Predicate pushdown barriers for filters and joins on expensive derived columns.

Catalyst pushes a predicate below projections by inlining each column's expression. For a value
parsed from text this has no benefit, because no scan can use the predicate, and the parsing is
repeated for every reference. Predicates on a generator's output are not pushed down, so these
helpers insert a single-row generator as a barrier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_derived(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter rows by ``condition``, evaluating the derived columns it references only once."""
    return frame.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(1))))
    ).drop("_kept")


def derived_once(frame: DataFrame, column: str) -> DataFrame:
    """Block pushdown of predicates on ``column``, including null checks inferred from joins."""
    return frame.withColumn(column, F.explode(F.array(column)))
