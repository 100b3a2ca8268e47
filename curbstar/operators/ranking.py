"""Deduplication, top-k, ranking and totals without sorting a large table in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, preserving its null values."""
    return _one_per_key(frame, keys, order, F.min_by)


def last_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, preserving its null values."""
    return _one_per_key(frame, keys, order, F.max_by)


def most_frequent(count_col: str, *value_cols: str) -> Column:
    """Aggregate to the ``value_cols`` struct with the highest count, taking the smallest on ties."""
    return F.min_by(F.struct(*value_cols), F.struct(-F.col(count_col), *value_cols))


def top_k_rows(
    frame: DataFrame, order: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, ranked from 1. Each task emits only its top ``k``."""
    return (
        frame.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def with_volume_rank(
    totals: DataFrame, count_col: str, rank_col: str = "volume_rank"
) -> DataFrame:
    """Dense-rank any number of groups by descending ``count_col``.

    Only the distinct counts are sorted. Counts that sum to N have fewer than sqrt(2N) distinct
    values, which is under two million for a trillion reports. ``totals`` is read twice.
    """
    ranks = (
        totals.select(count_col)
        .distinct()
        .withColumn(rank_col, F.dense_rank().over(Window.orderBy(F.desc(count_col))))
    )
    return totals.join(F.broadcast(ranks), count_col).select(*totals.columns, rank_col)


def grand_total(totals: DataFrame, count_col: str) -> Column:
    """Return the sum of ``count_col`` over all rows as a scalar subquery."""
    return totals.select(F.sum(count_col)).scalar()


def _one_per_key(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate by aggregation, reducing a hot key to one row per task before the shuffle."""
    values = [name for name in frame.columns if name not in keys]
    agg_df = frame.groupBy(*keys).agg(
        agg_func(F.struct(*values), F.struct(*order)).alias("_row")
    )
    return agg_df.select(*keys, "_row.*").select(frame.columns)
