"""Lag calculations that avoid moving all of a key's events into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_gap_to_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_length: int,
    output_col: str = "gap",
) -> DataFrame:
    """Add the time elapsed since each key's previous event, or null for its first event.

    ``df`` must have at most one row per key and integer time, and is read twice. Rows are sorted
    within time blocks of ``block_length``, and only each block's latest time is carried forward.
    """
    bucketed_df = df.withColumn("_block", F.floor(F.col(time_col) / block_length))
    key_window = Window.partitionBy(*keys).orderBy("_block")
    previous_block_times = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(F.max(time_col).alias("_last"))
        .select(*keys, "_block", F.lag("_last").over(key_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    previous_time = F.coalesce(F.lag(time_col).over(block_window), "_carried")
    return (
        bucketed_df.join(previous_block_times, [*keys, "_block"], "left")
        .withColumn(output_col, F.col(time_col) - previous_time)
        .drop("_block", "_carried")
    )
