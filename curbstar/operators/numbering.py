"""Consecutive row numbering without a global window.

Rows are numbered within sorted range partitions (blocks), then offset by the row count of the
preceding partitions. Only the per-partition counts are processed in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.sources.scratch import checkpoint

BLOCK = "_block"
POSITION = "_position"


def with_sorted_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into similarly sized blocks sorted by ``order``, nulls last.

    Adds each row's partition id and a consecutive position within that partition. Range boundaries
    are sampled, so the result is checkpointed: every later read, including retries after executor
    loss, must see the same partitions.
    """
    sort_cols = [F.asc_nulls_last(name) for name in order]
    return checkpoint(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {BLOCK: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )


def with_row_numbers(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Number rows with distinct ``keys`` from 1 in ascending order, nulls last."""
    partitioned_df = with_sorted_blocks(df, keys)
    preceding_rows = F.sum("rows").over(Window.orderBy(BLOCK)) - F.col("rows")
    offsets = (
        partitioned_df.groupBy(BLOCK)
        .agg(F.count("*").alias("rows"), F.min(POSITION).alias("first"))
        .select(BLOCK, (preceding_rows + 1 - F.col("first")).alias("_shift"))
    )
    row_number = (F.col(POSITION) + F.col("_shift")).alias(output_col)
    return partitioned_df.join(F.broadcast(offsets), BLOCK).select(
        row_number, *df.columns
    )
