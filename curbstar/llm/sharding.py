"""Uniform random shuffle into shards of exact sizes.

Implements Gustedt's method (Randomized permutations in a coarse grained parallel environment,
2003). Under a uniform permutation, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution, so this small communication matrix is sampled first. Each
partition then permutes its rows and splits them by its counts in the matrix, the rows are exchanged
once, and each shard permutes the rows it receives. Everything uses the DataFrame API.

With thousands of shards, the matrix would be too large to broadcast. It is then sampled for fewer
receivers, whose shuffled rows are assigned to shards round-robin, which preserves uniformity.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.llm.hypergeometric import communication_matrix
from curbstar.sources.scratch import stage

# Size limits for the two broadcast tables, independent of input size.
MAX_MATRIX_CELLS = 2**21
MAX_SEGMENTS = 2**18

# The matrix has one row per sending task, and each record scans that row to find its receiver.
MAX_SENDERS = 2**18
MAX_RECEIVERS = 256

_MIN_SEGMENT_ROWS = 32

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_POSITIONS = 2**33


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous ``slot`` in it, uniformly at random.

    Shard sizes differ by at most one, with larger shards first. Assignment depends on the seed and
    the row's position in the input, never on its values. Nulls, empty or long texts and duplicates
    therefore need no special handling, and no value can cause skew. Empty input produces empty
    output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    passthrough_cols = [f"column_{index}" for index in range(len(df.columns))]
    blocks = _permute_locally(df.toDF(*passthrough_cols).coalesce(MAX_SENDERS), seed)

    block_sizes = stage(blocks.groupBy("block").count())
    num_senders, total_rows = block_sizes.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    num_receivers = min(shards, MAX_RECEIVERS, MAX_MATRIX_CELLS // max(num_senders, 1))
    matrix = communication_matrix(block_sizes, num_receivers, seed)
    boundaries = stage(
        matrix.select("block", _running_totals(F.col("places")).alias("starts"))
    )
    shard = F.size(F.filter("starts", lambda start: start <= F.col("position"))) - 1
    sharded = blocks.join(F.broadcast(boundaries), "block").withColumn("shard", shard)

    target_segments = math.ceil(total_rows / num_receivers / _MIN_SEGMENT_ROWS)
    shuffled = _permute_shards(
        sharded, max(1, min(target_segments, MAX_SEGMENTS // num_receivers)), seed
    )
    global_index = F.col("slot") * num_receivers + F.col("shard")
    shard_and_slot = (global_index % shards).cast("int"), F.call_function(
        "div", global_index, F.lit(shards)
    )
    return shuffled.select(*passthrough_cols, *shard_and_slot).toDF(
        *df.columns, "shard", "slot"
    )


def _running_totals(counts: Column) -> Column:
    def append_total(totals: Column, count: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + count)

    return F.aggregate(counts, F.array(F.lit(0).cast("long")), append_total)


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Number the rows of each partition in random order.

    Row numbers are materialized with the data, so the counts used to sample the matrix stay valid
    if the DataFrame is later repartitioned or recomputed.
    """
    sort_key = F.xxhash64(F.lit(f"send {seed}"), F.monotonically_increasing_id())
    position_cols = {
        "block": F.spark_partition_id(),
        "position": F.monotonically_increasing_id() % _POSITIONS,
    }
    permuted = df.withColumn("draw", sort_key).sortWithinPartitions("draw")
    return stage(permuted.withColumns(position_cols).drop("draw"))


def _permute_shards(sharded: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Shuffle the rows and number them in a new random order within each shard.

    A shard is too large for one task, so it is split into random segments. Each segment is sorted
    independently and offset by the total size of the preceding segments.
    """
    sort_key = F.xxhash64(F.lit(f"receive {seed}"), "block", "position")
    segmented = sharded.withColumns(
        {"draw": sort_key, "segment": F.pmod(sort_key, F.lit(num_segments))}
    )
    offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("segment")
    ) - F.col("count")
    segment_offsets = (
        segmented.groupBy("shard", "segment")
        .count()
        .withColumn("start", offset)
        .drop("count")
    )
    window = Window.partitionBy("shard", "segment").orderBy("draw", "block", "position")
    return (
        segmented.withColumn("rank", F.row_number().over(window))
        .join(F.broadcast(segment_offsets), ["shard", "segment"])
        .withColumn("slot", F.col("start") + F.col("rank") - 1)
    )
