"""Join and sampling helpers that minimise shuffled data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.operators.lookup import is_stored_within, lookup, unique_column_name
from curbstar.operators.sieve import BloomFilter

# Tables of hashes do not compress, so they are broadcast only up to this size on disk.
BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024


def attach(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join a stored table with one row per join key, without shuffling unmatched rows."""
    if is_stored_within(table, BROADCAST_LIMIT_BYTES):
        return lookup(df, table, [key])
    bloom_filter = BloomFilter(table.select(key))
    joined = lookup(
        bloom_filter.hits(df, F.col(key)), table, [key], BROADCAST_LIMIT_BYTES
    )
    return joined.unionByName(
        bloom_filter.misses(df, F.col(key)), allowMissingColumns=True
    )


def attach_inner(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join like :func:`attach`, but keep only matched rows (an inner join)."""
    matched_col = unique_column_name(df, "_found")
    return (
        attach(df, table.withColumn(matched_col, F.lit(True)), key)
        .filter(matched_col)
        .drop(matched_col)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in (0, 1) by hashing ``keys``."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2**52


def bounded_sample(df: DataFrame, draw: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest uniform ``draw``, or all if there are fewer."""
    # Prefilter so that each task does not send its own top ``limit`` rows.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(draw <= fraction).orderBy(draw).limit(limit)
