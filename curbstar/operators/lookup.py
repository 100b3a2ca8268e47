"""Many-to-one joins from a large, skewed table to a file-backed lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.sources.filesystem import stored_bytes
from curbstar.sources.scratch import checkpoint, stage

# Applies to the compressed file size; the in-memory table is several times larger.
BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024

# Any key outside the 10,000 most frequent accounts for at most 0.01% of the rows.
MAX_HOT_KEYS = 10_000

# A stream's key frequencies are not known in advance, so every key gets this many salt buckets.
STREAM_SALT_BUCKETS = 16


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def is_stored_within(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> bool:
    """Return whether ``table`` is backed by files totalling at most ``limit_bytes``."""
    size = stored_bytes(table)
    return size is not None and size <= limit_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a selection from one, if its files are small."""
    return F.broadcast(table) if is_stored_within(table) else table


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join on ``keys``."""
    renames = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left join ``facts`` to the lookup ``table``, which must have one row per key.

    The size of ``table`` is estimated from its source files, so stage a derived table first. A
    small table is broadcast; a large one is shuffled with hot keys salted. The join is null-safe.
    """
    if stored_bytes(table) is None:
        table = stage(table)
    if is_stored_within(table, broadcast_limit):
        return join_null_safe(facts, F.broadcast(table), keys, "left")
    if facts.isStreaming:
        return _fully_salted_lookup(facts, table, keys)
    return _salted_lookup(facts, table, keys, hot_keys)


def _fully_salted_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salt_col = unique_column_name(facts, "_salt")
    salted_df = facts.withColumn(salt_col, F.spark_partition_id() % STREAM_SALT_BUCKETS)
    replicated_df = table.withColumn(
        salt_col, F.explode(F.lit(list(range(STREAM_SALT_BUCKETS))))
    )
    return join_null_safe(salted_df, replicated_df, [salt_col, *keys], "left").drop(
        salt_col
    )


def _salted_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], hot_keys: int
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for the rest.

    Fact rows resolved by the broadcast need no match in the shuffle join, so they are salted
    across partitions without replicating any row of ``table``. If the hot keys' lookup rows exceed
    the broadcast limit, retry with fewer hot keys.
    """
    value_cols = [name for name in table.columns if name not in keys]
    hot = unique_column_name(facts, "_hot")
    hash_col = unique_column_name(facts, "_route")
    key_counts = facts.groupBy(*keys).agg(F.count("*").alias("_rows"))
    top_keys = checkpoint(
        key_counts.orderBy(F.desc("_rows"), *keys).limit(hot_keys).drop("_rows")
    )
    matches = join_null_safe(table, F.broadcast(top_keys), keys, "left_semi")
    hot_rows = stage(
        join_null_safe(top_keys, matches, keys, "left").select(
            *keys, F.struct(value_cols).alias(hot)
        )
    )
    if hot_keys > 1 and not is_stored_within(hot_rows):
        return _salted_lookup(facts, table, keys, max(hot_keys // 8, 1))

    is_hot = F.isnotnull(hot)
    typed_keys = [F.col(key).try_cast(table.schema[key].dataType) for key in keys]
    # xxhash64 ignores nulls, so an unsalted fact row gets the same hash as its lookup row.
    salted_df = join_null_safe(facts, F.broadcast(hot_rows), keys, "left").withColumn(
        hash_col, F.xxhash64(*typed_keys, F.when(is_hot, F.spark_partition_id()))
    )
    hashed_table = table.withColumn(hash_col, F.xxhash64(*keys))
    value_exprs = {
        c: F.when(is_hot, F.col(hot)[c]).otherwise(F.col(c)) for c in value_cols
    }
    joined_df = join_null_safe(salted_df, hashed_table, [hash_col, *keys], "left")
    return joined_df.withColumns(value_exprs).drop(hot, hash_col)
