"""Deduplication for tables in which most keys are unique."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.operators.lookup import unique_column_name
from curbstar.operators.sieve import flag_matching_keys
from curbstar.sources.scratch import stage


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    dedupe: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame],
) -> DataFrame:
    """Deduplicate with ``dedupe`` (e.g. ``first_per_key``), shuffling only candidate duplicates.

    Candidates are identified by key hash alone. Hash collisions are safe because ``dedupe``
    compares the actual keys. ``df`` is read three times, so stage it if it is expensive to compute.
    """
    hash_col = unique_column_name(df, "_hash")
    flag_col = unique_column_name(df, "_is_suspect")
    hashed = df.withColumn(hash_col, F.xxhash64(*keys))
    duplicate_hashes = stage(
        hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    )
    flagged = flag_matching_keys(hashed, duplicate_hashes, hash_col, flag_col)
    candidates = flagged.filter(F.col(flag_col)).select(df.columns)
    return (
        flagged.filter(~F.col(flag_col))
        .select(df.columns)
        .union(dedupe(candidates, keys, order))
    )
