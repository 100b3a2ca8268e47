"""Membership tests against key sets of any size, without shuffling the input rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.operators.lookup import is_stored_within, unique_column_name

# Each block is 64 bytes, which caps the Bloom filter's bit array at 32 MB.
MAX_SIEVE_BLOCKS = 2**19
_KEYS_PER_BLOCK = 32
_WORDS_PER_BLOCK = 8


class BloomFilter:
    """A blocked Bloom filter of bounded size, built from a stored single-column table.

    There are no false negatives, and the false positive rate is about 0.1%. The rate rises beyond
    16 million keys, which slows the exact matching downstream but never changes its result.
    """

    def __init__(self, keys_df: DataFrame):
        self._blocks = min(MAX_SIEVE_BLOCKS, keys_df.count() // _KEYS_PER_BLOCK + 1)
        block, positions = self._address(F.col("key"))
        one = F.lit(1).cast("long")
        words = [
            F.bit_or(F.call_function("shiftleft", one, position))
            for position in positions
        ]
        self._bits = keys_df.toDF("key").groupBy(block).agg(F.array(words))

    def hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._sift(df, key, "left_semi")

    def misses(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sift(df, key, "left_anti")

    def mark(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags possible matches, in a single pass."""
        joined_df = self._sift(df, key, "left")
        block_col, words_col = joined_df.columns[-2:]
        return joined_df.withColumn(name, F.isnotnull(block_col)).drop(
            block_col, words_col
        )

    def _sift(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        block_col = unique_column_name(df, "_block")
        words_col = unique_column_name(df, "_words")
        block, positions = self._address(key)
        bit_checks = [
            F.getbit(F.col(words_col)[i], bit) == 1 for i, bit in enumerate(positions)
        ]
        condition = reduce(and_, bit_checks, F.col(block_col) == block)
        return df.join(
            F.broadcast(self._bits.toDF(block_col, words_col)), condition, how
        )

    def _address(self, key: Column) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(F.lit("bits"), key)
        positions = [
            F.shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
            for word in range(_WORDS_PER_BLOCK)
        ]
        return F.pmod(F.xxhash64(key), F.lit(self._blocks)), positions


def flag_matching_keys(
    df: DataFrame, keys_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Flag the rows whose non-null ``key`` is in ``keys_df``, a stored table of distinct keys.

    ``df`` is not shuffled. If there are too many keys to broadcast, a Bloom filter is used instead
    and may produce false positives.
    """
    if not is_stored_within(keys_df):
        return BloomFilter(keys_df.select(key)).mark(df, F.col(key), name)
    lookup_df = F.broadcast(keys_df.select(F.col(key).alias(name)))
    return df.join(lookup_df, F.col(key) == F.col(name), "left").withColumn(
        name, F.isnotnull(name)
    )
