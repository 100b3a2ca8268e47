"""Stored tables that support upserts by key without shuffling or rewriting the whole table."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count, takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.operators.lookup import broadcast_if_small
from curbstar.sources.buckets import KEY, bucket_id
from curbstar.sources.filesystem import stored_bytes
from curbstar.sources.releases import DraftRelease, Release
from curbstar.sources.scratch import stage

_BUCKET_COLUMN = "_bucket"

# The largest power of two that Spark accepts by default. Beyond it, bucket size grows instead.
_MAX_BUCKETS = 2**16


@dataclass(frozen=True)
class KeyedTable:
    """An LSM-style table, in which the newest layer containing a key holds all its current rows.

    Each upsert writes a new layer. It is compacted with the previous layer only while it exceeds
    ``fold_at`` times that layer's size, so layers shrink geometrically: there are few of them, and
    a row is rewritten a logarithmic number of times. Each layer is stored in hash buckets of about
    ``bucket_bytes``. A batch reads only the buckets of its keys, and joins without shuffling them.

    One task sorts and writes a bucket, and one reads it in a join. ``bucket_bytes`` is the
    compressed file size; the rows take ten to twenty times as much in that task's memory.
    """

    name: str
    keys: tuple[str, ...]
    fold_at: float = 0.25
    bucket_bytes: int = 8 * 1024 * 1024

    def read(self, release: Release) -> DataFrame:
        """Read the table's current rows."""
        layer_dfs = [
            release.read(name) for name in self._layers(release) or [self.name]
        ]
        return _merge_layers(layer_dfs).drop(KEY)

    def rows_matching(self, release: Release, staged_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``staged_df``; empty before the first write."""
        bucket_counts = {
            name: release.tables[name].buckets for name in self._layers(release)
        }
        if not bucket_counts:
            return staged_df.limit(0)
        keys_df = self._keyed(staged_df).select(KEY)
        bucket_ids = _collect_bucket_ids(keys_df, max(bucket_counts.values()))
        layer_dfs = [
            _prune_buckets(release.read(name), num_buckets, bucket_ids)
            .join(broadcast_if_small(keys_df), KEY, "left_semi")
            .withColumn("_layer", F.lit(level))
            for level, (name, num_buckets) in enumerate(bucket_counts.items())
        ]
        latest_level = F.max("_layer").over(Window.partitionBy(*self.keys))
        matched_df = _union(layer_dfs).withColumn(
            "_is_current", F.col("_layer") == latest_level
        )
        return matched_df.filter("_is_current").drop(
            KEY, _BUCKET_COLUMN, "_layer", "_is_current"
        )

    def replace(self, draft: DraftRelease, updates_df: DataFrame) -> DataFrame:
        """Upsert ``updates_df``, replacing all rows for its keys, and return the written layer."""
        updates_df = (
            stage(updates_df) if stored_bytes(updates_df) is None else updates_df
        )
        layer_names = self._layers(draft)
        size = stored_bytes(updates_df)
        layer_dfs = [self._keyed(updates_df)]
        while layer_names and size > self.fold_at * (
            previous_size := draft.size(layer_names[-1])
        ):
            size += previous_size
            layer_dfs.insert(0, draft.read(layer_names[-1]))
            del draft.tables[layer_names.pop()]
        # Use powers of two, so a key's bucket in a large layer determines its bucket in a small one.
        num_buckets = min(
            2 ** math.ceil(math.log2(max(size / self.bucket_bytes, 1))), _MAX_BUCKETS
        )
        name = self._layer_name(len(layer_names))
        draft.write_buckets(
            name,
            _merge_layers(layer_dfs).withColumn(_BUCKET_COLUMN, bucket_id(num_buckets)),
            num_buckets,
        )
        return draft.read(name).drop(KEY, _BUCKET_COLUMN)

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a struct of the key columns, used as the bucketing key and null-safe join key."""
        return df.withColumn(KEY, F.struct(*self.keys))

    def _layers(self, release: Release) -> list[str]:
        return list(
            takewhile(release.tables.__contains__, map(self._layer_name, count()))
        )

    def _layer_name(self, level: int) -> str:
        return f"{self.name}_delta_{level}" if level else self.name


def _collect_bucket_ids(keys_df: DataFrame, num_buckets: int) -> list[int]:
    if num_buckets == 1:
        return [0]
    return [
        bucket
        for (bucket,) in keys_df.select(bucket_id(num_buckets)).distinct().collect()
    ]


def _prune_buckets(
    layer: DataFrame, num_buckets: int, bucket_ids: list[int]
) -> DataFrame:
    """Filter ``layer`` to the buckets that correspond to ``bucket_ids`` in the largest layer."""
    local_ids = {bucket % num_buckets for bucket in bucket_ids}
    return (
        layer
        if len(local_ids) == num_buckets
        else layer.filter(F.col(_BUCKET_COLUMN).isin(local_ids))
    )


def _merge_layers(layer_dfs: list[DataFrame]) -> DataFrame:
    """Merge layers, given oldest first, keeping each key's rows from its newest layer."""
    current_dfs = []
    for level, layer in enumerate(layer_dfs):
        if newer_key_dfs := [df.select(KEY) for df in layer_dfs[level + 1 :]]:
            layer = layer.join(
                broadcast_if_small(_union(newer_key_dfs)), KEY, "left_anti"
            )
        current_dfs.append(layer.drop(_BUCKET_COLUMN))
    return _union(current_dfs)


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
