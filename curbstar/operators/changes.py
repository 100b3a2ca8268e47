"""Change detection against a stored table and incremental updates to its aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.operators.lookup import broadcast_if_small, join_null_safe

REPLACES = "replaces"


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in ``existing``, using null-safe equality.

    ``incoming`` has one row per key and should be staged: if small, its keys are broadcast to
    avoid shuffling the existing keys.
    """
    incoming_keys = broadcast_if_small(incoming.select(*keys))
    matched_keys = join_null_safe(
        existing.select(*keys), incoming_keys, keys, "left_semi"
    )
    return join_null_safe(incoming, matched_keys, keys, "left_anti")


def filter_newer_versions(
    incoming: DataFrame, existing: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows with a new key or a higher version than the existing row.

    Both sides must have one row per non-null key, and a null version sorts lowest. The
    ``replaces`` struct holds the existing row, or null for a new key. Stale and duplicate versions
    are dropped, so applying batches is idempotent and order-independent.
    """
    current_df = existing.select(key, F.struct(*existing.columns).alias(REPLACES))
    current_version = F.struct(
        *(F.col(REPLACES)[name].alias(name) for name in version_cols)
    )
    return incoming.join(current_df, key, "left").filter(
        F.isnull(REPLACES) | (F.struct(*version_cols) > current_version)
    )


def to_signed_deltas(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each new row with ``sign`` 1 and the row it replaces with ``sign`` -1."""
    retractions = updates.filter(F.isnotnull(REPLACES)).select(f"{REPLACES}.*")
    return updates.select(*columns, F.lit(1).alias("sign")).unionByName(
        retractions.select(*columns, F.lit(-1).alias("sign"))
    )


def apply_deltas(
    totals: DataFrame | None,
    deltas: DataFrame,
    by: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add signed deltas to ``totals``; ``conditions`` maps each counter to its row predicate."""
    increments = [
        F.when(cond, F.col("sign")).alias(name) for name, cond in conditions.items()
    ]
    partials = deltas.select(*by, *increments)
    if totals is not None:
        partials = totals.unionByName(partials, allowMissingColumns=True)
    counters = [name for name in partials.columns if name not in by]
    return (
        partials.groupBy(*by)
        .agg(*(F.sum(c).alias(c) for c in counters))
        .fillna(0, counters)
    )
