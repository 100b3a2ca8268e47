"""Mix sources to target weights using weighted sampling without replacement.

Each source's target is first filled with as many full epochs as fit. The remainder is sampled
following Efraimidis and Spirakis (Weighted random sampling with a reservoir, 2006): each document's
key is an exponential variate divided by its quality, and documents are selected in key order until
their cumulative size reaches the remainder. This reduces to one cutoff key per source, so texts are
never sorted. The implementation uses only the DataFrame API.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.llm.frames import uniform
from curbstar.llm.words import word_count
from curbstar.operators.lookup import lookup, unique_column_name
from curbstar.operators.numbering import with_row_numbers
from curbstar.sources.scratch import stage

# Quality scores are clamped to this range so that every document can be sampled.
MIN_QUALITY = 1e-6
MAX_QUALITY = 1e6

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixResult:
    """The mixed corpus and its sampling statistics.

    ``documents`` has the input schema, with each row repeated once per sampled copy. ``shares``
    has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target`` and the number of ``copies`` sampled.
    """

    documents: DataFrame
    shares: DataFrame


def weights_by_source(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources in code-point order, nulls last."""
    weight = F.lit([float(value) for value in weights])[
        (F.col("turn") - 1) % len(weights)
    ]
    return lambda sources: with_row_numbers(sources, ["source"], "turn").withColumn(
        "weight", weight
    )


def prose_ratio(text: Column) -> Column:
    """Return a cheap quality score: the fraction of letters, whitespace and basic punctuation."""
    non_prose_count = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s.,']"))
    return 1 - F.try_divide(non_prose_count, F.length(text))


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    quality: Column | None = None,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample each ``source`` to its weighted share of ``budget``, which defaults to the corpus size.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. The sampled size is within half a document of the target. ``size``
    defaults to the word count of ``text`` and ``quality`` to its :func:`prose_ratio`.

    A null source is treated as its own group. Null or empty texts have size 0, and a source with
    only such texts produces no rows. Rows with null, NaN or non-positive quality are sampled last.
    Random draws depend only on ``doc_id``, ``text`` and the seed, so results are deterministic under
    any partitioning, null ids are allowed, and duplicate rows are sampled together as one document.
    Texts are never truncated. Empty input produces an empty mix. Other columns pass through
    regardless of their names.
    """
    if max_epochs < 1 or (budget is not None and budget < 0):
        raise ValueError(
            "max_epochs must be positive and the budget must not be negative"
        )
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    quality = _clamp_quality(prose_ratio(F.col("text")) if quality is None else quality)
    exponential = -F.log(uniform(F.lit(seed), "doc_id", "text"))
    doc_stats = docs.select(
        "doc_id",
        "source",
        size.alias("size"),
        quality.alias("quality"),
        exponential.alias("draw"),
    )
    keyed_docs = stage(doc_stats).withColumn("key", F.col("draw") / F.col("quality"))

    sources = keyed_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = stage(_allocate_budget(stage(weight_fn(sources)), budget, max_epochs))
    plan = stage(lookup(targets, _find_cutoff_keys(keyed_docs, targets), ["source"]))

    plan_col = unique_column_name(docs, "_plan")
    source_plans = plan.select("source", F.struct("epochs", "last_key").alias(plan_col))
    num_copies = _copy_count(F.col(plan_col), exponential / quality)
    mixed = lookup(docs, source_plans, ["source"]).withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), num_copies))
    )
    shares = lookup(keyed_docs, plan, ["source"]).withColumn(
        "copies", _copy_count(F.struct("epochs", "last_key"), F.col("key"))
    )
    columns = "doc_id", "source", "size", "source_size", "target", "copies"
    return MixResult(mixed.drop(plan_col), shares.select(*columns))


def key_bucket(key: Column, num_docs: Column) -> Column:
    """Return the key's range bucket. The expected bucket size is at most ``sqrt(num_docs)``.

    The log of an exponential variate has density at most 1/e, and dividing by quality only shifts
    that distribution, so the bound holds for any quality scores.
    """
    return F.floor(F.log(key) * F.sqrt(num_docs) / F.e())


def _clamp_quality(quality: Column) -> Column:
    nan_filled = F.nanvl(quality.cast("double"), F.lit(0.0))
    return F.least(F.greatest(nan_filled, F.lit(MIN_QUALITY)), F.lit(MAX_QUALITY))


def _copy_count(plan: Column, key: Column) -> Column:
    return plan["epochs"] + F.when(key <= plan["last_key"], 1).otherwise(0)


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate by weighted water-filling until the budget is exhausted or all sources are capped."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    total_budget = F.sum("source_size") if budget is None else F.lit(float(budget))
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining_budget = total_budget - F.sum(F.when(is_capped, cap).otherwise(0.0))
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    remainder = target - epochs * F.col("source_size")
    return sources.withColumns({"target": target, "epochs": epochs, "rest": remainder})


def _find_cutoff_keys(keyed_docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest key included in each source's fractional epoch.

    A cumulative sum over key buckets locates the bucket where the budget runs out, and only that
    bucket is sorted by key. For a source of n documents, neither window processes more than about
    25 * sqrt(n) rows.
    """
    bucketed_docs = lookup(keyed_docs, targets, ["source"]).select(
        "source",
        "key",
        "size",
        "rest",
        key_bucket(F.col("key"), F.col("documents")).alias("slice"),
    )
    buckets = bucketed_docs.groupBy("source", "rest", "slice").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    buckets = stage(
        buckets.withColumn("room", F.col("rest") - _cumulative_size_before("slice"))
    )
    has_budget = F.col("room") > 0
    fits_budget = F.col("size") <= F.col("room")

    boundary_buckets = stage(
        buckets.filter(has_budget & ~fits_budget).select("source", "slice", "room")
    )
    boundary_docs = lookup(bucketed_docs, boundary_buckets, ["source", "slice"]).filter(
        F.isnotnull("room")
    )
    selected = (
        boundary_docs.groupBy("source", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("midpoint", _cumulative_size_before("key") + F.col("size") / 2)
        .filter(F.col("midpoint") < F.col("room"))
    )
    keys = (
        buckets.filter(has_budget & fits_budget)
        .select("source", "key")
        .union(selected.select("source", "key"))
    )
    return stage(keys.groupBy("source").agg(F.max("key").alias("last_key")))


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("source").orderBy(order_col)) - F.col(
        "size"
    )
