"""Request volume and growth by geography.

ZIP codes have five digits, so a table with one row per ZIP is small at any scale and can safely
be ranked in a single window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import change_ratio, safe_ratio
from curbstar.models.dashboard import GEOGRAPHY
from curbstar.models.measures import (
    BULK_REQUESTS,
    REQUESTS,
    TOTAL_REQUESTS,
    change_between_years,
    evaluate_measures,
    has_baseline,
    year_measures,
)
from curbstar.models.slicers import Slicers, passes, split_slicers
from curbstar.operators.filtering import filter_derived
from curbstar.operators.ranking import top_k_rows, with_volume_rank
from curbstar.settings import Comparison
from curbstar.sources.scratch import checkpoint

DIRECTIONS = ("growth", "decline")


def zip_change_rank(
    facts: DataFrame,
    comparison: Comparison = Comparison(),
    within: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Rank ZIPs by descending change ratio, partitioned by the ``within`` columns.

    ZIPs below the minimum baseline are included with a null rank. A ZIP slicer is applied after
    ranking, so it filters rows without changing the remaining ranks.
    """
    zip_slicers, other_slicers = split_slicers(slicers or {}, ["zip_code"])
    window = Window.partitionBy(*within, "has_baseline").orderBy(F.desc("change_ratio"))
    return (
        evaluate_measures(
            facts, year_measures(comparison), [*within, "zip_code"], other_slicers
        )
        .withColumn(
            "change_ratio", change_ratio("baseline_requests", "comparison_requests")
        )
        .withColumn(
            "has_baseline", F.when(has_baseline(comparison), "Yes").otherwise("No")
        )
        .withColumn(
            "change_rank", F.when(has_baseline(comparison), F.dense_rank().over(window))
        )
        .filter(passes(zip_slicers))
    )


def top_zips_by_change(
    facts: DataFrame,
    comparison: Comparison = Comparison(),
    k: int = 10,
    directions: Sequence[str] = DIRECTIONS,
) -> DataFrame:
    """Return the top ``k`` ZIPs per direction of change, among those with the minimum baseline."""
    if not set(directions) <= set(DIRECTIONS):
        raise ValueError(f"directions must be among {', '.join(DIRECTIONS)}")
    changes = facts.groupBy("zip_code").agg(*change_between_years(comparison))
    change = F.col("change_ratio")
    sort_key = F.when(F.col("direction") == "growth", -change).otherwise(change)
    rank = F.row_number().over(
        Window.partitionBy("direction").orderBy(sort_key, "zip_code")
    )
    return (
        _comparable_zips(changes, comparison)
        .withColumn("direction", F.explode(F.lit(list(directions))))
        .select("direction", rank.alias("list_rank"), *changes.columns)
        .filter(F.col("list_rank") <= k)
    )


def top_zip_hotspots(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` ZIPs by request count, with their share of all requests."""
    shares = (
        facts.groupBy("zip_code")
        .agg(REQUESTS.total())
        .withColumn(
            "share",
            safe_ratio("requests", F.sum("requests").over(Window.partitionBy())),
        )
        .filter(F.col("zip_code").isNotNull())
    )
    return top_k_rows(shares, [F.desc("requests"), "zip_code"], k, "hotspot_rank")


def region_summary(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compute volume, change from the baseline year and volume rank for each region."""
    totals = facts.groupBy("region").agg(
        TOTAL_REQUESTS.total(), *change_between_years(comparison)
    )
    return with_volume_rank(checkpoint(totals), "total_requests")


def geography_drilldown(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Roll up by region, district and ZIP. ``level`` distinguishes subtotals from null keys."""
    hierarchy = GEOGRAPHY.natural_key
    yearly = facts.groupBy(*hierarchy, "year").agg(
        F.sum("request_count").alias("request_count")
    )
    rolled_up = yearly.rollup(*hierarchy).agg(
        TOTAL_REQUESTS.total(),
        *change_between_years(comparison),
        rollup_level("zip", "district", "region", "all"),
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def distinct_zips(facts: DataFrame, slicers: Slicers | None = None) -> DataFrame:
    """Count distinct ZIPs overall, per region and per district. Null counts as one value.

    The count describes the geography dimension, so only geography slicers affect it.
    All slicers apply to ``total_requests``.
    """
    zip_totals = evaluate_measures(
        facts, [TOTAL_REQUESTS], GEOGRAPHY.natural_key, slicers
    )
    rolled_up = zip_totals.rollup("region", "council_district").agg(
        F.count_distinct(F.struct("zip_code")).alias("distinct_zips"),
        F.sum("total_requests").alias("total_requests"),
        rollup_level("district", "region", "all"),
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def bulk_service_gaps(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Flag ZIPs where bulk requests rise as total volume falls, suggesting poor disposal access."""
    baseline_measure, comparison_measure = year_measures(comparison)
    changes = facts.groupBy("zip_code").agg(
        *change_between_years(comparison),
        BULK_REQUESTS.within(baseline_measure, "bulk_baseline").total(),
        BULK_REQUESTS.within(comparison_measure, "bulk_comparison").total(),
    )
    is_gap = (F.col("bulk_change") > 0) & (F.col("change_ratio") < 0)
    return (
        _comparable_zips(changes, comparison)
        .withColumn("bulk_change", change_ratio("bulk_baseline", "bulk_comparison"))
        .withColumn("is_gap", is_gap.eqNullSafe(True))
    )


def rollup_level(*level_names: str) -> Column:
    """Build the ``level`` label for rollup rows. Pass ``level_names`` from finest to coarsest."""
    return F.get(F.lit(list(level_names)), F.bit_count(F.grouping_id())).alias("level")


def _comparable_zips(changes: DataFrame, comparison: Comparison) -> DataFrame:
    return filter_derived(
        changes, F.col("zip_code").isNotNull() & has_baseline(comparison)
    )
