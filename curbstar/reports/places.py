"""Location-level hotspot and repeat request reports.

Location keys can be heavily skewed, for example by a default map pin. Every report here uses
map-side aggregation to reduce a location's rows before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    wall_clock_seconds,
)
from curbstar.functions.keys import is_known_location
from curbstar.functions.ratios import sum_where
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.operators.ranking import most_frequent, top_k_rows
from curbstar.operators.sequences import with_gap_to_previous
from curbstar.reports.temporal import in_patrol_window
from curbstar.settings import PatrolWindow
from curbstar.sources.scratch import checkpoint

EPISODE_GAP_HOURS = 72


def filter_located(facts: DataFrame) -> DataFrame:
    """Return the facts with a known location."""
    return filter_derived(facts, is_known_location(F.col("location_key")))


def filter_dated_and_located(facts: DataFrame) -> DataFrame:
    """Return the facts with a known location and a non-null creation timestamp."""
    return filter_derived(
        facts,
        is_known_location(F.col("location_key")) & F.col("created_ts").isNotNull(),
    )


def location_hotspots(facts: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` locations by volume, with the address and ZIP of their first request."""
    locations = (
        filter_located(facts)
        .groupBy("location_key")
        .agg(
            REQUESTS.total(),
            F.min("created_ts").alias("first_created"),
            F.max("created_ts").alias("last_created"),
            F.min_by(F.struct("location", "zip_code"), "row_no").alias("first_report"),
        )
    )
    top_locations = top_k_rows(
        locations, [F.desc("requests"), "location_key"], k, "hotspot_rank"
    )
    return top_locations.select("*", "first_report.*").drop("first_report")


def hotspot_map_grid(facts: DataFrame, cell_ticks: int = 20) -> DataFrame:
    """Count each grid cell's requests, distinct locations and 3 x 3 neighborhood requests."""
    cells = (
        filter_derived(facts, F.col("lat_tick").isNotNull())
        .groupBy("lat_tick", "lon_tick")
        .agg(REQUESTS.total())
        .groupBy(
            F.floor(F.col("lat_tick") / cell_ticks).alias("cell_y"),
            F.floor(F.col("lon_tick") / cell_ticks).alias("cell_x"),
        )
        .agg(F.sum("requests").alias("requests"), F.count("*").alias("locations"))
    )
    is_center = (F.col("dy") == 0) & (F.col("dx") == 0)
    return (
        cells.withColumn("dy", F.explode(F.lit([-1, 0, 1])))
        .withColumn("dx", F.explode(F.lit([-1, 0, 1])))
        .groupBy(
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
        )
        .agg(
            F.sum(F.when(is_center, F.col("requests"))).alias("requests"),
            F.sum(F.when(is_center, F.col("locations"))).alias("locations"),
            F.sum("requests").alias("nearby_requests"),
        )
        .filter(F.col("locations").isNotNull())
    )


def enforcement_targets(
    facts: DataFrame, window: PatrolWindow = PatrolWindow(), k: int = 10
) -> DataFrame:
    """Return each region's top ``k`` locations by distinct dates with patrol window requests."""
    group_cols = ["region", "location_key"]
    nightly_totals = checkpoint(
        filter_located(filter_derived(facts, in_patrol_window(window)))
        .groupBy(*group_cols, "created_date", "dump_type")
        .agg(REQUESTS.total())
    )
    night_counts = nightly_totals.groupBy(group_cols).agg(
        F.count_distinct("created_date").alias("nights")
    )
    top_materials = (
        nightly_totals.groupBy(*group_cols, "dump_type")
        .agg(F.sum("requests").alias("requests"))
        .groupBy(group_cols)
        .agg(
            F.sum("requests").alias("window_requests"),
            most_frequent("requests", "dump_type")["dump_type"].alias("top_material"),
        )
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("nights"), F.desc("window_requests"), "location_key"
    )
    return (
        night_counts.join(top_materials, group_cols)
        .withColumn("target_rank", F.row_number().over(rank_window))
        .filter(F.col("target_rank") <= k)
        .select(
            "region",
            "target_rank",
            "location_key",
            "nights",
            "window_requests",
            "top_material",
        )
    )


def repeat_report_intervals(facts: DataFrame, quick_repeat_days: int = 30) -> DataFrame:
    """Compute the exact median and maximum gap between requests for each location with repeats.

    The median holds a location's distinct gap lengths in memory. Their sum cannot exceed the time
    range of the data, so even a century of requests has fewer than 80,000 distinct values.
    """
    counts_per_second = checkpoint(
        filter_dated_and_located(facts)
        .groupBy(
            "location_key", wall_clock_seconds(F.col("created_ts")).alias("second")
        )
        .agg(REQUESTS.total())
    )
    # A timestamp with n requests contributes one gap to the previous timestamp and n - 1 zero gaps.
    weighted_gaps = F.stack(
        F.lit(2),
        "gap",
        F.lit(1).cast("long"),
        F.lit(0).cast("long"),
        F.col("requests") - 1,
    )
    gap, frequency = F.col("gap"), F.col("times")
    return (
        with_gap_to_previous(
            counts_per_second,
            ["location_key"],
            "second",
            block_length=30 * SECONDS_PER_DAY,
        )
        .select("location_key", weighted_gaps.alias("gap", "times"))
        .filter(gap.isNotNull() & (frequency > 0))
        .groupBy("location_key")
        .agg(
            (F.sum(frequency) + 1).alias("requests"),
            F.percentile(gap, 0.5, frequency).alias("median_gap_seconds"),
            F.max(gap).alias("longest_gap_seconds"),
            sum_where("times", gap <= quick_repeat_days * SECONDS_PER_DAY).alias(
                "quick_repeats"
            ),
        )
    )


def report_spans(facts: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Pre-aggregate each location's requests into spans, using tumbling windows of ``gap_hours``.

    A window is too short to contain an episode break. Even a hot key has at most one span in each.
    """
    slot = F.floor(
        wall_clock_seconds(F.col("created_ts")) / (gap_hours * SECONDS_PER_HOUR)
    )
    return (
        filter_dated_and_located(facts)
        .groupBy("location_key", slot.alias("slot"))
        .agg(
            F.min("created_ts").alias("episode_start"),
            F.max("created_ts").alias("episode_end"),
            REQUESTS.total(),
        )
        .drop("slot")
    )


def merge_episodes(spans: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """Sessionize by location, merging spans that overlap or are at most ``gap_hours`` apart."""
    window = Window.partitionBy("location_key").orderBy("episode_start", "episode_end")
    max_prior_end = F.max("episode_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = wall_clock_seconds(F.col("episode_start")) - wall_clock_seconds(
        max_prior_end
    )
    return (
        spans.withColumn("is_break", gap_seconds > gap_hours * SECONDS_PER_HOUR)
        .withColumn("episode", F.count_if("is_break").over(window))
        .groupBy("location_key", "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("requests").alias("requests"),
        )
        .drop("episode")
    )
