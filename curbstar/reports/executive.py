"""Executive KPI reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.functions.dates import month_name
from curbstar.functions.keys import is_known_location
from curbstar.functions.ratios import change_ratio, safe_ratio, coalesce_zero
from curbstar.models.calendar import calendar_attributes
from curbstar.models.measures import (
    BULK_REQUESTS,
    CLOSED_REQUESTS,
    HAZMAT_REQUESTS,
    OPEN_BACKLOG,
    TOTAL_REQUESTS,
    change_between_years,
    closure_rate,
    evaluate_measures,
    share_of_requests,
    year_measures,
)
from curbstar.models.slicers import Slicers
from curbstar.models.time_intelligence import year_to_date
from curbstar.operators.filtering import derived_once
from curbstar.operators.lookup import lookup
from curbstar.settings import Calendar, Comparison
from curbstar.sources.scratch import checkpoint, stage

DEFAULT_SLICERS = ("year", "region", "type_category", "source_category")


def executive_summary(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Return one row with volume, closure rate, open backlog and change from the baseline year."""
    return facts.agg(
        coalesce_zero(TOTAL_REQUESTS.total()).alias("total_requests"),
        closure_rate(),
        OPEN_BACKLOG.total(),
        *change_between_years(comparison),
    )


def monthly_trend(facts: DataFrame, comparison: Comparison = Comparison()) -> DataFrame:
    """Compare request volume in the baseline and comparison years for all twelve months."""
    month = F.col("id").cast("int")
    months = facts.sparkSession.range(1, 13, numPartitions=1).select(
        month.alias("month"),
        month_name(F.make_date(F.lit(2000), month, F.lit(15))).alias("month_name"),
    )
    totals = facts.groupBy("month").agg(*change_between_years(comparison))
    return months.join(derived_once(totals, "month"), "month", "left")


def closure_and_backlog(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count closed and open requests per group. The two may not sum to the group total."""
    return facts.groupBy(*group_cols).agg(
        TOTAL_REQUESTS.total(),
        CLOSED_REQUESTS.total(),
        OPEN_BACKLOG.total(),
        closure_rate(),
    )


def city_comparison(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compute the main KPIs and the share of bulk item requests for each ``city``."""
    return facts.groupBy("city").agg(
        TOTAL_REQUESTS.total(),
        *change_between_years(comparison),
        closure_rate(),
        share_of_requests(BULK_REQUESTS, "bulk_share"),
    )


def measure_attributes(group_cols: Sequence[str], slicers: Slicers) -> list[str]:
    """Return the attribute columns that :func:`measure_table` requires in its input."""
    required_cols = {
        *group_cols,
        *slicers,
        *BULK_REQUESTS.filters,
        *HAZMAT_REQUESTS.filters,
    }
    return ["calendar_date", *sorted(required_cols - set(calendar_attributes()))]


def measure_table(
    facts: DataFrame,
    group_cols: Sequence[str],
    slicers: Slicers,
    comparison: Comparison = Comparison(),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute volume measures per group. Each overrides only the slicers on its own attributes."""
    daily = checkpoint(
        facts.groupBy(measure_attributes(group_cols, slicers)).agg(
            F.sum("request_count").alias("request_count")
        )
    ).withColumns(calendar_attributes())
    measures = [
        TOTAL_REQUESTS,
        *year_measures(comparison),
        BULK_REQUESTS,
        HAZMAT_REQUESTS,
    ]
    measure_names = [*(measure.name for measure in measures), "requests_ytd"]
    return (
        evaluate_measures(daily, measures, group_cols, slicers)
        .unionByName(
            year_to_date(daily, group_cols, slicers, calendar), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in measure_names))
        .select(
            *group_cols,
            "total_requests",
            "baseline_requests",
            "comparison_requests",
            change_ratio("baseline_requests", "comparison_requests").alias(
                "change_ratio"
            ),
            "bulk_requests",
            "hazmat_requests",
            "requests_ytd",
        )
    )


def slicer_cube(
    facts: DataFrame, slicers: Sequence[str] = DEFAULT_SLICERS
) -> DataFrame:
    """Compute volume, closure rate and exact distinct locations for every subset of ``slicers``.

    ``totalled`` is a grouping ID bitmask with a bit set for each rolled-up slicer. The first
    slicer is the most significant bit.

    ``cube`` with a distinct count would buffer and shuffle every location once per grouping set.
    Instead, each cube cell is assigned an ID, and the cell IDs are collected per location. That
    array is bounded by the size of the cube, regardless of the location's request count.
    """
    cell_keys = ["totalled", *slicers]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_requests", "closed_requests")
    ]
    masked_slicers = {
        name: F.when(F.getbit("totalled", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(slicers))
    }
    by_location = stage(
        facts.groupBy("location_key", *slicers).agg(
            TOTAL_REQUESTS.total(), CLOSED_REQUESTS.total()
        )
    ).withColumn("totalled", F.lit(0))
    rolled_up = (
        by_location.groupBy(cell_keys)
        .agg(*sum_exprs)
        .withColumn("finest", F.struct(cell_keys))
        .withColumn(
            "totalled", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(slicers) - 1)))
        )
        .withColumns(masked_slicers)
    )
    totals = rolled_up.groupBy(cell_keys).agg(*sum_exprs)
    cube = stage(totals.withColumn("cell_id", F.monotonically_increasing_id()))
    cell_id_lookup = stage(
        lookup(rolled_up, cube.select(*cell_keys, "cell_id"), cell_keys)
        .groupBy("finest")
        .agg(F.collect_list("cell_id").alias("cell_ids"))
        .select("finest.*", "cell_ids")
    )
    locations = by_location.filter(
        is_known_location(F.col("location_key"))
    ).repartition("location_key")
    locations_per_cell = (
        lookup(locations, cell_id_lookup, cell_keys)
        .groupBy("location_key")
        .agg(F.array_distinct(F.flatten(F.collect_list("cell_ids"))).alias("cell_ids"))
        .select(F.explode("cell_ids").alias("cell_id"))
        .groupBy("cell_id")
        .agg(F.count("*").alias("distinct_locations"))
    )
    return cube.join(locations_per_cell, "cell_id", "left").select(
        *cell_keys,
        "total_requests",
        safe_ratio("closed_requests", "total_requests").alias("closure_rate"),
        coalesce_zero("distinct_locations").alias("distinct_locations"),
    )
