"""Approximate aggregates using mergeable sketches, with a fixed shuffle size per task and group."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.functions.dates import wall_clock_seconds
from curbstar.models.measures import OPEN_BACKLOG, REQUESTS
from curbstar.models.slicers import passes
from curbstar.operators.filtering import filter_derived
from curbstar.reports.geographic import rollup_level
from curbstar.reports.places import filter_located

AGE_PERCENTILES = (50, 90, 99)

# Task sketches are merged in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_distinct_locations(facts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct locations per ZIP and year, per ZIP and overall using HyperLogLog.

    The standard error is about ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default. The coarser
    levels merge the finest level's sketches, so the facts are read once.
    """
    yearly_sketches = (
        filter_located(facts)
        .groupBy("zip_code", F.year("created_date").alias("year"))
        .agg(
            REQUESTS.total(),
            F.hll_sketch_agg("location_key", precision_bits).alias("sketch"),
        )
    )
    rolled_up = yearly_sketches.rollup("zip_code", "year").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_locations"),
        rollup_level("zip_year", "zip", "all"),
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def approx_frequent_locations(facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every location with at least ``min_share`` of the reports, and none below half of it.

    A frequent-items sketch with ``m`` counters has an error below ``3.5 / m`` of the total. It is
    sized for an error of ``min_share / 8``, and results are filtered at ``0.75 * min_share``.
    """
    counters = math.ceil(8 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merging zero sketches raises an error, so add one null row and filter it out afterwards.
    null_row = facts.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    return (
        filter_located(facts)
        .select("location_key")
        .union(null_row)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(location_key, {counters})").alias(
                "sketch"
            ),
            F.count("location_key").alias("reports"),
        )
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"),
            F.sum("reports").alias("total_requests"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")),
            "total_requests",
        )
        .toDF("location_key", "approx_requests", "total_requests")
        .filter(F.isnotnull("location_key"))
        .filter(F.col("approx_requests") >= 0.75 * min_share * F.col("total_requests"))
    )


def approx_backlog_age(
    facts: DataFrame, as_of: date, accuracy: int = 1_000
) -> DataFrame:
    """Estimate age percentiles in seconds for each region's open reports at the start of ``as_of``.

    Each percentile is an observed age with a rank error of at most ``1 / accuracy`` of the backlog.
    """
    as_of_seconds = wall_clock_seconds(F.lit(as_of).cast("timestamp_ntz"))
    backlog = facts.filter(passes(OPEN_BACKLOG.filters)).withColumn(
        "age", as_of_seconds - wall_clock_seconds(F.col("created_ts"))
    )
    ages = F.percentile_approx(
        "age", [percent / 100 for percent in AGE_PERCENTILES], accuracy
    )
    return (
        filter_derived(backlog, F.col("age") > 0)
        .groupBy("region")
        .agg(
            F.count("*").alias("open_backlog"),
            *(
                ages[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(AGE_PERCENTILES)
            ),
            F.max("age").alias("oldest_seconds"),
        )
    )
