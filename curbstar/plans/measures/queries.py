"""Queries that evaluate the dashboard's measures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbstar.models import time_intelligence
from curbstar.models.classes import MATERIALS, STATUSES
from curbstar.models.measures import (
    BULK_REQUESTS,
    HAZMAT_REQUESTS,
    TOTAL_REQUESTS,
    evaluate_measures,
)
from curbstar.models.slicers import Slicers
from curbstar.plans import inputs
from curbstar.reports import estimates, executive, geographic
from curbstar.settings import Comparison

SUMMER_WITHOUT_BULK: Slicers = {
    "year": 2023,
    "month": [6, 7, 8],
    "violation_type": ["General", "Hazardous"],
}


def category_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, bulk-item and hazardous reports by ZIP and year."""
    measures = [TOTAL_REQUESTS, BULK_REQUESTS, HAZMAT_REQUESTS]
    return evaluate_measures(
        inputs.facts(spark, data_dir, MATERIALS), measures, ["zip_code", "year"]
    )


def distinct_zips(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Count each area's distinct ZIPs (ignoring the year slicer) and its reports in ``year``."""
    return geographic.distinct_zips(inputs.facts(spark, data_dir), {"year": year})


def zip_change_rank(
    spark: SparkSession, data_dir: str, comparison: Comparison = Comparison()
) -> DataFrame:
    """Return each ZIP's change between the compared years, ranked if its baseline is large enough."""
    return geographic.zip_change_rank(inputs.facts(spark, data_dir), comparison)


def measures_under_slicers(
    spark: SparkSession,
    data_dir: str,
    group_cols: Sequence[str] = ("region",),
    slicers: Slicers = SUMMER_WITHOUT_BULK,
) -> DataFrame:
    """Evaluate a visual's volume measures, grouped by ``group_cols`` and filtered by ``slicers``."""
    facts = inputs.facts_for(
        spark, data_dir, executive.measure_attributes(group_cols, slicers)
    )
    return executive.measure_table(facts, group_cols, slicers)


def closure_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure and backlog measures by council district and material."""
    facts = inputs.facts(spark, data_dir, STATUSES)
    summary = executive.closure_and_backlog(facts, ["council_district", "dump_type"])
    return summary.withColumnRenamed("dump_type", "dumping_description")


def approx_backlog_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Estimate median, upper-percentile and maximum open report age per region, in seconds."""
    return estimates.approx_backlog_age(inputs.facts(spark, data_dir, STATUSES), as_of)


def requests_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date request totals per region for every calendar day."""
    return time_intelligence.daily_year_to_date(
        inputs.facts(spark, data_dir), ["region"]
    )


def same_period_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP's monthly volume with the same month of the previous year."""
    return time_intelligence.same_period_last_year(
        inputs.facts(spark, data_dir), ["zip_code"]
    )
