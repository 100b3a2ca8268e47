"""Queries for the executive, geographic, category and temporal pages."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.models.classes import CHANNELS, MATERIALS, STATUSES
from curbstar.plans import inputs
from curbstar.preparation.imputation import index_layer, with_city
from curbstar.reports import category, executive, geographic, temporal
from curbstar.settings import PatrolWindow


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: volume, closure rate, backlog and change between years."""
    return executive.executive_summary(inputs.facts(spark, data_dir, STATUSES))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume for the compared years, which shows the summer peak."""
    return executive.monthly_trend(inputs.facts(spark, data_dir))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs per city, assigning reports to cities by their coordinates."""
    city_index = index_layer(inputs.boundaries(spark, data_dir), "city")
    facts = inputs.facts(spark, data_dir, MATERIALS, STATUSES)
    return executive.city_comparison(with_city(facts, city_index))


def top_zips_by_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ZIPs with the largest increase and the ten with the largest decrease."""
    return geographic.top_zips_by_change(inputs.facts(spark, data_dir))


def top_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten ZIPs with the most reports."""
    return geographic.top_zip_hotspots(inputs.facts(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume, change and rank of each region."""
    return geographic.region_summary(inputs.facts(spark, data_dir))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reports by region, district and ZIP, with subtotals and a grand total."""
    return geographic.geography_drilldown(inputs.facts(spark, data_dir))


def bulk_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reported or imputed ZIPs where bulk-item volume rises against a falling trend."""
    return geographic.bulk_service_gaps(
        inputs.facts_with_filled_zips(spark, data_dir, MATERIALS)
    )


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank materials by volume and include their classification."""
    return category.category_ranking(inputs.facts(spark, data_dir, MATERIALS))


def category_counter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify materials and broader types that move against the overall trend."""
    return category.category_counter_trend(inputs.facts(spark, data_dir, MATERIALS))


def top_site_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common dumping site type in each region."""
    return category.top_site_per_region(inputs.facts(spark, data_dir))


def channel_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in the mix of digital, phone and other intake channels."""
    return category.channel_shift(inputs.facts(spark, data_dir, CHANNELS))


def day_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports by weekday and hour of creation."""
    return temporal.day_hour_heatmap(inputs.facts(spark, data_dir))


def slot_spike_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekday-hour slot's volume relative to the same hour on other days."""
    return temporal.slot_spike_ratio(inputs.facts(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by volume."""
    return temporal.peak_hours(inputs.facts(spark, data_dir))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's volume with its summer or non-summer baseline."""
    return temporal.weekly_volume(inputs.facts(spark, data_dir))


def time_window_requests(
    spark: SparkSession, data_dir: str, window: PatrolWindow = PatrolWindow()
) -> DataFrame:
    """Count reports within the patrol window by region and material."""
    facts = inputs.facts(spark, data_dir)
    summary = temporal.time_window_requests(facts, ["region", "dump_type"], window)
    return summary.withColumnRenamed("dump_type", "dumping_description")


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per ZIP, flagging spikes relative to the same weekday in recent weeks."""
    return temporal.daily_volume_anomalies(inputs.facts(spark, data_dir))
