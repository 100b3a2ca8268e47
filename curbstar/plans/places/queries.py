"""Location queries for patrols and clean-up crews."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.plans import inputs
from curbstar.reports import clusters, estimates, places


def location_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 locations by report count."""
    return places.location_hotspots(inputs.facts(spark, data_dir))


def hotspot_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports in each heat map cell (about 200 metres wide) and its neighbouring cells."""
    return places.hotspot_map_grid(inputs.facts(spark, data_dir))


def enforcement_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations to patrol per region, with the expected material at each."""
    return places.enforcement_targets(inputs.facts(spark, data_dir))


def repeat_report_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive reports at each repeatedly reported location."""
    return places.repeat_report_intervals(inputs.facts(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster repeatedly reported locations, such as a lane that spans many location keys."""
    return clusters.find_hotspot_clusters(inputs.facts(spark, data_dir))


def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports of the same material that are close in space and time into incidents."""
    return clusters.group_incidents(inputs.facts(spark, data_dir))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location counts per ZIP and year, per ZIP and overall."""
    return estimates.approx_distinct_locations(inputs.facts(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that account for at least 0.1% of all reports, such as a default map pin."""
    return estimates.approx_frequent_locations(inputs.facts(spark, data_dir))
