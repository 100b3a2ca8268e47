"""Queries that train models on earlier reports and evaluate them on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbstar.jobs import predictions
from curbstar.learning import patterns, siting
from curbstar.models.classes import MATERIALS, STATUSES
from curbstar.plans import inputs
from curbstar.settings import ServiceArea
from curbstar.sources.scratch import scratch_folder


def forecast_weekly_requests(
    spark: SparkSession, data_dir: str, first_week: date = date(2025, 6, 30)
) -> DataFrame:
    """Return six months of weekly request forecasts and actuals per region."""
    facts = inputs.facts(spark, data_dir)
    folder = scratch_folder(spark)
    release = predictions.publish_forecast(
        facts, ServiceArea().regions, first_week, folder
    )
    return release.read("predictions").drop("naive_requests")


def location_recurrence_risk(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return each known location's recurrence probability and actual outcome for ``year``."""
    facts = inputs.facts(spark, data_dir)
    folder = scratch_folder(spark)
    return predictions.publish_recurrence_risks(facts, year, folder).read("predictions")


def predict_duplicate_reports(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return the duplicate probability and actual label for each report in ``year``."""
    facts = inputs.facts(spark, data_dir, STATUSES)
    folder = scratch_folder(spark)
    return predictions.publish_duplicate_scores(facts, year, folder).read("predictions")


def learn_unusual_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent combinations of ZIP, week, hour, material and channel."""
    return patterns.find_anomalous_patterns(inputs.facts(spark, data_dir))


def bulk_dropoff_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose 20 drop-off centres near where bulk items are dumped."""
    return siting.find_bulk_dropoff_centres(inputs.facts(spark, data_dir, MATERIALS))
