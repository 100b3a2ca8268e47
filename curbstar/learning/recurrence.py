"""Predict which known dumping locations will be reported again within a year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.dates import month_start
from curbstar.functions.ratios import sum_where
from curbstar.learning.logistic import LogisticModel
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.reports.places import filter_dated_and_located
from curbstar.sources.scratch import checkpoint


def score_recurrence_risk(
    facts: DataFrame, year: int, training_years: int = 2
) -> DataFrame:
    """Return the risk score and ``recurred`` label for each location known before ``year``.

    The model is trained on snapshots as of the start of each of the preceding ``training_years``,
    so no data from ``year`` onward can leak into a score.
    """
    # Active months distinguish a chronic location from a single incident reported many times.
    features = {
        "volume": _log_bucket("past_requests"),
        "persistence": _log_bucket("active_months"),
        "came_back": (F.col("active_months") > 1).cast("int"),
        "recent_persistence": _log_bucket(F.greatest("recent_months", F.lit(1))),
        "address_only": (~F.col("location_key").contains(",")).cast("int"),
    }
    as_of_years = range(year - training_years, year + 1)
    snapshots = checkpoint(_build_location_history(facts, as_of_years)).withColumns(
        features
    )
    model = LogisticModel.fit(
        snapshots.filter(F.col("as_of") < year), list(features), "recurred"
    )
    return snapshots.filter(F.col("as_of") == year).select(
        "location_key", "past_requests", "recurred", model.probability().alias("risk")
    )


def _build_location_history(facts: DataFrame, as_of_years: range) -> DataFrame:
    """Aggregate each location's history as of the start of each year, with that year's label."""
    report_year = F.year("month")
    as_of = F.col("as_of")
    return (
        filter_dated_and_located(facts)
        .groupBy("location_key", month_start(F.col("created_date")).alias("month"))
        .agg(REQUESTS.total())
        .withColumn("as_of", F.explode(F.lit(list(as_of_years))))
        .transform(filter_derived, report_year <= as_of)
        .groupBy("location_key", "as_of")
        .agg(
            sum_where("requests", report_year < as_of).alias("past_requests"),
            F.count_if(report_year < as_of).alias("active_months"),
            F.count_if(report_year == as_of - 1).alias("recent_months"),
            F.bool_or(report_year == as_of).alias("recurred"),
        )
        .filter(F.col("past_requests") > 0)
    )


def _log_bucket(count: Column | str) -> Column:
    return F.floor(2 * F.log2(count))
