"""Predict the probability that staff mark a new report as a duplicate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    wall_clock_seconds,
)
from curbstar.functions.keys import is_known_location
from curbstar.functions.ratios import coalesce_zero
from curbstar.learning.logistic import LogisticModel
from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import lookup
from curbstar.sources.scratch import stage

_DUPLICATE_KEY = ["neighbourhood", "dump_type"]


def score_duplicates(
    facts: DataFrame, year: int, neighbourhood_ticks: int = 6
) -> DataFrame:
    """Score the reports of ``year`` with a model trained on the statuses of earlier years.

    A duplicate usually follows a nearby report of the same dump type within days. That signal is
    weak at high-volume locations, so prior activity is also a feature. Features use only reports
    filed before the scored one, and never their statuses. A report without a location is treated
    as having no prior reports.
    """
    y, x = (
        F.floor(F.col(tick) / neighbourhood_ticks) for tick in ("lat_tick", "lon_tick")
    )
    reports = stage(
        filter_derived(facts, F.year("created_date") <= year).select(
            "row_no",
            "dump_type",
            F.coalesce(F.concat(y, F.lit(","), x), "location_key").alias(
                "neighbourhood"
            ),
            wall_clock_seconds(F.col("created_ts")).alias("second"),
            (F.year("created_date") == year).alias("is_scored"),
            (F.col("status_category") == "Duplicate").alias("is_duplicate"),
        )
    )

    gap = F.coalesce("gap", F.lit(float("inf")))
    activity = F.floor(F.log2(F.col("earlier_reports") + 1))
    features = {
        "same_moment": (gap == 0).cast("int"),
        "within_a_day": (gap <= SECONDS_PER_DAY).cast("int"),
        "within_three_days": (gap <= 3 * SECONDS_PER_DAY).cast("int"),
        "within_a_week": (gap <= 7 * SECONDS_PER_DAY).cast("int"),
        "activity": activity,
        "activity_squared": activity * activity,
    }
    examples = _add_lookback_features(reports).withColumns(features)
    model = LogisticModel.fit(
        examples.filter("NOT is_scored"), list(features), "is_duplicate"
    )
    return examples.filter("is_scored").select(
        "row_no", "is_duplicate", model.probability().alias("duplicate_score")
    )


def _add_lookback_features(reports: DataFrame) -> DataFrame:
    """Add ``gap`` (seconds since a prior report) and ``earlier_reports`` per duplicate key.

    The window runs over hourly aggregates, so partitions stay small even for hot keys. The gap is
    exact for the first report in each hour; for the others it is measured from that first report.
    """
    with_hour = reports.withColumn(
        "hour_no", F.floor(F.col("second") / SECONDS_PER_HOUR)
    )
    window = Window.partitionBy(_DUPLICATE_KEY).orderBy("hour_no")
    prior_count = F.sum("reports").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_stats = (
        with_hour.filter(is_known_location(F.col("neighbourhood")))
        .groupBy(*_DUPLICATE_KEY, "hour_no")
        .agg(
            F.count("*").alias("reports"),
            F.min(F.struct("second", "row_no")).alias("opener"),
            F.max("second").alias("last_second"),
        )
        .select(
            *_DUPLICATE_KEY,
            "hour_no",
            "opener",
            F.lag("last_second").over(window).alias("previous_second"),
            prior_count.alias("earlier_reports"),
        )
    )
    is_first = F.col("row_no") == F.col("opener.row_no")
    prior_second = F.when(is_first, F.col("previous_second")).otherwise(
        F.col("opener.second")
    )
    return lookup(
        with_hour, stage(hourly_stats), [*_DUPLICATE_KEY, "hour_no"]
    ).withColumns(
        {
            "gap": F.col("second") - prior_second,
            "earlier_reports": coalesce_zero("earlier_reports"),
        }
    )
