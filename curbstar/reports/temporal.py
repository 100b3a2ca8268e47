"""Request volume by creation time. Requests without a creation date are excluded.

Window functions run over hourly, daily or weekly totals, so the date range bounds partition size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.dates import day_of_week, week_start, weekday_name
from curbstar.functions.ratios import safe_ratio, coalesce_zero, sum_where
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.settings import PatrolWindow

SUMMER_MONTHS = (6, 7, 8)
_REFERENCE_SUNDAY = "DATE '2023-01-01'"


def in_patrol_window(window: PatrolWindow = PatrolWindow()) -> Column:
    """Return a predicate that matches requests created within the weekly patrol window."""
    day_offset = day_of_week(F.col("created_date")) - window.day_of_week
    hour_offset = F.pmod(
        24 * day_offset + F.col("hour") - window.first_hour, F.lit(7 * 24)
    )
    return hour_offset <= (window.last_hour - window.first_hour) % 24


def day_hour_heatmap(facts: DataFrame) -> DataFrame:
    """Count requests for each of the 168 hours of the week, filling empty hours with zero."""
    slots = facts.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    weekday = day_of_week(F.col("created_date")).alias("day_of_week")
    totals = facts.groupBy(weekday, "hour").agg(REQUESTS.total())
    return (
        filter_derived(totals, F.col("hour").isNotNull())
        .unionByName(slots, allowMissingColumns=True)
        .groupBy(
            "day_of_week",
            weekday_name(F.date_add(F.expr(_REFERENCE_SUNDAY), "day_of_week")).alias(
                "day_of_week_name"
            ),
            "hour",
        )
        .agg(coalesce_zero(F.sum("requests")).alias("requests"))
    )


def slot_spike_ratio(facts: DataFrame) -> DataFrame:
    """Compare each hour of the week with the mean volume of that hour on the other six days."""
    other_days_total = F.sum("requests").over(Window.partitionBy("hour")) - F.col(
        "requests"
    )
    return (
        day_hour_heatmap(facts)
        .select(
            "day_of_week",
            "hour",
            "requests",
            (other_days_total / 6).alias("comparable_mean"),
        )
        .withColumn("spike_ratio", safe_ratio("requests", "comparable_mean"))
    )


def peak_hours(facts: DataFrame) -> DataFrame:
    """Return the request count, share and volume rank for each of the 24 hours of the day."""
    return (
        day_hour_heatmap(facts)
        .groupBy("hour")
        .agg(F.sum("requests").alias("requests"))
        .withColumn(
            "share",
            safe_ratio("requests", F.sum("requests").over(Window.partitionBy())),
        )
        .withColumn(
            "volume_rank", F.dense_rank().over(Window.orderBy(F.desc("requests")))
        )
    )


def weekly_volume(
    facts: DataFrame, summer_months: Sequence[int] = SUMMER_MONTHS
) -> DataFrame:
    """Compare weekly request counts with the seasonal mean.

    Empty weeks between the first and last request in the calendar are filled with zero.
    """
    reported_week = F.col("reported_week")
    totals = facts.groupBy(
        week_start(F.col("calendar_date")).alias("reported_week")
    ).agg(REQUESTS.total())
    fill_end = F.coalesce(
        F.lead(reported_week).over(Window.orderBy(reported_week)) - 7, reported_week
    )
    week = F.col("week_start")
    return (
        filter_derived(totals, reported_week.isNotNull())
        .withColumn(
            "weeks", F.sequence(reported_week, fill_end, F.expr("INTERVAL 7 DAYS"))
        )
        .withColumn("week_start", F.explode("weeks"))
        .select(
            week,
            F.when(week == reported_week, F.col("requests"))
            .otherwise(0)
            .alias("requests"),
            F.month(week).isin(*summer_months).alias("is_summer"),
        )
        .withColumn(
            "season_mean", F.avg("requests").over(Window.partitionBy("is_summer"))
        )
        .withColumn("ratio_to_season", safe_ratio("requests", "season_mean"))
    )


def time_window_requests(
    facts: DataFrame,
    group_cols: Sequence[str] = (),
    window: PatrolWindow = PatrolWindow(),
) -> DataFrame:
    """Compute the count and share of each group's dated requests within the patrol window."""
    window_total = sum_where("request_count", in_patrol_window(window))
    return (
        filter_derived(facts, F.col("created_date").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.sum("request_count").alias("dated_requests"),
            window_total.alias("window_requests"),
        )
        .withColumn("window_share", safe_ratio("window_requests", "dated_requests"))
    )


def daily_volume_anomalies(
    facts: DataFrame, weeks: int = 8, threshold: float = 4.0
) -> DataFrame:
    """Score each ZIP's daily volume against the same weekday's mean over the preceding ``weeks``.

    The score is a z-score under a Poisson model. Adding one to the variance prevents the first
    request in a low-volume ZIP from being flagged as an anomaly.
    """
    day = F.col("created_date")
    lookback_window = (
        Window.partitionBy("zip_code", F.weekday(day))
        .orderBy(F.unix_date(day))
        .rangeBetween(-7 * weeks, -7)
    )
    expected = F.col("expected")
    totals = facts.groupBy("zip_code", day).agg(REQUESTS.total())
    return (
        filter_derived(totals, F.col("zip_code").isNotNull() & day.isNotNull())
        .withColumn(
            "expected", coalesce_zero(F.sum("requests").over(lookback_window)) / weeks
        )
        .withColumn("score", (F.col("requests") - expected) / F.sqrt(expected + 1))
        .withColumn("is_anomaly", F.col("score") >= threshold)
    )
