"""Time intelligence measures: year to date and same period last year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import change_ratio
from curbstar.models.calendar import (
    calendar_attributes,
    build_calendar_dimension,
    in_calendar,
)
from curbstar.models.measures import REQUESTS
from curbstar.models.slicers import Slicers, passes, split_slicers
from curbstar.operators.filtering import derived_once, filter_derived
from curbstar.settings import Calendar

PERIODS = ("month", "quarter", "year")


def daily_requests(facts: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Return the calendar dimension with daily ``requests``, null on days with no reports."""
    calendar_df = build_calendar_dimension(facts.sparkSession, calendar)
    totals = facts.groupBy("calendar_date").agg(REQUESTS.total())
    return calendar_df.join(
        derived_once(totals, "calendar_date"), "calendar_date", "left"
    )


def daily_year_to_date(
    facts: DataFrame, by: Sequence[str] = (), calendar: Calendar = Calendar()
) -> DataFrame:
    """Compute ``requests`` and ``requests_ytd`` per ``by`` group for every calendar day.

    The running total is null until the group's first report of a year, then carries forward over
    days with no reports. Each date with reports generates the missing dates after it, so a group
    never has more rows than the calendar.
    """
    day = F.col("calendar_date")
    date_window = Window.partitionBy(*by).orderBy(day)
    is_first_row = F.row_number().over(date_window) == 1
    date_ranges = facts.groupBy(*by, day).agg(REQUESTS.total())
    date_ranges = date_ranges.withColumns(
        {
            "_from": F.when(is_first_row, calendar.first_day).otherwise(day),
            "_to": F.coalesce(
                F.lead(day).over(date_window) - 1, F.lit(calendar.last_day)
            ),
        }
    )
    gap_filled_df = (
        date_ranges.filter("_from <= _to")
        .withColumn("_day", F.explode(F.sequence("_from", "_to")))
        .select(
            *by,
            F.col("_day").alias("calendar_date"),
            F.when(F.col("_day") == day, F.col("requests")).alias("requests"),
        )
    )
    ytd_window = Window.partitionBy(*by, F.year(day)).orderBy(day)
    return gap_filled_df.withColumn("requests_ytd", F.sum("requests").over(ytd_window))


def year_to_date(
    facts: DataFrame,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compute ``requests_ytd`` per ``by`` group under ``slicers``, omitting empty groups.

    Date slicers and date groupings only determine the end date; the count always starts on
    1 January of that year. All other slicers filter the reports.
    """
    date_slicers, fact_slicers = split_slicers(slicers or {}, calendar_attributes())
    date_cols = [name for name in by if name in calendar_attributes()]
    group_cols = [name for name in by if name not in date_cols]
    end_dates = (
        build_calendar_dimension(facts.sparkSession, calendar)
        .filter(passes(date_slicers))
        .groupBy(date_cols)
        .agg(F.max("calendar_date").alias("_last_day"))
    )
    return (
        daily_year_to_date(facts.filter(passes(fact_slicers)), group_cols, calendar)
        .withColumnRenamed("calendar_date", "_last_day")
        .join(F.broadcast(end_dates), "_last_day")
        .filter(F.col("requests_ytd").isNotNull())
        .select(*by, "requests_ytd")
    )


def same_period_last_year(
    facts: DataFrame,
    by: Sequence[str] = (),
    period: str = "month",
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Compare each month, quarter or year with the prior year's, where either has reports."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}")
    start = f"{period}_start"
    totals = facts.groupBy(*by, F.trunc("calendar_date", period).alias(start)).agg(
        REQUESTS.total()
    )
    month_offset = F.col("_months")
    requests = F.col("requests")
    return (
        totals.withColumn("_months", F.explode(F.lit([0, 12])))
        .withColumn(start, F.add_months(start, month_offset))
        .transform(filter_derived, in_calendar(F.col(start), calendar))
        .groupBy(*by, start)
        .agg(
            F.sum(F.when(month_offset == 0, requests)).alias("requests"),
            F.sum(F.when(month_offset == 12, requests)).alias("prior_year_requests"),
        )
        .withColumn("change_ratio", change_ratio("prior_year_requests", "requests"))
    )
