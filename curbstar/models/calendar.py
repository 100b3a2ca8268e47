"""The contiguous calendar dimension used for time intelligence."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.functions.dates import day_of_week, month_name, weekday_name
from curbstar.settings import Calendar


@cache
def calendar_attributes() -> dict[str, Column]:
    """Return the expression for each calendar attribute, derived from ``calendar_date``."""
    date_col = F.col("calendar_date")
    year_month = F.year(date_col) * 100 + F.month(date_col)
    return {
        "calendar_date": date_col,
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "month_name": month_name(date_col),
        "month_short": F.date_format(date_col, "MMM"),
        "day": F.dayofmonth(date_col),
        "day_of_week": day_of_week(date_col),
        "day_of_week_name": weekday_name(date_col),
        "is_weekend": day_of_week(date_col) >= 6,
        "week_of_year": F.weekofyear(date_col),
        "day_of_year": F.dayofyear(date_col),
        "year_month": F.date_format(date_col, "yyyy-MM"),
        "year_month_num": year_month,
        "quarter_name": F.date_format(date_col, "'Q'Q yyyy"),
        "date_key": year_month * 100 + F.dayofmonth(date_col),
    }


def build_calendar_dimension(
    spark: SparkSession, calendar: Calendar = Calendar()
) -> DataFrame:
    """Build one row per date in the calendar range, including dates with no reports."""
    num_days = (calendar.last_day - calendar.first_day).days + 1
    date_col = F.date_add(F.lit(calendar.first_day), F.col("id").cast("int"))
    return (
        spark.range(num_days, numPartitions=1)
        .select(date_col.alias("calendar_date"))
        .withColumns(calendar_attributes())
    )


def in_calendar(date_col: Column, calendar: Calendar = Calendar()) -> Column:
    """Return whether the date falls within the calendar range."""
    return date_col.between(calendar.first_day, calendar.last_day)


def with_calendar(facts: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Add calendar attributes for ``created_date``; null if out of range, as in a left join."""
    date_col = F.col("created_date")
    return facts.withColumn(
        "calendar_date", F.when(in_calendar(date_col, calendar), date_col)
    ).withColumns(calendar_attributes())
