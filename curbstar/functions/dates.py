"""Wall-clock timestamps and calendar attributes, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstar.functions.text import strip

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_YEAR = r"(?!0000)\d{4}"
_US_DATE = rf"\d\d?+/\d\d?+/{_YEAR}"
_US_24_HOUR = rf"\A{_US_DATE} \d\d?+:\d\d\z"
_US_12_HOUR = rf"\A{_US_DATE} (?:0?[1-9]|1[012]):\d\d:\d\d [AP]M\z"
_ISO = rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_wall_clock(text: Column) -> Column:
    """Parse text as ``timestamp_ntz``, returning null for invalid input.

    Supported formats are ``M/d/yyyy H:mm``, ``M/d/yyyy h:mm:ss AM`` and ``yyyy-MM-dd HH:mm:ss``.
    The text is rearranged and cast because parsing with a datetime pattern would use the session
    time zone and shift times that fall in a daylight-saving gap.
    """
    stripped = strip(text)
    half_days = text.contains("PM").cast("int") - text.contains(" 12:").cast("int")
    am_pm_offset = half_days * F.expr("INTERVAL '12' HOUR")
    # The first branch is a fast path for the last: it skips stripping and matches nearly every row.
    return (
        F.when(text.rlike(_US_24_HOUR), _parse_us_timestamp(text))
        .when(stripped.rlike(_US_12_HOUR), _parse_us_timestamp(stripped) + am_pm_offset)
        .when(stripped.rlike(_ISO), stripped.try_cast("timestamp_ntz"))
        .when(stripped.rlike(_US_24_HOUR), _parse_us_timestamp(stripped))
    )


def wall_clock_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01, ignoring daylight saving."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def day_of_week(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(day: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(_WEEKDAYS), F.weekday(day))


def month_name(day: Column) -> Column:
    """Return the full English name of the month."""
    return F.date_format(day.cast("date"), "MMMM")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def _parse_us_timestamp(text: Column) -> Column:
    """Cast a well-formed ``M/d/yyyy`` date and time to ``timestamp_ntz``, ignoring AM/PM."""
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    year_and_time = F.substring_index(text, "/", -1)
    year = F.substring(year_and_time, 1, 4)
    time = F.substring(year_and_time, 5, len(" hh:mm:ss"))
    return F.concat(year, F.lit("-"), month_and_day, time).try_cast("timestamp_ntz")
