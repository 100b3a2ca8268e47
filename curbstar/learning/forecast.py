"""Forecast weekly volume as each region's recent level times a shared seasonal index."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.ratios import safe_ratio, coalesce_zero
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.sources.scratch import checkpoint
from curbstar.sources.tables import create_small_df

_WEEKS_PER_YEAR = 52
_SMOOTHING_WEEKS = 2
_FIT_ITERATIONS = 50


def forecast_weekly_requests(
    facts: DataFrame,
    regions: Sequence[str],
    first_week: date,
    horizon_weeks: int = 26,
    level_weeks: int = 20,
) -> DataFrame:
    """Forecast weekly requests per region from ``first_week`` on, using only earlier reports.

    ``actual_requests`` is the observed count. ``naive_requests`` is the weekly mean over the
    preceding year, which :func:`forecast_error` uses as a baseline. Weeks with no reports in any
    region are treated as missing data and excluded from training.
    """
    week_no = F.col("week_no")
    week_start = F.date_add(F.lit(first_week), (week_no * 7).cast("int"))
    calendar_columns = {
        "week_start": week_start,
        "season_week": _season_week(week_start),
    }
    weekly = checkpoint(
        filter_derived(
            facts, F.col("region").isin(*regions) & F.isnotnull("created_date")
        )
        .groupBy(
            "region",
            F.floor(F.datediff("created_date", F.lit(first_week)) / 7).alias("week_no"),
        )
        .agg(REQUESTS.total())
    )
    history = (
        weekly.filter(week_no < 0)
        .groupBy(week_no)
        .agg(F.sum("requests").alias("requests"))
    )
    history = history.withColumns(calendar_columns)
    seasonality = F.broadcast(_fit_seasonal_index(history))
    seasonal_index = F.coalesce("seasonal_index", F.lit(1.0))

    def is_recent(weeks: int) -> Column:
        return week_no.between(-weeks, -1)

    recent_history = history.filter(is_recent(level_weeks)).join(
        seasonality, "season_week", "left"
    )
    region_totals = weekly.groupBy("region").agg(
        F.sum(F.when(is_recent(level_weeks), F.col("requests"))).alias(
            "recent_requests"
        ),
        F.sum(F.when(is_recent(_WEEKS_PER_YEAR), F.col("requests"))).alias(
            "year_requests"
        ),
    )
    level = safe_ratio(
        "recent_requests", recent_history.select(F.sum(seasonal_index)).scalar()
    )
    return (
        facts.sparkSession.range(horizon_weeks, numPartitions=1)
        .select(
            F.explode(F.lit(list(regions))).alias("region"),
            F.col("id").alias("week_no"),
        )
        .withColumns(calendar_columns)
        .join(seasonality, "season_week", "left")
        .join(region_totals, "region", "left")
        .join(weekly, ["region", "week_no"], "left")
        .select(
            "region",
            "week_start",
            coalesce_zero("requests").alias("actual_requests"),
            F.round(coalesce_zero(level * seasonal_index), 3).alias(
                "forecast_requests"
            ),
            (coalesce_zero("year_requests") / _WEEKS_PER_YEAR).alias("naive_requests"),
        )
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the naive baseline."""
    actual = F.col("actual_requests")
    return forecast.agg(
        F.avg(F.abs(F.col("forecast_requests") - actual)).alias("model_error"),
        F.avg(F.abs(F.col("naive_requests") - actual)).alias("naive_error"),
    )


def _season_week(day: Column) -> Column:
    return F.least(F.floor((F.dayofyear(day) - 1) / 7), F.lit(_WEEKS_PER_YEAR - 1))


def _fit_seasonal_index(history: DataFrame) -> DataFrame:
    """Fit a seasonal index for each of the 52 weeks: smoothed volume relative to yearly levels.

    Levels and indices are fitted alternately, so a partial year contributes only to its observed
    weeks and its level is not mistaken for seasonality. The fit uses 52 totals per calendar year.
    """
    grouped = history.groupBy(F.year("week_start"), "season_week")
    totals = grouped.agg(F.sum("requests"), F.count("*")).collect()
    years = sorted({row[0] for row in totals})
    requests, weeks = np.zeros((2, len(years), _WEEKS_PER_YEAR))
    for year, week, total, count in totals:
        requests[years.index(year), week], weeks[years.index(year), week] = total, count

    def smooth(values: np.ndarray) -> np.ndarray:
        shifts = range(-_SMOOTHING_WEEKS, _SMOOTHING_WEEKS + 1)
        return sum(np.roll(values, shift) for shift in shifts)

    seasonal_index = np.ones(_WEEKS_PER_YEAR)
    observed = smooth(requests.sum(axis=0))
    for _ in range(_FIT_ITERATIONS):
        levels = requests.sum(axis=1) / (weeks @ seasonal_index)
        np.divide(
            observed, smooth(levels @ weeks), out=seasonal_index, where=observed > 0
        )
    rows = list(enumerate(seasonal_index.tolist()))
    return create_small_df(
        history.sparkSession, rows, "season_week long, seasonal_index double"
    )
