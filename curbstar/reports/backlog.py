"""Daily snapshots of the open request backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.models.measures import OPEN_BACKLOG
from curbstar.models.slicers import passes
from curbstar.operators.filtering import filter_derived
from curbstar.schema import CHANGE_ORDER
from curbstar.settings import Calendar
from curbstar.sources.scratch import stage


def backlog_history(states: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Return each region's end-of-day backlog, inflow and outflow for every day of the change feed.

    ``states`` holds classified facts: exported rows with a ``row_no`` and updates with a timestamp
    and id. They are first deduplicated to one row per request and day, which bounds each window by
    the calendar length. Days on which a region has no backlog and no outflow are omitted.
    """
    updated_on = F.col("updated_at").cast("date")
    day = F.col("day")
    before_calendar = F.lit(calendar.first_day - timedelta(days=1))
    open_region = F.when(passes(OPEN_BACKLOG.filters), F.col("region"))
    sort_key = F.struct(*CHANGE_ORDER, F.bitwise_not("row_no"))
    daily = stage(
        filter_derived(states, F.isnotnull("request_id"))
        .groupBy("request_id", F.greatest(updated_on, before_calendar).alias("day"))
        .agg(
            F.max_by(open_region, sort_key).alias("now"),
            F.max(updated_on).alias("updated_on"),
        )
    )
    start_date, end_date = daily.agg(F.min("updated_on"), F.max("updated_on")).first()
    start_date = F.lit(max(start_date or calendar.last_day, calendar.first_day))
    end_date = F.lit(min(end_date or calendar.first_day, calendar.last_day))

    transitions = (
        daily.withColumn(
            "before", F.lag("now").over(Window.partitionBy("request_id").orderBy(day))
        )
        .filter(~F.col("now").eqNullSafe(F.col("before")))
        .select(day, F.posexplode(F.array("now", "before")).alias("leaves", "region"))
        .filter(F.isnotnull("region"))
        .groupBy("region", day)
        .agg(F.sum(1 - F.col("leaves")).alias("entered"), F.sum("leaves").alias("left"))
    )
    region_window = Window.partitionBy("region").orderBy(day)
    intervals = transitions.withColumns(
        {
            "open_backlog": F.sum(F.col("entered") - F.col("left")).over(region_window),
            "since": F.greatest(day, start_date),
            "until": F.least(F.lead(day).over(region_window) - 1, end_date),
        }
    )
    snapshot_dates = F.when(
        F.col("since") <= F.col("until"), F.sequence("since", "until")
    )
    flow_columns = [
        F.when(F.col("snapshot_date") == day, F.col(name))
        .otherwise(0)
        .alias(f"{name}_requests")
        for name in ("entered", "left")
    ]
    snapshots = intervals.withColumn("snapshot_date", F.explode(snapshot_dates))
    history = snapshots.select("region", "snapshot_date", "open_backlog", *flow_columns)
    return history.filter("open_backlog > 0 OR left_requests > 0")
