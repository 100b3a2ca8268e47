"""Request lifecycle reports built from the portal's change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.dates import SECONDS_PER_DAY, wall_clock_seconds
from curbstar.functions.ratios import coalesce_zero
from curbstar.operators.filtering import filter_derived
from curbstar.operators.numbering import BLOCK, POSITION, with_sorted_blocks
from curbstar.schema import CHANGE_ORDER


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from cleaned updates, with one row per request status interval.

    One request's updates may span many tasks. They are split into sorted blocks, runs of the same
    status are found within each block, and runs that continue across block boundaries are merged.
    """
    changes = (
        filter_derived(updates, F.col("request_id").isNotNull())
        .select("request_id", *CHANGE_ORDER, "status")
        .distinct()
    )
    runs = _runs_in_blocks(with_sorted_blocks(changes, ["request_id", *CHANGE_ORDER]))
    interval_no = F.col("run_no") + coalesce_zero("earlier_spells")
    # Emit each run twice: once for its own interval and once to set the previous one's valid_to.
    is_own_interval = F.col("step_back") == 0
    return (
        runs.join(F.broadcast(_block_run_offsets(runs)), ["request_id", BLOCK], "left")
        .withColumn("step_back", F.explode(F.lit([0, 1])))
        .withColumn("spell_no", (interval_no - F.col("step_back")).cast("int"))
        .filter(F.col("spell_no") > 0)
        .groupBy("request_id", "spell_no")
        .agg(
            F.min(F.when(is_own_interval, F.col("status"))).alias("status"),
            F.min(F.when(is_own_interval, F.col("began"))).alias("valid_from"),
            F.min(F.when(~is_own_interval, F.col("began"))).alias("valid_to"),
            F.bool_and(is_own_interval).alias("is_current"),
            F.sum(F.when(is_own_interval, F.col("updates"))).alias("updates"),
        )
    )


def resolution_times(
    states: DataFrame, group_cols: Sequence[str], target_days: int = 10
) -> DataFrame:
    """Compute time-to-close metrics, grouping requests by their latest ``group_cols`` values.

    ``states`` holds the change feed's updates as facts with status classes. Resolution time runs
    from creation to the first closed state. A request counts as reopened if a later state is not
    closed. Requests whose creation time is null or after that closure are excluded from the
    duration metrics.
    """
    version = F.struct(*CHANGE_ORDER)
    is_closed = F.col("is_closed")
    requests = (
        filter_derived(states, F.isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            F.max_by(F.struct(*group_cols, "created_ts"), version).alias("now"),
            F.min(F.when(is_closed, version)).alias("first_closed"),
            F.max(F.when(~is_closed, version)).alias("last_unclosed"),
        )
        .select("*", "now.*")
    )
    closed_at = wall_clock_seconds(F.col("first_closed.updated_at"))
    seconds_to_close = closed_at - wall_clock_seconds(F.col("created_ts"))
    valid_seconds = F.when(seconds_to_close >= 0, seconds_to_close)
    return requests.groupBy(*group_cols).agg(
        F.count("*").alias("requests"),
        F.count("first_closed").alias("closed_requests"),
        F.count_if(F.col("last_unclosed") > F.col("first_closed")).alias(
            "reopened_requests"
        ),
        (F.avg(valid_seconds) / SECONDS_PER_DAY).alias("mean_days_to_close"),
        F.avg((valid_seconds <= target_days * SECONDS_PER_DAY).cast("int")).alias(
            "on_time_share"
        ),
    )


def _runs_in_blocks(changes: DataFrame) -> DataFrame:
    window = Window.partitionBy("request_id", BLOCK).orderBy(POSITION)
    status_changed = ~F.col("status").eqNullSafe(F.lag("status").over(window))
    return (
        changes.withColumn("changed", status_changed)
        .withColumn("run_no", F.count_if("changed").over(window))
        .groupBy("request_id", BLOCK, "run_no", "status")
        .agg(F.min("updated_at").alias("began"), F.count("*").alias("updates"))
    )


def _block_run_offsets(runs: DataFrame) -> DataFrame:
    """Return run number offsets for requests that span blocks, with at most one row per block."""
    blocks = runs.groupBy("request_id", BLOCK).agg(
        F.max("run_no").alias("runs"),
        F.min_by("status", "run_no").alias("first_status"),
        F.max_by("status", "run_no").alias("last_status"),
    )
    window = Window.partitionBy("request_id").orderBy(BLOCK)
    is_continuation = F.col("first_status") == F.lag("last_status").over(window)
    offset = (
        F.sum("runs").over(window)
        - F.col("runs")
        - F.count_if("continues").over(window)
    )
    return (
        blocks.withColumn("continues", is_continuation)
        .select("request_id", BLOCK, offset.alias("earlier_spells"))
        .filter(F.col("earlier_spells") > 0)
    )
