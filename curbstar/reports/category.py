"""Reports by dumped material, site type and intake channel.

Labels are free text, so nothing here assumes low cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import change_ratio, safe_ratio
from curbstar.models.measures import REQUESTS, evaluate_measures, year_measures
from curbstar.operators.filtering import filter_derived
from curbstar.operators.ranking import grand_total, with_volume_rank
from curbstar.settings import Comparison
from curbstar.sources.scratch import checkpoint


def category_ranking(facts: DataFrame) -> DataFrame:
    """Rank materials by volume, with their category and share of all reports."""
    totals = checkpoint(
        facts.groupBy("dump_type", "type_category").agg(REQUESTS.total())
    )
    share = safe_ratio("requests", grand_total(totals, "requests")).alias("share")
    return with_volume_rank(totals, "requests").select(
        *totals.columns, share, "volume_rank"
    )


def category_counter_trend(
    facts: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Compute the change per material and violation type, flagged if against the overall trend."""
    materials = checkpoint(
        evaluate_measures(
            facts, year_measures(comparison), ["dump_type", "violation_type"]
        )
    )
    count_columns = ["baseline_requests", "comparison_requests"]
    before, after = (F.sum(name).alias(name) for name in count_columns)
    levels = [
        F.col("dump_type").alias("material"),
        F.col("violation_type").alias("type"),
    ]
    is_against_trend = F.signum("change_ratio") * F.signum("overall_change") < 0
    return (
        materials.unpivot(count_columns, levels, "level", "label")
        .groupBy("level", "label")
        .agg(before, after, change_ratio(before, after).alias("change_ratio"))
        .withColumn(
            "overall_change", materials.select(change_ratio(before, after)).scalar()
        )
        .withColumn("against_trend", is_against_trend.eqNullSafe(True))
    )


def top_site_per_region(facts: DataFrame) -> DataFrame:
    """Return each region's most reported site type, including ties, with its regional share."""
    sites = checkpoint(facts.groupBy("region", "location_type").agg(REQUESTS.total()))
    region_max = sites.groupBy("region").agg(
        F.max("requests").alias("requests"),
        safe_ratio(F.max("requests"), F.sum("requests")).alias("share"),
    )
    return sites.join(region_max, ["region", "requests"]).select(
        *sites.columns, "share"
    )


def channel_shift(facts: DataFrame, period_columns: Sequence[str] = ()) -> DataFrame:
    """Return each intake category's share per calendar year, along with its prior-year share.

    ``period_columns`` names finer-grained periods to compare, such as ``["quarter"]``.
    """
    period_total = F.sum("requests").over(Window.partitionBy("year", *period_columns))
    period_window = Window.partitionBy("source_category", *period_columns)
    prior_year_window = period_window.orderBy("year").rangeBetween(-1, -1)
    return (
        filter_derived(facts, F.col("year").isNotNull())
        .groupBy("year", *period_columns, "source_category")
        .agg(REQUESTS.total())
        .withColumn("share", safe_ratio("requests", period_total))
        .withColumn("prior_year_share", F.max("share").over(prior_year_window))
    )
