"""Dashboard measures: report counts that can be evaluated with any grouping and slicers.

A measure with no matching reports is null, not zero. A measure's own filter overrides a slicer on
the same attribute while other slicers still apply, so "requests in the baseline year" ignores a
year slicer but respects a month slicer.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import change_ratio, safe_ratio
from curbstar.models.slicers import Slicers, passes, split_slicers
from curbstar.settings import Comparison


@dataclass(frozen=True)
class Measure:
    """A count of the reports that match ``filters``."""

    name: str
    filters: Slicers = field(default_factory=dict)

    def total(self, slicers: Slicers | None = None) -> Column:
        """Return the aggregate expression, aliased to the measure's name."""
        conditions = {**(slicers or {}), **self.filters}
        count = F.col("request_count")
        return F.sum(F.when(passes(conditions), count) if conditions else count).alias(
            self.name
        )

    def within(self, other: "Measure", name: str) -> "Measure":
        """Combine both measures' filters, with this measure's taking precedence on conflict."""
        return Measure(name, {**other.filters, **self.filters})


REQUESTS = Measure("requests")
TOTAL_REQUESTS = Measure("total_requests")
BULK_REQUESTS = Measure("bulk_requests", {"violation_type": "Bulk Items"})
HAZMAT_REQUESTS = Measure("hazmat_requests", {"type_category": "Hazardous"})

# Closed duplicates count as closed. Open duplicates and unmapped statuses are in neither measure.
CLOSED_REQUESTS = Measure("closed_requests", {"is_closed": True})
OPEN_BACKLOG = Measure("open_backlog", {"status_category": "Open"})


def year_measures(comparison: Comparison = Comparison()) -> tuple[Measure, Measure]:
    """Return the report count measures for the baseline and comparison years."""
    return (
        Measure("baseline_requests", {"year": comparison.baseline_year}),
        Measure("comparison_requests", {"year": comparison.comparison_year}),
    )


def change_between_years(comparison: Comparison = Comparison()) -> list[Column]:
    """Return the ``baseline_requests``, ``comparison_requests`` and ``change_ratio`` aggregates."""
    before, after = (measure.total() for measure in year_measures(comparison))
    return [before, after, change_ratio(before, after).alias("change_ratio")]


def has_baseline(comparison: Comparison = Comparison()) -> Column:
    """Return whether a group's ``baseline_requests`` meets the minimum for ranking its change."""
    return F.col("baseline_requests") >= comparison.min_baseline


def share_of_requests(measure: Measure, name: str) -> Column:
    """Return an aggregate for the fraction of a group's reports that match ``measure``."""
    return F.coalesce(safe_ratio(measure.total(), REQUESTS.total()), F.lit(0.0)).alias(
        name
    )


def closure_rate() -> Column:
    """Return an aggregate for the fraction of reports that are closed."""
    return share_of_requests(CLOSED_REQUESTS, "closure_rate")


def evaluate_measures(
    facts: DataFrame,
    measures: Sequence[Measure],
    group_cols: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Aggregate all ``measures`` by ``group_cols`` in a single pass over the facts.

    Every group that has facts gets a row, unless a slicer on a grouping column filters it out.
    A measure's filters override the grouping just as they override slicers: a measure that filters
    on the year has the same value in every year's row.
    """
    group_slicers, fact_slicers = split_slicers(slicers or {}, group_cols)
    totals_df = facts.groupBy(*group_cols).agg(
        *(measure.total(fact_slicers) for measure in measures)
    )
    for measure in measures:
        partition_cols = [
            attribute for attribute in group_cols if attribute not in measure.filters
        ]
        if len(partition_cols) < len(group_cols):
            window_total = F.sum(measure.name).over(Window.partitionBy(*partition_cols))
            totals_df = totals_df.withColumn(measure.name, window_total)
    return totals_df.filter(passes(group_slicers)) if group_slicers else totals_df
