"""Slicers: user-selected dashboard filters, one per attribute."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.operators.filtering import filter_derived

# Each attribute maps to one allowed value, a collection of them, or a predicate on its column.
# None selects the blank (null) member.
Slicers = Mapping[str, object]


def passes(slicers: Slicers) -> Column:
    """Return a predicate that is true for rows matching every slicer."""
    conditions = [
        _slicer_condition(attribute, allowed) for attribute, allowed in slicers.items()
    ]
    return reduce(and_, conditions) if conditions else F.lit(True)


def apply_slicers(facts: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter facts derived from raw reports to the rows that match every slicer."""
    return filter_derived(facts, passes(slicers))


def split_slicers(
    slicers: Slicers, attributes: Collection[str]
) -> tuple[Slicers, Slicers]:
    """Split ``slicers`` into those on ``attributes`` and the rest."""
    matched = {name: allowed for name, allowed in slicers.items() if name in attributes}
    return matched, {
        name: allowed for name, allowed in slicers.items() if name not in matched
    }


def _slicer_condition(attribute: str, allowed: object) -> Column:
    if isinstance(allowed, Column):
        return allowed
    is_collection = isinstance(allowed, Collection) and not isinstance(allowed, str)
    values = list(allowed) if is_collection else [allowed]
    is_allowed = F.col(attribute).isin([value for value in values if value is not None])
    return is_allowed | F.col(attribute).isNull() if None in values else is_allowed
