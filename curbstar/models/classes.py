"""Classification of reported labels using analyst-maintained lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbstar.operators.lookup import lookup

OTHER = "Other"


@dataclass(frozen=True)
class Classification:
    """A lookup ``table``, its exact-match join key ``label``, and defaults for unmatched labels."""

    table: str
    label: str
    unlisted: Mapping[str, str | bool]

    def attach(self, df: DataFrame, classes_df: DataFrame) -> DataFrame:
        """Add the class columns to every row of ``df``."""
        lookup_df = classes_df.select(self.label, *self.unlisted)
        return lookup(df, lookup_df, [self.label]).fillna(dict(self.unlisted))


MATERIALS = Classification(
    "material_classes", "dump_type", {"violation_type": OTHER, "type_category": OTHER}
)
SITES = Classification("site_classes", "location_type", {"location_category": OTHER})
STATUSES = Classification(
    "status_classes", "status", {"status_category": OTHER, "is_closed": False}
)
CHANNELS = Classification("channel_classes", "source_name", {"source_category": OTHER})

CLASSIFICATIONS = (MATERIALS, SITES, STATUSES, CHANNELS)
