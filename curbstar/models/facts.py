"""Cleaned reports seen as the dashboard model's flattened fact, without building the model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.models.calendar import with_calendar
from curbstar.preparation.keying import with_keys
from curbstar.settings import Calendar

# Source fields that the dashboard model knows under another name.
MODEL_COLUMN_RENAMES = {
    "police_precinct": "region",
    "dumping_description": "dump_type",
    "violation_located_at": "location_type",
    "method_received": "source_name",
}


def build_report_facts(
    cleaned: DataFrame, calendar: Calendar = Calendar()
) -> DataFrame:
    """One fact per report, with a ``request_count`` of 1, its keys and its calendar attributes.

    Nothing is joined or shuffled, and attributes that a query does not use cost nothing. Class
    columns come from :mod:`curbstar.models.classes`.
    """
    return (
        with_keys(cleaned)
        .withColumnsRenamed(MODEL_COLUMN_RENAMES)
        .withColumn("request_count", F.lit(1).cast("long"))
        .transform(with_calendar, calendar)
    )
