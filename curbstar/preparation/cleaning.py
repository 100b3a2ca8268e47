"""Cleaning raw reports. No row is ever removed: a value that cannot be read becomes null."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.codegen import isolate_codegen
from curbstar.functions.dates import parse_wall_clock, weekday_name
from curbstar.functions.numbers import (
    mask_zero_coordinates,
    parse_number,
    parse_whole_number,
)
from curbstar.functions.text import extract_zip5, standardize_text
from curbstar.schema import (
    LABEL_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    SOURCE_HEADERS,
    UNKNOWN,
    MissingColumnsError,
)

# Fields that are not listed here are plain text.
_FIELD_PARSERS = {
    "created_date": parse_wall_clock,
    "x_value": parse_number,
    "y_value": parse_number,
    "latitude": parse_number,
    "longitude": parse_number,
    "zip_code": extract_zip5,
    "council_district": parse_whole_number,
}

# More than three quarters of the reports leave the neighbourhood blank.
SPARSE_FIELDS = ("community_area",)


def conform_columns(
    table: DataFrame, headers: Mapping[str, str] = SOURCE_HEADERS
) -> DataFrame:
    """Give a table from any source the sixteen source fields, as text.

    Columns may be named by field or by CSV header. Absent optional fields become null and other
    columns are kept. One error names all the required fields that are absent.
    """
    named = table.withColumnsRenamed(
        {header: field for field, header in headers.items()}
    )
    present = set(named.columns)
    missing = [field for field in REQUIRED_FIELDS if field not in present]
    if missing:
        raise MissingColumnsError(f"required columns are missing: {', '.join(missing)}")
    return named.withColumns(
        {
            field: (F.col(field) if field in present else F.lit(None)).cast("string")
            for field in SOURCE_FIELDS
        }
    )


def clean_reports(
    raw: DataFrame, fill_labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Type and standardise the source fields and add the parts of the filing time.

    Missing labels become ``Unknown`` unless ``fill_labels`` names another label for the field.
    Other columns pass through. This is only projections, so it works on streams, needs no
    shuffle, and a query pays just for the fields it goes on to use.
    """
    labels = {**dict.fromkeys(LABEL_FIELDS, UNKNOWN), **(fill_labels or {})}
    return (
        raw.withColumns(_typed_fields())
        .withColumnRenamed("created_date", "created_ts")
        .drop(*SPARSE_FIELDS)
        .fillna(labels)
        .withColumns(_derived_columns())
    )


def cleaned_name(field: str) -> str:
    """The column that holds a source field after cleaning."""
    return "created_ts" if field == "created_date" else field


@cache
def _typed_fields() -> dict[str, Column]:
    return {
        field: isolate_codegen(
            _FIELD_PARSERS.get(field, standardize_text)(F.col(field))
        )
        for field in SOURCE_FIELDS
    }


@cache
def _derived_columns() -> dict[str, Column]:
    latitude, longitude = mask_zero_coordinates(F.col("latitude"), F.col("longitude"))
    created = F.col("created_ts")
    return {
        "latitude": latitude,
        "longitude": longitude,
        "year": F.year(created),
        "month": F.month(created),
        "day": F.dayofmonth(created),
        "weekday": weekday_name(created),
        "hour": F.hour(created),
    }
