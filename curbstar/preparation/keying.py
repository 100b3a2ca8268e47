"""Add the natural keys that join reports to the date, location and category dimensions."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.codegen import isolate_codegen
from curbstar.functions.keys import address_key, category_key, coordinate_tick, geo_key


def with_keys(cleaned: DataFrame) -> DataFrame:
    """Add ``created_date``, ``category_key`` and ``location_key`` to cleaned reports.

    The location key is the ``geo_key`` of the snapped coordinates (``lat_tick``, ``lon_tick``),
    falling back to ``address_key`` if a coordinate is missing. These four columns are also added.
    """
    for columns in _key_steps():
        cleaned = cleaned.withColumns(columns)
    return cleaned


@cache
def _key_steps() -> tuple[dict[str, Column], ...]:
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    address = address_key(F.col("location"))
    site = F.col("violation_located_at")
    material = F.col("dumping_description")
    steps = (
        {
            "created_date": F.col("created_ts").cast("date"),
            "category_key": category_key(site, material),
            "lat_tick": F.when(longitude.isNotNull(), coordinate_tick(latitude)),
            "lon_tick": F.when(latitude.isNotNull(), coordinate_tick(longitude)),
        },
        {"geo_key": geo_key(F.col("lat_tick"), F.col("lon_tick"))},
        {"address_key": address, "location_key": F.coalesce("geo_key", address)},
    )
    return tuple(
        {name: isolate_codegen(expr) for name, expr in step.items()} for step in steps
    )
