"""Impute missing geography from boundary polygons and other reports at the same address."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.functions.keys import is_known_location
from curbstar.functions.ratios import safe_ratio
from curbstar.operators.filtering import derived_once, filter_derived
from curbstar.operators.lookup import broadcast_if_small, lookup
from curbstar.operators.ranking import most_frequent
from curbstar.operators.spatial import ZoneIndex
from curbstar.schema import UNKNOWN
from curbstar.sources.scratch import stage

GEOGRAPHY_LAYERS = ("zip", "district", "precinct")


def index_layer(boundaries: DataFrame, layer: str) -> ZoneIndex:
    """Build a spatial index for the ``zip``, ``district``, ``precinct`` or ``city`` layer.

    District IDs are integers, so district polygons with non-integer IDs are ignored.
    """
    polygons = boundaries.filter(F.col("layer") == layer)
    if layer == "district":
        polygons = polygons.filter(F.col("zone_id").try_cast("long").isNotNull())
    return ZoneIndex.build(polygons)


def index_layers(boundaries: DataFrame, *layers: str) -> dict[str, ZoneIndex]:
    """Build spatial indexes for several layers concurrently."""
    tasks = {layer: partial(index_layer, boundaries, layer) for layer in layers}
    return run_concurrently(boundaries.sparkSession, tasks)


def impute_zip(cleaned: DataFrame, zips: ZoneIndex) -> DataFrame:
    """Impute null ZIP codes from the containing ZIP polygon and add ``zip_source``."""
    return _impute_from_zones(
        cleaned, zips, "zip_code", F.col("zip_code").isNull(), "zip_source"
    )


def impute_district(cleaned: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Impute null council districts from the containing district and add ``district_source``."""
    is_missing = F.col("council_district").isNull()
    return _impute_from_zones(
        cleaned, districts, "council_district", is_missing, "district_source"
    )


def impute_precinct(cleaned: DataFrame, precincts: ZoneIndex) -> DataFrame:
    """Impute unknown precincts from the containing precinct and add ``precinct_source``."""
    is_missing = F.col("police_precinct") == UNKNOWN
    return _impute_from_zones(
        cleaned, precincts, "police_precinct", is_missing, "precinct_source"
    )


def impute_geography(cleaned: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Impute ZIP codes, council districts and precincts in one pass over the reports."""
    return impute_from_layers(cleaned, index_layers(boundaries, *GEOGRAPHY_LAYERS))


def impute_from_layers(
    cleaned: DataFrame, layers: Mapping[str, ZoneIndex]
) -> DataFrame:
    """Impute like :func:`impute_geography`, reusing prebuilt :data:`GEOGRAPHY_LAYERS` indexes."""
    return (
        cleaned.transform(impute_zip, layers["zip"])
        .transform(impute_district, layers["district"])
        .transform(impute_precinct, layers["precinct"])
    )


def with_city(reports: DataFrame, city_index: ZoneIndex) -> DataFrame:
    """Set ``city`` from coordinates only; null if they are missing or outside every city."""
    return city_index.locate(reports, "city").withColumn("city", F.array_min("city"))


def zip_completeness(imputed: DataFrame) -> DataFrame:
    """Return one row with the ZIP completeness ratio before and after :func:`impute_zip`."""
    total = F.count("*")
    return imputed.agg(
        total.alias("reports"),
        safe_ratio(F.count_if(F.col("zip_source") == "reported"), total).alias(
            "complete_before"
        ),
        safe_ratio(F.count("zip_code"), total).alias("complete_after"),
    )


def geocode_by_address(keyed: DataFrame) -> DataFrame:
    """Suggest a ``geo_key`` for each report without one, from geocoded reports at its address.

    Uses the most frequent key among those donor reports, breaking ties by the smallest key.
    ``donors`` counts all donor reports and ``agreeing_donors`` those with the suggested key.
    """
    has_coordinates = F.col("lat_tick").isNotNull()
    ungeocoded = stage(
        filter_derived(keyed, ~has_coordinates).select("row_no", "address_key")
    )
    lookup_keys = (
        ungeocoded.select("address_key")
        .filter(is_known_location(F.col("address_key")))
        .distinct()
    )
    suggestions = (
        filter_derived(keyed, has_coordinates)
        .transform(derived_once, "address_key")
        .groupBy("address_key", "geo_key")
        .count()
        .join(broadcast_if_small(lookup_keys), "address_key", "left_semi")
        .groupBy("address_key")
        .agg(
            most_frequent("count", "geo_key")["geo_key"].alias("suggested_geo_key"),
            F.sum("count").alias("donors"),
            F.max("count").alias("agreeing_donors"),
        )
    )
    geocoded = lookup(ungeocoded, stage(suggestions), ["address_key"])
    return geocoded.fillna(0, ["donors", "agreeing_donors"])


def _impute_from_zones(
    reports: DataFrame,
    zone_index: ZoneIndex,
    target_col: str,
    is_missing: Column,
    provenance_col: str,
) -> DataFrame:
    """Impute ``target_col`` where ``is_missing``, using the smallest zone ID if zones overlap."""
    zone_id = F.array_min("_zones").try_cast(reports.schema[target_col].dataType)
    provenance = (
        F.when(~is_missing, "reported")
        .when(
            F.col("latitude").isNull() | F.col("longitude").isNull(), "no_coordinates"
        )
        .when(zone_id.isNull(), "unmatched")
        .otherwise("imputed")
    )
    return (
        zone_index.locate(reports, "_zones", wanted=is_missing)
        .withColumns(
            {target_col: F.coalesce(zone_id, target_col), provenance_col: provenance}
        )
        .drop("_zones")
    )
