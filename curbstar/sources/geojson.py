"""Read boundary polygons from GeoJSON, the format ZIP areas and districts are published in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Coordinates are read as JSON text, because their nesting depends on the geometry's type.
_FEATURE = (
    "properties map<string, string>, geometry struct<type: string, coordinates: string>"
)
_POLYGON = "array<array<array<double>>>"


def read_boundaries(
    spark: SparkSession,
    path: str,
    layer: str,
    id_property: str,
    line_delimited: bool = False,
) -> DataFrame:
    """Read Polygon and MultiPolygon features as boundary table rows, one per polygon.

    ``id_property`` names the feature property that holds the zone ID. Features without it, or with
    another geometry type, are not zones and are dropped. Files are feature collections, or with
    ``line_delimited`` contain one feature per line, which makes large files splittable.
    """
    if line_delimited:
        features_df = spark.read.json(path, schema=_FEATURE, mode="FAILFAST")
    else:
        collections_df = spark.read.json(
            path,
            schema=f"features array<struct<{_FEATURE}>>",
            mode="FAILFAST",
            multiLine=True,
        )
        features_df = collections_df.select(F.inline("features"))

    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    polygons = F.when(
        geometry_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON))
    ).when(
        geometry_type == "MultiPolygon", F.from_json(coordinates, f"array<{_POLYGON}>")
    )
    rings = F.transform(
        "polygon",
        lambda ring: F.transform(
            ring, lambda xy: F.struct(xy[0].alias("lon"), xy[1].alias("lat"))
        ),
    )
    return (
        features_df.select(
            F.col("properties")[id_property].alias("zone_id"),
            F.explode(polygons).alias("polygon"),
        )
        .filter(F.isnotnull("zone_id"))
        .select(
            F.xxhash64(F.lit(layer), "zone_id", "polygon").alias("boundary_id"),
            F.lit(layer).alias("layer"),
            "zone_id",
            rings.alias("rings"),
        )
        .distinct()
    )
