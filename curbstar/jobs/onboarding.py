"""Set up a data folder from a portal's CSV exports and GeoJSON boundaries."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.jobs.star_export import log_rejections
from curbstar.operators.lookup import lookup
from curbstar.operators.numbering import with_row_numbers
from curbstar.schema import SOURCE_FIELDS, SOURCE_HEADERS
from curbstar.sources.csv_exports import read_exports
from curbstar.sources.filesystem import Location
from curbstar.sources.quoted_csv import read_multiline_export
from curbstar.sources.scratch import stage
from curbstar.sources.tables import TABLE_SCHEMAS, create_small_df, table_path

# Seed mappings from common labels to classes, for analysts to edit. Unlisted labels map to "Other".
DEFAULT_CLASSES = {
    "material_classes": [
        ("Garbage", "General", "General"),
        ("Litter", "General", "General"),
        ("Yard Waste", "General", "General"),
        ("Construction Debris", "General", "General"),
        ("Furniture", "Bulk Items", "Bulk"),
        ("Appliances", "Bulk Items", "Bulk"),
        ("Tires", "Bulk Items", "Bulk"),
        ("Needles", "Hazardous", "Hazardous"),
        ("Hazardous Materials", "Hazardous", "Hazardous"),
    ],
    "site_classes": [
        ("Sidewalk", "ROW"),
        ("Alley", "ROW"),
        ("Right of Way", "ROW"),
        ("Planting Strip", "ROW"),
        ("Median", "ROW"),
        ("City Park", "Public"),
        ("Greenbelt", "Public"),
        ("Private Property", "Private"),
        ("Vacant Lot", "Private"),
    ],
    "status_classes": [
        ("Open", "Open", False),
        ("Reported", "Open", False),
        ("Closed", "Closed", True),
        ("Duplicate (Open)", "Duplicate", False),
        ("Duplicate (Closed)", "Duplicate", True),
    ],
    "channel_classes": [
        ("Mobile App", "Digital"),
        ("Web", "Digital"),
        ("Call Center", "Phone"),
        ("Phone", "Phone"),
    ],
}

# Number of low bits of row_no that hold the record number. The high bits hold the file index.
_RECORD_BITS = 39


def create_data_folder(
    spark: SparkSession,
    input_path: str,
    data_dir: str,
    layers: Sequence[DataFrame] = (),
    headers: Mapping[str, str] = SOURCE_HEADERS,
    multiline: bool = False,
) -> None:
    """Write the input tables for the model, page and refresh jobs.

    ``layers`` are boundary tables; if none are given, no geography is imputed. The change feed
    starts empty. The reports table must not already exist, and other existing tables are left
    unchanged. Set ``multiline`` for well-formed files whose fields contain line breaks.
    """
    reports_path = table_path(data_dir, "dumping_reports")
    if Location(spark, reports_path).exists():
        raise FileExistsError(f"{reports_path} exists already")
    read_records = read_multiline_export if multiline else _read_valid_records
    records = read_records(spark, input_path, headers)

    def build_table(name: str, rows: Sequence[tuple] = ()) -> DataFrame:
        return create_small_df(spark, rows, TABLE_SCHEMAS[name])

    tables = {
        "dumping_reports": _add_row_numbers(records),
        "report_updates": build_table("report_updates"),
        "boundaries": reduce(
            lambda a, b: a.unionByName(b), layers, build_table("boundaries")
        ),
        **{
            name: build_table(name, rows).coalesce(1)
            for name, rows in DEFAULT_CLASSES.items()
        },
    }
    paths = {name: table_path(data_dir, name) for name in tables}
    missing = [name for name in tables if not Location(spark, paths[name]).exists()]
    run_concurrently(
        spark,
        {name: partial(tables[name].write.parquet, paths[name]) for name in missing},
    )


def _read_valid_records(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    exports = read_exports(spark, path, headers)
    exports.require_usable_file()
    exports = replace(exports, lines=stage(exports.lines))
    log_rejections(exports.files, exports.quarantine)
    return exports.records


def _add_row_numbers(records: DataFrame) -> DataFrame:
    """Add a non-consecutive ``row_no``, ordered by file name and record number."""
    files = with_row_numbers(
        records.select("file_name").distinct(), ["file_name"], "file_no"
    )
    row_no = F.shiftleft(F.col("file_no") - 1, _RECORD_BITS) + F.col("record_no")
    with_file_no = lookup(records, stage(files), ["file_name"])
    return with_file_no.select(row_no.alias("row_no"), *SOURCE_FIELDS)
