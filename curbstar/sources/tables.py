"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one data directory."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar.schema import SOURCE_FIELDS

_SOURCE_COLUMNS = ", ".join(f"{field} string" for field in SOURCE_FIELDS)

TABLE_SCHEMAS = {
    "dumping_reports": f"row_no bigint, {_SOURCE_COLUMNS}",
    "report_updates": (
        f"update_id bigint, updated_at timestamp_ntz, published_at timestamp_ntz, {_SOURCE_COLUMNS}"
    ),
    "export_lines": "line_no bigint, file_name string, line_text string",
    "boundaries": (
        "boundary_id bigint, layer string, zone_id string,"
        " rings array<array<struct<lon: double, lat: double>>>"
    ),
    "material_classes": "dump_type string, violation_type string, type_category string",
    "site_classes": "location_type string, location_category string",
    "status_classes": "status string, status_category string, is_closed boolean",
    "channel_classes": "source_name string, source_category string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
