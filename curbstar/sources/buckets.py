"""Hash-bucketed Parquet datasets that Spark can join without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an
external table just long enough to plan a read or run a write. Dropping the table keeps the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KEY = "_key"


def bucket_id(num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row's key."""
    return F.pmod(F.hash(KEY), F.lit(num_buckets))


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write ``df`` to a new directory, bucketed and sorted by :data:`KEY`, one file per bucket."""
    writer = (
        df.repartition(num_buckets, KEY).write.bucketBy(num_buckets, KEY).sortBy(KEY)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Read a bucketed dataset written by :func:`write_buckets`."""
    with _temporary_table(spark) as table_name:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"curbstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
