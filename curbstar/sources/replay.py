"""Replay archived input in its original format, for backfills and test runs."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.sources.csv_exports import NAME_MAPPING_FOLDER
from curbstar.sources.filesystem import Location, file_count
from curbstar.sources.scratch import scratch_folder
from curbstar.sources.tables import read_table, table_path


def restore_exports(lines_df: DataFrame, folder: str) -> None:
    """Write archived lines back as CSV exports into ``folder``, which must not exist yet.

    Each export becomes a folder of ordered part files, so large exports are written in parallel.
    The folder is named with a hash, because the export's name may be empty, too long or treated
    as hidden by Spark. A mapping to the original names is stored beside the exports for readers.
    """
    _write_parts(lines_df, folder)
    _write_name_mapping(lines_df, folder)


def land_exports(
    lines_df: DataFrame, landing_dir: str, num_batches: int
) -> Iterator[str]:
    """Land archived exports in ``landing_dir`` in up to ``num_batches`` batches, yielding each."""
    spark = lines_df.sparkSession
    staging_dir = Location(spark, f"{scratch_folder(spark)}/waves")
    batched_df = lines_df.withColumn(
        "wave", F.pmod(F.xxhash64("file_name"), num_batches)
    )
    _write_parts(batched_df, str(staging_dir), within=["wave"])
    _write_name_mapping(lines_df, landing_dir)
    for batch_name in sorted(
        name for name in staging_dir.names() if name.startswith("wave=")
    ):
        (staging_dir / batch_name).move_to(
            Location(spark, f"{landing_dir}/{batch_name}")
        )
        yield batch_name


def replay_table(
    spark: SparkSession, data_dir: str, name: str, arrival: str, batches: int = 3
) -> DataFrame:
    """Replay a whole table as a file stream of about ``batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise it is range-partitioned by
    ``arrival`` into a scratch copy first.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    num_files = file_count(df)
    if num_files < max(batches, 2):
        path = f"{scratch_folder(spark)}/{name}"
        num_files = batches * spark.sparkContext.defaultParallelism
        df.repartitionByRange(num_files, arrival).write.parquet(path)
        num_files = file_count(spark.read.schema(df.schema).parquet(path))
    files_per_batch = max(1, math.ceil(num_files / batches))
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def _write_parts(lines_df: DataFrame, folder: str, within: Sequence[str] = ()) -> None:
    """Write each export as ordered part files, nested under the partition columns ``within``."""
    (
        lines_df.repartitionByRange("file_name", "line_no")
        .withColumn("file_name", _hashed_file_name())
        .sortWithinPartitions(*within, "file_name", "line_no")
        .select(*within, "file_name", "line_text")
        .write.partitionBy(*within, "file_name")
        .text(folder, lineSep="\r\n")
    )


def _write_name_mapping(lines_df: DataFrame, folder: str) -> None:
    mapping_df = (
        lines_df.select("file_name").distinct().select(_hashed_file_name(), "file_name")
    )
    mapping_df.toDF("name", "real_name").write.parquet(
        f"{folder}/{NAME_MAPPING_FOLDER}"
    )


def _hashed_file_name() -> Column:
    return F.sha2("file_name", 256)
