"""Read exports whose quoted fields contain line breaks, while keeping the files splittable.

A line starts a record if an even number of quotes precedes it in its file. Each chunk of the scan
counts its records for both cases, starting inside quotes or not, and only those counts are sorted
in file order to decide which case applies. Only the lines of multiline records are shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstar.operators.filtering import derived_once
from curbstar.operators.lookup import lookup
from curbstar.schema import SOURCE_FIELDS, SOURCE_HEADERS, MissingColumnsError
from curbstar.sources import csv_exports
from curbstar.sources.scratch import stage

_CHUNK_KEYS = ["path", "offset"]


def read_multiline_export(
    spark: SparkSession, path: str, headers: Mapping[str, str] = SOURCE_HEADERS
) -> DataFrame:
    """Read CSV records with their ``file_name`` and a ``record_no`` that runs across all files.

    When records may span lines, a malformed line looks the same as a multiline record. So an
    unclosed quote, an extra field or a missing column raises an error instead of being quarantined.
    """
    if hidden_names := csv_exports.list_hidden_exports(spark, path):
        raise MissingColumnsError(
            f"{hidden_names[0]} lacks {csv_exports.VISIBLE_NAME_PLACEHOLDER}"
        )
    records_df = _assemble_records(
        spark.read.options(**csv_exports.TEXT_OPTIONS).text(path)
    )
    headers_df = records_df.filter("is_header").select(
        "path", F.col("text").alias("header")
    )
    layouts_df = stage(
        csv_exports.with_layout(headers_df.withColumn("file_lines", F.lit(1)), headers)
    )
    if rejected_file := layouts_df.filter("NOT accepted").first():
        raise MissingColumnsError(
            f"{rejected_file.path} lacks {rejected_file.missing_required}"
        )

    error_message = F.format_string(
        "record %d has surplus fields, in %s", "record_no", "path"
    )
    field_count_check = F.when(
        F.size("fields") > F.col("width"), F.raise_error(error_message)
    )
    return (
        lookup(records_df.filter("NOT is_header"), layouts_df, ["path"])
        .withColumn("fields", csv_exports.split_fields(F.col("text")))
        .transform(derived_once, "fields")
        .withColumn("record_no", field_count_check.otherwise(F.col("record_no")))
        .transform(csv_exports.with_source_fields)
        .withColumn("file_name", csv_exports.export_name(F.col("path")))
        .select("file_name", "record_no", *SOURCE_FIELDS)
    )


def _assemble_records(text_df: DataFrame) -> DataFrame:
    """Build each record's ``text`` without its line ending. Headers reuse the previous number."""
    # Raw lines do not benefit from Parquet dictionary encoding, so use stronger compression.
    lines_df = stage(_with_quote_parity(text_df), compression="zstd")
    chunks_df = stage(_compute_chunk_offsets(lines_df))
    if unclosed := chunks_df.filter("is_unclosed").first():
        raise ValueError(f"{unclosed.path} has a quote that is never closed")

    start_parity = F.col("opening")
    record_count = F.when(start_parity == 0, F.col("started_0")).otherwise(
        F.col("started_1")
    )
    numbered_df = (
        lookup(lines_df, chunks_df, _CHUNK_KEYS)
        .filter(~F.col("is_empty") | (F.col("parity") != start_parity))
        .withColumn("record_no", F.col("base") + record_count)
        .withColumn("is_header", F.col("record_no") == F.col("header_no"))
    )
    record_keys = ["path", "record_no", "is_header"]
    is_single_line = _starts_record(start_parity) & ~F.col("is_odd")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("offset", "position", "value"))
    )["value"]
    multiline_df = (
        numbered_df.filter(~is_single_line)
        .groupBy(record_keys)
        .agg(F.array_join(sorted_lines, "\n"))
    )
    records_df = (
        numbered_df.filter(is_single_line)
        .select(*record_keys, "value")
        .union(multiline_df)
    )
    return records_df.select(
        *record_keys, F.regexp_replace("value", r"\r\z", "").alias("text")
    )


def _with_quote_parity(text_df: DataFrame) -> DataFrame:
    """Add to each line the ``parity`` of the number of quotes preceding it in its partition.

    ``started_0`` and ``started_1`` are running record counts, if records start at that parity.
    """
    line, is_odd = F.col("value"), F.col("is_odd")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    record_counts = {
        f"started_{parity}": _running_count(_starts_record(F.lit(parity)))
        for parity in (0, 1)
    }
    return (
        text_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("offset"),
            _partition_counter().alias("position"),
            (quote_count % 2 == 1).alias("is_odd"),
            line.isin("", "\r").alias("is_empty"),
            line,
        )
        .withColumn("parity", (_running_count(is_odd) - is_odd.cast("int")) % 2)
        .withColumns(record_counts)
    )


def _partition_counter() -> Column:
    """Count from 1 in each partition, incrementing only on rows where the counter is evaluated."""
    return F.monotonically_increasing_id() % 2**33 + 1


def _running_count(condition: Column) -> Column:
    """Count the partition's lines up to this one that meet ``condition``; a window would shuffle."""
    return F.when(condition, _partition_counter()).otherwise(
        F.col("position") - _partition_counter()
    )


def _compute_chunk_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each chunk's record number offset and the quote parity at which its records start."""
    ordered_window = Window.partitionBy("path").orderBy("offset")
    file_window = Window.partitionBy("path")
    num_starts = F.col("starts")
    start_parity = F.col("opening")
    odd_lines = F.col("odd_lines")
    has_header = (
        (num_starts > 0) & (F.sum(num_starts).over(ordered_window) == num_starts)
    ).cast("int")
    start_flags = {
        f"started_{parity}": _starts_record(F.lit(parity)) for parity in (0, 1)
    }
    prior_counts = [
        F.min(F.col(name) - is_start.cast("int"))
        for name, is_start in start_flags.items()
    ]
    return (
        lines_df.groupBy(_CHUNK_KEYS)
        .agg(
            F.count_if("is_odd").alias("odd_lines"),
            F.min_by("parity", "position").alias("parity"),
            F.array([F.count_if(is_start) for is_start in start_flags.values()]).alias(
                "starts"
            ),
            F.array(prior_counts).alias("before_chunk"),
        )
        .withColumn(
            "opening",
            (F.col("parity") + F.sum(odd_lines).over(ordered_window) - odd_lines) % 2,
        )
        .withColumn("starts", num_starts[start_parity])
        .withColumn("records", num_starts - has_header)
        .withColumn(
            "base", F.sum("records").over(Window.orderBy(_CHUNK_KEYS)) - num_starts
        )
        .withColumn(
            "header_no",
            F.min(F.col("base") + num_starts - F.col("records")).over(file_window),
        )
        .withColumn("is_unclosed", F.sum(odd_lines).over(file_window) % 2 == 1)
        .withColumn("base", F.col("base") - F.col("before_chunk")[start_parity])
        .select(*_CHUNK_KEYS, "opening", "base", "header_no", "is_unclosed")
    )


def _starts_record(start_parity: Column) -> Column:
    return (F.col("parity") == start_parity) & ~F.col("is_empty")
