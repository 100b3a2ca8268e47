"""Read folders of CSV exports that have differing column layouts and malformed lines.

Spark's CSV source applies one file's header to all files and cannot report which lines it
misparsed. So exports are scanned as text, which keeps large files splittable, and every line is
parsed against the header of its own file.

An export is a single file, or a folder ``file_name=<name>`` of part files read in name order.
Exports with the same name in different folders are identified by full path. Spark cannot open a
file whose name starts with ``_`` or ``.`` or ends in ``._COPYING_``; such files count as rejected.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbstar.functions.codegen import isolate_codegen
from curbstar.functions.ratios import coalesce_zero
from curbstar.functions.text import nullify_null_tokens
from curbstar.operators.filtering import derived_once
from curbstar.operators.lookup import lookup
from curbstar.schema import (
    LONG_HEADERS,
    OPTIONAL_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    SOURCE_HEADERS,
    MissingColumnsError,
)
from curbstar.sources.filesystem import Location
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# An optional table in an export folder that maps an export's ``name`` to its ``real_name``.
NAME_MAPPING_FOLDER = "_real_names"

# The ``missing_required`` value for hidden files in the file report.
VISIBLE_NAME_PLACEHOLDER = "a visible name"
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*(?<!\.crc)|.*\._COPYING_")

# Hidden metadata files and folders, which contain no records.
_METADATA_NAMES = {"_SUCCESS", "_spark_metadata", ".DS_Store", NAME_MAPPING_FOLDER}

# One field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+")*+),'
_BYTE_ORDER_MARK = "\ufeff"

# A chunk is a file split: a contiguous range of an export that is read by one task.
_CHUNK_KEYS = ["path", "offset"]

# Enough to broadcast about a million chunks, so even the largest loads avoid shuffling their lines.
_CHUNK_BROADCAST_BYTES = 32 * 1024 * 1024

_FILE_REPORT_COLUMNS = [
    "file_name",
    "accepted",
    "missing_required",
    "missing_optional",
    "extra_headers",
    "data_lines",
]


@dataclass(frozen=True)
class ParsedExports:
    """The result of parsing a set of export files.

    ``lines`` has every data line, keyed by ``file_name`` and ``record_no``. ``files`` has one row
    per file, as returned by :func:`check_headers`; ``hidden`` files have a null line count.
    """

    lines: DataFrame
    files: DataFrame
    hidden: Sequence[str] = ()

    @property
    def records(self) -> DataFrame:
        """The well-formed lines of accepted files, with the source fields as untrimmed text."""
        return self.lines.filter("reason IS NULL").drop("reason", "line_text")

    @property
    def quarantine(self) -> DataFrame:
        """The rejected data lines, each with its rejection ``reason``."""
        rejected_df = self.lines.filter("reason IS NOT NULL")
        return rejected_df.select("file_name", "record_no", "reason", "line_text")

    def require_usable_file(self) -> None:
        """Raise :class:`MissingColumnsError` unless at least one file was accepted."""
        first_file = self.files.orderBy(F.desc("accepted"), "file_name").first()
        if first_file is None:
            raise MissingColumnsError("no export was found")
        if not first_file.accepted:
            raise MissingColumnsError(
                f"all refused: {first_file.file_name} lacks {first_file.missing_required}"
            )


def read_exports(
    spark: SparkSession, path: str, headers: Mapping[str, str] = SOURCE_HEADERS
) -> ParsedExports:
    """Read an export file or a folder of them. ``headers`` maps each field to its CSV header."""
    return parse_exports(
        with_chunk_metadata(spark.read.options(**TEXT_OPTIONS).text(path)),
        path,
        headers,
    )


def list_hidden_exports(spark: SparkSession, path: str) -> list[str]:
    """List the files and folders at ``path`` that Spark skips because of their names."""
    location = Location(spark, path)
    is_file = location.is_file()
    names = (
        [str(location).rpartition("/")[2]]
        if is_file
        else location.find("{_*,.*,*._COPYING_}")
    )
    candidates = [name for name in names if _METADATA_NAMES.isdisjoint(name.split("/"))]
    return [
        name
        for name in candidates
        if _HIDDEN_NAME_PATTERN.fullmatch(name.rpartition("/")[2])
    ]


def with_chunk_metadata(text_df: DataFrame) -> DataFrame:
    """Add the chunk's path and offset to each line of a batch or streaming text scan."""
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line_text"),
    )


def parse_exports(
    lines_df: DataFrame, path: str, headers: Mapping[str, str] = SOURCE_HEADERS
) -> ParsedExports:
    """Parse lines read from ``path``, still in scan order, into valid and rejected records.

    Lines are numbered within their chunk during the scan. Only one summary row per chunk is
    shuffled to find headers and record numbers, so no file has to pass through a single task.
    """
    # The id increments only when it is evaluated, so empty lines leave no gaps in the numbering.
    counter = F.when(F.col("line_text") != "", F.monotonically_increasing_id())
    numbered_df = stage(lines_df.withColumn("counter", counter))
    chunks_df = stage(_describe_chunks(numbered_df, path, headers))
    layouts_df = chunks_df.select(
        *_CHUNK_KEYS, "file_name", "accepted", "positions", "width", "counter_base"
    )

    line_text = F.col("line_text")
    quote_count = F.octet_length(line_text) - F.octet_length(
        F.replace(line_text, F.lit('"'))
    )
    reject_reason = (
        F.when(~F.col("accepted"), "refused_file")
        .when(quote_count % 2 == 1, "unbalanced_quotes")
        .when(F.size("fields") > F.col("width"), "surplus_fields")
    )
    parsed_df = (
        lookup(numbered_df, layouts_df, _CHUNK_KEYS, _CHUNK_BROADCAST_BYTES)
        .withColumn("record_no", F.col("counter") - F.col("counter_base"))
        .filter("record_no > 0")
        .withColumn("fields", split_fields(line_text))
        .transform(derived_once, "fields")
        .withColumn("reason", reject_reason)
        .withColumn("line_text", F.when(F.isnotnull("reason"), line_text))
        .transform(with_source_fields)
        .select("file_name", "record_no", *SOURCE_FIELDS, "reason", "line_text")
    )
    files_df = chunks_df.filter("is_first_chunk").select(_FILE_REPORT_COLUMNS)
    if hidden_names := list_hidden_exports(lines_df.sparkSession, path):
        rows = [
            (name, False, VISIBLE_NAME_PLACEHOLDER, "", "", None)
            for name in hidden_names
        ]
        files_df = files_df.union(
            create_small_df(lines_df.sparkSession, rows, files_df.schema.toDDL())
        )
    return ParsedExports(parsed_df, files_df, hidden_names)


def check_headers(
    lines_df: DataFrame, headers: Mapping[str, str] = SOURCE_HEADERS
) -> DataFrame:
    """Validate each file's header, given rows of ``file_name``, ``line_no`` and ``line_text``.

    A file is accepted when it has every required field. Missing fields and unknown headers are
    listed by name, so that the sender can fix them all at once.
    """
    non_empty_line_no = F.when(F.col("line_text") != "", F.col("line_no"))
    files_df = lines_df.groupBy("file_name").agg(
        F.min_by("line_text", non_empty_line_no).alias("header"),
        F.count(non_empty_line_no).alias("file_lines"),
    )
    return with_layout(files_df, headers).select(_FILE_REPORT_COLUMNS)


def _describe_chunks(
    numbered_df: DataFrame, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Return one row per chunk, with its file's layout and its counter-to-record-number offset."""
    # Including collect_set makes Spark use hash instead of sort aggregation to find first lines.
    chunk_path = F.collect_set("path")[0]
    chunks_df = numbered_df.groupBy(_CHUNK_KEYS).agg(
        F.count("counter").alias("lines"),
        F.min("counter").alias("first_counter"),
        F.min_by("line_text", "counter").alias("line_text"),
        F.regexp_replace(chunk_path, "(/file_name=[^/]*/)[^/]*$", "$1").alias("export"),
    )
    ordered_window = Window.partitionBy("export").orderBy(
        F.length("path"), "path", "offset"
    )
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_lines = F.sum("lines").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    name_window = Window.partitionBy("name")
    is_name_unique = F.min("export").over(name_window) == F.max("export").over(
        name_window
    )
    summary_df = _resolve_export_names(chunks_df, path).select(
        *_CHUNK_KEYS,
        F.when(is_name_unique, F.col("name"))
        .otherwise(F.col("export"))
        .alias("file_name"),
        (F.row_number().over(ordered_window) == 1).alias("is_first_chunk"),
        (F.col("first_counter") - coalesce_zero(preceding_lines)).alias("counter_base"),
        F.first("line_text", ignorenulls=True).over(file_window).alias("header"),
        F.sum("lines").over(file_window).alias("file_lines"),
    )
    return with_layout(summary_df, headers)


def _resolve_export_names(chunks_df: DataFrame, path: str) -> DataFrame:
    spark = chunks_df.sparkSession
    named_df = chunks_df.withColumn("name", export_name(F.col("export")))
    if not Location(spark, f"{path}/{NAME_MAPPING_FOLDER}").exists():
        return named_df
    mapping_df = spark.read.schema("name string, real_name string").parquet(
        f"{path}/{NAME_MAPPING_FOLDER}"
    )
    return lookup(named_df, mapping_df, ["name"]).withColumn(
        "name", F.coalesce("real_name", "name")
    )


def with_layout(files_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse ``header`` into the position of each source field and the file's validation result."""
    header = F.regexp_replace("header", f"^{_BYTE_ORDER_MARK}", "")
    names = F.coalesce(F.transform(split_fields(header), _unquote), F.array())
    aliases = [
        F.lit(text)
        for field, long_header in LONG_HEADERS.items()
        for text in (long_header, headers[field])
    ]
    names = F.transform(
        names, lambda name: F.coalesce(F.create_map(aliases)[name], name)
    )
    expected = F.lit([headers[field] for field in SOURCE_FIELDS])

    def list_missing_fields(fields: Sequence[str]) -> Column:
        missing = [
            F.when(~F.array_contains("names", headers[f]), f) for f in sorted(fields)
        ]
        return F.concat_ws(",", *missing)

    layout_columns = {
        "positions": F.transform(
            expected, lambda name: F.array_position("names", name).cast("int")
        ),
        "width": F.size("names"),
        "missing_required": list_missing_fields(REQUIRED_FIELDS),
        "missing_optional": list_missing_fields(OPTIONAL_FIELDS),
        "extra_headers": F.array_join(
            F.sort_array(F.array_except("names", expected)), ","
        ),
        "data_lines": F.greatest(F.col("file_lines") - 1, F.lit(0)),
    }
    return (
        files_df.withColumn("names", names)
        .withColumns(layout_columns)
        .withColumn("accepted", F.col("missing_required") == "")
        .drop("header", "names", "file_lines")
    )


def with_source_fields(split: DataFrame) -> DataFrame:
    """Add a column per source field, using each row's ``fields`` and its file's ``positions``."""
    return split.withColumns(_extract_source_fields()).withColumns(
        _without_null_tokens()
    )


@cache
def _extract_source_fields() -> dict[str, Column]:
    """Build expressions that extract each source field from ``fields`` using ``positions``."""
    return {
        field: isolate_codegen(_unquote(F.get("fields", F.col("positions")[index] - 1)))
        for index, field in enumerate(SOURCE_FIELDS)
    }


@cache
def _without_null_tokens() -> dict[str, Column]:
    return {
        field: isolate_codegen(nullify_null_tokens(F.col(field)))
        for field in SOURCE_FIELDS
    }


def split_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN}"), 1
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def export_name(uri: Column) -> Column:
    """Extract an export's name. Folder names are partition-escaped and then URI-encoded."""

    def unescape(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    folder_name = unescape(unescape(F.regexp_extract(uri, "/file_name=([^/]*)/$", 1)))
    file_name = unescape(F.substring_index(uri, "/", -1))
    return F.when(uri.endswith("/"), folder_name).otherwise(file_name)
