"""The ``warc`` data source.

Large compressed files are split into byte ranges, which are bin-packed with the small files into
partitions of similar size. A task parses each record's headers, evaluates the predicates that Spark
pushed down, and reads the block only if the record matches and a column needs it. Predicates on the
HTTP status are evaluated next, before the body is read. Paths must be on a file system that Arrow
can access from every executor.
"""

import io
import math
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from curbstar.llm.warc import records

# Column names for the standard headers. Any other header column, such as warc_ip_address, maps to
# its header by replacing underscores with hyphens.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, payload_digest string,"
    " refers_to string, profile string, content_type string, content_length long, file string,"
    " headers map<string, string>, http_status int, http_headers map<string, string>,"
    " payload binary"
)

PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 128 * 2**20

_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_NON_HEADER_COLUMNS = {"file", "headers", *_BLOCK_COLUMNS}
_MIN_SPLIT_FILE_BYTES = 8 * 2**20
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_ROW = 1024

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read a file, or all ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    Predicates in ``where`` on header columns are applied before a block is read. Spark does not
    prune columns for Python sources, so list only the columns you need in ``schema``. ``payload``
    is the decoded body for an HTTP message and the whole block for any other record. Missing
    headers are null, and an empty file or directory yields no rows. A corrupt file raises an error
    that includes its path.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    df = reader.option("minPartitions", spark.sparkContext.defaultParallelism).load(
        path
    )
    # Spark 4.1 retains the filters last pushed into a loaded Python source, and applies them to
    # later queries that push none. The partition ID filter is a pushdown barrier, so every query
    # pushes the same filters.
    return df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    df: DataFrame, output_dir: str, level: int = 4, file_bytes: int = FILE_BYTES
) -> None:
    """Append one record per row, with ``block`` as the content and all other columns as headers.

    Each record is its own gzip member, compressed at ``level``; 0 writes uncompressed files. A null
    block is written as empty and null headers are omitted, except that a missing type, id or date
    gets a default.
    """
    df.sparkSession.dataSource.register(WarcDataSource)
    df.write.format("warc").mode("append").options(
        level=level, fileBytes=file_bytes
    ).save(output_dir)


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(self.options["path"], schema, partition_bytes, min_partitions)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        level = self.options.get("level", 4)
        file_bytes = self.options.get("fileBytes", FILE_BYTES)
        return WarcWriter(self.options["path"], int(level), int(file_bytes))


@dataclass(frozen=True, order=True)
class FileRange:
    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(datasource.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, min_partitions: int
    ):
        self._path, self._schema = path, schema
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._header_filters: list[datasource.Filter] = []
        self._status_filters: list[datasource.Filter] = []
        self._needs_block = not _BLOCK_COLUMNS.isdisjoint(schema.names)
        self._headers = {
            field.name: _header_reader(field.name, field.dataType)
            for field in schema
            if field.name not in _NON_HEADER_COLUMNS
        }

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._header_filters = [
            f for f in filters if _get_filter_column(f) in self._headers
        ]
        self._status_filters = [
            f for f in filters if _get_filter_column(f) == "http_status"
        ]
        return [
            f
            for f in filters
            if _get_filter_column(f) not in {*self._headers, "http_status"}
        ]

    def partitions(self) -> Sequence[datasource.InputPartition]:
        files = _list_archives(self._path)
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        max_split_bytes = min(
            self._partition_bytes, max(target_bytes, _MIN_SPLIT_FILE_BYTES)
        )
        splits = [
            split for file in files for split in _split_file(file, max_split_bytes)
        ]
        groups, group_bytes = [[]], 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if groups[-1] and group_bytes + split.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [datasource.InputPartition(group) for group in groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_path(self._path)
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, split) for split in partition.value
        ):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, filesystem: fs.FileSystem, split: FileRange) -> Iterator[dict]:
        try:
            with io.BufferedReader(
                filesystem.open_input_file(split.path), 2**18
            ) as file:
                for headers, block in records.read_records(
                    file, split.start, split.stop
                ):
                    if (row := self._wanted_row(headers, block)) is not None:
                        yield {**row, "file": split.path, "headers": headers}
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{split.path} is not a sound web archive: {error}"
            ) from error

    def _wanted_row(self, headers: dict[str, str], block: records.Block) -> dict | None:
        """Read a record into a row, returning None as soon as a pushed-down predicate fails."""
        row = {
            name: read_header(headers) for name, read_header in self._headers.items()
        }
        if not all(_evaluate_filter(f, row) for f in self._header_filters):
            return None
        if not self._needs_block:
            return row
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        status, http_headers = (
            records.read_http_head(block) if is_http else (None, None)
        )
        row |= {"http_status": status, "http_headers": http_headers}
        if not all(_evaluate_filter(f, row) for f in self._status_filters):
            return None
        if "payload" in self._schema.names:
            row["payload"] = records.decode_body(block.read(), http_headers or {})
        return row


@dataclass
class WrittenFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary files that readers ignore, then renames those of committed task attempts."""

    def __init__(self, output_dir: str, level: int, file_bytes: int):
        self._folder = output_dir
        self._level = level
        self._file_bytes = file_bytes
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, output_dir = _resolve_path(self._folder)
        filesystem.create_dir(output_dir)
        encoded_records = (
            self._encode(row) for batch in iterator for row in batch.to_pylist()
        )
        names = []
        for first_record in encoded_records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{output_dir}/{names[-1]}.open", None, 2**20
            ) as file:
                for record in chain([first_record], encoded_records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles]) -> None:
        filesystem, output_dir = _resolve_path(self._folder)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/{name}.open", f"{output_dir}/{name}")

    def _encode(self, row: dict) -> bytes:
        block = row.pop("block") or b""
        row.pop("content_length", None)
        row["record_type"] = row.get("record_type") or "resource"
        row["record_id"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        row["date"] = row.get("date") or self._now
        headers = {_header_name(column): value for column, value in row.items()}
        record = records.format_record(headers, block)
        return records.gzip_member(record, self._level) if self._level else record


def _header_name(column: str) -> str:
    return HEADER_COLUMNS.get(column) or column.replace("_", "-").title()


def _header_reader(
    column: str, data_type: object
) -> Callable[[dict[str, str]], str | int | None]:
    name = _header_name(column).lower()
    if data_type == StringType():
        return lambda headers: headers.get(name)
    if data_type == LongType():
        return lambda headers: _parse_long(headers.get(name, ""))
    raise ValueError(f"the header column {column} must be a string or a long")


def _parse_long(text: str) -> int | None:
    is_long = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None


def _get_filter_column(predicate: datasource.Filter) -> str | None:
    """Return the predicate's column, or None if :func:`_evaluate_filter` does not support it."""
    if isinstance(predicate, datasource.Not):
        return _get_filter_column(predicate.child)
    is_supported = isinstance(
        predicate, (datasource.IsNull, datasource.IsNotNull, *_COMPARISONS)
    )
    return predicate.attribute[0] if is_supported else None


def _evaluate_filter(predicate: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a predicate against a row using SQL three-valued logic."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if compare := _COMPARISONS.get(type(predicate)):
        return None if value is None else compare(value, predicate.value)
    return (value is None) == isinstance(predicate, datasource.IsNull)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _split_file(file: fs.FileInfo, longest: float) -> list[FileRange]:
    """Split a compressed file into equal byte ranges.

    Uncompressed files are not split, because a payload can be indistinguishable from a record.
    """
    num_splits = (
        max(math.ceil(file.size / longest), 1) if file.path.endswith(".gz") else 1
    )
    offsets = [file.size * index // num_splits for index in range(num_splits + 1)]
    return [FileRange(file.path, start, stop) for start, stop in pairwise(offsets)]


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    ]
