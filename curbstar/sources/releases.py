"""Publish multiple tables atomically, so that readers never see a run's partial output.

Each run writes a new numbered folder and commits it by writing a manifest last. Readers use the
latest folder that has a manifest. A run that is interrupted or fails a check therefore does not
affect them, and a committed run supersedes the previous tables without deleting any files::

    exports/release-000001/fact/part-00000-....csv
    exports/release-000001/_manifest.json

A small pointer file stores the latest release number, so lookup cost stays constant as releases
accumulate. It is only a hint: if it is stale, ahead, corrupt or missing, the correct release is
still found.

Only one job may write to a folder at a time.
"""

import json
import re
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbstar.concurrency import run_concurrently
from curbstar.sources.buckets import read_buckets, write_buckets
from curbstar.sources.filesystem import Location

MANIFEST = "_manifest.json"
LATEST_POINTER = "_newest"
_RELEASE_NAME_PATTERN = re.compile(r"release-(\d+)")

# Compaction threshold that keeps a table cheap to open after years of appends.
MAX_FOLDERS = 32

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # Multiline CSV is not splittable, so cap the size of each part file.
        "maxRecordsPerFile": "1000000",
    },
}


class IncompleteReleaseError(RuntimeError):
    """A required table was never published, or its files are missing."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: format, schema, folders relative to the root and optional bucket count."""

    file_format: str
    schema: dict
    folders: list[str]
    buckets: int | None = None


@dataclass
class Release:
    """A consistent snapshot of tables, with progress markers for the input already processed."""

    spark: SparkSession
    root: Location
    name: str
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int | str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        if name not in self.tables:
            raise IncompleteReleaseError(f"{self.path} has no table {name}")
        table = self.tables[name]
        for folder in table.folders:
            if not (self.root / f"{folder}/_SUCCESS").exists():
                raise IncompleteReleaseError(
                    f"table {name} is missing or unfinished in {self.root}"
                )
        return self._load(table)

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum((self.root / folder).size() for folder in self.tables[name].folders)

    def releases_used(self) -> set[str]:
        """Return the names of this release and of the earlier ones that its tables reference."""
        folders = (folder for table in self.tables.values() for folder in table.folders)
        return {self.name, *(folder.split("/")[0] for folder in folders)}

    def _load(self, table: StoredTable) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in table.folders]
        schema = StructType.fromJson(table.schema)
        if table.buckets:
            return read_buckets(self.spark, *paths, schema, table.buckets)
        options = FORMAT_OPTIONS[table.file_format]
        return self.spark.read.load(paths, table.file_format, schema, **options)


class DraftRelease(Release):
    """An uncommitted release, visible only to the job that is writing it."""

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
    ) -> None:
        """Write ``df`` as the full contents of a table."""
        self.tables[name] = self._save(name, df, file_format, partition_by)

    def write_buckets(self, name: str, df: DataFrame, num_buckets: int) -> None:
        """Like :meth:`write`, but in the bucketed layout of :mod:`curbstar.sources.buckets`."""
        write_buckets(df, f"{self.path}/{name}", num_buckets)
        folders = [f"{self.name}/{name}"]
        self.tables[name] = StoredTable(
            "parquet", df.schema.jsonValue(), folders, num_buckets
        )

    def write_all(
        self, dfs: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write independent tables concurrently."""
        writes = {
            name: partial(self.write, name, dfs[name], file_format) for name in dfs
        }
        run_concurrently(self.spark, writes)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a Parquet table without rewriting it, and return them as stored."""
        existing_folders = (
            self._merge_small_folders(name) if name in self.tables else []
        )
        appended = self._save(name, df, "parquet", None)
        self.tables[name] = replace(
            appended, folders=existing_folders + appended.folders
        )
        return self._load(appended)

    def _merge_small_folders(self, name: str) -> list[str]:
        """Return a table's folders, compacting the smaller half into one if there are too many."""
        table = self.tables[name]
        if len(table.folders) < MAX_FOLDERS:
            return table.folders
        by_size = sorted(table.folders, key=lambda folder: (self.root / folder).size())
        small_folders = by_size[: MAX_FOLDERS // 2]
        large_folders = by_size[MAX_FOLDERS // 2 :]
        compacted_df = self._load(replace(table, folders=small_folders)).hint(
            "rebalance"
        )
        return (
            large_folders
            + self._save(f"{name}-merged", compacted_df, "parquet", None).folders
        )

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] | None,
    ) -> StoredTable:
        writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.save(f"{self.path}/{name}", partitionBy=partition_by)
        return StoredTable(file_format, df.schema.jsonValue(), [f"{self.name}/{name}"])


class ReleaseFolder:
    """The folder that holds a job's successive releases.

    With ``keep``, a release published by this instance is deleted once none of the last ``keep``
    releases references it. Releases from earlier runs are never deleted; see :meth:`expired`.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("at least the current release must be kept")
        self.spark = spark
        self.root = Location(spark, path)
        self._own: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=keep)

    def latest(self) -> Release | None:
        """Return the latest committed release, if there is one."""
        for number in range(self._highest_number(), 0, -1):
            name = _release_name(number)
            manifest_file = self.root / f"{name}/{MANIFEST}"
            if manifest_file.exists():
                manifest = json.loads(manifest_file.read_text())
                tables = {
                    key: StoredTable(**table)
                    for key, table in manifest["tables"].items()
                }
                return Release(
                    self.spark, self.root, name, tables, manifest["progress"]
                )
        return None

    def current(self) -> Release:
        """Return the latest committed release, or raise if there is none."""
        release = self.latest()
        if release is None:
            raise IncompleteReleaseError(f"{self.root} holds no finished release")
        return release

    def progress(self) -> dict[str, int | str]:
        """Return the committed progress markers, from which an interrupted job resumes."""
        release = self.latest()
        return {} if release is None else release.progress

    def expired(self) -> list[str]:
        """List older release folders the current tables do not reference, for a retention job."""
        release = self.current()
        referenced_names = release.releases_used()
        names = [_release_name(number) for number in sorted(self._numbers())]
        older_names = names[: names.index(release.name)]
        return [
            f"{self.root}/{name}"
            for name in older_names
            if name not in referenced_names
        ]

    @contextmanager
    def publish(self) -> Iterator[DraftRelease]:
        """Yield an empty draft release and commit it if the block exits without an error."""
        number = self._highest_number() + 1
        draft = DraftRelease(self.spark, self.root, _release_name(number))
        yield draft
        manifest = {
            "tables": {
                name: asdict(draft.tables[name]) for name in sorted(draft.tables)
            },
            "progress": draft.progress,
        }
        (self.root / LATEST_POINTER).write_text(str(number))
        (self.root / f"{draft.name}/{MANIFEST}").create_text(
            json.dumps(manifest, indent=1)
        )
        if self._recently_used.maxlen:
            self._retire_own_releases(draft)

    @contextmanager
    def amend(self, progress: Mapping[str, int | str]) -> Iterator[DraftRelease]:
        """Yield a draft of the current tables; its changes and ``progress`` commit atomically."""
        previous = self.latest()
        with self.publish() as draft:
            if previous is not None:
                draft.tables, draft.progress = previous.tables, previous.progress
            draft.progress.update(progress)
            yield draft

    def _retire_own_releases(self, published: Release) -> None:
        self._own.add(published.name)
        self._recently_used.append(published.releases_used())
        for name in self._own.difference(*self._recently_used):
            (self.root / name).remove()
            self._own.remove(name)

    def _highest_number(self) -> int:
        """Return the highest release number, including uncommitted releases."""
        number = self._pointer()
        if not (self.root / _release_name(number)).exists():
            return max(self._numbers(), default=0)
        while (self.root / _release_name(number + 1)).exists():
            number += 1
        return number

    def _pointer(self) -> int:
        pointer = self.root / LATEST_POINTER
        try:
            return int(pointer.read_text()) if pointer.exists() else 0
        except (Py4JJavaError, ValueError):
            return 0

    def _numbers(self) -> list[int]:
        matches = map(_RELEASE_NAME_PATTERN.fullmatch, self.root.names())
        return [int(match[1]) for match in matches if match]


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``df`` as the only table of a new release, and return it as stored."""
    with ReleaseFolder(df.sparkSession, folder).publish() as draft:
        draft.write(name, df)
    return draft.read(name)


def _release_name(number: int) -> str:
    return f"release-{number:06d}"
