"""Basic file operations for jobs, on any file system Spark can read."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_STORED_RELATIONS = ("LogicalRelation", "DataSourceV2Relation")


def stored_bytes(df: DataFrame) -> int | None:
    """Return the total size of the input files of ``df``, or None if it has a non-file source.

    Spark recorded the sizes when it listed the files, so this makes no file system calls.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if any(source.nodeName() not in _STORED_RELATIONS for source in sources):
        return None
    return sum(int(str(source.stats().sizeInBytes())) for source in sources)


def file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each name from the JVM."""
    return len(df._jdf.inputFiles())


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._fs.makeQualified(self._path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def find(self, pattern: str) -> list[str]:
        """Recursively find the relative paths whose basename matches the glob ``pattern``."""

        def glob_status(glob: str) -> Sequence:
            return self._fs.globStatus((self / glob)._path) or []

        paths, prefix = [], ""
        while glob_status(f"{prefix}*"):
            paths += [
                status.getPath().toString() for status in glob_status(prefix + pattern)
            ]
            prefix += "*/"
        return [path.removeprefix(f"{self}/") for path in paths]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the file in place. This is not atomic, so readers may see a partial write."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self}.unfinished")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths that the caller created in the same run."""
        self._fs.delete(self._path, True)


class TemporaryFolder(Location):
    """A new, uniquely named folder, removed when the Spark application ends if not before."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/curbstar-{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
