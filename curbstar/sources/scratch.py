"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbstar.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        folder = str(TemporaryFolder(spark, f"file:{tempfile.gettempdir()}"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared subfolder, kept until its :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage. Best for narrow results reused in full."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` as Parquet, giving later reads column pruning and accurate size stats.

    Pass a new ``path`` if the result has to outlive the current :func:`scratch_scope`, and
    ``compression`` to override the session's default codec.
    """
    path = path or f"{scratch_folder(frame.sparkSession)}/table"
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
