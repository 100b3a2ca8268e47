"""Exactly-once delivery from a stream into a set of tables."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbstar.sources.releases import DraftRelease, ReleaseFolder
from curbstar.sources.scratch import scratch_scope

_LAST_BATCH_MARKER = "micro_batch"
_STREAM_ID_MARKER = "stream_id"
_CHECKPOINT = "_checkpoint"


class CheckpointMismatch(RuntimeError):
    """Raised when the Spark checkpoint is inconsistent with the published tables."""


class StreamJob(ABC):
    """Base class for jobs that publish each micro-batch as one release of the tables in ``folder``.

    Each release records the stream ID and batch ID, which makes commits idempotent: if the job
    stops after publishing but before Spark commits the batch, the replayed batch changes nothing.
    The Spark checkpoint is stored in the same folder. If the checkpoint or the tables are reset or
    restored independently, the job raises :class:`CheckpointMismatch` to avoid losing or
    duplicating rows.

    If ``keep`` is set, the job deletes releases from its own run that the latest ``keep`` releases
    no longer reference.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self.spark = spark
        self.folder = ReleaseFolder(spark, folder, keep)

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (``"1 minute"``) or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder.root / _CHECKPOINT))
            .foreachBatch(self.commit)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(source_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch unless it has already been published."""
        stream_id = json.loads(
            (self.folder.root / f"{_CHECKPOINT}/metadata").read_text()
        )["id"]
        progress = self.folder.progress()
        published_stream_id = progress.get(_STREAM_ID_MARKER, stream_id)
        last_batch_id = progress.get(_LAST_BATCH_MARKER, -1)
        if published_stream_id != stream_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointMismatch(
                f"{self.folder.root} ends with batch {last_batch_id} of stream {published_stream_id},"
                f" but its checkpoint offers batch {batch_id} of stream {stream_id}"
            )
        if batch_id == last_batch_id:
            # Write to the noop sink: streaming state only advances when the output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.folder.amend(
            {_STREAM_ID_MARKER: stream_id, _LAST_BATCH_MARKER: batch_id}
        ) as draft:
            self._merge(draft, batch_df)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def _prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        """Write a micro-batch's changes to the draft release."""
