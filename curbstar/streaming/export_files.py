"""Incremental ingestion of CSV exports from a landing directory."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.functions.ratios import coalesce_zero
from curbstar.preparation.cleaning import clean_reports
from curbstar.schema import SOURCE_HEADERS
from curbstar.sources.csv_exports import (
    TEXT_OPTIONS,
    VISIBLE_NAME_PLACEHOLDER,
    list_hidden_exports,
    with_chunk_metadata,
    parse_exports,
)
from curbstar.sources.releases import DraftRelease
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from curbstar.streaming.base import StreamJob

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "file_name string, accepted boolean, loaded_records bigint, rejected_lines bigint,"
    " undated_records bigint, first_created timestamp_ntz, last_created timestamp_ntz,"
    " missing_required string"
)


class ExportLoader(StreamJob):
    """Appends each new file's cleaned ``records``, ``quarantine`` rows and ``load_log`` entry.

    Exports must be moved into ``inbox`` atomically. Files that Spark treats as hidden because of
    their names trigger a warning on every start and are logged as rejected with the next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        headers: Mapping[str, str] = SOURCE_HEADERS,
        keep: int | None = None,
    ):
        super().__init__(spark, folder, keep)
        self.inbox = inbox
        self.headers = headers

    def watch(self) -> DataFrame:
        """Read the inbox as a text stream, warning about any hidden files."""
        for file_name in list_hidden_exports(self.spark, self.inbox):
            log.warning(
                "%s cannot be loaded for lack of %s",
                file_name,
                VISIBLE_NAME_PLACEHOLDER,
            )
        return self.spark.readStream.options(**TEXT_OPTIONS).text(self.inbox)

    def read(self) -> DataFrame:
        release = self.folder.latest()
        return (
            release.read("load_log")
            if release
            else create_small_df(self.spark, [], _LOG_SCHEMA)
        )

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        return with_chunk_metadata(source_df)

    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        exports = parse_exports(batch_df, self.inbox, self.headers)
        exports = replace(exports, lines=stage(exports.lines))
        draft.append("quarantine", exports.quarantine)
        records_df = draft.append("records", clean_reports(exports.records))
        load_log_df = _build_load_log(exports.files, records_df)
        if exports.hidden:
            load_log_df = load_log_df.exceptAll(
                self.read().filter(F.isnull("rejected_lines"))
            )
        draft.append("load_log", load_log_df)


def _build_load_log(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    file_stats_df = records_df.groupBy("file_name").agg(
        F.count("*").alias("loaded"),
        F.count_if(F.isnull("created_ts")).alias("undated"),
        F.min("created_ts").alias("first_created"),
        F.max("created_ts").alias("last_created"),
    )
    return files_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        "accepted",
        coalesce_zero("loaded").alias("loaded_records"),
        (F.col("data_lines") - coalesce_zero("loaded")).alias("rejected_lines"),
        coalesce_zero("undated").alias("undated_records"),
        "first_created",
        "last_created",
        "missing_required",
    )
