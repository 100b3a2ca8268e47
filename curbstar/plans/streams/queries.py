"""Queries that replay a whole table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.plans import inputs
from curbstar.sources.replay import land_exports, replay_table
from curbstar.sources.scratch import scratch_folder
from curbstar.sources.tables import read_table
from curbstar.streaming.change_feed import CleanUpdates, OpenBacklog
from curbstar.streaming.export_files import ExportLoader
from curbstar.streaming.live_reports import DailyZipCounts, LocationEpisodes


def stream_export_files(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Land the exports in batches, restarting the loader for each, and return the load log."""
    loader = ExportLoader(spark, scratch_folder(spark), inbox=scratch_folder(spark))
    for _ in land_exports(
        read_table(spark, data_dir, "export_lines"), loader.inbox, num_batches
    ):
        loader.catch_up(loader.watch())
    return loader.read().drop("missing_required")


def stream_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, cleaned change feed with natural keys and imputed ZIPs."""
    job = CleanUpdates(spark, scratch_folder(spark), inputs.boundaries(spark, data_dir))
    job.catch_up(_update_stream(spark, data_dir))
    return job.read().select(
        "update_id",
        "updated_at",
        "request_id",
        "created_ts",
        "status",
        "zip_code",
        "zip_source",
        "location_key",
        "category_key",
    )


def stream_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change feed and return each region's backlog and closure rate."""
    job = OpenBacklog(
        spark, scratch_folder(spark), read_table(spark, data_dir, "status_classes")
    )
    job.catch_up(_update_stream(spark, data_dir))
    return job.read()


def stream_daily_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and return the counts per day and ZIP."""
    materials = read_table(spark, data_dir, "material_classes")
    job = DailyZipCounts(spark, scratch_folder(spark), materials)
    job.catch_up(_report_stream(spark, data_dir))
    return job.read()


def stream_location_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reports and sessionize them into location episodes with a 72-hour maximum gap."""
    job = LocationEpisodes(spark, scratch_folder(spark))
    job.catch_up(_report_stream(spark, data_dir))
    return job.read()


def _update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "report_updates", arrival="published_at")


def _report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, "dumping_reports", arrival="row_no")
