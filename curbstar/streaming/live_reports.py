"""Streaming jobs that aggregate new reports, which may arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.models.classes import MATERIALS
from curbstar.models.facts import build_report_facts
from curbstar.models.measures import (
    BULK_REQUESTS,
    HAZMAT_REQUESTS,
    REQUESTS,
    evaluate_measures,
)
from curbstar.operators.filtering import filter_derived
from curbstar.preparation.cleaning import clean_reports
from curbstar.reports.places import EPISODE_GAP_HOURS, merge_episodes, report_spans
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import DraftRelease
from curbstar.sources.scratch import stage
from curbstar.streaming.base import StreamJob


class DailyZipCounts(StreamJob):
    """Maintains total, bulk and hazardous report counts per day and ZIP code.

    The state is small (one row per day and ZIP), so no watermark is used and late reports are
    never dropped. Each batch emits only the counts that changed.
    """

    output_mode = "update"
    counts = KeyedTable("daily_zip_counts", ("created_date", "zip_code"))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        material_classes: DataFrame,
        keep: int | None = None,
    ):
        super().__init__(spark, folder, keep)
        self.material_classes = material_classes

    def read(self) -> DataFrame:
        return self.counts.read(self.folder.current())

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        facts_df = MATERIALS.attach(
            build_report_facts(clean_reports(source_df)), self.material_classes
        )
        dated_df = filter_derived(facts_df, F.isnotnull("created_date"))
        return evaluate_measures(
            dated_df, [REQUESTS, BULK_REQUESTS, HAZMAT_REQUESTS], self.counts.keys
        )

    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        self.counts.replace(draft, stage(batch_df))


class LocationEpisodes(StreamJob):
    """Sessionizes each location's reports into episodes, each of which needs only one dispatch.

    A late report can bridge two old episodes that a watermarked session window would have closed.
    Each batch is instead merged with the stored episodes for only the locations in that batch.
    """

    episodes = KeyedTable("episodes", ("location_key",))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_hours: int = EPISODE_GAP_HOURS,
        keep: int | None = None,
    ):
        super().__init__(spark, folder, keep)
        self.gap_hours = gap_hours

    def read(self) -> DataFrame:
        return self.episodes.read(self.folder.current())

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        facts_df = build_report_facts(clean_reports(source_df))
        return facts_df.select("location_key", "created_ts", "request_count")

    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        new_spans_df = stage(report_spans(batch_df, self.gap_hours))
        spans_df = new_spans_df.unionByName(
            self.episodes.rows_matching(draft, new_spans_df)
        )
        self.episodes.replace(draft, stage(merge_episodes(spans_df, self.gap_hours)))
