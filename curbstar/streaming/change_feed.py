"""Streaming jobs that consume the portal's change feed of request updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.functions.ratios import safe_ratio
from curbstar.models.classes import STATUSES
from curbstar.models.measures import CLOSED_REQUESTS, OPEN_BACKLOG
from curbstar.models.slicers import passes
from curbstar.models.star import FACT_COLUMNS
from curbstar.operators.changes import (
    REPLACES,
    apply_deltas,
    filter_newer_versions,
    to_signed_deltas,
    filter_new_rows,
)
from curbstar.operators.filtering import filter_derived
from curbstar.operators.ranking import last_per_key
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_zip, index_layer
from curbstar.preparation.keying import with_keys
from curbstar.schema import CHANGE_ORDER
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import DraftRelease
from curbstar.sources.scratch import stage
from curbstar.streaming.base import StreamJob


class CleanUpdates(StreamJob):
    """Appends deduplicated updates after cleaning, adding keys and imputing ZIPs from boundaries.

    Duplicates can arrive arbitrarily late, so streaming deduplication would need unbounded state.
    Updates are deduplicated against the stored table instead, and duplicates within a batch are
    combined map-side before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boundaries: DataFrame,
        keep: int | None = None,
    ):
        super().__init__(spark, folder, keep)
        self.zips = index_layer(boundaries, "zip")

    def read(self) -> DataFrame:
        return self.folder.current().read("updates")

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        keyed_df = with_keys(clean_reports(source_df))
        return keyed_df.select(
            "update_id", "updated_at", *FACT_COLUMNS, "latitude", "longitude"
        )

    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        new_df = stage(batch_df.dropDuplicates(["update_id"]))
        if "updates" in draft.tables:
            # IDs mostly increase, so Parquet predicate pushdown skips nearly all of the history.
            is_recent = (
                F.col("update_id") >= new_df.select(F.min("update_id")).first()[0]
            )
            new_df = filter_new_rows(
                new_df, draft.read("updates").filter(is_recent), ["update_id"]
            )
        draft.append("updates", impute_zip(new_df, self.zips))


class OpenBacklog(StreamJob):
    """Maintains each region's backlog and closure rate as requests change status or region.

    An update must retract the request from its previous count, which a streaming aggregation
    cannot do. The job instead stores each request's latest state and applies deltas to the totals.
    """

    states = KeyedTable("request_states", ("request_id",))

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        status_classes: DataFrame,
        keep: int | None = None,
    ):
        super().__init__(spark, folder, keep)
        self.status_classes = status_classes

    def read(self) -> DataFrame:
        regions_df = self.folder.current().read("regions")
        return regions_df.select(
            "region",
            "tracked_requests",
            F.nullifzero("open_backlog").alias("open_backlog"),
            F.nullifzero("closed_requests").alias("closed_requests"),
            safe_ratio("closed_requests", "tracked_requests").alias("closure_rate"),
        )

    def _prepare(self, source_df: DataFrame) -> DataFrame:
        states_df = clean_reports(source_df).select(
            "request_id",
            *CHANGE_ORDER,
            F.col("police_precinct").alias("region"),
            "status"
        )
        return filter_derived(states_df, F.isnotnull("request_id"))

    def _merge(self, draft: DraftRelease, batch_df: DataFrame) -> None:
        incoming_df = stage(last_per_key(batch_df, ["request_id"], CHANGE_ORDER))
        stored_df = self.states.rows_matching(draft, incoming_df)
        newer_df = stage(
            filter_newer_versions(incoming_df, stored_df, "request_id", CHANGE_ORDER)
        )
        self.states.replace(draft, newer_df.drop(REPLACES))

        count_conditions = {
            "tracked_requests": F.lit(True),
            "open_backlog": passes(OPEN_BACKLOG.filters),
            "closed_requests": passes(CLOSED_REQUESTS.filters),
        }
        deltas_df = STATUSES.attach(
            to_signed_deltas(newer_df, ["region", "status"]), self.status_classes
        )
        previous_totals_df = (
            draft.read("regions") if "regions" in draft.tables else None
        )
        regions_df = apply_deltas(
            previous_totals_df, deltas_df, ["region"], count_conditions
        )
        draft.write("regions", regions_df.filter("tracked_requests > 0"))
