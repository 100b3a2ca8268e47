"""Incremental refresh of stored tables from the portal's change feed.

Each batch is committed as one release that also records which publication days it covers, so an
interrupted run resumes with the missing days. Applying a batch is idempotent, so a day that has
gained rows since the last run is simply reprocessed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.functions.dates import month_start
from curbstar.functions.text import standardize_text
from curbstar.models.classes import STATUSES
from curbstar.models.dashboard import Dimension, build_dimension_table
from curbstar.models.facts import MODEL_COLUMN_RENAMES
from curbstar.models.measures import OPEN_BACKLOG
from curbstar.models.slicers import passes
from curbstar.models.star import (
    FACT_COLUMNS,
    LOCATION_COLUMNS,
    build_location_dimension,
)
from curbstar.operators.changes import (
    REPLACES,
    apply_deltas,
    filter_newer_versions,
    to_signed_deltas,
)
from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import broadcast_if_small, join_null_safe
from curbstar.operators.ranking import first_per_key, last_per_key
from curbstar.operators.repeats import deduplicate_by_key
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.keying import with_keys
from curbstar.quality.gates import GateResults, surplus_rows
from curbstar.schema import CHANGE_ORDER
from curbstar.settings import ServiceArea
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import DraftRelease, ReleaseFolder
from curbstar.sources.scratch import scratch_scope, stage


def pending_batches(
    updates: DataFrame, applied: Mapping[str, int], num_batches: int
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Split the publication days that are not fully ``applied`` into consecutive batches.

    Yields each batch's updates and its row count per day.
    """
    if num_batches < 1:
        raise ValueError("at least one batch is needed")
    published_at = F.col("published_at")
    daily_counts = (
        updates.groupBy(published_at.cast("date").cast("string")).count().collect()
    )
    pending = sorted(
        (day, count) for day, count in daily_counts if applied.get(day) != count
    )
    for i in range(num_batches):
        batch = pending[
            len(pending) * i // num_batches : len(pending) * (i + 1) // num_batches
        ]
        if batch:
            first, last = (
                F.lit(batch[idx][0]).cast("timestamp_ntz") for idx in (0, -1)
            )
            in_range = (published_at >= first) & (
                published_at < last + F.expr("INTERVAL 1 DAY")
            )
            yield updates.filter(in_range), dict(batch)


class Refresh(ABC):
    """Base class for tables loaded from the full export, then updated from the change feed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = ReleaseFolder(spark, folder)

    def run(
        self, reports: DataFrame, updates: DataFrame, num_batches: int = 3
    ) -> DataFrame:
        """Initialize if needed, apply updates in at most ``num_batches``, and return the table."""
        self.start(reports)
        for batch, daily_counts in pending_batches(
            updates, self.folder.progress(), num_batches
        ):
            self.apply(batch, daily_counts)
        return self.read()

    def start(self, reports: DataFrame) -> None:
        """Run the initial load from raw reports, unless a release already exists."""
        if self.folder.latest() is None:
            with scratch_scope(), self.folder.publish() as draft:
                self._write_start(draft, reports)

    def apply(
        self, updates: DataFrame, daily_counts: Mapping[str, int] | None = None
    ) -> None:
        """Merge one batch of raw updates atomically."""
        with scratch_scope(), self.folder.amend(daily_counts or {}) as draft:
            self._merge(draft, updates)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table from the current release."""

    @abstractmethod
    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        """Write the tables of the initial release."""

    @abstractmethod
    def _merge(self, draft: DraftRelease, updates: DataFrame) -> None:
        """Merge a batch of updates into the draft release."""


class CurrentRequests(Refresh):
    """Fact table holding the latest version of each request, regardless of arrival order.

    Rows without a request id cannot be matched and are stored raw in two quarantine tables.
    """

    table = KeyedTable("fact", ("request_id",))

    # A batch reads only these columns of the stored table.
    _recalled = ("request_id", *CHANGE_ORDER, "origin")

    def read(self) -> DataFrame:
        current = self.table.read(self.folder.current())
        return current.withColumnRenamed("update_id", "last_update_id")

    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        versions = stage(_build_facts_with_id(self._clean(reports), "row_no"))
        deduplicated = deduplicate_by_key(
            versions, ["request_id"], ["row_no"], first_per_key
        )
        fact = deduplicated.drop("row_no").withColumns(
            {
                "updated_at": F.lit(None).cast("timestamp_ntz"),
                "update_id": F.lit(None).cast("long"),
                "origin": F.lit("export"),
            }
        )
        writes = {
            "fact": partial(self.table.replace, draft, fact),
            "quarantine": partial(
                draft.write, "quarantined_reports", _filter_missing_id(reports)
            ),
        }
        run_concurrently(draft.spark, writes)

    def _merge(self, draft: DraftRelease, updates: DataFrame) -> None:
        steps = {"upsert": self._upsert, "quarantine": self._quarantine}
        run_concurrently(
            draft.spark, {name: partial(steps[name], draft, updates) for name in steps}
        )

    def _upsert(self, draft: DraftRelease, updates: DataFrame) -> None:
        versions = _build_facts_with_id(self._clean(updates), *CHANGE_ORDER)
        incoming = stage(last_per_key(versions, ["request_id"], CHANGE_ORDER))
        existing = self.table.rows_matching(draft, incoming).select(*self._recalled)
        was_exported = F.col(REPLACES)["origin"].isin("export", "updated")
        upserts = stage(
            filter_newer_versions(
                incoming, existing, "request_id", CHANGE_ORDER
            ).withColumn(
                "origin", F.when(was_exported, "updated").otherwise("inserted")
            )
        )
        rewritten = self.table.replace(draft, upserts.drop(REPLACES))
        GateResults({"fact_grain": surplus_rows(rewritten, ["request_id"])}).enforce()
        self._follow(draft, upserts)

    def _clean(self, raw: DataFrame) -> DataFrame:
        return clean_reports(raw)

    def _follow(self, draft: DraftRelease, upserts: DataFrame) -> None:
        """Subclass hook for updating tables derived from the fact table in the same release."""

    def _quarantine(self, draft: DraftRelease, updates: DataFrame) -> None:
        table_name = "quarantined_updates"
        rejected = _filter_missing_id(updates).dropDuplicates(["update_id"])
        if table_name in draft.tables:
            rejected = rejected.join(draft.read(table_name), "update_id", "left_anti")
        draft.append(table_name, rejected)


class MonthlyTotals(CurrentRequests):
    """Request counts per ZIP and month, updated incrementally from each batch's deltas."""

    name = "monthly_totals"
    _by = ("zip_code", "month_start")
    _inputs = ("zip_code", "created_date", "status")
    _recalled = CurrentRequests._recalled + _inputs

    def __init__(self, spark: SparkSession, folder: str, status_classes: DataFrame):
        super().__init__(spark, folder)
        self.status_classes = status_classes

    def read(self) -> DataFrame:
        return self.folder.current().read(self.name)

    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        super()._write_start(draft, reports)
        totals = self._adjust(None, self.table.read(draft).withColumn("sign", F.lit(1)))
        baseline = F.col("requests_after").alias("requests_before")
        draft.write(
            self.name,
            totals.select(*self._by, baseline, "requests_after", "open_after"),
        )

    def _follow(self, draft: DraftRelease, upserts: DataFrame) -> None:
        totals = self._adjust(
            draft.read(self.name), to_signed_deltas(upserts, self._inputs)
        )
        draft.write(
            self.name, totals.filter("requests_before > 0 OR requests_after > 0")
        )

    def _adjust(self, totals: DataFrame | None, deltas: DataFrame) -> DataFrame:
        classified = STATUSES.attach(deltas, self.status_classes).withColumn(
            "month_start", month_start(F.col("created_date"))
        )
        conditions = {
            "requests_after": F.lit(True),
            "open_after": passes(OPEN_BACKLOG.filters),
        }
        return apply_deltas(totals, classified, self._by, conditions)


class Locations(Refresh):
    """Insert-only location dimension.

    A new location takes its attributes from its first published update, so apply batches in
    publication order.
    """

    table = KeyedTable("dim_location", ("location_key",))

    def read(self) -> DataFrame:
        return self.table.read(self.folder.current())

    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        locations = build_location_dimension(with_keys(clean_reports(reports)))
        locations = locations.withColumn("added_by_update", F.lit(None).cast("long"))
        self.table.replace(draft, stage(locations))

    def _merge(self, draft: DraftRelease, updates: DataFrame) -> None:
        order_by = ["published_at", "update_id"]
        locations = with_keys(clean_reports(updates)).select(
            *LOCATION_COLUMNS, *order_by
        )
        incoming = first_per_key(locations, ["location_key"], order_by).select(
            *LOCATION_COLUMNS, F.col("update_id").alias("added_by_update")
        )
        incoming = stage(incoming)
        existing_keys = self.table.rows_matching(draft, incoming).select(
            *self.table.keys
        )
        new_locations = join_null_safe(
            incoming, existing_keys, self.table.keys, "left_anti"
        )
        self.table.replace(draft, stage(new_locations))


class KeyedDimension(Refresh):
    """Append-only dashboard dimension with stable surrogate keys, so stored facts stay valid.

    New members get the next available keys. Their ``key_before`` is null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimension: Dimension,
        class_tables: Mapping[str, DataFrame] | None = None,
        area: ServiceArea = ServiceArea(),
    ):
        super().__init__(spark, folder)
        self.dimension = dimension
        self.class_tables = class_tables
        self.area = area

    def read(self) -> DataFrame:
        return self.folder.current().read(self.dimension.name)

    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        members = build_dimension_table(
            self.dimension, _clean_and_rename(reports), self.class_tables, self.area
        )
        members = members.withColumn("key_before", F.col(self.dimension.key))
        draft.write(self.dimension.name, members)

    def _merge(self, draft: DraftRelease, updates: DataFrame) -> None:
        extend_dimension(
            draft,
            self.dimension,
            _clean_and_rename(updates),
            self.class_tables,
            self.area,
        )


def extend_dimension(
    draft: DraftRelease,
    dimension: Dimension,
    facts: DataFrame,
    class_tables: Mapping[str, DataFrame] | None,
    area: ServiceArea,
) -> None:
    """Append new members from ``facts`` to a dimension, assigning the next surrogate keys."""
    existing = draft.read(dimension.name)
    key = dimension.key
    members = facts.select(*dimension.natural_key).distinct()
    existing_keys = broadcast_if_small(existing.select(*dimension.natural_key))
    new_members = stage(
        join_null_safe(members, existing_keys, dimension.natural_key, "left_anti")
    )
    if not new_members.isEmpty():
        added = build_dimension_table(dimension, new_members, class_tables, area)
        added = added.withColumn(key, F.col(key) + existing.count())
        draft.append(
            dimension.name,
            existing.limit(0).unionByName(added, allowMissingColumns=True),
        )
        duplicate_count = surplus_rows(draft.read(dimension.name), [key])
        GateResults({f"{dimension.name}_unique": duplicate_count}).enforce()


def _clean_and_rename(raw: DataFrame) -> DataFrame:
    return clean_reports(raw).withColumnsRenamed(MODEL_COLUMN_RENAMES)


def _build_facts_with_id(cleaned: DataFrame, *order_columns: str) -> DataFrame:
    facts = with_keys(cleaned).select(*FACT_COLUMNS, *order_columns)
    return filter_derived(facts, F.isnotnull("request_id"))


def _filter_missing_id(raw: DataFrame) -> DataFrame:
    return raw.filter(standardize_text(F.col("request_id")).isNull())
