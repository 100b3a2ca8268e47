"""Incrementally refresh the dashboard model from the portal's change feed."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.jobs.dashboard import KEYED_FACT, load_model
from curbstar.jobs.refresh import CurrentRequests, extend_dimension
from curbstar.models.dashboard import (
    CALENDAR_TABLE,
    DIMENSIONS,
    build_model,
    with_dimension_keys,
)
from curbstar.models.facts import MODEL_COLUMN_RENAMES
from curbstar.preparation.imputation import (
    GEOGRAPHY_LAYERS,
    impute_from_layers,
    index_layers,
)
from curbstar.quality.gates import GateResults, surplus_rows
from curbstar.settings import Calendar, ServiceArea
from curbstar.sources.releases import DraftRelease
from curbstar.sources.scratch import stage

_LINEAGE_COLUMNS = ("origin", "last_update_id")


class CurrentModel(CurrentRequests):
    """Maintain a model with one fact row per request: its latest state, with imputed geography.

    Each batch appends new dimension members and upserts only the affected fact rows, in a single
    release. Surrogate keys never change, so other fact rows stay valid and ``geography_key_before``
    still identifies a request's geography at the initial load. Read the model with
    :func:`curbstar.jobs.dashboard.load_model`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boundaries: DataFrame,
        class_tables: Mapping[str, DataFrame],
        calendar: Calendar = Calendar(),
        area: ServiceArea = ServiceArea(),
    ):
        super().__init__(spark, folder)
        self.layers = index_layers(boundaries, *GEOGRAPHY_LAYERS)
        self.class_tables = class_tables
        self.calendar = calendar
        self.area = area

    def read(self) -> DataFrame:
        return load_model(self.folder.spark, str(self.folder.root)).fact

    def _clean(self, raw: DataFrame) -> DataFrame:
        return impute_from_layers(super()._clean(raw), self.layers)

    def _write_start(self, draft: DraftRelease, reports: DataFrame) -> None:
        super()._write_start(draft, reports)
        facts = _build_model_facts(self.table.read(draft))
        model = build_model(facts, self.class_tables, self.calendar, self.area)
        draft.write_all({CALENDAR_TABLE: model.calendar, **model.dimensions})
        fact_df = with_dimension_keys(facts, model.dimensions, *_LINEAGE_COLUMNS)
        _validate_and_write(
            draft, fact_df.withColumn("geography_key_before", F.col("geography_key"))
        )

    def _follow(self, draft: DraftRelease, updates: DataFrame) -> None:
        facts = _build_model_facts(updates)
        actions = {
            dim.name: partial(
                extend_dimension, draft, dim, facts, self.class_tables, self.area
            )
            for dim in DIMENSIONS
        }
        run_concurrently(draft.spark, actions)
        fact_df = with_dimension_keys(
            facts, {name: draft.read(name) for name in actions}, *_LINEAGE_COLUMNS
        )
        initial = KEYED_FACT.rows_matching(draft, updates).select(
            "request_id", "geography_key_before"
        )
        _validate_and_write(draft, stage(fact_df.join(initial, "request_id", "left")))


def _validate_and_write(draft: DraftRelease, fact_df: DataFrame) -> None:
    """Upsert fact rows, then validate their grain and referential integrity.

    The foreign keys were just looked up, so a null check is enough to find unmatched rows.
    """
    written = KEYED_FACT.replace(draft, fact_df.drop("row_no"))
    unmatched = written.filter(" OR ".join(f"{dim.key} IS NULL" for dim in DIMENSIONS))
    checks = {
        "fact_grain": partial(surplus_rows, written, ["request_id"]),
        "dimensions_matched": unmatched.count,
    }
    GateResults(run_concurrently(draft.spark, checks)).enforce()


def _build_model_facts(requests: DataFrame) -> DataFrame:
    """Convert requests to fact rows for the model.

    ``row_no`` is null because a request's current state does not correspond to an export row.
    """
    derived_columns = {
        "row_no": F.lit(None).cast("long"),
        "last_update_id": F.col("update_id"),
        "hour": F.hour("created_ts"),
        "request_count": F.lit(1).cast("long"),
    }
    return requests.withColumnsRenamed(MODEL_COLUMN_RENAMES).withColumns(
        derived_columns
    )
