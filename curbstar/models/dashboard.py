"""Dashboard star schema: a narrow fact table with integer keys, five dimensions and a calendar."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.models.calendar import calendar_attributes, build_calendar_dimension
from curbstar.models.classes import (
    CHANNELS,
    CLASSIFICATIONS,
    MATERIALS,
    SITES,
    STATUSES,
    Classification,
)
from curbstar.models.slicers import Slicers, passes, split_slicers
from curbstar.operators.lookup import broadcast_if_small, lookup
from curbstar.operators.numbering import with_row_numbers
from curbstar.schema import MODEL_COLUMN_NAMES, MODEL_TABLE_NAMES
from curbstar.settings import Calendar, ServiceArea
from curbstar.sources.scratch import stage


@dataclass(frozen=True)
class Dimension:
    """A dimension's table ``name``, integer surrogate ``key`` and natural key columns."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    classification: Classification | None = None


def _make_classified_dimension(
    name: str, key: str, classification: Classification
) -> Dimension:
    return Dimension(name, key, (classification.label,), classification)


GEOGRAPHY = Dimension(
    "dim_geography", "geography_key", ("region", "council_district", "zip_code")
)
DUMP_TYPE = _make_classified_dimension("dim_dump_type", "dump_type_key", MATERIALS)
DUMP_LOCATION = _make_classified_dimension(
    "dim_dump_location", "dump_location_key", SITES
)
STATUS = _make_classified_dimension("dim_status_class", "status_key", STATUSES)
REQUEST_SOURCE = _make_classified_dimension(
    "dim_request_source", "intake_key", CHANNELS
)

DIMENSIONS = (GEOGRAPHY, DUMP_TYPE, DUMP_LOCATION, STATUS, REQUEST_SOURCE)

_FACT_ATTRIBUTES = ("row_no", "request_id", "created_date", "hour")

# The report fact columns required to build the model.
MODEL_INPUTS = (
    *_FACT_ATTRIBUTES,
    *(name for dimension in DIMENSIONS for name in dimension.natural_key),
    "request_count",
)

FACT_TABLE = "fact_keyed"
CALENDAR_TABLE = "dim_calendar"

# Partition column of the stored fact table.
YEAR_PARTITION = "created_year"


@dataclass(frozen=True)
class DashboardModel:
    """The fact table and its dimensions. Filters propagate only from dimensions to facts."""

    fact: DataFrame
    calendar: DataFrame
    dimensions: Mapping[str, DataFrame]

    def slice(self, slicers: Slicers) -> "DashboardModel":
        """Return a copy with the fact table filtered by all slicers and dimensions unchanged."""
        fact_df = self.fact
        date_slicers, remaining_slicers = split_slicers(slicers, calendar_attributes())
        if date_slicers:
            dates_df = self.calendar.filter(passes(date_slicers))
            join_conditions = [F.col("created_date") == F.col("calendar_date")]
            if YEAR_PARTITION in fact_df.columns:
                # Logically redundant, but enables partition pruning by year.
                join_conditions.append(F.col(YEAR_PARTITION) == F.col("year"))
            fact_df = fact_df.join(F.broadcast(dates_df), join_conditions, "left_semi")
        for dimension in DIMENSIONS:
            dim_df = self.dimensions[dimension.name]
            dim_slicers, remaining_slicers = split_slicers(
                remaining_slicers, dim_df.columns
            )
            if dim_slicers:
                keys_df = dim_df.filter(passes(dim_slicers)).select(dimension.key)
                fact_df = fact_df.join(
                    broadcast_if_small(keys_df), dimension.key, "left_semi"
                )
        return replace(
            self,
            fact=fact_df.filter(passes(remaining_slicers)).select(self.fact.columns),
        )

    def flatten(self, attributes: Collection[str]) -> DataFrame:
        """Denormalize ``attributes`` onto the fact table, joining only the required dimensions."""
        flat_df = self.fact
        date_cols = [name for name in calendar_attributes() if name in attributes]
        if date_cols:
            dates_df = self.calendar.select(
                F.col("calendar_date").alias("created_date"), *date_cols
            )
            flat_df = flat_df.join(F.broadcast(dates_df), "created_date", "left")
        for dimension in DIMENSIONS:
            dim_df = self.dimensions[dimension.name]
            dim_cols = [
                name
                for name in dim_df.columns
                if name in attributes and name != dimension.key
            ]
            if dim_cols:
                flat_df = lookup(
                    flat_df, dim_df.select(dimension.key, *dim_cols), [dimension.key]
                )
        unknown_attributes = sorted(set(attributes) - set(flat_df.columns))
        if unknown_attributes:
            raise ValueError(
                f"the model has no attribute {', '.join(unknown_attributes)}"
            )
        return flat_df

    def display_tables(
        self, table_names: Mapping[str, str] = MODEL_TABLE_NAMES
    ) -> dict[str, DataFrame]:
        """Format all seven tables for dashboard import: display names and True/False strings."""
        tables = {
            FACT_TABLE: self.fact.drop("row_no", YEAR_PARTITION),
            CALENDAR_TABLE: self.calendar.select(*calendar_attributes()),
            **self.dimensions,
        }
        formatted_tables = {}
        for name, df in tables.items():
            display_names = {
                column: column.title().replace("_", "") for column in df.columns
            }
            display_names |= MODEL_COLUMN_NAMES.get(name, {})
            bool_cols = [column for column, dtype in df.dtypes if dtype == "boolean"]
            bool_strings = {
                column: F.initcap(F.col(column).cast("string")) for column in bool_cols
            }
            formatted_tables[table_names[name]] = df.withColumns(bool_strings).toDF(
                *display_names.values()
            )
        return formatted_tables


def build_dimension_table(
    dimension: Dimension,
    facts: DataFrame,
    class_tables: Mapping[str, DataFrame] | None = None,
    area: ServiceArea = ServiceArea(),
) -> DataFrame:
    """Build a dimension from the distinct members in ``facts``, including their class columns.

    Surrogate keys start at 1 and follow natural key order.
    """
    members_df = facts.select(*dimension.natural_key).distinct()
    keyed_df = with_row_numbers(members_df, dimension.natural_key, dimension.key)
    if dimension.classification is None:
        return with_service_area(keyed_df, area)
    return dimension.classification.attach(
        keyed_df, class_tables[dimension.classification.table]
    )


def with_service_area(
    geography_df: DataFrame, area: ServiceArea = ServiceArea()
) -> DataFrame:
    """Add constant city and state columns so that models of different areas can be combined."""
    return geography_df.withColumns(
        {"city": F.lit(area.city), "state": F.lit(area.state)}
    )


def build_model(
    facts: DataFrame,
    class_tables: Mapping[str, DataFrame],
    calendar: Calendar = Calendar(),
    area: ServiceArea = ServiceArea(),
) -> DashboardModel:
    """Build the dimensions and add their surrogate keys to the facts.

    Keys change when members are added, so a fact table is only valid with the dimensions it was
    built with. :mod:`curbstar.jobs.refresh` extends a dimension while preserving existing keys.
    """
    dimensions = _build_all_dimensions(facts, class_tables, area)
    calendar_df = build_calendar_dimension(facts.sparkSession, calendar)
    return DashboardModel(
        with_dimension_keys(facts, dimensions), calendar_df, dimensions
    )


def with_dimension_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], *extra_cols: str
) -> DataFrame:
    """Build the fact table by looking up each report's keys in the stored ``dimensions``."""
    fact_df = facts.select(*MODEL_INPUTS, *extra_cols)
    for dimension in DIMENSIONS:
        keys_df = dimensions[dimension.name].select(
            dimension.key, *dimension.natural_key
        )
        fact_df = lookup(fact_df, keys_df, dimension.natural_key)
    foreign_keys = [dim.key for dim in DIMENSIONS]
    return fact_df.select(
        *_FACT_ATTRIBUTES, *foreign_keys, "request_count", *extra_cols
    )


def _build_all_dimensions(
    facts: DataFrame, class_tables: Mapping[str, DataFrame], area: ServiceArea
) -> dict[str, DataFrame]:
    """Build all five dimensions like :func:`build_dimension_table`, in one scan and one sort."""
    attributes = [name for dim in DIMENSIONS for name in dim.natural_key]
    dim_name_exprs = [
        F.when(F.grouping(dim.natural_key[0]) == 0, dim.name) for dim in DIMENSIONS
    ]
    grouped = facts.groupingSets([dim.natural_key for dim in DIMENSIONS], *attributes)
    members_df = grouped.agg(F.coalesce(*dim_name_exprs).alias("dimension"))
    members_df = with_service_area(
        with_row_numbers(members_df, ["dimension", *attributes], "number"), area
    )
    for classification in CLASSIFICATIONS:
        members_df = classification.attach(
            members_df, class_tables[classification.table]
        )
    members_df = stage(members_df)
    min_row_numbers = dict(members_df.groupBy("dimension").min("number").collect())

    def extract_dimension(dimension: Dimension) -> DataFrame:
        key = F.col("number") - min_row_numbers.get(dimension.name, 0) + 1
        classification = dimension.classification
        descriptive_cols = (
            classification.unlisted if classification else ("city", "state")
        )
        dim_df = members_df.filter(F.col("dimension") == dimension.name)
        return dim_df.select(
            key.alias(dimension.key), *dimension.natural_key, *descriptive_cols
        )

    return {dim.name: extract_dimension(dim) for dim in DIMENSIONS}
