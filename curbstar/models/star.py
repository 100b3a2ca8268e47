"""Star schema with natural keys: one fact row per report and five dimension tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.functions.dates import month_name, weekday_name
from curbstar.functions.keys import category_key
from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import lookup
from curbstar.operators.numbering import with_row_numbers
from curbstar.operators.ranking import first_per_key
from curbstar.schema import DISPLAY_NAMES
from curbstar.sources.scratch import stage

FACT_COLUMNS = (
    "request_id",
    "created_ts",
    "created_date",
    "method_received",
    "status",
    "police_precinct",
    "council_district",
    "zip_code",
    "violation_located_at",
    "dumping_description",
    "location_key",
    "category_key",
)
LOCATION_COLUMNS = (
    "location_key",
    "location",
    "latitude",
    "longitude",
    "zip_code",
    "police_precinct",
    "council_district",
)
CATEGORY_LABELS = ("violation_located_at", "dumping_description")

# Join key between each dimension and the fact table.
DIMENSION_KEYS = {
    "dim_date": "created_date",
    "dim_location": "location_key",
    "dim_category": "category_key",
    "dim_intake": "method_received",
    "dim_status": "status",
}

# Input columns required to build the star schema, excluding the ordering columns.
STAR_COLUMNS = tuple(dict.fromkeys(FACT_COLUMNS + LOCATION_COLUMNS))


@dataclass(frozen=True)
class Star:
    """The fact table and its five dimension tables."""

    fact: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame
    dim_category: DataFrame
    dim_intake: DataFrame
    dim_status: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Star":
        """Return a new ``Star`` with ``func`` applied to each table."""
        return Star(**{name: func(table) for name, table in self.tables().items()})

    def with_display_names(self) -> "Star":
        """Rename columns to the display names that dashboard files import."""
        renamed = replace(
            self, dim_date=self.dim_date.withColumnRenamed("created_date", "Date")
        )
        return renamed.transform(lambda table: table.withColumnsRenamed(DISPLAY_NAMES))

    def with_model_names(self) -> "Star":
        """Undo :meth:`with_display_names`. This is a no-op if no display names are present."""
        renames = {
            "Date": "created_date",
            **{label: name for name, label in DISPLAY_NAMES.items()},
        }
        return self.transform(lambda table: table.withColumnsRenamed(renames))

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view in the current session."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(prefix + name)


STAR_TABLES = tuple(field.name for field in fields(Star))


def build_star(keyed_df: DataFrame, order: Sequence[str] = ("row_no",)) -> Star:
    """Build the star schema from keyed reports; ``order`` picks each location's first report."""
    return Star(
        fact=keyed_df.select(*FACT_COLUMNS),
        dim_date=build_date_dimension(keyed_df),
        dim_location=build_location_dimension(keyed_df, order),
        dim_category=build_category_dimension(keyed_df),
        dim_intake=build_label_dimension(keyed_df, "method_received"),
        dim_status=build_label_dimension(keyed_df, "status"),
    )


def build_date_dimension(keyed_df: DataFrame) -> DataFrame:
    """Return one row per report date, using ISO weeks and Monday as day 0."""
    day = F.col("created_date")
    return filter_derived(keyed_df.select(day).distinct(), day.isNotNull()).select(
        day,
        F.year(day).alias("year"),
        F.month(day).alias("month_number"),
        month_name(day).alias("month_name"),
        F.weekday(day).alias("day_of_week_number"),
        weekday_name(day).alias("day_of_week_name"),
        F.weekofyear(day).alias("week_of_year"),
    )


def build_location_dimension(
    keyed_df: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return one row per location from its first report, so later reports never update it."""
    locations = keyed_df.select(*LOCATION_COLUMNS, *order)
    return first_per_key(locations, ["location_key"], order).drop(*order)


def build_category_dimension(keyed_df: DataFrame) -> DataFrame:
    """Return distinct site and material pairs. Spelling variants sharing a key fail validation."""
    pairs = keyed_df.select(*CATEGORY_LABELS).distinct()
    return pairs.withColumn("category_key", category_key(*map(F.col, CATEGORY_LABELS)))


def build_deduplicated_category_dimension(
    keyed_df: DataFrame, order: Sequence[str] = ("row_no",)
) -> DataFrame:
    """Return one row per category key, using the labels from its first report."""
    categories = keyed_df.select(*CATEGORY_LABELS, "category_key", *order)
    return first_per_key(categories, ["category_key"], order).drop(*order)


def build_label_dimension(cleaned_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a label column. Labels are never null after cleaning."""
    return cleaned_df.select(column).distinct()


def with_location_ids(facts: DataFrame) -> DataFrame:
    """Add ``location_id``, a sequential surrogate key in ``location_key`` order, nulls last."""
    facts = stage(facts)
    keys = ["location_key"]
    ids = with_row_numbers(facts.select(keys).distinct(), keys, "location_id")
    return lookup(facts, stage(ids), keys)


def denormalize_star(star: Star) -> DataFrame:
    """Join the fact table of a stored star schema to its dimension attributes."""
    dimensions_by_key = {
        "created_date": star.dim_date.select("created_date", "week_of_year"),
        "category_key": star.dim_category.select("category_key", "dumping_description"),
        "intake_key": star.dim_intake.withColumn(
            "intake_key", F.col("method_received")
        ),
        "status_key": star.dim_status.withColumn("status_key", F.col("status")),
        "location_key": star.dim_location.select(
            "location_key", "location", "latitude", "longitude"
        ),
    }
    joined_df = star.fact.drop("police_precinct", *CATEGORY_LABELS).withColumnsRenamed(
        {"method_received": "intake_key", "status": "status_key"}
    )
    for key, dimension in dimensions_by_key.items():
        joined_df = lookup(joined_df, dimension, [key])
    return joined_df.select(
        "request_id",
        "created_ts",
        "zip_code",
        "council_district",
        "location_key",
        "week_of_year",
        "location",
        "latitude",
        "longitude",
        "dumping_description",
        "method_received",
        "status",
    )


def compare_geography(star: Star) -> DataFrame:
    """Return each request's geography alongside that of the first report at its location."""
    renames = {
        "zip_code": "location_zip",
        "council_district": "location_district",
        "police_precinct": "location_precinct",
    }
    facts = star.fact.select(
        "request_id", "created_ts", "location_key", "category_key", *renames
    )
    locations = star.dim_location.select("location_key", *renames).withColumnsRenamed(
        renames
    )
    return lookup(facts, locations, ["location_key"])
