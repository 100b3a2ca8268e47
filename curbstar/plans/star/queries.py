"""Queries for the fact and dimension tables that join on natural keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.models import star
from curbstar.operators.numbering import with_row_numbers
from curbstar.plans import inputs


def fact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per report, with its date, location and category keys."""
    return inputs.keyed_reports(spark, data_dir).select("row_no", *star.FACT_COLUMNS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per date on which a report was created."""
    return star.build_date_dimension(inputs.keyed_reports(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per location, with attributes from its first report."""
    return star.build_location_dimension(inputs.keyed_reports(spark, data_dir))


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair of site type and material, with its category key."""
    return star.build_category_dimension(inputs.cleaned(spark, data_dir))


def dim_intake_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intake method and status labels, with their sort order in each dimension."""
    cleaned = inputs.cleaned(spark, data_dir)

    def build_sorted_dimension(table_name: str, field: str) -> DataFrame:
        labels = star.build_label_dimension(cleaned, field).toDF("label")
        return with_row_numbers(labels, ["label"], "sort_order").select(
            F.lit(table_name).alias("table_name"), "label", "sort_order"
        )

    return build_sorted_dimension("dim_intake", "method_received").union(
        build_sorted_dimension("dim_status", "status")
    )


def location_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a gap-free location surrogate key to each report, for tools that join faster on integers."""
    return star.with_location_ids(
        inputs.keyed_reports(spark, data_dir).select("row_no", "location_key")
    )
