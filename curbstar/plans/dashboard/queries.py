"""Queries for the surrogate-key dashboard model and its published outputs."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.jobs.dashboard import (
    export_model,
    load_model,
    publish_model,
    publish_pages,
)
from curbstar.models import dashboard
from curbstar.models.classes import CHANNELS, MATERIALS, STATUSES
from curbstar.models.slicers import Slicers, apply_slicers
from curbstar.models.time_intelligence import daily_requests
from curbstar.plans import inputs
from curbstar.quality.written_files import profile_csv_tables
from curbstar.reports.executive import measure_attributes, measure_table, slicer_cube
from curbstar.sources.releases import publish_table
from curbstar.sources.scratch import scratch_folder
from curbstar.sources.stable_folder import STABLE_FOLDER

# Bulk or hazardous waste on the right of way, reported through digital channels on weekdays.
CURBSIDE_PICKUPS: Slicers = {
    "year": 2025,
    "is_weekend": False,
    "region": ["NORTH", "WEST"],
    "type_category": ["Bulk", "Hazardous"],
    "location_category": "ROW",
    "source_category": "Digital",
}

_FLAT_ATTRIBUTES = (
    "year",
    "quarter_name",
    "is_weekend",
    "region",
    "council_district",
    "zip_code",
    "dump_type",
    "violation_type",
    "type_category",
    "location_type",
    "location_category",
    "status",
    "status_category",
    "is_closed",
    "source_name",
    "source_category",
)


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily report counts."""
    return daily_requests(inputs.facts(spark, data_dir))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported combination of region, district and ZIP with a surrogate key."""
    return dashboard.build_dimension_table(
        dashboard.GEOGRAPHY, inputs.facts(spark, data_dir)
    )


def dim_dump_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported materials with their parent type and category."""
    return _classified_dimension(spark, data_dir, dashboard.DUMP_TYPE)


def dim_dump_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported site types, classified as right of way, public or private."""
    return _classified_dimension(spark, data_dir, dashboard.DUMP_LOCATION)


def dim_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported statuses with their category and ``is_closed`` flag."""
    return _classified_dimension(spark, data_dir, dashboard.STATUS)


def dim_request_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intake channels in use, classified as digital, phone or other."""
    return _classified_dimension(spark, data_dir, dashboard.REQUEST_SOURCE)


def fact_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrow fact table: date, hour and five surrogate keys per report."""
    return _model(spark, data_dir).fact


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the attributes of its six dimensions."""
    denormalized_df = _model(spark, data_dir).flatten(_FLAT_ATTRIBUTES)
    return denormalized_df.select("row_no", "request_id", *_FLAT_ATTRIBUTES)


def slice_fact(
    spark: SparkSession, data_dir: str, slicers: Slicers = CURBSIDE_PICKUPS
) -> DataFrame:
    """Drill through from a dashboard metric to the reports that match all ``slicers``."""
    facts = apply_slicers(inputs.facts_for(spark, data_dir, slicers), slicers)
    return facts.withColumnRenamed("dump_type", "dumping_description").select(
        "row_no",
        "request_id",
        "created_date",
        "hour",
        "zip_code",
        "dumping_description",
    )


def build_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full model with imputed geography and summarise its table relationships."""
    reports = inputs.reports(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    classes = inputs.class_tables(spark, data_dir)
    return publish_model(reports, boundaries, classes, scratch_folder(spark))


def export_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validated model as CSV to stable paths and profile the exported files."""
    reports = inputs.reports(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    model_dir = scratch_folder(spark)
    export_dir = scratch_folder(spark)
    publish_model(reports, boundaries, inputs.class_tables(spark, data_dir), model_dir)
    release = export_model(load_model(spark, model_dir), export_dir, stable=True)
    return profile_csv_tables(
        spark, f"{export_dir}/{STABLE_FOLDER}", list(release.tables)
    )


def stored_model_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the model, then compute monthly right-of-way measures from its tables alone."""
    reports = inputs.reports(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    model_dir = scratch_folder(spark)
    publish_model(reports, boundaries, inputs.class_tables(spark, data_dir), model_dir)
    by, slicers = ["region", "month"], {"year": 2025}
    model = load_model(spark, model_dir).slice(
        {"location_category": "ROW", "year": [2022, 2025]}
    )
    return measure_table(model.flatten(measure_attributes(by, slicers)), by, slicers)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables for all four pages and return the control totals that reconcile them."""
    reports = inputs.reports(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    classes = inputs.class_tables(spark, data_dir, MATERIALS, STATUSES)
    return publish_pages(reports, boundaries, classes, scratch_folder(spark)).read(
        "control_totals"
    )


def dashboard_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of the core measures over the main slicers to avoid fact table scans."""
    cube = slicer_cube(inputs.facts(spark, data_dir, MATERIALS, STATUSES, CHANNELS))
    return publish_table(cube, scratch_folder(spark), "dashboard_aggregates")


def _classified_dimension(
    spark: SparkSession, data_dir: str, dimension: dashboard.Dimension
) -> DataFrame:
    classes = inputs.class_tables(spark, data_dir, dimension.classification)
    return dashboard.build_dimension_table(
        dimension, inputs.facts(spark, data_dir), classes
    )


def _model(spark: SparkSession, data_dir: str) -> dashboard.DashboardModel:
    classes = inputs.class_tables(spark, data_dir)
    return dashboard.build_model(inputs.facts(spark, data_dir), classes)
