"""Queries that use the change feed to refresh tables in batches or derive request lifecycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.jobs import refresh
from curbstar.jobs.dashboard import load_model
from curbstar.jobs.model_refresh import CurrentModel
from curbstar.models.classes import STATUSES
from curbstar.models.dashboard import GEOGRAPHY
from curbstar.models.facts import build_report_facts
from curbstar.plans import inputs
from curbstar.preparation.cleaning import clean_reports
from curbstar.reports import backlog, lifecycle
from curbstar.sources.releases import publish_table
from curbstar.sources.scratch import scratch_folder
from curbstar.sources.tables import read_table


def daily_refresh_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return each request's current row, marked exported, updated or new."""
    return _run(
        refresh.CurrentRequests(spark, scratch_folder(spark)), spark, data_dir
    ).select(
        "request_id",
        "origin",
        "last_update_id",
        "created_ts",
        "method_received",
        "status",
        "police_precinct",
        "council_district",
        "zip_code",
        "location_key",
        "category_key",
    )


def incremental_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the location dimension, recording which update inserted each new location."""
    return _run(refresh.Locations(spark, scratch_folder(spark)), spark, data_dir)


def extend_geography_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new members from the feed to the geography dimension, preserving existing keys."""
    members = _run(
        refresh.KeyedDimension(spark, scratch_folder(spark), GEOGRAPHY), spark, data_dir
    )
    is_new = F.isnull("key_before").alias("is_new")
    return members.select(*GEOGRAPHY.natural_key, is_new, "key_before", GEOGRAPHY.key)


def incremental_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per ZIP and month before and after the feed's late arrivals and corrections."""
    statuses = read_table(spark, data_dir, "status_classes")
    return _run(
        refresh.MonthlyTotals(spark, scratch_folder(spark), statuses), spark, data_dir
    )


def incremental_dashboard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the dashboard model and return one flattened row per request."""
    folder = scratch_folder(spark)
    lookup_tables = inputs.boundaries(spark, data_dir), inputs.class_tables(
        spark, data_dir
    )
    _run(CurrentModel(spark, folder, *lookup_tables), spark, data_dir)
    output_cols = (
        "request_id origin last_update_id created_date hour year region council_district zip_code"
        " dump_type type_category location_type location_category status is_closed source_name"
        " source_category geography_key geography_key_before"
    ).split()
    return load_model(spark, folder).flatten(output_cols).select(output_cols)


def backlog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's end-of-day backlog, inflow and outflow for every day of the feed."""
    raw = inputs.reports(spark, data_dir).unionByName(
        inputs.updates(spark, data_dir), True
    )
    statuses = read_table(spark, data_dir, STATUSES.table)
    return backlog.backlog_history(
        STATUSES.attach(build_report_facts(clean_reports(raw)), statuses)
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's status history with validity intervals."""
    history = lifecycle.status_history(clean_reports(inputs.updates(spark, data_dir)))
    return publish_table(history, scratch_folder(spark), "status_history")


def resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution times and reopen counts per region from the change feed."""
    facts = build_report_facts(clean_reports(inputs.updates(spark, data_dir)))
    classified_facts = STATUSES.attach(
        facts, read_table(spark, data_dir, STATUSES.table)
    )
    return lifecycle.resolution_times(classified_facts, ["region"])


def _run(job: refresh.Refresh, spark: SparkSession, data_dir: str) -> DataFrame:
    return job.run(inputs.reports(spark, data_dir), inputs.updates(spark, data_dir))
