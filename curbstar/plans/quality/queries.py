"""Queries that assess data quality."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.plans import inputs
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography
from curbstar.preparation.keying import with_keys
from curbstar.quality import audits, diagnostics, profile


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned table's size, nulls, duplicates and five sparsest columns."""
    return profile.cleaned_quality_report(inputs.cleaned(spark, data_dir))


def completeness_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how cleaning and imputation change each field's completeness."""
    boundaries = inputs.boundaries(spark, data_dir)
    return profile.completeness_change(inputs.reports(spark, data_dir), boundaries)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prepared data on completeness, accuracy, consistency, uniqueness and timeliness."""
    boundaries = inputs.boundaries(spark, data_dir)
    return profile.quality_scorecard(
        impute_geography(inputs.cleaned(spark, data_dir), boundaries)
    )


def temporal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's volume and longest gap, to identify usable baseline years."""
    return audits.temporal_coverage(inputs.facts(spark, data_dir))


def zip_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each reported ZIP matches the boundary polygons."""
    boundaries = inputs.boundaries(spark, data_dir)
    return audits.zip_boundary_audit(inputs.cleaned(spark, data_dir), boundaries)


def zip_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify ZIPs reported under multiple regions or districts, with their primary parent."""
    return audits.zip_hierarchy_conflicts(inputs.facts(spark, data_dir))


def missing_zip_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure regional bias from dropping reports with no ZIP, and how much imputation corrects."""
    return audits.missing_zip_bias(inputs.facts_with_filled_zips(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the reports and incoming updates for fact keys with no matching dimension row."""
    keyed_updates = with_keys(clean_reports(inputs.updates(spark, data_dir)))
    table_names = ("dumping_reports", "report_updates")
    return audits.orphan_keys(
        inputs.keyed_reports(spark, data_dir), keyed_updates, table_names
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, padded and discarded values in each field."""
    return profile.cleaning_audit(inputs.reports(spark, data_dir))


def repeated_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the duplicate request IDs that fail the grain gate as copied, revised or reused."""
    return diagnostics.repeated_request_ids(inputs.keyed_reports(spark, data_dir))


def category_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants that fail the category gate to their most common spelling."""
    return diagnostics.category_spelling_conflicts(inputs.cleaned(spark, data_dir))
