"""Queries that ingest CSV exports or publish a star schema and report the result."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.jobs import star_export
from curbstar.models.star import (
    STAR_COLUMNS,
    build_star,
    compare_geography,
    denormalize_star,
)
from curbstar.plans import inputs
from curbstar.sources.csv_exports import check_headers, read_exports
from curbstar.sources.scratch import scratch_folder, stage
from curbstar.sources.tables import read_table


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export can be loaded and list its missing or extra columns."""
    return check_headers(read_table(spark, data_dir, "export_lines"))


def ingest_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid exports into one raw table, regardless of each file's layout."""
    input_dir = inputs.export_folder(spark, data_dir)
    return star_export.ingest_exports(spark, input_dir, scratch_folder(spark)).read(
        "records"
    )


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined data lines with their rejection reasons, for correction upstream."""
    return read_exports(spark, inputs.export_folder(spark, data_dir)).quarantine


def build_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star export job and report table sizes and whether the quality gates passed."""
    input_dir = inputs.export_folder(spark, data_dir)
    result = star_export.build_star_export(
        spark, input_dir, scratch_folder(spark), strict=False
    )
    return result.to_frame(spark)


def load_exported_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV, then reload and denormalize it; empty if a gate fails."""
    input_dir = inputs.export_folder(spark, data_dir)
    output_dir = scratch_folder(spark)
    result = star_export.build_star_export(spark, input_dir, output_dir, strict=False)
    if result.release is None:
        return denormalize_star(result.star.transform(lambda df: df.limit(0)))
    star = star_export.load_star(spark, output_dir)
    star.create_views()
    return denormalize_star(star)


def export_imputed_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the imputed star schema and compare each request's geography with its location's."""
    input_dir = inputs.export_folder(spark, data_dir)
    output_dir = scratch_folder(spark)
    result = star_export.build_star_export(
        spark,
        input_dir,
        output_dir,
        style=star_export.ExportStyle(display_names=True, stable=True),
        strict=False,
        boundaries=inputs.boundaries(spark, data_dir),
    )
    empty_star = result.star.transform(lambda df: df.limit(0))
    star = star_export.load_star(spark, output_dir) if result.release else empty_star
    return compare_geography(star)


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a star schema export of all reports and return each quality gate's result."""
    star = build_star(
        stage(inputs.keyed_reports(spark, data_dir).select("row_no", *STAR_COLUMNS))
    )
    return star_export.export_star(
        star, scratch_folder(spark), strict=False
    ).gates.to_frame(spark)


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid reports as a star schema; return each report's outcome and quarantine reason."""
    reports = inputs.reports(spark, data_dir)
    return star_export.publish_with_quarantine(reports, scratch_folder(spark))
