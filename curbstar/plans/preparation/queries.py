"""Queries that return the output of individual preparation steps."""

from pyspark.sql import DataFrame, SparkSession

from curbstar.jobs.preparation import publish_without_sparse_columns, publish_zip_codes
from curbstar.plans import inputs
from curbstar.preparation import imputation
from curbstar.sources.scratch import scratch_folder


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with typed, standardised fields and derived date and time columns."""
    return inputs.cleaned(spark, data_dir)


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports without columns over 75% empty and return each column's sparsity."""
    release = publish_without_sparse_columns(
        inputs.reports(spark, data_dir), scratch_folder(spark)
    )
    return release.read("sparsity")


def location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key that identifies each report's physical location, with its components."""
    return inputs.keyed_reports(spark, data_dir).select(
        "row_no", "address_key", "lat_tick", "lon_tick", "geo_key", "location_key"
    )


def impute_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's ZIP and its source, imputing missing ZIPs from boundary polygons."""
    reports = inputs.reports(spark, data_dir)
    boundaries = inputs.boundaries(spark, data_dir)
    return publish_zip_codes(reports, boundaries, scratch_folder(spark)).read(
        "zip_codes"
    )


def impute_district_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's district and precinct, imputed from boundary polygons if missing."""
    layers = imputation.index_layers(
        inputs.boundaries(spark, data_dir), "district", "precinct"
    )
    return (
        inputs.cleaned(spark, data_dir)
        .transform(imputation.impute_district, layers["district"])
        .transform(imputation.impute_precinct, layers["precinct"])
        .select(
            "row_no",
            "council_district",
            "district_source",
            "police_precinct",
            "precinct_source",
        )
    )


def geocode_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a geo key for each report without coordinates, from reports at the same address."""
    return imputation.geocode_by_address(inputs.keyed_reports(spark, data_dir))
