"""Input loaders shared by most queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from curbstar.models.classes import CLASSIFICATIONS, Classification
from curbstar.models.facts import build_report_facts
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_zip, index_layer
from curbstar.preparation.keying import with_keys
from curbstar.sources.replay import restore_exports
from curbstar.sources.scratch import scratch_folder
from curbstar.sources.tables import read_table


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reports from the full export."""
    return read_table(spark, data_dir, "dumping_reports")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw change feed."""
    return read_table(spark, data_dir, "report_updates")


def boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the boundary polygons for all layers."""
    return read_table(spark, data_dir, "boundaries")


def class_tables(
    spark: SparkSession, data_dir: str, *classifications: Classification
) -> dict[str, DataFrame]:
    """Return the lookup tables for the given classifications (default: all), keyed by name."""
    selected = classifications or CLASSIFICATIONS
    return {c.table: read_table(spark, data_dir, c.table) for c in selected}


def export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV exports to a scratch folder and return its path."""
    folder = f"{scratch_folder(spark)}/exports"
    restore_exports(read_table(spark, data_dir, "export_lines"), folder)
    return folder


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports."""
    return clean_reports(reports(spark, data_dir))


def keyed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports with their natural keys."""
    return with_keys(cleaned(spark, data_dir))


def facts(
    spark: SparkSession, data_dir: str, *classifications: Classification
) -> DataFrame:
    """Build one fact row per report, enriched with the given classifications."""
    result = build_report_facts(cleaned(spark, data_dir))
    for classification in classifications:
        result = classification.attach(
            result, read_table(spark, data_dir, classification.table)
        )
    return result


def facts_for(
    spark: SparkSession, data_dir: str, attributes: Collection[str]
) -> DataFrame:
    """Return :func:`facts` with only the classifications that provide ``attributes``."""
    required = [c for c in CLASSIFICATIONS if set(c.unlisted) & set(attributes)]
    return facts(spark, data_dir, *required)


def facts_with_filled_zips(
    spark: SparkSession, data_dir: str, *classifications: Classification
) -> DataFrame:
    """Return :func:`facts` with missing ZIP codes imputed from boundary polygons."""
    zip_index = index_layer(boundaries(spark, data_dir), "zip")
    return impute_zip(facts(spark, data_dir, *classifications), zip_index)
