"""Profiling of exported CSV tables as the downstream tool will read them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.sources.releases import FORMAT_OPTIONS
from curbstar.sources.tables import create_small_df


def profile_csv_tables(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> DataFrame:
    """Return row, null and distinct counts and the min and max string per table and column."""
    reader = spark.read.options(**FORMAT_OPTIONS["csv"])
    tables = {name: reader.csv(f"{directory}/{name}") for name in names}
    unpivoted = [
        table.unpivot([], table.columns, "column", "text").select(
            F.lit(name), "*", F.lit(1)
        )
        for name, table in tables.items()
    ]
    # Placeholder rows keep the columns of empty tables in the result.
    placeholders = [
        (name, column, None, 0) for name in names for column in tables[name].columns
    ]
    schema = "table_name string, column_name string, text string, records int"
    return (
        reduce(
            lambda a, b: a.union(b),
            unpivoted,
            create_small_df(spark, placeholders, schema),
        )
        .groupBy("table_name", "column_name", "text")
        .agg(F.sum("records").alias("records"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("records").alias("row_count"),
            F.sum(F.when(F.isnull("text"), F.col("records"))).alias("empty_values"),
            F.count("text").alias("distinct_values"),
            F.min("text").alias("least_value"),
            F.max("text").alias("greatest_value"),
        )
    )
