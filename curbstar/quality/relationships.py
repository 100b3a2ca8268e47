"""Referential integrity audits between a stored fact table and its dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.functions.ratios import sum_where
from curbstar.models.dashboard import CALENDAR_TABLE, DIMENSIONS, DashboardModel
from curbstar.models.star import DIMENSION_KEYS, Star


def audit_star(star: Star) -> DataFrame:
    """Run :func:`audit_relationships` on the five relationships of the natural-key star schema."""
    tables = star.tables()
    dim_keys = {name: tables[name].select(key) for name, key in DIMENSION_KEYS.items()}
    return audit_relationships(star.fact, dim_keys)


def audit_model(model: DashboardModel) -> DataFrame:
    """Run :func:`audit_relationships` on the six relationships of the dashboard model."""
    dim_keys = {
        dim.name: model.dimensions[dim.name].select(dim.key) for dim in DIMENSIONS
    }
    date_keys = model.calendar.select(F.col("calendar_date").alias("created_date"))
    return audit_relationships(model.fact, {CALENDAR_TABLE: date_keys, **dim_keys})


def audit_relationships(
    fact: DataFrame, dim_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows, duplicate keys, referenced members and unmatched facts of each dimension.

    ``dim_keys`` maps each dimension to its single key column, named as in ``fact``. All keys are
    counted in one pass over the fact table, which avoids joins and hot-key skew.
    """
    keys = [
        F.col(table.columns[0]).cast("string").alias(name)
        for name, table in dim_keys.items()
    ]
    union_inputs = [
        fact.sparkSession.range(1).select(
            F.explode(F.lit(list(dim_keys))).alias("table_name")
        ),
        fact.select(keys)
        .unpivot([], None, "table_name", "key")
        .withColumn("facts", F.lit(1)),
        *(
            table.select(key)
            .unpivot([], None, "table_name", "key")
            .withColumn("rows", F.lit(1))
            for key, table in zip(keys, dim_keys.values())
        ),
    ]
    fact_rows = F.col("facts")
    dim_rows = F.col("rows")
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), union_inputs)
        .groupBy("table_name", "key")
        .agg(F.count(fact_rows).alias("facts"), F.count(dim_rows).alias("rows"))
        .groupBy("table_name")
        .agg(
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(dim_rows).alias("row_count"),
            F.count_if(dim_rows > 1).alias("repeated_keys"),
            sum_where("rows", fact_rows > 0).alias("members_used"),
            sum_where("facts", dim_rows == 0).alias("unmatched_facts"),
        )
    )
