"""Tests for the slicer cube's distinct location counts and memory usage."""

from pyspark.sql import functions as F

from curbstar.reports.executive import DEFAULT_SLICERS, slicer_cube
from tests.comparing import rows
from tests.measuring import MB, measured


def make_facts(spark, num_rows, location_expr):
    return spark.range(0, num_rows, 1, 1).selectExpr(
        f"{location_expr} AS location_key",
        "nullif(id % 3, 0) AS year",
        "string(id % 5) AS region",
        "string(id % 7) AS type_category",
        "string(id % 2) AS source_category",
        "id % 4 = 0 AS is_closed",
        "1L AS request_count",
    )


def test_distinct_location_counts_match_builtin_cube(spark):
    facts_df = make_facts(
        spark, 500, "if(id % 13 = 0, 'UNKNOWN', string(nullif(id % 44, 0)))"
    )
    expected_df = facts_df.cube(*DEFAULT_SLICERS).agg(
        F.grouping_id().alias("totalled"),
        F.count("*").alias("total_requests"),
        F.avg(F.col("is_closed").cast("int")).alias("closure_rate"),
        F.count_distinct(F.nullif("location_key", F.lit("UNKNOWN"))).alias(
            "distinct_locations"
        ),
    )
    assert rows(slicer_cube(facts_df), *expected_df.columns) == rows(expected_df)


def test_locations_are_not_duplicated_in_memory_per_grouping_set(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 1)
    with measured(spark, tmp_path / "log") as metrics:
        cube_rows = slicer_cube(make_facts(spark, 200_000, "string(id)")).collect()
    assert sum(row.distinct_locations for row in cube_rows) == 16 * 200_000
    assert 0 < metrics.task_memory < 250 * MB
