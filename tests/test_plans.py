"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from curbstar.plans import inputs
from curbstar.plans.catalog import all_queries
from tests.comparing import explain_plan

# Required source columns for each query that builds a single lazy plan.
FIELDS_READ = {
    "dim_date": "created_date",
    "dim_calendar": "created_date",
    "monthly_trend": "created_date",
    "weekly_volume": "created_date",
    "slot_spike_ratio": "created_date",
    "temporal_coverage": "created_date",
    "top_zip_hotspots": "zip_code",
    "zip_change_rank": "created_date zip_code",
    "top_zips_by_change": "created_date zip_code",
    "same_period_last_year": "created_date zip_code",
    "daily_volume_anomalies": "created_date zip_code",
    "requests_ytd": "created_date police_precinct",
    "executive_summary": "created_date status",
    "channel_shift": "created_date method_received",
    "approx_backlog_age": "created_date status police_precinct",
    "hotspot_map_grid": "latitude longitude",
    "approx_frequent_locations": "location latitude longitude",
    "zip_boundary_audit": "latitude longitude zip_code",
    "zip_hierarchy_conflicts": "zip_code council_district police_precinct",
    "bulk_service_gaps": "created_date latitude longitude zip_code dumping_description",
}


@pytest.mark.parametrize("name", FIELDS_READ)
def test_reports_are_scanned_once_with_column_pruning(spark, data_dir, name):
    plan = explain_plan(all_queries()[name](spark, data_dir("sf0.001")), "formatted")
    [schema] = re.findall(
        r"dumping_reports\.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", plan
    )
    assert re.findall(r"(\w+):", schema) == FIELDS_READ[name].split()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"^Condition :.*(RLIKE|regexp_)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "clean_reports",
        "fact_requests",
        "impute_district_precinct",
        "slice_fact",
        "star_join",
    ],
)
def test_row_level_queries_do_not_shuffle(spark, data_dir, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = explain_plan(all_queries()[name](spark, data_dir("sf0.001")))
    assert not re.search(r"\bExchange", plan)


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, data_dir):
    code = explain_plan(inputs.facts(spark, data_dir("sf0.001")), "codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(-?\d+)", code)]
    assert sizes and all(0 < size < 8_000 for size in sizes)
