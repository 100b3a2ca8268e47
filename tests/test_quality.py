"""Tests for data quality profiles and audits against manually verified rows."""

from pyspark.sql import functions as F

from curbstar.jobs.preparation import publish_without_sparse_columns, publish_zip_codes
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.keying import with_keys
from curbstar.quality.audits import temporal_coverage
from curbstar.quality.diagnostics import repeated_request_ids
from curbstar.quality.profile import cleaned_quality_report, data_quality_report
from curbstar.settings import Calendar, Comparison
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from tests.builders import at, box, facts, make_df, polygon, raw
from tests.comparing import rows


def test_profile_rounds_half_to_even_and_treats_nulls_as_equal(spark):
    values = [(None, 0)] * 3 + [(1, None)] + [(n, n) for n in range(796)]
    df = create_small_df(spark, values, "a int, b int").toDF("odd. name", "count")
    assert rows(data_quality_report(df)) == [
        (1, "odd. name", 0.38, 800, 2, 0.5, 2),
        (2, "count", 0.12, 800, 2, 0.5, 2),
    ]


def test_duplicate_count_is_exact_with_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "curbstar.quality.profile._row_hash", lambda columns: F.hash(*columns) % 2
    )
    values = [(None, 1), (1, None), (1, 1), (1, 1), (1, 1), (2, 1), (None, 1)]
    profile_df = data_quality_report(create_small_df(spark, values, "a int, b int"))
    assert rows(profile_df, "duplicate_rows") == [(3,), (3,)]


def test_non_key_columns_are_evaluated_once_and_still_compared(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        udf_calls.add(1)
        return value % 997

    df = stage(spark.range(1_000)).select(
        counted("id"), (F.col("id") % 997 % 900).alias("key")
    )
    assert rows(data_quality_report(df, telling=["key"]), "duplicate_rows") == [
        (3,),
        (3,),
    ]
    assert udf_calls.value == 1_000


def test_reports_identical_after_cleaning_count_as_duplicates(spark):
    ids = "25-00000001", " 25-00000001\t", "25-00000002", None, "N/A", " "
    reports_df = clean_reports(
        raw(spark, *({"request_id": request_id} for request_id in ids))
    )
    profile_df = cleaned_quality_report(reports_df, top=1)
    assert rows(profile_df, "total_rows", "total_columns", "duplicate_rows") == [
        (6, 20, 3)
    ]


def test_empty_table_profile_has_null_percentages(spark):
    profile_df = data_quality_report(create_small_df(spark, [], "a int"))
    assert rows(profile_df) == [(1, "a", None, 0, 1, None, 0)]


def test_zip_completeness_is_published_with_zip_codes(spark, tmp_path):
    reports_df = raw(
        spark, {}, {"zip_code": None}, {"zip_code": None}, at(9_000, zip_code=None)
    )
    zips_df = make_df(
        spark, "boundaries", [polygon(1, "00009", box(-132, 40, -131, 41))]
    )
    release = publish_zip_codes(reports_df, zips_df, str(tmp_path))
    assert rows(release.read("completeness")) == [(4, 0.25, 0.75)]


def test_drops_only_columns_above_sparsity_threshold(spark, tmp_path):
    blank = {"status": " ", "x_value": "N/A"}
    reports_df = raw(spark, blank, blank, blank, {"status": None})
    release = publish_without_sparse_columns(reports_df, str(tmp_path))
    dropped_columns = rows(release.read("sparsity").filter("dropped"), "column_name")
    assert dropped_columns == [("community_area",), ("status",)]
    df = release.read("reports")
    assert (df.count(), "x_value" in df.columns, "status" in df.columns) == (
        4,
        True,
        False,
    )


def test_temporal_coverage_detects_gaps_at_start_and_end_of_year(spark):
    days = ["12/30/2019", "1/1/2023", "1/3/2023", "?"]
    facts_df = facts(spark, [{"created_date": f"{day} 1:00"} for day in days])
    assert rows(
        temporal_coverage(facts_df, Calendar(2023, 2024), Comparison(min_baseline=2))
    ) == [
        (2019, False, 1, 1, 1, 363, True),
        (2023, True, 2, 2, 1, 362, False),
        (2024, True, 0, 0, 0, 366, True),
    ]


def test_duplicate_request_ids_are_classified_by_cause(spark):
    duplicates = {"a": {}, "b": {"status": "Closed"}, "c": at(9)}
    overrides = [
        {**row, "request_id": key}
        for key in duplicates
        for row in ({}, duplicates[key])
    ]
    duplicates_df = repeated_request_ids(
        with_keys(clean_reports(raw(spark, *overrides, {})))
    )
    causes = rows(duplicates_df, "request_id", "cause")
    assert causes == [("a", "copied"), ("b", "revised"), ("c", "reused")]
