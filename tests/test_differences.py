"""Test that export diffs skip only unchanged requests. All field values are synthetic."""

import pytest
from pyspark.sql import functions as F

from curbstar.operators import sieve
from curbstar.reports.differences import changed_requests
from curbstar.sources.scratch import stage
from tests.builders import raw
from tests.comparing import rows
from tests.measuring import MB, measured


def test_fields_of_unchanged_requests_are_not_shuffled(spark, tmp_path):
    payload = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"/{salt}")), 512) for salt in range(8))
    )
    overrides = {"request_id": F.col("id").cast("string"), "location": payload}
    old_df = stage(
        spark.range(10_000).crossJoin(raw(spark, {})).withColumns(overrides)
    )  # ~10 MB
    new_df = old_df.withColumn("status", F.expr("if(id = 7, 'Closed', status)"))
    with measured(spark, tmp_path / "log") as metrics:
        result = changed_requests(old_df, new_df).collect()
    assert result == [("7", "changed", "status", "Open", "Closed")]
    assert 0 < metrics.shuffled_bytes < 2 * MB


@pytest.mark.parametrize("is_small", [True, False])
def test_detects_reordered_duplicates_and_text_moved_between_fields(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(sieve, "is_stored_within", lambda df: is_small)
    duplicates = [{"request_id": "a"}, {"request_id": "a", "status": "Closed"}]
    old_df = raw(
        spark,
        *duplicates,
        {"request_id": "b", "x_value": "1", "y_value": None},
        {"request_id": "c", "status": "x,y", "location": "z"},
    )
    new_df = raw(
        spark,
        *reversed(duplicates),
        {"request_id": "b", "x_value": None, "y_value": "1"},
        {"request_id": "c", "status": "x", "location": "y,z"},
    )
    assert rows(changed_requests(old_df, new_df)) == [
        ("a", "changed", "status", "Open", "Closed"),
        ("b", "changed", "x_value,y_value", "Open", "Open"),
        ("c", "changed", "location,status", "x,y", "x"),
    ]
