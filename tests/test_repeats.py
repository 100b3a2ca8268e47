"""Tests for deduplicating by key without shuffling unique keys. Addresses are synthetic."""

import pytest
from pyspark.sql import functions as F

from curbstar.jobs.refresh import CurrentRequests
from curbstar.operators import sieve
from curbstar.operators.ranking import first_per_key, last_per_key
from curbstar.operators.repeats import deduplicate_by_key
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from tests.builders import raw
from tests.comparing import rows
from tests.measuring import MB, measured


@pytest.mark.parametrize(
    "pick, is_small", [(first_per_key, True), (last_per_key, False)]
)
def test_deduplication_handles_null_keys_and_hash_collisions(
    spark, monkeypatch, pick, is_small
):
    monkeypatch.setattr(sieve, "is_stored_within", lambda df: is_small)
    keys = [
        ("x", None),
        (None, "x"),
        (None, None),
        ("x", "y"),
        (None, None),
        ("x", "y"),
        "zz",
    ]
    values = [(*key, position) for position, key in enumerate(keys)]
    args = (
        create_small_df(spark, values, "a string, b string, n int"),
        ["a", "b"],
        ["n"],
    )
    assert rows(deduplicate_by_key(*args, pick)) == rows(pick(*args))


def test_initial_load_shuffles_export_only_for_bucketing(spark, tmp_path):
    payload = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"/{salt}")), 512) for salt in range(8))
    )
    overrides = {
        "request_id": F.col("id").cast("string"),
        "location": payload,
        "latitude": F.lit(""),
    }
    export_10mb_df = stage(
        spark.range(10_000).crossJoin(raw(spark, {})).withColumns(overrides)
    )
    job = CurrentRequests(spark, str(tmp_path / "tables"))
    with measured(spark, tmp_path / "log") as metrics:
        job.start(export_10mb_df)
    assert job.read().count() == 10_000
    assert 0 < metrics.shuffled_bytes < 15 * MB
