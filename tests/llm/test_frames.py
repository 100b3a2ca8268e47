"""Tests for the join and sampling helpers that minimize shuffled rows."""

from pyspark.sql import functions as F

from curbstar.llm import frames
from curbstar.sources.scratch import stage
from tests.comparing import rows


def test_attach_returns_same_rows_with_and_without_broadcast(spark, monkeypatch):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id")).alias("key")
    )
    facts_df = spark.range(300).select("id", join_key)
    lookup_df = stage(
        facts_df.filter("id < 40").groupBy("key").agg(F.min("id").alias("first"))
    )
    broadcast_rows = rows(frames.attach(facts_df, lookup_df, "key"))
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    assert rows(frames.attach(facts_df, lookup_df, "key")) == broadcast_rows
    assert broadcast_rows[:3] == [
        (0, 0, 0),
        (1, None, 1),
        (2, 2, 2),
    ] and broadcast_rows[41] == (41, 41, None)


def test_bounded_sample_selects_lowest_sample_keys(spark):
    df = spark.range(10_000)
    sample_key = frames.uniform("id")
    assert rows(frames.bounded_sample(df, sample_key, 50)) == rows(
        df.orderBy(sample_key).limit(50)
    )
