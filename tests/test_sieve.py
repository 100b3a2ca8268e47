"""Tests for filtering and flagging rows with a Bloom filter to avoid a full shuffle."""

import pytest
from pyspark.sql import functions as F

from curbstar.operators import sieve as sieves
from curbstar.sources.scratch import stage


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = sieves.BloomFilter(stage(spark.range(0, 100_000, 10)))
    hits_df = bloom_filter.hits(spark.range(100_000), F.col("id"))
    assert hits_df.filter("id % 10 = 0").count() == 10_000
    assert hits_df.count() < 10_300
    assert (
        hits_df.count() + bloom_filter.misses(spark.range(100_000), F.col("id")).count()
        == 100_000
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieves, "MAX_SIEVE_BLOCKS", 2)
    keys_df = stage(spark.range(5_000).select(F.nullif("id", F.lit(7)).alias("id")))
    assert sieves.BloomFilter(keys_df).hits(keys_df, F.col("id")).count() == 5_000


@pytest.mark.parametrize("is_small", [True, False])
def test_flag_matching_keys_preserves_rows_and_flags_all_matches(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(sieves, "is_stored_within", lambda df: is_small)
    flagged_df = sieves.flag_matching_keys(
        spark.range(10_000), stage(spark.range(0, 10_000, 10)), "id", "hit"
    )
    is_true_positive = F.expr("hit AND id % 10 = 0")
    total, true_positives, hits = flagged_df.agg(
        F.count("hit"), F.count_if(is_true_positive), F.count_if("hit")
    ).first()
    assert flagged_df.columns == ["id", "hit"]
    assert (total, true_positives) == (10_000, 1_000) and hits < 1_040
