"""Tests for uniformly shuffling rows into shards of exact sizes."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbstar.llm.hypergeometric import (
    communication_matrix,
    sample_multivariate_hypergeometric,
)
from curbstar.llm.sharding import shuffle_into_shards
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from tests.comparing import explain_plan, rows
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)


def collect_communication_matrix(spark, block_sizes, shards):
    blocks = create_small_df(
        spark, list(enumerate(block_sizes)), "block int, count long"
    )
    return np.array(
        [counts for _, counts in rows(stage(communication_matrix(blocks, shards, 1)))]
    )


def test_matrix_marginals_are_exact_for_billions_of_rows(spark):
    block_sizes = [0, 1, 7, *[10_000_000_000] * 3]
    matrix = collect_communication_matrix(spark, block_sizes, 3)
    assert matrix.sum(axis=1).tolist() == block_sizes
    assert matrix.sum(axis=0).tolist() == [
        10_000_000_003,
        10_000_000_003,
        10_000_000_002,
    ]


def test_matrix_variance_matches_uniform_shuffle(spark):
    matrix = collect_communication_matrix(spark, [100] * 3_000, 4)
    assert set(matrix.sum(axis=1)) == {100} and set(matrix.sum(axis=0)) == {75_000}
    assert matrix.var() == pytest.approx(100 * 0.25 * 0.75, rel=0.05)


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    capacities, trials = (3, 4, 2), 30_000
    sample = sample_multivariate_hypergeometric(
        F.lit([*capacities]).cast("array<long>"), F.lit(5).cast("long"), F.col("id")
    )
    observed = (
        spark.range(trials)
        .select(sample.alias("drawn"))
        .groupBy("drawn")
        .count()
        .collect()
    )
    assert len(observed) == 11
    for counts, frequency in observed:
        prob = math.prod(map(math.comb, capacities, counts)) / math.comb(9, 5)
        assert frequency == pytest.approx(
            trials * prob, abs=4 * math.sqrt(trials * prob)
        )


def test_edge_case_and_duplicate_rows_get_unique_contiguous_slots(spark):
    edge_cases = [(None, None), (1, ""), (2, "long " * 300_000), *[(3, "same")] * 100]
    docs = with_clashing_columns(documents(spark, edge_cases)).withColumn(
        "SLOT", F.lit("old")
    )
    sharded = shuffle_into_shards(docs, 4)
    sizes = 26, 26, 26, 25
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert rows(sharded, "shard", "slot") == expected
    assert Counter(rows(sharded, "doc_id", "text")) == Counter(edge_cases)
    assert_clashing_columns_survive(sharded)


def test_output_order_is_uncorrelated_with_input_order(spark):
    sharded = np.array(rows(shuffle_into_shards(spark.range(0, 40_000, 1, 5), 8)))
    ids, shards, slots = sharded.T
    histogram = np.histogram2d(ids, shards * 5_000 + slots, bins=20)[0]
    assert 280 < ((histogram - 100) ** 2 / 100).sum() < 450
    shuffled_ids = ids[np.lexsort([slots, shards])]
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.02


def test_shuffle_is_deterministic_and_exchanges_rows_once_without_python_udfs(spark):
    first, same_seed, other_seed = (
        shuffle_into_shards(spark.range(500), 3, seed) for seed in (1, 1, 2)
    )
    assert rows(first) == rows(same_seed) != rows(other_seed)
    assert "Python" not in explain_plan(first)
    exchanges = [
        node
        for node in explain_plan(first, "formatted").split("\n\n")
        if ") Exchange" in node
    ]
    assert sum("column_0" in exchange for exchange in exchanges) == 1


def test_handles_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 8).count() == 0
    assert rows(shuffle_into_shards(spark.range(2), 8), "shard", "slot") == [
        (0, 0),
        (1, 0),
    ]


@pytest.mark.parametrize("shards", [7, 300, 1_000_000])
def test_large_shard_counts_preserve_input_parallelism_and_exact_sizes(
    spark, monkeypatch, shards
):
    matrix_shapes = []

    def matrix_spy(sizes, receivers, seed):
        matrix_shapes.append((sizes.count(), receivers))
        return communication_matrix(sizes, receivers, seed)

    monkeypatch.setattr("curbstar.llm.sharding.MAX_MATRIX_CELLS", 16)
    monkeypatch.setattr("curbstar.llm.sharding.communication_matrix", matrix_spy)
    sharded = rows(
        shuffle_into_shards(spark.range(0, 1_000, 1, 5), shards), "shard", "slot", "id"
    )
    assert [row[:2] for row in sharded] == sorted(
        (n % shards, n // shards) for n in range(1_000)
    )
    ids = [row[2] for row in sharded]
    assert (
        sorted(ids) == list(range(1_000))
        and abs(np.corrcoef(ids, range(1_000))[0, 1]) < 0.12
    )
    assert matrix_shapes == [(5, 3)]
