"""Test the generic DataFrame operators, exercising their code paths for large and skewed input."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curbstar.operators.components import connected_components
from curbstar.operators.lookup import is_stored_within, lookup
from curbstar.operators.numbering import with_row_numbers
from curbstar.operators.ranking import first_per_key, last_per_key, with_volume_rank
from curbstar.operators.sequences import with_gap_to_previous
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from tests.brute_force import find_components
from tests.comparing import explain_plan, rows


@pytest.mark.parametrize("limit", [10**9, 0], ids=["broadcast", "hot keys apart"])
def test_lookup_returns_each_fact_row_exactly_once(spark, configure, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = (
        ["hot"] * 40 + [None] * 30 + ["hot but unlisted"] * 20 + list("abcdef") + [""]
    )
    values = {"hot": 1, None: 2, "a": 3, "b": None, "unused": 5}
    facts = create_small_df(spark, list(enumerate(keys)), "id int, key string")
    lookup_df = create_small_df(spark, list(values.items()), "key string, value int")
    joined = lookup(facts, lookup_df, ["key"], broadcast_limit=limit, hot_keys=3)
    assert ("SortMergeJoin" in explain_plan(joined)) == (limit == 0)
    assert rows(joined) == [
        (row_id, key, values.get(key)) for row_id, key in enumerate(keys)
    ]


def test_shuffle_lookup_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    facts = spark.range(30_000, numPartitions=40).selectExpr(
        "int(if(id % 3 = 0, 0, id)) AS key"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id + 1 AS value")
    joined = lookup(facts, lookup_df, ["key"], broadcast_limit=0, hot_keys=1)
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.expr("value = key + 1"))
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 30_000
    assert max(sizes) < 6_000


def test_is_stored_within_requires_known_size_within_limit(spark, tmp_path):
    path = str(tmp_path / "a b%20")
    spark.range(1_000).write.parquet(path)
    assert is_stored_within(spark.read.parquet(path))
    assert not is_stored_within(stage(spark.range(1_000)), limit_bytes=100)
    assert not is_stored_within(spark.read.parquet(path).union(spark.range(1)))


def test_row_numbers_are_consecutive_and_in_code_point_order(spark, many_partitions):
    labels = [f"{random.Random(n).random():.8f}" for n in range(500)] + [
        "😀",
        "Ａ",
        "a",
        "B",
    ]
    labels_df = create_small_df(
        spark, [(label,) for label in [None, *labels]], "label string"
    )
    numbered = with_row_numbers(labels_df, ["label"], "number")
    assert rows(numbered) == list(enumerate([*sorted(labels), None], start=1))


def test_first_and_last_per_key_return_entire_rows(spark):
    values = [(None, 2, "late"), (None, 1, None), ("a", 3, "x"), ("a", 4, None)]
    df = create_small_df(spark, values, "key string, position int, value string")
    assert rows(first_per_key(df, ["key"], ["position"])) == [values[1], values[2]]
    assert rows(last_per_key(df, ["key"], ["position"])) == [values[0], values[3]]


def test_volume_rank_is_dense(spark):
    totals = create_small_df(
        spark, [("a", 5), ("b", 9), ("c", 9), (None, 1)], "key string, n long"
    )
    ranks = rows(with_volume_rank(totals, "n"), "key", "volume_rank")
    assert ranks == [(None, 3), ("a", 2), ("b", 1), ("c", 1)]


def test_gaps_span_block_boundaries_and_empty_blocks(spark):
    rng = random.Random(3)
    times = {size: sorted(rng.sample(range(-200, 200), size)) for size in (1, 8, 90)}
    events = [(key, time) for key in times for time in times[key]]
    expected = [
        (key, time, None if previous is None else time - previous)
        for key in times
        for previous, time in zip([None, *times[key]], times[key])
    ]
    df = create_small_df(spark, events, "key int, time long")
    assert rows(with_gap_to_previous(df, ["key"], "time", block_length=10)) == expected


GRAPHS = {
    "long chain": [(n, n + 1) for n in range(-400, 400)],
    "hub": [(0, n) for n in range(300)] * 2 + [(2**63 - 1, -(2**63))],
    "scattered": [tuple(random.Random(n).choices(range(900), k=2)) for n in range(500)],
    "empty": [],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_brute_force_across_partitions(spark, shape):
    edges = GRAPHS[shape]
    edges_df = create_small_df(spark, edges, "a long, b long").repartition(4)
    actual = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_piece=50).collect():
        actual[component].append(node)
    expected = find_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component in nodes for component, nodes in actual.items())
