"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbstar.llm.frames import uniform
from curbstar.llm.mixing import (
    cyclic_weights,
    key_bucket,
    weights_by_source,
    mix_sources,
)
from tests.comparing import explain_plan, rows
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"B": 1_000, "a": 10, "é": 200, None: 190}
    docs = documents(
        spark, [(n, "w " * sizes[name], name) for n, name in enumerate(sizes)]
    )
    shares = mix_sources(docs, cyclic_weights([1, 2, 3])).shares
    assert rows(shares, "doc_id", "source_size", "target", "copies") == [
        (0, 1_000, 385.0, 0),
        (1, 10, 30.0, 3),
        (2, 200, 600.0, 3),
        (3, 190, 385.0, 2),
    ]


def test_selection_matches_per_source_sort_by_sampling_key(spark, many_partitions):
    texts = [
        (n, "w " * (n * 7 % 23), "hot" if n % 2 else f"s{n % 10}") for n in range(4_000)
    ]
    docs = documents(spark, texts)
    quality = 1.0 + F.col("doc_id") % 7
    mix = mix_sources(docs, cyclic_weights([1, 2, 3]), quality, seed=5)
    key = -F.log(uniform(F.lit(5), "doc_id", "text")) / quality
    keys = docs.select("doc_id", key.alias("key"))
    cumulative_size = Counter()
    for row in mix.shares.join(keys, "doc_id").orderBy("key").collect():
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_size[row.source] + row["size"] / 2 < remainder
        )
        cumulative_size[row.source] += row["size"]

    expected_copies = {
        (n,): copies for n, copies in rows(mix.shares, "doc_id", "copies") if copies
    }
    assert Counter(rows(mix.documents, "doc_id")) == expected_copies
    repartitioned_mix = mix_sources(
        docs.repartition(11), cyclic_weights([1, 2, 3]), quality, seed=5
    )
    assert rows(repartitioned_mix.shares) == rows(mix.shares)
    assert "Python" not in explain_plan(mix.documents)
    assert "hashpartitioning" not in explain_plan(mix.documents)


@pytest.mark.parametrize(
    "qualities", [[1.0], [1.0, 1.0, 1e-6], [1e-6, 1e-3, 1.0, 1e3, 1e6]]
)
def test_key_buckets_stay_bounded_across_quality_distributions(spark, qualities):
    key = -F.log(uniform("id")) / F.lit(qualities)[F.col("id") % len(qualities)]
    bucket_sizes = spark.range(250_000).groupBy(key_bucket(key, F.lit(250_000))).count()
    max_bucket_size, num_buckets = bucket_sizes.agg(
        F.max("count"), F.count("*")
    ).first()
    assert max_bucket_size < 1.2 * 500 and num_buckets < 25 * 500


def test_higher_quality_documents_are_sampled_more_often(spark):
    # Every other text contains symbols to give it a low quality score.
    texts = [(n, "abcd" if n % 2 else "a###", "web") for n in range(6_000)]
    texts.append((-1, "x", "unlisted"))
    mixed = mix_sources(
        documents(spark, texts), weights_by_source({"web": 1}), budget=600
    ).documents
    counts = Counter(text for (text,) in rows(mixed, "text"))
    assert counts["abcd"] + counts["a###"] == counts.total() == 600
    assert counts["abcd"] / 600 == pytest.approx(0.79, abs=0.05)


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, "one two", None),
        (1, None, None),
        (2, "", "void"),
        (3, "twin", "pair"),
        (3, "twin", "pair"),
        (4, "w " * 300_000, "long"),
    ]
    docs = with_clashing_columns(documents(spark, edge_cases))
    quality = F.when(F.col("doc_id") == 3, float("nan")).when(
        F.col("doc_id") == 4, -1.0
    )
    mix = mix_sources(docs, cyclic_weights([1]), quality)
    assert rows(mix.shares, "doc_id", "size", "copies") == [
        (None, 2, 3),
        (1, 0, 3),
        (2, 0, 0),
        (3, 1, 3),
        (3, 1, 3),
        (4, 300_000, 1),
    ]
    assert mix.documents.columns == docs.columns and mix.documents.count() == 13
    assert_clashing_columns_survive(mix.documents)


def test_handles_empty_input(spark):
    mix = mix_sources(documents(spark, []), cyclic_weights([1, 2]))
    assert mix.documents.count() == mix.shares.count() == 0
