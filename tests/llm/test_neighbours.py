"""Tests for approximate nearest neighbour search with the permutation index."""

import math

import numpy as np
import pytest

from curbstar.llm import neighbours
from curbstar.llm.neighbours import InvertedFile, build_permutation_index
from curbstar.sources.tables import create_small_df
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.samples import with_clashing_columns


def embeddings(spark, data):
    return create_small_df(spark, list(data), "vec_id long, embedding array<double>")


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(30)[:8] for _ in range(50)], np.int16)
    positions = np.full((50, 30), 8)
    np.put_along_axis(positions, permutations, np.arange(8), axis=1)
    expected = np.abs(positions - positions[7]).sum(axis=1)
    assert (
        InvertedFile(permutations, 30).footrule(permutations[7]).tolist()
        == expected.tolist()
    )


def test_recall_on_random_vectors(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(9_000, 64)).tolist())
    )
    df = embeddings(spark, vectors.items())
    actual = build_permutation_index(df).search(df.filter("vec_id % 50 = 0"), 5)
    expected = {
        row[::2] for row in brute_force.nearest(vectors, list(range(0, 9_000, 50)), 5)
    }
    assert (
        len(expected & set(rows(actual, "query_id", "vec_id"))) / len(expected) >= 0.95
    )


def test_full_reranking_is_exact_across_segments_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "COMPONENTS_PER_SEGMENT", 32 * 40)
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(150, 6)).tolist()))
    df = embeddings(spark, vectors.items())
    index = build_permutation_index(df, pivots=32, nearest_pivots=4)
    actual = rows(index.search(df, 3, rerank_share=1, least_reranked=1))
    assert index.segments == 4
    assert np.allclose(
        actual, brute_force.nearest(vectors, list(vectors), 3), rtol=0, atol=1e-12
    )


def test_ties_between_identical_vectors_are_broken_by_id(spark):
    df = embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)])
    actual = build_permutation_index(df).search(df.filter("vec_id IN (1, 800)"), 3)
    assert [row[2] for row in rows(actual)] == [0, 2, 3, 0, 1, 2]


def test_invalid_vectors_are_ignored(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid = [
        (10, [2.0, 0.0]),
        *[(11, [3.0, 4.0])] * 2,
        (11, [0.0, 1.0]),
        (12, [-1.0, 0.0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, [*enumerate(invalid), *valid, (None, [1.0, 0.0])])
    )
    actual = build_permutation_index(df).search(df.filter("vec_id <= 10"), 5)
    assert rows(actual) == [(10, 1, 11, 0.6), (10, 2, 12, -1.0)]


@pytest.mark.parametrize("indexed", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, indexed):
    index = build_permutation_index(embeddings(spark, indexed))
    assert rows(index.search(embeddings(spark, [(0, [1.0, 2.0])]), 5)) == []
