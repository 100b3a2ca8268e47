"""Tests for exact deduplication, Golomb coding and the fingerprint exchange."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbstar.llm import exact_duplicates, golomb
from curbstar.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from curbstar.sources.scratch import stage
from tests.comparing import rows
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)

LONG_TEXT = "word " * 400_000

EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, "a \t\x0b b"),
    (3, "ab\r\n\x0c "),
    (4, "A b"),
    (5, "a\u00a0b"),
    (6, None),
    (7, ""),
    (8, " \n"),
    (9, "twin"),
    (9, "twin"),
    (None, "twin"),
    (None, "alone"),
    (10, LONG_TEXT + "x"),
    (11, LONG_TEXT + "y"),
    (12, LONG_TEXT + " x"),
]


@given(st.lists(st.integers(0, 2**62), min_size=1))
def test_golomb_codes_round_trip(values):
    sorted_values = np.array(sorted(values))
    assert (
        golomb.decode(golomb.encode(sorted_values)).tolist() == sorted_values.tolist()
    )


def test_golomb_encoded_size_is_near_optimal():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 * 1024, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 10 + 1.7


def test_find_exact_duplicates_handles_edge_cases(spark):
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 9, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 3, False),
        (9, 9, 3, True),
        (10, 12, 2, False),
        (11, 11, 1, True),
        (12, 12, 2, True),
    ]
    digests = dict(rows(result_df, "doc_id", "text_sha256"))
    assert digests[3] == hashlib.sha256(b"ab").hexdigest()
    assert digests[6] == hashlib.sha256(b"").hexdigest()


def test_drop_exact_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduped_df, "doc_id")] == [
        None,
        2,
        4,
        5,
        8,
        9,
        11,
        12,
    ]
    assert_clashing_columns_survive(deduped_df)


@pytest.mark.parametrize("false_suspect_rate", [1, 1e-9])
def test_hash_collisions_and_skew_do_not_affect_results(spark, false_suspect_rate):
    texts = [(n, "hot" if n % 3 == 0 else f"text {n % 2_100}") for n in range(3_000)]
    first_id_by_text = {text: n for n, text in reversed(texts)}
    docs_df = documents(spark, texts, partitions=7)
    result_df = find_exact_duplicates(docs_df, false_suspect_rate=false_suspect_rate)
    assert rows(result_df, "doc_id", "keep_id") == [
        (n, first_id_by_text[text]) for n, text in texts
    ]


def test_fingerprint_exchange_prunes_nearly_all_unique_rows(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(exact_duplicates, "ROWS_PER_SENDER", 1_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    hashes_df = stage(
        spark.range(20_000).select("id", F.xxhash64(F.col("id") % 19_900).alias("hash"))
    )
    candidates_df = exact_duplicates._find_candidate_ids(hashes_df, 1 / 1024).hits(
        hashes_df, F.col("id")
    )
    assert candidates_df.filter("id % 19900 < 100").count() == 200
    assert candidates_df.count() < 300


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
