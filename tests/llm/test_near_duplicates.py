"""Tests for HyperMinHash sketches and near-duplicate detection."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbstar.llm import hyperminhash, near_duplicates
from curbstar.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparing import rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    edited,
    prose,
    with_clashing_columns,
)

LONG_TEXT = prose(1, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, " oNE\x0b"),
    (6, "É"),
    (7, "é"),
    (8, "a b c d e f g h i"),
    (9, "a b c d e f g h"),
    (10, "a b c d e f g"),
    (11, "twin rows"),
    (11, "twin rows"),
    (None, "twin rows"),
    (12, LONG_TEXT),
    (13, edited(LONG_TEXT, 1, 500)),
    (14, f"{LONG_TEXT[:300_000]} {prose(2, 100_000)}"),
]


def estimate_similarities(size: int, overlap: int, num_pairs: int) -> np.ndarray:
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, 2 * size - overlap), np.uint64
    )
    sets = [np.sort(part) for row in hashes for part in (row[:size], row[-size:])]
    sketches = hyperminhash.Sketches(
        hyperminhash.sketch(sets), np.full(len(sets), size)
    )
    return np.array(
        [sketches.estimate(2 * n, np.array([2 * n + 1]))[0] for n in range(num_pairs)]
    )


@given(
    st.lists(st.text("abAB é\t\n\x0b\x1c\u00a0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_brute_force(texts, width):
    actual = hyperminhash.shingle_sets(pa.array(texts), width)
    expected = [brute_force.shingles(text, width) for text in texts]
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    overlaps = [len(np.intersect1d(shingles, actual[0])) for shingles in actual]
    assert overlaps == [len(shingles & expected[0]) for shingles in expected]


def test_register_encodes_leading_zeros_and_next_ten_bits():
    min_hash = int("00000011" + "0001" + "1010000001" + "1" * 42, 2)
    registers = hyperminhash.sketch(
        [np.array([min_hash, min_hash + 2**55], np.uint64)]
    )[0]
    assert divmod(registers[3], 1024) == (3 + 1, 0b1010000001)
    assert set(np.delete(registers, 3)) == {registers[3] + 2**15}


def test_estimates_are_unbiased_after_collision_correction():
    assert estimate_similarities(900, 800, 200).mean() == pytest.approx(0.8, abs=0.005)
    assert estimate_similarities(45, 40, 200).mean() == pytest.approx(0.8, abs=0.005)
    disjoint_estimates = estimate_similarities(2_000, 0, 3_000)
    assert disjoint_estimates.min() < -1.5e-4 and abs(disjoint_estimates.mean()) < 6e-5


def test_edge_case_rows_form_expected_groups(spark):
    actual = rows(
        find_near_duplicates(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    )
    assert actual[:-3] == [
        (None, 1, None, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 5, 8, True),
        (9, 4, 8, False),
        (10, 3, 10, True),
        (11, 1, 11, True),
        (11, 1, 11, True),
    ]
    assert [row[2] for row in actual[-3:]] == [12, 12, 14]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row[0] for row in rows(deduped, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        12,
        14,
    ]
    assert_clashing_columns_survive(deduped)


@pytest.mark.parametrize("block_documents", [6, 1024])
def test_large_groups_and_transitive_chains_match_brute_force(spark, block_documents):
    texts = [prose(3, 100)] * 150
    texts += [edited(prose(4, 100), seed, 2 + seed % 12) for seed in range(150)]
    texts += [
        f"{prose(5, 60)} {edited(prose(seed // 2, 20), seed, 1)}"
        for seed in range(100, 200)
    ]
    texts += [
        " ".join(prose(6, 700).split()[start : start + 100])
        for start in range(0, 600, 11)
    ]
    docs = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    actual = find_near_duplicates(
        documents(spark, docs), 2, block_documents=block_documents
    )
    assert rows(actual) == brute_force.near_duplicates(docs, 2)


def test_pages_sharing_a_template_skip_all_pairs_comparison(spark, monkeypatch):
    pages = [f"{prose(7, 150)} {prose(1_000 + n, 45)}" for n in range(400)]
    docs = list(enumerate([*pages, *(edited(page, 1, 3) for page in pages[:40])]))
    original_run = near_duplicates._LinkFinder.run
    node_counts = []

    def run_spy(self, members, all_blocks_meet):
        node_counts.append(members.select("node").distinct().count())
        return original_run(self, members, all_blocks_meet)

    monkeypatch.setattr(near_duplicates._LinkFinder, "run", run_spy)
    actual = find_near_duplicates(documents(spark, docs), 2, block_documents=16)
    assert rows(actual) == brute_force.near_duplicates(docs, 2)
    assert node_counts[0] > 400 and node_counts[1] < 10


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
