"""Tests for best-fit bin packing into sequences of multiple lengths."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from curbstar.llm.packing import pack_best_fit, pack_documents, subword_starts
from tests.llm import brute_force
from tests.llm.samples import documents, prose, with_clashing_columns

COSTS = {4: 6.0, 10: 10.0, 20: 24.0}


def collect_pieces(sequences):
    by_sequence = [
        zip(row.doc_ids, row.starts, row.lengths, row.texts) for row in sequences
    ]
    return [piece for pieces in by_sequence for piece in pieces]


def test_best_fit_opens_bins_by_cost_and_downsizes_them():
    assert pack_best_fit([14, 7, 7, 5, 4, 3, 2], COSTS) == [
        (20, [0, 3]),
        (10, [1, 5]),
        (10, [2, 6]),
        (4, [4]),
    ]
    assert pack_best_fit([6, 6], {6: 7.0, 10: 8.0}) == [(6, [0]), (6, [1])]
    assert pack_best_fit([3], {4: 9.0, 10: 8.0}) == [(10, [0])]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_items_are_packed_once_and_bins_use_cheapest_sufficient_capacity(lengths):
    lengths.sort(reverse=True)
    bins = pack_best_fit(lengths, COSTS)
    assert sorted(item for _, items in bins for item in items) == list(
        range(len(lengths))
    )
    for capacity, items in bins:
        assert capacity == min(
            size for size in COSTS if size >= sum(lengths[n] for n in items)
        )


def test_packing_is_lossless_and_splits_only_long_documents(spark):
    texts = {n: f" {prose(n, 1 + n % 47)}\n" for n in range(400)} | {
        400: "é\tü " * 20_000
    }
    docs = documents(spark, list(texts.items()))
    sequences = pack_documents(docs, COSTS, pool_bytes=40_000).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(sum(row.lengths) == row.tokens <= row.capacity for row in sequences)
    assert (
        sum(row.tokens for row in sequences) / sum(row.capacity for row in sequences)
        > 0.98
    )
    restored = defaultdict(str)
    for doc_id, start, length, text in sorted(collect_pieces(sequences)):
        assert start % 20 == 0 and len(brute_force.words(text)) == length
        restored[doc_id] += text
    assert restored == texts


def test_handles_edge_case_rows_and_balances_duplicates_across_pools(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        *[(4, "same row")] * 3_000,
    ]
    docs = with_clashing_columns(documents(spark, edge_cases))
    sequences = pack_documents(docs, COSTS, pool_bytes=50_000).collect()
    assert Counter(collect_pieces(sequences)) == {
        (None, 0, 2, "no id"): 1,
        (4, 0, 2, "same row"): 3_000,
    }
    pool_sizes = Counter(row.sequence_id >> 32 for row in sequences)
    assert (
        len(pool_sizes) == 9
        and max(pool_sizes.values()) <= min(pool_sizes.values()) + 2
    )


def test_lengths_can_be_counted_in_subword_tokens(spark, tmp_path):
    # Use a minimal synthetic vocabulary.
    tokenizer = Tokenizer(models.WordPiece({"[UNK]": 0, "grö": 1, "##ße": 2, "##n": 3}))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    token_starts = subword_starts(str(tmp_path / "vocabulary.json"))
    packed = pack_documents(
        documents(spark, [(1, "größen größe"), (2, "")]), {4: 1.0}, token_starts
    )
    assert sorted(collect_pieces(packed.collect())) == [
        (1, 0, 4, "größen grö"),
        (1, 4, 1, "ße"),
    ]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0
