"""Tests for the additive model and the quality classifier built on it."""

import numpy as np
import pyarrow as pa
import pytest

from curbstar.llm.additive_model import BoostingConfig, fit_additive_model
from curbstar.llm.quality import train_quality_classifier
from curbstar.llm.text_features import FEATURE_NAMES, extract_text_features
from curbstar.sources.tables import create_small_df
from tests.comparing import rows
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
)


def junk(seed: int, words: int) -> str:
    """Generate synthetic low-quality text by uppercasing prose and inserting symbols."""
    return prose(seed, words).upper().replace(" ", "$$$ ")


def labels(spark, data):
    return create_small_df(spark, data, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [(n, (prose if n % 3 else junk)(n, 20 + n)) for n in range(240)]
    invalid_labels = [(None, 1), (1, None), (2, 7), (4, 0), (999, 0)]
    labels_df = labels(
        spark, [(n, int(n % 3 > 0)) for n in range(240)] * 2 + invalid_labels
    )
    return train_quality_classifier(
        documents(spark, [*texts, *texts[:9], (None, None)]), labels_df
    )


def test_text_features_match_expected_values():
    actual = extract_text_features(
        pa.array([None, "Go go go 42!\n\nend\nend", "", " \n"])
    )
    features = dict(zip(FEATURE_NAMES, actual[1]))
    expected = {
        "upper_case": 1 / 21,
        "digits": 2 / 21,
        "words_log_count": np.log(7),
        "words_mean_bytes": 15 / 6,
        "words_repeated": 3 / 6,
        "words_echoed": 3 / 6,
        "words_most_frequent": 2 / 6,
        "lines_repeated": 1 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not actual[[0, 2]].any() and np.isfinite(actual).all()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(0).normal(size=(6_000, 5))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def held_out_accuracy(model):
        return ((model.probabilities(features[4_000:]) > 0.5) == targets[4_000:]).mean()

    pairwise_model = fit_additive_model(
        features[:4_000], targets[:4_000], BoostingConfig(pairs=1)
    )
    baseline_model = fit_additive_model(
        features[:4_000], targets[:4_000], BoostingConfig(pairs=0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(pairwise_model) > 0.95
        and held_out_accuracy(baseline_model) < 0.6
    )


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark, classifier):
    junk_tail_text = f"{prose(5, 200)} {junk(6, 200_000)}"
    edge_cases = [
        (1, prose(901, 80)),
        (1, prose(901, 80)),
        (None, prose(902, 60)),
        (3, junk(903, 80)),
    ]
    docs = with_clashing_columns(documents(spark, [*edge_cases, (4, junk_tail_text)]))
    filtered = classifier.keep_good(docs)
    assert rows(filtered, "doc_id") == [(None,), (1,), (1,)]
    assert_clashing_columns_survive(filtered)

    scores = documents(spark, [(1, None), (2, "")]).select(
        classifier.score("text").alias("score")
    )
    (null_score,), (empty_score,) = rows(scores)
    assert 0 <= null_score == empty_score <= 1


def test_top_effects_include_a_case_or_symbol_feature(classifier):
    assert {"upper_case", "symbols", "lower_case"} & set(list(classifier.effects())[:3])


def test_training_handles_empty_and_single_class_input(spark):
    docs = documents(spark, [(n, prose(n, 30)) for n in range(20)])
    untrained = train_quality_classifier(documents(spark, []), labels(spark, []))
    assert rows(docs.select(untrained.score("text").alias("score")).distinct()) == [
        (0.5,)
    ]
    assert untrained.keep_good(documents(spark, [])).count() == 0
    positive_only = train_quality_classifier(
        docs, labels(spark, [(n, 1) for n in range(20)]), 5
    )
    assert positive_only.model.intercept == pytest.approx(np.log(6))
    assert positive_only.keep_good(docs).count() == 20
