"""Tests for character n-grams, FTRL and the language identifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbstar.llm import char_ngrams
from curbstar.llm.ftrl import FtrlConfig, fit_temperature, fit_weights, log_softmax
from curbstar.llm.language import train_language_identifier
from curbstar.sources.tables import create_small_df
from tests.comparing import rows
from tests.llm.samples import (
    assert_clashing_columns_survive,
    documents,
    prose,
    with_clashing_columns,
)

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ka lo mi nu", "bb": "sch ung ö ber", "cc": "жи ко ва ну"}


def make_labelled_df(spark, examples):
    return create_small_df(spark, examples, "text string, lang string")


@pytest.fixture(scope="module")
def training():
    counts = {"aa": 200, "bb": 60, "cc": 12}
    return [
        (prose(n, 40, SYLLABLES[lang]), lang)
        for lang in counts
        for n in range(counts[lang])
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    invalid_rows = [(None, "aa"), ("12 34", "dd"), ("kalo", None)]
    return train_language_identifier(
        make_labelled_df(spark, training + invalid_rows), max_training_rows=120
    )


def test_ngram_counts_match_reference_across_window_boundaries(monkeypatch):
    texts = ["Größe, größer!", "", "ab 𝒜b ab"]
    monkeypatch.setattr(char_ngrams, "WINDOW", 5)
    actual = char_ngrams.count_ngrams(pa.array(texts))
    for row, text in enumerate(["größe  größer ", "", "ab 𝒜b ab"]):
        padded = f"  {text}  "
        expected = Counter(
            padded[i : i + n] for i in range(len(text) + 2) for n in (1, 2, 3)
        )
        assert sorted(actual.take(np.array([row])).values) == sorted(expected.values())


def test_idf_uses_all_rows_not_just_training_sample(identifier, training):
    ngram_counts = char_ngrams.count_ngrams(pa.array([text for text, _ in training]))
    frequencies = np.bincount(ngram_counts.features, minlength=char_ngrams.NUM_FEATURES)
    assert np.allclose(identifier.classifier.idf, 1 + np.log(273 / (1 + frequencies)))


def test_stronger_l1_penalty_increases_sparsity(training):
    texts = pa.array([text for text, _ in training])
    vectors = char_ngrams.tf_idf(texts, np.ones(char_ngrams.NUM_FEATURES))
    labels = np.array([sorted(SYLLABLES).index(lang) for _, lang in training])
    nonzero_counts = [
        len(fit_weights(vectors, labels, 3, FtrlConfig(l1=l1))[0])
        for l1 in (0, 1, 1_000)
    ]
    assert nonzero_counts[0] > 2 * nonzero_counts[1] > nonzero_counts[2] == 0


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = np.array([rng.choice(3, p=row) for row in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_predict_handles_unseen_and_edge_case_texts(spark, identifier):
    mixed_language_text = (
        f"{prose(1, 500, SYLLABLES['aa'])} {prose(2, 300_000, SYLLABLES['bb'])}"
    )
    texts = [
        None,
        "",
        "4 + 2 !",
        "KALOMI NUKA",
        "Ungöber",
        "Жико вану",
        mixed_language_text,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (3, texts[3])])
    )
    predictions_df = identifier.predict(docs_df.withColumn("score", F.lit("old")))
    actual = rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
        "cc",
        "bb",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1 for _, lang, score in actual
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert_clashing_columns_survive(predictions_df)
    assert identifier.predict(documents(spark, [])).count() == 0


def test_training_on_empty_or_single_language_data(spark):
    docs_df = documents(spark, [(1, "kalo")])
    empty_model = train_language_identifier(make_labelled_df(spark, []))
    single_language_model = train_language_identifier(
        make_labelled_df(spark, [("minu", "aa")] * 3)
    )
    assert rows(empty_model.predict(docs_df), "lang_pred", "score") == [("und", 0.0)]
    assert rows(single_language_model.predict(docs_df), "lang_pred", "score") == [
        ("aa", 1.0)
    ]


def test_heavily_duplicated_text_does_not_drop_its_language_from_training(
    spark, training
):
    text, lang = training[-1]
    duplicates_df = spark.range(100_000).select(F.lit(text), F.lit(lang))
    skewed_df = make_labelled_df(spark, training).union(duplicates_df)
    identifier = train_language_identifier(skewed_df, max_training_rows=120)
    assert identifier.languages == ("aa", "bb", "cc")
    assert rows(
        identifier.predict(documents(spark, [(1, "Жико вану")])), "lang_pred"
    ) == [("cc",)]
