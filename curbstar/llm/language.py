"""Language identification by logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all training documents. The weights are fitted on a bounded
sample, and a held-out split of it is used for temperature scaling, so that scores are calibrated
probabilities. Prediction is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.llm.char_ngrams import NUM_FEATURES, count_ngrams, tf_idf
from curbstar.llm.frames import uniform
from curbstar.llm.ftrl import FtrlConfig, fit_temperature, fit_weights, log_softmax
from curbstar.llm.words import slice_texts
from curbstar.operators.lookup import lookup, unique_column_name
from curbstar.sources.scratch import stage

UNDETERMINED = "und"

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 8_000_000

# Every Nth sampled document is held out for calibration.
_CALIBRATION_STEP = 8

# Augment each document with excerpts of up to these word counts, as short texts are harder to classify.
_EXCERPT_WORDS = 2, 4, 8, 32


@dataclass(frozen=True)
class NgramClassifier:
    """Sparse linear classifier that stores per-language weights only for the active ``features``."""

    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        feature_to_row = np.zeros(NUM_FEATURES, np.int32)
        feature_to_row[self.features] = np.arange(1, len(self.features) + 1)
        weights = np.pad(self.weights, [(1, 0), (0, 0)])
        vectors = (tf_idf(chunk, self.idf) for chunk in slice_texts(texts))
        chunk_logits = [
            replace(rows, features=feature_to_row[rows.features]).times(weights)
            for rows in vectors
        ]
        return np.concatenate(chunk_logits) / self.temperature


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    classifier: NgramClassifier | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the columns ``lang_pred`` and ``score``, its calibrated probability.

        Reads only ``text``, without truncation. Texts that are null or contain no letters get
        ``und`` and a score of 0, as do all texts if the model has no languages. Ties resolve to the
        first language in code-point order. Duplicate rows get the same prediction, and empty input
        produces empty output.
        """
        languages = self.languages
        classifier = self.classifier
        if classifier is None:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )

        @F.arrow_udf("struct<language: string, chance: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            probs = np.exp(log_softmax(classifier.logits(texts)))
            fields = [pa.array(languages).take(probs.argmax(axis=1)), probs.max(axis=1)]
            return pa.StructArray.from_arrays(fields, ["language", "chance"])

        pred_col = unique_column_name(docs, "_guess")
        has_letter = F.col("text").rlike(r"\p{L}")
        output_cols = {
            "lang_pred": F.when(has_letter, F.col(pred_col)["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(has_letter, F.col(pred_col)["chance"]).otherwise(0.0),
        }
        return (
            docs.withColumn(pred_col, predict_language("text"))
            .withColumns(output_cols)
            .drop(pred_col)
        )


def train_language_identifier(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``, using labelled rows that contain a letter.

    The weights are fitted on a deduplicated sample of at most ``max_training_rows`` untruncated
    texts and ``max_training_bytes`` in total. Both limits are split equally across languages so
    that rare languages are represented. Other columns are ignored.
    """
    labelled = (
        docs.select("text", "lang").dropna().filter(F.col("text").rlike(r"\p{L}"))
    )
    sample = _stratified_sample(labelled, max_training_rows, max_training_bytes)
    if not sample.num_rows:
        return LanguageIdentifier((), None)
    idf = _compute_idf(labelled)

    languages = sorted(set(sample["lang"].to_pylist()))
    is_holdout = sample["turn"].to_numpy() % _CALIBRATION_STEP == 0
    texts, labels = _build_training_examples(
        sample.filter(~is_holdout), languages, ftrl.seed
    )
    model = NgramClassifier(
        idf, *fit_weights(tf_idf(texts, idf), labels, len(languages), ftrl)
    )
    texts, labels = _build_training_examples(
        sample.filter(is_holdout), languages, ftrl.seed
    )
    temperature = fit_temperature(model.logits(texts), labels)
    return LanguageIdentifier(tuple(languages), replace(model, temperature=temperature))


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all rows. Each task emits one partial count per observed n-gram."""
    counts = (
        labelled.select("text")
        .mapInArrow(_count_document_frequencies, "feature int, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(NUM_FEATURES)
    doc_freqs[counts["feature"].to_numpy()] = counts["documents"].to_numpy()
    # Every text is padded with a space, so the maximum frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(NUM_FEATURES, np.int64)
    for batch in batches:
        for texts in slice_texts(batch["text"]):
            doc_freqs += np.bincount(
                count_ngrams(texts).features, minlength=NUM_FEATURES
            )
    feature_ids = np.flatnonzero(doc_freqs).astype(np.int32)
    yield pa.record_batch({"feature": feature_ids, "documents": doc_freqs[feature_ids]})


def _stratified_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample texts by hash up to each language's quota. ``turn`` is the rank within the language."""
    text_bytes = F.octet_length("text")
    # Deduplicate first, or a heavily duplicated text would lower its language's sampling rate.
    distinct_texts = labelled.select(
        "lang", F.xxhash64("text"), text_bytes.alias("size")
    ).distinct()
    totals = stage(
        distinct_texts.groupBy("lang").agg(
            F.count("*").alias("rows"), F.sum("size").alias("bytes")
        )
    )
    num_languages = max(totals.count(), 1)
    row_quota = max_rows // num_languages
    byte_quota = max_bytes // num_languages

    # Downsample to about twice the quota to bound the size of the window sort.
    rate = 2 * F.least(
        row_quota / F.col("rows"), byte_quota / F.col("bytes")
    ) + 16 / F.col("rows")
    downsampled = lookup(labelled, totals, ["lang"]).filter(uniform("text") <= rate)
    window = Window.partitionBy("lang").orderBy(uniform("text"), "text")
    sample = (
        downsampled.filter(text_bytes <= byte_quota)
        .select("text", "lang")
        .distinct()
        .withColumns(
            {
                "turn": F.row_number().over(window),
                "bytes": F.sum(text_bytes).over(window),
            }
        )
        .filter((F.col("turn") <= row_quota) & (F.col("bytes") <= byte_quota))
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("turn", "ascending")])


def _build_training_examples(
    sample: pa.Table, languages: list[str], seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each sampled text plus short random excerpts of it, labelled by language index."""
    rng, texts = np.random.default_rng(seed), []
    for raw in sample["text"].cast(pa.large_binary()).to_pylist():
        text = raw.decode(errors="replace")
        words = text.split()
        texts.append(text)
        for max_words in _EXCERPT_WORDS:
            start = rng.integers(len(words))
            texts.append(" ".join(words[start : start + rng.integers(max_words) + 1]))
    labels = np.array(
        [languages.index(language) for language in sample["lang"].to_pylist()], int
    )
    return pa.array(texts, pa.string()), labels.repeat(1 + len(_EXCERPT_WORDS))
