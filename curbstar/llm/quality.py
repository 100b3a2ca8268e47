"""Document quality classification with an additive model over full-text features.

Spark extracts features from a bounded sample of labelled documents, and the model's lookup tables
are fitted on those small feature vectors. Scoring is a single pass over the corpus with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from curbstar.llm.frames import bounded_sample, uniform
from curbstar.llm.text_features import FEATURE_NAMES, extract_text_features

MAX_TRAINING_ROWS = 20_000

# Below 0.5 to favour recall: dropping a good document is worse than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality.

        Texts are never truncated. Null text is scored as an empty string, whose features are all
        zero.
        """
        model = self.model

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(extract_text_features(texts)))

        return quality_score(text)

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, leaving columns unchanged.

        The score depends only on the text, so duplicate rows are all kept or all dropped. Empty
        input produces empty output.
        """
        return docs.filter(self.score("text") >= threshold)

    def effects(self) -> dict[str, float]:
        """Return the range of each term's log-odds contribution, in descending order."""
        ranges = {
            " & ".join(FEATURE_NAMES[index] for index in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }
        return dict(sorted(ranges.items(), key=lambda item: -item[1]))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityClassifier:
    """Train a classifier to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    At most ``max_training_rows`` documents are sampled by a hash of their id. Labels other than
    0 and 1, null ids and ids with conflicting labels are dropped, and rows are deduplicated. Null
    text is treated as empty. With no training data, every score is 0.5. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample_key = uniform("doc_id")
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, sample_key, max_training_rows)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(
            sample_key.alias("draw"), "label", _extract_features("text").alias("values")
        )
        .distinct()
        .orderBy("draw", "values")
        .limit(max_training_rows)
        .toArrow()
    )
    features = examples["values"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(FEATURE_NAMES))
    return QualityClassifier(
        fit_additive_model(features, examples["label"].to_numpy(), boosting)
    )


def _extract_features(text_col: str) -> Column:
    @F.arrow_udf("array<double>")
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    return extract_batch(text_col)
