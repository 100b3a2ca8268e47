"""Logistic regression on low-cardinality features, with ROC AUC evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import safe_ratio
from curbstar.sources.scratch import checkpoint
from curbstar.sources.tables import create_small_df


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, small enough to log, store or apply to a stream."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        reg_param: float = 1e-4,
    ) -> "LogisticModel":
        """Fit a model that predicts the boolean ``label`` from small integer ``features``.

        Identical examples are aggregated into weighted rows in one pass, so the optimiser's input
        does not grow with the data. This also makes the fit deterministic. One all-zero example
        per class keeps the fit defined when the data has only one class or is empty.
        """
        values = F.array(*features).cast("array<double>").alias("values")
        pseudo_examples = create_small_df(
            examples.sparkSession,
            [([0.0] * len(features), outcome, 1) for outcome in (0, 1)],
            "values array<double>, label int, count bigint",
        )
        counts = checkpoint(
            examples.groupBy(values, F.col(label).cast("int").alias("label"))
            .count()
            .unionByName(pseudo_examples)
            .repartition(1)
            .sortWithinPartitions("values", "label", "count")
        )
        model = LogisticRegression(weightCol="count", regParam=reg_param).fit(
            counts.withColumn("features", array_to_vector("values"))
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def evaluate_scores(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Return one row with the area under the ROC curve, the mean score and the positive rate.

    Scores are rounded to six decimals, so at most a million bins are sorted. Ties count as half.
    """
    score_bins = scored.groupBy(F.round(score, 6).alias("level")).agg(
        F.count_if(label).alias("positives"),
        F.count_if(~F.col(label)).alias("negatives"),
        F.sum(score).alias("score_sum"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - F.col("negatives") / 2
    )
    positives, negatives = (
        F.sum(name).cast("double") for name in ("positives", "negatives")
    )
    return score_bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        safe_ratio(F.sum("wins"), positives * negatives).alias("area_under_roc"),
        safe_ratio(F.sum("score_sum"), positives + negatives).alias("mean_score"),
        safe_ratio(positives, positives + negatives).alias("positive_share"),
    )
