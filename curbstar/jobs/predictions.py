"""Jobs that publish a model's ``predictions`` and their ``accuracy`` on holdout data."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from curbstar.learning import duplicates, forecast, recurrence
from curbstar.learning.logistic import evaluate_scores
from curbstar.sources.releases import Release, ReleaseFolder

log = logging.getLogger(__name__)


def publish_forecast(
    facts: DataFrame, regions: Sequence[str], first_week: date, folder: str
) -> Release:
    """Publish weekly forecasts per region, starting at ``first_week``.

    The release includes error metrics for the model and a naive baseline.
    """
    weekly_forecast = forecast.forecast_weekly_requests(facts, regions, first_week)
    return _publish(weekly_forecast, forecast.forecast_error, folder)


def publish_recurrence_risks(facts: DataFrame, year: int, folder: str) -> Release:
    """Publish each known location's recurrence risk for ``year``, with ranking metrics."""
    risks = recurrence.score_recurrence_risk(facts, year)
    return _publish(risks, lambda df: evaluate_scores(df, "risk", "recurred"), folder)


def publish_duplicate_scores(facts: DataFrame, year: int, folder: str) -> Release:
    """Publish duplicate scores for reports in ``year``, with ranking metrics against the labels."""
    scores = duplicates.score_duplicates(facts, year)
    columns = ("duplicate_score", "is_duplicate")
    return _publish(scores, lambda df: evaluate_scores(df, *columns), folder)


def _publish(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], folder: str
) -> Release:
    with ReleaseFolder(predictions.sparkSession, folder).publish() as draft:
        draft.write("predictions", predictions)
        draft.write("accuracy", evaluate(draft.read("predictions")))
    log.info("held-back data: %s", draft.read("accuracy").first().asDict())
    return draft
