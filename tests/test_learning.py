"""Test model accuracy on holdout data and check predictions for future data leakage."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbstar.jobs import predictions
from curbstar.learning.duplicates import score_duplicates
from curbstar.learning.forecast import forecast_weekly_requests
from curbstar.learning.logistic import LogisticModel, evaluate_scores
from curbstar.learning.patterns import find_anomalous_patterns
from curbstar.learning.recurrence import score_recurrence_risk
from curbstar.learning.siting import find_bulk_dropoff_centres
from curbstar.models.classes import MATERIALS, STATUSES
from curbstar.plans import inputs
from curbstar.plans.learning import queries
from curbstar.plans.plain_sql import with_ctes
from curbstar.settings import ServiceArea
from curbstar.sources.scratch import stage
from curbstar.sources.tables import create_small_df
from tests.builders import at, facts
from tests.comparing import assert_same_rows, column, rows, run_sql

FIRST_WEEK = date(2025, 6, 30)
REGIONS = ServiceArea().regions


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return stage(inputs.facts(spark, data_dir("sf0.01"), MATERIALS, STATUSES))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def test_forecast_outperforms_prior_year_mean(spark, data_dir):
    reports = inputs.facts(spark, data_dir("sf0.1"))
    weeks = forecast_weekly_requests(reports, REGIONS, FIRST_WEEK).toPandas()
    days = reports.select(
        "region", F.datediff("created_date", F.lit(FIRST_WEEK)).alias("day")
    )
    days = days.toPandas().query("region in @REGIONS")
    naive = weeks.region.map(
        days[days.day.between(-364, -1)].region.value_counts() / 52
    )

    assert len(weeks) == 130
    assert weeks.actual_requests.sum() == days.day.between(0, 181).sum()
    assert np.allclose(weeks.naive_requests, naive)
    error = (weeks.forecast_requests - weeks.actual_requests).abs().sum()
    assert error <= 0.6 * (naive - weeks.actual_requests).abs().sum()


def test_forecast_captures_seasonality_from_18_months_with_gap(
    spark, data_dir, tmp_path
):
    recent = inputs.facts(spark, data_dir("sf0.1")).where(
        "created_date >= DATE '2024-01-01'"
    )
    release = predictions.publish_forecast(recent, REGIONS, FIRST_WEEK, str(tmp_path))
    north = release.read("predictions").where("region = 'NORTH'")
    forecasts = [
        forecast for _, forecast in rows(north, "week_start", "forecast_requests")
    ]
    assert max(forecasts[:8]) > 1.2 * max(forecasts[-4:])
    [(model_error, naive_error)] = rows(release.read("accuracy"))
    assert model_error <= 0.7 * naive_error


@pytest.mark.parametrize(
    "publish",
    [predictions.publish_recurrence_risks, predictions.publish_duplicate_scores],
)
def test_scores_are_published_with_accuracy_metrics(sample, tmp_path, publish):
    release = publish(sample, 2025, str(tmp_path))
    scored = release.read("predictions").toPandas()
    scores, labels = (
        scored.select_dtypes(dtype).iloc[:, -1] for dtype in (float, bool)
    )
    [metrics] = rows(release.read("accuracy"))
    assert pytest.approx(area_under_roc(scores, labels), abs=0.01) in metrics


def test_reports_without_location_are_not_duplicates_of_each_other(spark):
    pairs = [
        (at(9 * n), at(9 * n, hours=2, status="Duplicate (Open)")) for n in range(30)
    ]
    no_location = {"latitude": None, "location": None}
    holdout = [
        at(hours=9_000, **no_location),
        at(hours=9_002, **no_location),
        at(5_000, hours=9_000),
    ]
    reports = facts(
        spark, [*holdout, at(5_000, hours=9_002), *sum(pairs, ())], STATUSES
    )
    *non_duplicate_scores, duplicate_score = column(
        score_duplicates(reports, 2023), "duplicate_score"
    )
    assert (
        len(set(non_duplicate_scores)) == 1
        and duplicate_score > non_duplicate_scores[0]
    )


def test_forecast_has_no_leakage_from_holdout_weeks(sample):
    history = sample.where(F.col("created_date") < FIRST_WEEK)
    columns = ("region", "week_start", "forecast_requests")
    full_df, history_only_df = (
        forecast_weekly_requests(df, REGIONS, FIRST_WEEK) for df in (sample, history)
    )
    assert rows(full_df, *columns) == rows(history_only_df, *columns)


def test_region_without_history_is_forecast_as_zero(spark):
    weeks = forecast_weekly_requests(
        facts(spark, []), ["EAST"], FIRST_WEEK, horizon_weeks=2
    )
    assert rows(weeks, "actual_requests", "forecast_requests") == [(0, 0.0)] * 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recurrence_risk_ranks_better_than_volume_and_is_calibrated(
    spark, data_dir, scale
):
    locations = score_recurrence_risk(
        inputs.facts(spark, data_dir(scale)), 2025
    ).toPandas()
    baseline_auc = area_under_roc(locations.past_requests, locations.recurred)
    assert area_under_roc(locations.risk, locations.recurred) >= baseline_auc
    assert abs(locations.risk.mean() - locations.recurred.mean()) <= 0.05


def test_recurrence_risk_has_no_leakage_from_holdout_year(sample):
    history = sample.where(F.year("created_date") < 2025)
    full_df, history_only_df = (
        score_recurrence_risk(df, 2025) for df in (sample, history)
    )
    assert rows(full_df, "location_key", "risk") == rows(
        history_only_df, "location_key", "risk"
    )


def test_duplicate_scores_are_accurate_without_leakage(sample):
    scores = score_duplicates(sample, 2025).toPandas()
    assert area_under_roc(scores.duplicate_score, scores.is_duplicate) >= 0.8

    masked_status = F.when(
        F.year("created_date") < 2025, F.col("status_category")
    ).otherwise("Open")
    masked_df = sample.where("created_date < '2025-07-01'").withColumn(
        "status_category", masked_status
    )
    masked_scores = rows(score_duplicates(masked_df, 2025), "row_no", "duplicate_score")
    assert masked_scores and set(masked_scores) <= set(
        zip(scores.row_no, scores.duplicate_score)
    )


@pytest.mark.parametrize(
    ("query", "known_part"),
    [
        (
            queries.location_recurrence_risk,
            """SELECT location_key, count(*) FILTER (year < 2025) AS past, bool_or(year = 2025)
            FROM keyed_reports WHERE location_key <> 'UNKNOWN' GROUP BY 1 HAVING past > 0""",
        ),
        (
            queries.predict_duplicate_reports,
            "SELECT row_no, status_category = 'Duplicate' FROM classed_reports WHERE year = 2025",
        ),
    ],
    ids=["recurrence", "duplicates"],
)
def test_messy_data_yields_one_valid_score_per_key(spark, data_dir, query, known_part):
    scored = query(spark, data_dir("messy")).collect()
    _, expected = run_sql(with_ctes(known_part), data_dir("messy"))
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(0 <= row[-1] <= 1 for row in scored)


@pytest.mark.parametrize(
    "examples", [[], [(1, True), (2, True)]], ids=["none", "one class"]
)
def test_model_fits_empty_or_single_class_training_data(spark, examples):
    model = LogisticModel.fit(
        create_small_df(spark, examples, "x int, y boolean"), ["x"], "y"
    )
    assert 0 < spark.range(1).toDF("x").select(model.probability()).first()[0] < 1


def test_auc_counts_ties_as_half(spark):
    scored = [(0.9, True), (0.5, True), (0.5, False), (0.1, False)]
    metrics = evaluate_scores(
        create_small_df(spark, scored, "s double, y boolean"), "s", "y"
    )
    assert metrics.first() == pytest.approx((0.875, 0.5, 0.5))


def test_detects_injected_pattern_and_none_in_uniform_data(spark):
    hours = range(0, 2_000, 25)
    uniform = [
        at(hours=hour, zip_code=f"0000{code}", dumping_description=material)
        for hour in hours
        for code in range(5)
        for material in ("Garbage", "Tires", "Litter")
    ]
    injected = [
        at(hours=h, zip_code="00003", dumping_description="Paint") for h in hours
    ]
    assert (
        find_anomalous_patterns(facts(spark, uniform))
        .where("dump_type IS NOT NULL")
        .isEmpty()
    )
    top = find_anomalous_patterns(facts(spark, uniform + injected)).where(
        "pattern_rank = 1"
    )
    assert rows(top, "pattern", "requests", "lift") == [
        ("zip_code=00003, dump_type=Paint", 80, 4.0)
    ]


def test_pattern_results_are_not_capped_at_100(spark):
    pairs = [(f"{number:05d}", f"Material {number}") for number in range(150)]
    injected = [
        {"zip_code": code, "dumping_description": material} for code, material in pairs
    ]
    patterns = find_anomalous_patterns(facts(spark, injected * 6))
    assert rows(patterns, "zip_code", "dump_type") == pairs
    assert column(patterns, "pattern_rank", "pattern") == list(range(1, 151))


def test_detects_four_way_interaction_of_zip_time_material_and_channel(spark):
    overrides = [
        at(
            hours=b,
            zip_code=f"0000{a}",
            dumping_description=f"{c}",
            method_received=f"{a ^ b ^ c}",
        )
        for a, b, c in product((0, 1), repeat=3)
    ]
    patterns = find_anomalous_patterns(facts(spark, overrides * 80))
    assert rows(patterns, "requests", "lift") == [(80, 2.0)] * 8
    assert all(pattern.count("=") == 4 for (pattern,) in rows(patterns, "pattern"))


def assert_valid_centres(reports):
    """Validate the drop-off centres and their metrics by recomputing them from the raw points."""
    bbox_filter = (
        "latitude BETWEEN 39.9 AND 41.3 AND longitude BETWEEN -132.1 AND -130.9"
    )
    bulk = reports.where(f"violation_type = 'Bulk Items' AND {bbox_filter}")
    points = np.array(bulk.select("latitude", "longitude").collect())
    scale = np.array([1, 0.76])

    def squared_distances(centres):
        return (((points[:, None] - np.array(centres)) * scale) ** 2).sum(axis=2)

    actual = rows(find_bulk_dropoff_centres(reports))
    centres = [row[1:3] for row in actual]
    assert len(actual) == min(20, len(np.unique(points, axis=0)))
    assert centres == sorted(centres)
    distances = squared_distances(centres)
    for index, (centre_id, *centre, requests, squared_distance) in enumerate(actual):
        in_cluster = distances.argmin(axis=1) == index
        assert (centre_id, requests) == (index + 1, in_cluster.sum())
        assert squared_distance == pytest.approx(distances[in_cluster, index].sum())
        assert (
            np.linalg.norm((points[in_cluster].mean(axis=0) - centre) * scale) <= 0.001
        )
    grid = [(40.04 + 0.28 * y, -131.95 + 0.3 * x) for y in range(5) for x in range(4)]
    assert distances.min(axis=1).sum() <= squared_distances(grid).min(axis=1).sum()


def test_dropoff_centres_are_centroids_of_assigned_reports(sample):
    assert_valid_centres(sample)


@pytest.mark.parametrize("spots", [1, 7, 30])
def test_dropoff_centres_handle_tightly_clustered_points(spark, spots):
    overrides = [at(n % spots, dumping_description="Furniture") for n in range(90)]
    assert_valid_centres(
        facts(
            spark, [*overrides, at(10**5, dumping_description="Furniture")], MATERIALS
        )
    )
