"""Test clusters, incidents, episodes and approximate aggregates against exact reference results."""

import random
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from curbstar.plans import inputs
from curbstar.plans.measures.queries import approx_backlog_age
from curbstar.plans.places.queries import (
    approx_distinct_locations,
    approx_frequent_locations,
)
from curbstar.plans.plain_sql import with_ctes
from curbstar.reports.clusters import find_hotspot_clusters, group_incidents
from curbstar.reports.places import (
    merge_episodes,
    repeat_report_intervals,
    report_spans,
)
from tests.brute_force import find_components
from tests.builders import at, facts, random_messy_overrides
from tests.comparing import column, rows, run_sql

Report = namedtuple("Report", "created_ts row_no dump_type lat_tick lon_tick")


@pytest.fixture(params=["crowded", "sample"])
def reports(request, spark, data_dir, many_partitions):
    if request.param == "sample":
        return inputs.facts(spark, data_dir("sf0.001"))
    rng = random.Random(4)
    offsets = [(rng.randint(-300, 300), rng.randint(-3, 3)) for _ in range(330)]
    offsets += list(product(range(-2, 3), repeat=2)) * 6
    overrides = [
        at(*rng.choice(offsets), hours=12 * rng.randint(0, 150)) for _ in range(1_500)
    ]
    return facts(spark, overrides + [random_messy_overrides(rng) for _ in range(200)])


def tick_distance(a, b):
    return max(abs(a.lat_tick - b.lat_tick), abs(a.lon_tick - b.lon_tick))


def test_clusters_are_connected_components_of_nearby_hotspots(reports):
    counts = Counter(
        reports.select("geo_key", "lat_tick", "lon_tick").dropna().collect()
    )
    hotspots = [point for point, count in counts.items() if count >= 3]
    edges = [pair for pair in combinations(hotspots, 2) if tick_distance(*pair) <= 3]
    expected = [
        (
            point.geo_key,
            counts[point],
            min(group).geo_key,
            len(group),
            sum(map(counts.get, group)),
        )
        for group in find_components(hotspots, edges)
        for point in group
    ]
    assert rows(find_hotspot_clusters(reports)) == sorted(expected)


def test_incidents_are_connected_components_of_similar_reports(reports):
    df = reports.select(*Report._fields)
    all_reports = [Report(*row) for row in df.collect()]
    edges = [
        (a, b)
        for a, b in combinations(
            [report for report in all_reports if None not in report], 2
        )
        if a.dump_type == b.dump_type
        and abs(a.created_ts - b.created_ts) <= timedelta(hours=72)
        and tick_distance(a, b) <= 1
    ]
    expected = [
        (
            report.row_no,
            min(other.row_no for other in group),
            len(group),
            report == min(group),
        )
        for group in find_components(all_reports, edges)
        for report in group
    ]
    assert rows(group_incidents(reports)) == sorted(expected)


def test_gap_of_exactly_72_hours_continues_episode(spark):
    hours = [0, 72, 72, 144 + 1 / 3600]
    episodes = merge_episodes(
        report_spans(facts(spark, [at(hours=hour) for hour in hours]))
    )
    assert column(episodes, "requests", "episode_start") == [3, 1]


def test_gaps_use_wall_clock_time_across_dst_transition(spark):
    times = ["3/13/2022 1:30", "3/13/2022 2:30", "3/13/2022 3:30", "3/13/2022 3:30"]
    intervals = repeat_report_intervals(
        facts(spark, [{"created_date": time} for time in times])
    )
    assert rows(intervals) == [("40.5,-131.5", 4, 3600.0, 3600, 3)]


def run_reference_sql(statement, folder):
    return run_sql(with_ctes(statement), folder)[1]


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_approx_distinct_locations_are_within_five_percent(spark, data_dir, tables):
    folder = data_dir(tables)
    exact = run_reference_sql(
        """
        SELECT
            ['zip_year', 'zip', '', 'all'][grouping(zip_code, year) + 1],
            zip_code, year, count(*), count(DISTINCT location_key)
        FROM keyed_reports WHERE location_key <> 'UNKNOWN' GROUP BY ROLLUP (zip_code, year)
        """,
        folder,
    )
    estimates = {
        row[:4]: row[4] for row in approx_distinct_locations(spark, folder).collect()
    }
    assert set(estimates) == {row[:4] for row in exact}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact
    )


@pytest.mark.parametrize("tables", ["messy", "sf0.001", "sf0.1"])
def test_approx_frequent_locations_are_within_error_bound(spark, data_dir, tables):
    folder = data_dir(tables)
    count_sql = "SELECT location_key, count(*) FROM keyed_reports WHERE location_key <> 'UNKNOWN'"
    exact = dict(run_reference_sql(f"{count_sql} GROUP BY location_key", folder))
    total = sum(exact.values())
    estimates = approx_frequent_locations(spark, folder).collect()
    assert {key for key in exact if exact[key] >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    for key, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact[key] >= 0.0005 * total >= abs(estimate - exact[key])


@pytest.mark.parametrize("tables", ["messy", "sf0.1"])
def test_backlog_age_percentiles_are_observed_values_within_rank_error(
    spark, data_dir, tables
):
    folder = data_dir(tables)
    as_of = datetime(2026, 1, 1)
    ages = defaultdict(list)
    backlog_sql = (
        "SELECT region, created_ts FROM classed_reports WHERE status_category = 'Open'"
    )
    for region, created in run_reference_sql(f"{backlog_sql} AND year < 2026", folder):
        ages[region].append((as_of - created).total_seconds())
    estimates = approx_backlog_age(spark, folder).collect()
    assert {row.region for row in estimates} == set(ages)
    for region, count, *percentiles, max_age in estimates:
        assert (count, max_age) == (len(ages[region]), max(ages[region]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            ranks = [
                n
                for n, age in enumerate(sorted(ages[region]), start=1)
                if age == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
