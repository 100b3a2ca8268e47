"""Test the dashboard tables on small inputs against hand-computed results.

The default record is an open garbage report in ZIP 00401, created on Friday 4 March 2022 at 9:30.
"""

from datetime import date

import pytest

from curbstar.reports.temporal import time_window_requests
from curbstar.settings import PatrolWindow
from tests.builders import at, box, facts, polygon
from tests.comparing import rows

LATER = {"created_date": "3/4/2025 9:30"}
UNDATED = {"created_date": None}
BULK_REPORT = {"dumping_description": "Furniture"}
HAZMAT_REPORT = {"dumping_description": "Needles"}
WEST = {"police_precinct": "WEST"}


def on(moment: str) -> dict:
    return {"created_date": moment if ":" in moment else f"{moment} 9:30"}


def in_zip(number: int | None) -> dict:
    return {"zip_code": None if number is None else f"{number:05d}"}


def test_monthly_trend_treats_missing_comparison_as_zero_but_requires_baseline(query):
    actual = query(
        "monthly_trend", [{}, {}, *[LATER] * 3, on("1/9/2022"), on("2/9/2025"), UNDATED]
    )
    assert actual[:4] == [
        (1, "January", 1, None, -1.0),
        (2, "February", None, 1, None),
        (3, "March", 2, 3, 0.5),
        (4, "April", None, None, None),
    ]
    assert len(actual) == 12


def test_city_comparison_resolves_boundary_overlap_by_ascending_name(query):
    cities = [
        polygon(1, "Bay", box(-132, 40, -131, 41), layer="city"),
        polygon(2, "Ash", box(-132, 40.55, -131, 41), layer="city"),
    ]
    overrides = [
        {"status": "Closed"},
        LATER | BULK_REPORT,
        at(1_000),
        at(9_000),
        {"latitude": None},
    ]
    assert query("city_comparison", overrides, boundaries=cities) == [
        (None, 2, 2, None, -1.0, 0.0, 0.0),
        ("Ash", 1, 1, None, -1.0, 0.0, 0.0),
        ("Bay", 2, 1, 1, 0.0, 0.5, 0.5),
    ]


def test_top_zips_by_change_break_ties_at_cutoff_by_ascending_zip(query):
    baseline = [in_zip(number) for number in (*range(1, 13), None)] * 50 + [
        in_zip(13)
    ] * 49
    comparison = [in_zip(number) | LATER for number in (12, 13, None)] * 25
    actual = query("top_zips_by_change", baseline + comparison)
    assert [int(row[2]) for row in actual] == [*range(1, 11), 12, *range(1, 10)]
    assert actual[0] == ("decline", 1, "00001", 50, None, -1.0)
    assert actual[10] == ("growth", 1, "00012", 50, 25, -0.5)


def test_zip_hotspots_exclude_null_zip_but_count_it_in_share_denominator(query):
    overrides = [in_zip(number) for number in (*range(1, 13), *[None] * 7)] + [
        in_zip(12) | UNDATED
    ]
    tied_rows = [(number + 1, f"{number:05d}", 1, 0.05) for number in range(1, 10)]
    assert query("top_zip_hotspots", overrides) == [(1, "00012", 2, 0.1), *tied_rows]


def test_region_summary_uses_dense_rank(query):
    overrides = [{}, LATER, WEST | LATER, WEST | UNDATED, {"police_precinct": None}]
    assert query("region_summary", overrides) == [
        ("NORTH", 2, 1, 1, 0.0, 1),
        ("Unknown", 1, 1, None, -1.0, 2),
        ("WEST", 2, None, 1, None, 1),
    ]


def test_drilldown_distinguishes_null_zip_from_subtotal(query):
    assert query(
        "geography_drilldown", [{}, in_zip(None) | LATER, {"council_district": ""}]
    ) == [
        ("all", None, None, None, 3, 2, 1, -0.5),
        ("district", "NORTH", None, None, 1, 1, None, -1.0),
        ("district", "NORTH", 3, None, 2, 1, 1, 0.0),
        ("region", "NORTH", None, None, 3, 2, 1, -0.5),
        ("zip", "NORTH", None, "00401", 1, 1, None, -1.0),
        ("zip", "NORTH", 3, None, 1, None, 1, None),
        ("zip", "NORTH", 3, "00401", 1, 1, None, -1.0),
    ]


def test_service_gaps_flag_bulk_growth_in_declining_zips_and_include_imputed_zips(
    query,
):
    overrides = [
        *[{}] * 49,
        in_zip(None) | BULK_REPORT,
        *[LATER | BULK_REPORT] * 5,
        *[in_zip(2)] * 50,
        in_zip(3),
    ]
    zips = [polygon(1, "00401", box(-132, 40, -131, 41))]
    assert query("bulk_service_gaps", overrides, boundaries=zips) == [
        ("00002", 50, None, -1.0, None, None, None, False),
        ("00401", 50, 5, -0.9, 1, 5, 4.0, True),
    ]


def test_category_ranking_uses_dense_rank_and_case_sensitive_classification(query):
    overrides = [
        {},
        UNDATED,
        HAZMAT_REPORT,
        HAZMAT_REPORT,
        {"dumping_description": "needles"},
    ]
    assert query("category_ranking", overrides) == [
        ("Garbage", "General", 2, 0.4, 1),
        ("Needles", "Hazardous", 2, 0.4, 1),
        ("needles", "Other", 1, 0.2, 2),
    ]


def test_hazmat_and_bulk_counts_are_null_without_matching_reports(query):
    overrides = [
        HAZMAT_REPORT,
        HAZMAT_REPORT,
        {"dumping_description": "needles"},
        LATER | BULK_REPORT,
    ]
    assert query("category_measures", overrides) == [
        ("00401", 2022, 3, None, 2),
        ("00401", 2025, 1, 1, None),
    ]


def test_counter_trend_requires_opposite_sign(query):
    overrides = [
        *[{}] * 3,
        BULK_REPORT,
        *[LATER | BULK_REPORT] * 2,
        HAZMAT_REPORT,
        LATER | HAZMAT_REPORT,
    ]
    assert query("category_counter_trend", overrides) == [
        ("material", "Furniture", 1, 2, 1.0, -0.4, True),
        ("material", "Garbage", 3, None, -1.0, -0.4, False),
        ("material", "Needles", 1, 1, 0.0, -0.4, False),
        ("type", "Bulk Items", 1, 2, 1.0, -0.4, True),
        ("type", "General", 3, None, -1.0, -0.4, False),
        ("type", "Hazardous", 1, 1, 0.0, -0.4, False),
    ]


def test_top_site_per_region_includes_ties(query):
    sites = [{"violation_located_at": site} for site in (None, None, "Alley")]
    assert query("top_site_per_region", [{}, UNDATED, *sites, WEST]) == [
        ("NORTH", "Sidewalk", 2, 0.4),
        ("NORTH", "Unknown", 2, 0.4),
        ("WEST", "Sidewalk", 1, 1.0),
    ]


TIME_SLOT_REPORTS = [
    {},
    {},
    *[on("3/7/2022 9:59")] * 3,
    *[on("3/3/2019 0:00")] * 3,
    UNDATED,
]


def test_heatmap_starts_on_monday_and_includes_every_slot(query):
    actual = query("day_hour_heatmap", TIME_SLOT_REPORTS)
    nonzero_slots = [(1, "Monday", 9, 3), (5, "Friday", 9, 2), (7, "Sunday", 0, 3)]
    assert (
        len(actual) == 168 and [row for row in actual if row[3] != 0] == nonzero_slots
    )


def test_spike_ratio_compares_slot_with_same_hour_on_other_days(query):
    actual = {row[:2]: row[2:] for row in query("slot_spike_ratio", TIME_SLOT_REPORTS)}
    assert [actual[5, 9], actual[7, 0], actual[2, 0]] == [
        (2, 0.5, 4.0),
        (3, 0.0, None),
        (0, 0.5, 0.0),
    ]


def test_peak_hours_rank_empty_hours_directly_after_nonempty_hours(query):
    actual = query("peak_hours", TIME_SLOT_REPORTS)
    assert [actual[0], actual[9], actual[23]] == [
        (0, 3, 0.375, 2),
        (9, 5, 0.625, 1),
        (23, 0, 0.0, 3),
    ]


def test_weekly_volume_includes_empty_weeks_and_assigns_season_by_week_start(query):
    overrides = [on("6/5/2022"), *[on("6/13/2022")] * 4, on("6/1/2020"), UNDATED]
    assert query("weekly_volume", overrides) == [
        (date(2022, 5, 30), 1, False, 1.0, 1.0),
        (date(2022, 6, 6), 0, True, 2.0, 0.0),
        (date(2022, 6, 13), 4, True, 2.0, 2.0),
    ]


def test_anomaly_threshold_is_inclusive_and_lookback_is_eight_weeks(query):
    overrides = (
        [on("1/7/2022")] * 24 + [{}] * 11 + [on("3/5/2022")] * 3 + [on("3/11/2022")]
    )
    assert query("daily_volume_anomalies", [*overrides, in_zip(None)]) == [
        ("00401", date(2022, 1, 7), 24, 0.0, 24.0, True),
        ("00401", date(2022, 3, 4), 11, 3.0, 4.0, True),
        ("00401", date(2022, 3, 5), 3, 0.0, 3.0, False),
        (
            "00401",
            date(2022, 3, 11),
            1,
            1.375,
            pytest.approx(-0.375 / 2.375**0.5),
            False,
        ),
    ]


def test_dashboard_aggregates_distinguish_null_year_from_grand_total(query):
    no_location = {"latitude": None, "location": None}
    actual = query(
        "dashboard_aggregates", [{"status": "Closed"}, {}, at(5), UNDATED | no_location]
    )
    assert len(actual) == 24 and [row for row in actual if row[0] in (0, 7, 15)] == [
        (0, None, "NORTH", "General", "Digital", 1, 0.0, 0),
        (0, 2022, "NORTH", "General", "Digital", 3, 1 / 3, 2),
        (7, None, None, None, None, 1, 0.0, 0),
        (7, 2022, None, None, None, 3, 1 / 3, 2),
        (15, None, None, None, None, 4, 0.25, 2),
    ]


def test_stored_model_measures_carry_year_to_date_forward(query):
    private_property = LATER | {"violation_located_at": "Front Yard"}
    actual = query(
        "stored_model_measures",
        [{}, LATER | BULK_REPORT, LATER | HAZMAT_REPORT, private_property],
    )
    assert actual[0] == ("NORTH", 3, 2, 1, 2, 1.0, 1, 1, 2)
    assert actual[1:] == [("NORTH", month, *[None] * 6, 2) for month in range(4, 13)]


@pytest.mark.parametrize(("day_of_week", "day"), [(5, 4), (7, 6)])
def test_patrol_window_wraps_across_midnight_and_week_boundary(spark, day_of_week, day):
    inside = [f"3/{day}/2022 22:00", f"3/{day + 1}/2022 0:00", f"3/{day + 1}/2022 4:59"]
    outside = [f"3/{day}/2022 21:59", f"3/{day}/2022 2:00", f"3/{day + 1}/2022 5:00"]
    reports = facts(
        spark, [*map(on, inside), *(on(timestamp) | WEST for timestamp in outside)]
    )
    result_df = time_window_requests(
        reports, ["region"], PatrolWindow(day_of_week, 22, 4)
    )
    assert rows(result_df) == [("NORTH", 3, 3, 1.0), ("WEST", 3, 0, 0.0)]


def test_patrol_window_rejects_invalid_hours():
    with pytest.raises(ValueError, match="hours"):
        PatrolWindow(5, 22, 24)
