"""Test measures, slicers and time intelligence against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from curbstar.models.calendar import build_calendar_dimension
from curbstar.models.classes import CHANNELS, MATERIALS, STATUSES
from curbstar.models.measures import (
    BULK_REQUESTS,
    TOTAL_REQUESTS,
    evaluate_measures,
    year_measures,
)
from curbstar.models.slicers import apply_slicers
from curbstar.models.time_intelligence import (
    daily_year_to_date,
    same_period_last_year,
    year_to_date,
)
from curbstar.reports.category import channel_shift
from curbstar.reports.executive import executive_summary
from curbstar.reports.geographic import distinct_zips, zip_change_rank
from curbstar.reports.temporal import time_window_requests
from curbstar.settings import Calendar, PatrolWindow
from tests.builders import facts
from tests.comparing import column, rows


def created_on(day, **overrides):
    return {"created_date": f"{day} 12:00:00", **overrides}


def test_calendar_has_every_date_with_attributes(spark):
    days = build_calendar_dimension(spark)
    assert days.count() == 2_191
    day = days.filter("date_key = 20250115").first()
    assert day[:9] == (
        date(2025, 1, 15),
        2025,
        1,
        1,
        "January",
        "Jan",
        15,
        3,
        "Wednesday",
    )
    assert day[9:] == (False, 3, 15, "2025-01", 202501, "Q1 2025", 20250115)


def test_small_baselines_are_unranked_and_zip_slicer_preserves_ranks(spark):
    volumes = {
        "00001": (4, 9),
        "00002": (60, 50),
        "00003": (120, 100),
        "00004": (50, 0),
    }
    volumes[None] = (0, 7)
    reports = facts(
        spark,
        [
            created_on(f"{year}-05-05", zip_code=code)
            for code, counts in volumes.items()
            for year, count in zip((2022, 2025), counts)
            for _ in range(count)
        ],
    )
    assert rows(zip_change_rank(reports)) == [
        (None, None, 7, None, "No", None),
        ("00001", 4, 9, 1.25, "No", None),
        ("00002", 60, 50, -1 / 6, "Yes", 1),
        ("00003", 120, 100, -1 / 6, "Yes", 1),
        ("00004", 50, None, -1.0, "Yes", 2),
    ]
    sliced = zip_change_rank(reports, slicers={"zip_code": "00004", "year": 2023})
    assert rows(sliced, "zip_code", "change_rank") == [("00004", 2)]


def test_measure_overrides_only_slicer_on_same_attribute(spark):
    furniture = {"dumping_description": "Furniture"}
    overrides = [created_on("2022-06-01"), created_on("2022-01-01")]
    overrides += [
        created_on("2023-06-01", **furniture),
        created_on("2022-06-01", **furniture),
    ]
    measures = [TOTAL_REQUESTS, year_measures()[0], BULK_REQUESTS]
    slicers = {"year": 2023, "month": 6, "violation_type": "General"}
    assert rows(
        evaluate_measures(facts(spark, overrides, MATERIALS), measures, [], slicers)
    ) == [(None, 1, 1)]


def test_fixed_year_measure_repeats_for_every_year(spark):
    reports = facts(
        spark,
        [
            created_on("2022-06-01"),
            created_on("2022-07-01"),
            created_on("2023-06-01"),
            created_on("2024-06-01"),
        ],
    )
    measures = [TOTAL_REQUESTS, year_measures()[0]]
    result_df = evaluate_measures(reports, measures, ["year"], {"year": [2023, 2024]})
    assert rows(result_df) == [(2023, 1, 2), (2024, 1, 2)]


@pytest.mark.parametrize(
    ("allowed", "expected"),
    [("00001", [1]), (None, [3]), (["00002", None], [2, 3]), ([], [])],
)
def test_slicers_accept_scalar_list_or_null(spark, allowed, expected):
    reports = facts(spark, [{"zip_code": code} for code in ("00001", "00002", None)])
    assert column(apply_slicers(reports, {"zip_code": allowed}), "row_no") == expected


def test_only_geography_slicers_affect_distinct_zip_count(spark):
    overrides = [
        created_on("2021-01-01", zip_code=None),
        created_on("2025-01-01"),
        created_on("2025-01-02"),
    ]
    overrides.append(created_on("2025-01-01", zip_code="00009", police_precinct="WEST"))
    result_df = distinct_zips(
        facts(spark, overrides), {"year": 2025, "region": "NORTH"}
    )
    assert rows(
        result_df.filter("level = 'all'"), "distinct_zips", "total_requests"
    ) == [(2, 2)]


def test_closure_rate_includes_closed_duplicates_and_backlog_excludes_open_duplicates(
    spark,
):
    statuses = ["Closed", "Duplicate (Closed)", "Duplicate (Open)", "Open", "closed"]
    summary = executive_summary(
        facts(spark, [{"status": s} for s in statuses], STATUSES)
    )
    assert rows(summary, "total_requests", "closure_rate", "open_backlog") == [
        (5, 0.4, 1)
    ]


def test_year_to_date_carries_over_empty_days_and_resets_each_year(spark):
    reports = facts(
        spark,
        [
            created_on("2022-01-02"),
            created_on("2022-01-02"),
            created_on("2022-01-04"),
            created_on("2019-01-01"),
        ],
    )
    result_df = daily_year_to_date(reports, calendar=Calendar(2022, 2023))
    assert (
        column(result_df, "requests_ytd", "calendar_date")
        == [None, 2, 2] + [3] * 362 + [None] * 365
    )


def test_year_to_date_ends_at_last_date_in_filter_context(spark):
    reports = facts(
        spark,
        [created_on("2022-01-31"), created_on("2022-03-01"), created_on("2022-12-31")],
    )
    slicers = {"year": 2022, "month": F.col("month").between(2, 3)}
    assert rows(year_to_date(reports, ["month"], slicers)) == [(2, 1), (3, 2)]
    assert rows(year_to_date(reports, [], {"year": 2022})) == [(3,)]
    assert rows(year_to_date(reports)) == []


def test_quarterly_year_over_year_handles_missing_year(spark):
    reports = facts(
        spark,
        [
            created_on("2023-02-01"),
            created_on("2025-03-01"),
            created_on("2026-01-05"),
            created_on("2026-02-05"),
        ],
    )
    assert rows(same_period_last_year(reports, period="quarter")) == [
        (date(2023, 1, 1), 1, None, None),
        (date(2024, 1, 1), None, 1, -1.0),
        (date(2025, 1, 1), 1, None, None),
        (date(2026, 1, 1), 2, 1, 1.0),
    ]


def test_channel_shares_can_be_compared_by_quarter(spark):
    phone = {"method_received": "Call Center"}
    overrides = [
        created_on("2022-01-01"),
        created_on("2022-02-01", **phone),
        created_on("2023-03-01"),
        created_on("2023-04-01"),
    ]
    assert rows(channel_shift(facts(spark, overrides, CHANNELS), ["quarter"])) == [
        (2022, 1, "Digital", 1, 0.5, None),
        (2022, 1, "Phone", 1, 0.5, None),
        (2023, 1, "Digital", 1, 1.0, 0.5),
        (2023, 2, "Digital", 1, 1.0, None),
    ]


def test_patrol_window_includes_start_and_end_hours(spark):
    times = [
        "3/5/2022 21:59",
        "3/5/2022 22:00",
        "3/5/2022 23:59",
        "3/6/2022 22:00",
        None,
    ]
    reports = facts(spark, [{"created_date": time} for time in times])
    assert rows(time_window_requests(reports, window=PatrolWindow(6, 22, 23))) == [
        (4, 2, 0.5)
    ]
