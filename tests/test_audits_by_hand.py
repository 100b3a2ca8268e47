"""Test audit and lifecycle queries on small inputs against hand-computed results.

The malformed values are synthetic.
"""

from datetime import date, datetime

from tests.builders import at, box, polygon, update

ZIP_POLYGONS = [
    polygon(1, "00401", box(-132, 40, -131, 40.55)),
    polygon(2, "00001", box(-132, 40.45, -131, 41)),
]


def test_cleaning_can_reduce_completeness_and_imputation_increases_it(query):
    overrides = [
        {},
        {"zip_code": "N/A", "status": ""},
        {"zip_code": " NA"},
        at(9_000, zip_code="?"),
    ]
    result = {
        row[0]: row[1:]
        for row in query("completeness_change", overrides, boundaries=ZIP_POLYGONS)
    }
    assert len(result) == 16
    assert result["zip_code"] == (25.0, 25.0, 75.0)
    assert result["status"] == (25.0, 100.0, 100.0)
    assert result["community_area"] == (100.0, None, None)


def test_scorecard_allows_nulls_in_range_checks_but_fails_null_ids(query):
    overrides = [
        {"council_district": "7", "latitude": "41.3"},
        {
            "council_district": "8",
            "created_date": "1/2/2024 23:59",
            "request_id": "22-00000001",
        },
        {"council_district": None, "police_precinct": "north"},
        {"request_id": None},
    ]
    assert query("quality_scorecard", overrides) == [
        (4, 78 / 80, 0.75, 0.5, 0.5, date(2024, 1, 2))
    ]


def test_zip_matches_its_boundary_when_polygons_overlap(query):
    overrides = [{}, at(1_000), at(9_000), {"latitude": None}, {"zip_code": "99999"}]
    assert query("zip_boundary_audit", overrides, boundaries=ZIP_POLYGONS) == [
        ("00401", True, 3, 1, 1, 1),
        ("99999", False, 1, 0, 1, 0),
    ]


def test_zip_hierarchy_breaks_ties_by_region_then_district(query):
    pairs = [
        ("WEST", "1"),
        ("NORTH", "10"),
        ("NORTH", "9"),
        ("north", "1"),
        (None, "1"),
    ]
    overrides = [
        {"police_precinct": region, "council_district": district}
        for region, district in pairs
    ]
    assert query("zip_hierarchy_conflicts", [*overrides, {"zip_code": "00002"}]) == [
        ("00002", 1, 1, 1, "NORTH", 3, 1.0, True),
        ("00401", 4, 3, 3, "NORTH", 9, 0.25, False),
    ]


def test_dropping_null_zips_can_exclude_an_entire_region(query):
    west_null_zip = {"police_precinct": "WEST", "zip_code": None}
    overrides = [{}, {}, {}, west_null_zip, at(9_000, **west_null_zip)]
    assert query("missing_zip_bias", overrides, boundaries=ZIP_POLYGONS) == [
        ("NORTH", 3, 3, 3, 0.6, 1.0, 0.75),
        ("WEST", 2, 0, 1, 0.4, 0.0, 0.25),
    ]


def test_null_keys_are_not_orphans_and_geography_join_is_null_safe(query):
    overrides = [{"zip_code": None}, {"created_date": "12/31/2020 23:59"}]
    null_key_fields = {
        "latitude": None,
        "location": "###",
        "created_date": None,
        "zip_code": None,
    }
    updates = [
        update(1, 1, **null_key_fields),
        *[update(2, 1, **at(7, status="Lost"))] * 2,
    ]
    result = query("orphan_keys", overrides, report_updates=updates)
    assert len(result) == 12 and [row for row in result if any(row[3:])] == [
        ("dumping_reports", "calendar", 2, 0, 1, 1),
        ("report_updates", "calendar", 3, 1, 0, 0),
        ("report_updates", "location", 3, 1, 2, 1),
        ("report_updates", "status", 3, 0, 2, 1),
    ]


def test_cleaning_audit_distinguishes_missing_padded_and_invalid_values(query):
    overrides = [
        {"zip_code": text} for text in (None, "N/A", " 00401", "402", "x", "00401")
    ]
    [zip_audit] = [
        row for row in query("cleaning_audit", overrides) if row[0] == "zip_code"
    ]
    assert zip_audit == ("zip_code", 6, 2, 1, 2, "402")


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(query):
    sites = ["alley", "alley", "Alley", "Park", "park", "Sidewalk"]
    overrides = [{"violation_located_at": site} for site in sites]
    assert query("category_spelling_conflicts", overrides) == [
        ("ALLEY|GARBAGE", "Alley", "Garbage", 1, "alley", "Garbage"),
        ("PARK|GARBAGE", "park", "Garbage", 1, "Park", "Garbage"),
    ]


def test_status_interval_is_not_split_at_block_boundaries(query, many_partitions):
    statuses = ["Open"] * 20 + ["Closed"] + ["Open"] * 9
    days = [*range(21), 20, *range(22, 30)]
    updates = [
        update(n, days[n], request_id="a", status=statuses[n]) for n in range(30)
    ]
    ignored_updates = [update(99, 1, request_id=None), *updates[:3]]
    start_ts = datetime(2026, 1, 1)
    transition_ts = datetime(2026, 1, 21)
    assert query(
        "status_history", [], report_updates=updates[::-1] + ignored_updates
    ) == [
        ("a", 1, "Open", start_ts, transition_ts, False, 20),
        ("a", 2, "Closed", transition_ts, transition_ts, False, 1),
        ("a", 3, "Open", transition_ts, None, True, 9),
    ]


def test_resolution_time_uses_first_closure(query):
    status_events = [
        ("reopened", 10, "Closed"),
        ("reopened", 11, "Open"),
        ("reopened", 40, "Closed"),
        ("slow", 1, "Open"),
        ("slow", 20, "Duplicate (Closed)"),
        ("waiting", 1, "Open"),
    ]
    updates = [
        update(
            n, day, request_id=request_id, status=status, created_date="1/1/2026 0:00"
        )
        for n, (request_id, day, status) in enumerate(status_events)
    ]
    updates.append(
        update(9, 1, request_id="undated", status="Closed", created_date=None)
    )
    assert query("resolution_times", [], report_updates=updates) == [
        ("NORTH", 4, 3, 1, 15.0, 0.5)
    ]
