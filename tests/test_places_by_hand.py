"""Test the location queries on small inputs against hand-computed results."""

from datetime import datetime

from tests.builders import at

MISSING_LOCATION = {"latitude": None, "location": None}

# Hours from the start of 2022 to its first Friday.
FRIDAY_OFFSET_HOURS = 6 * 24


def test_hotspots_break_ties_at_cutoff_by_location_key(query):
    top_location_reports = [
        at(200, hours=5, zip_code=None),
        at(200, hours=1, location="Later St"),
    ]
    actual = query(
        "location_hotspots",
        [*top_location_reports, *map(at, range(101)), *[MISSING_LOCATION] * 3],
    )
    times = datetime(2022, 1, 1, 1), datetime(2022, 1, 1, 5)
    assert actual[0] == (1, "40.52,-131.5", 2, *times, "5 Elm St", None)
    assert [row[:3] for row in actual[1::98]] == [
        (2, "40.5,-131.5", 1),
        (100, "40.5098,-131.5", 1),
    ]
    assert len(actual) == 100


def test_map_grid_floors_coordinates_and_includes_diagonal_neighbours(query):
    origin = {"latitude": "0", "longitude": "0"}
    assert query(
        "hotspot_map_grid", [at(), at(), at(19, 19), at(-1, -1), at(40), origin]
    ) == [
        (20_249, -65_751, 1, 1, 4),
        (20_250, -65_750, 3, 2, 4),
        (20_252, -65_750, 1, 1, 1),
    ]


def test_enforcement_targets_rank_by_nights_then_reports_then_ascending_key(query):
    two_nights = [
        at(50, hours=FRIDAY_OFFSET_HOURS),
        at(50, hours=FRIDAY_OFFSET_HOURS + 168, dumping_description="Ash"),
    ]
    one_night = [at(40, hours=FRIDAY_OFFSET_HOURS + 4.99)] * 3 + [
        at(n, hours=FRIDAY_OFFSET_HOURS) for n in range(1, 10)
    ]
    excluded = [
        at(9, hours=FRIDAY_OFFSET_HOURS + 5),
        at(9, hours=FRIDAY_OFFSET_HOURS - 0.01),
        at(hours=FRIDAY_OFFSET_HOURS, **MISSING_LOCATION),
    ]
    assert query("enforcement_targets", two_nights + one_night + excluded * 4) == [
        ("NORTH", 1, "40.505,-131.5", 2, 2, "Ash"),
        ("NORTH", 2, "40.504,-131.5", 1, 3, "Garbage"),
        *[("NORTH", n + 2, f"40.500{n},-131.5", 1, 1, "Garbage") for n in range(1, 9)],
    ]


def test_geocoding_uses_most_frequent_coordinates_and_breaks_ties_by_minimum(query):
    missing_coords = [{"latitude": None, "location": "5 ELM ST."}, MISSING_LOCATION]
    geocoded = [at(3), at(3), at(2), at(2), at(1), at(7, location=None)]
    assert query("geocode_by_address", missing_coords + geocoded) == [
        (1, "5 ELM ST", "40.5002,-131.5", 5, 2),
        (2, "UNKNOWN", None, 0, 0),
    ]
