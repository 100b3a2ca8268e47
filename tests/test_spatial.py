"""Tests for point-in-polygon lookups and geography imputation."""

import json
import math
import random

import pytest

from curbstar.operators.spatial import ZoneIndex
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography, zip_completeness
from curbstar.sources.geojson import read_boundaries
from curbstar.sources.tables import create_small_df
from tests.builders import box, make_df, polygon, raw
from tests.comparing import column, rows


def lookup_zones(spark, polygons, points, **options):
    points_df = create_small_df(
        spark,
        [(row_no, *point) for row_no, point in enumerate(points)],
        "row_no int, longitude double, latitude double",
    )
    index = ZoneIndex.build(make_df(spark, "boundaries", polygons))
    located_df = index.locate(points_df, "zones", **options)
    return [sorted(zones) for zones in column(located_df, "zones")]


def contains_by_winding_number(ring, point):
    """Check containment by winding number, as a reference independent of the library's method."""
    angles = [math.atan2(y - point[1], x - point[0]) for x, y in [*ring, ring[0]]]
    return (
        abs(sum(math.remainder(b - a, math.tau) for a, b in zip(angles, angles[1:])))
        > 1
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_limit": 0}], ids=["broadcast", "shuffled"]
)
def test_irregular_overlapping_polygons_with_holes_match_brute_force(spark, options):
    rng = random.Random(2)

    def make_random_ring(x, y, max_radius):
        radii = [max_radius * rng.uniform(0.3, 1) for _ in range(40)]
        angles = [math.tau * i / len(radii) for i in range(len(radii))]
        return [
            (x + r * math.cos(theta), y + r * math.sin(theta))
            for r, theta in zip(radii, angles)
        ]

    centres = [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(8)]
    shapes = [
        [
            make_random_ring(x, y, 3),
            make_random_ring(x, y, 0.8),
            make_random_ring(x + 0.7, y, 1.5),
        ]
        for x, y in centres
    ]
    points = [(rng.uniform(-7, 7), rng.uniform(-7, 7)) for _ in range(1_000)]
    points += [(0.1, 0.1)] * 500

    def get_expected_zones(point):
        inside = [
            [contains_by_winding_number(ring, point) for ring in rings]
            for rings in shapes
        ]
        return [
            str(n) for n, flags in enumerate(inside) if flags[0] and not any(flags[1:])
        ]

    polygons = [polygon(n, str(n), *rings) for n, rings in enumerate(shapes)]
    assert lookup_zones(spark, polygons, points, **options) == [
        get_expected_zones(p) for p in points
    ]


def test_point_on_shared_boundary_matches_exactly_one_zone(spark):
    squares = [
        polygon(n, str(n), box(n % 2, n // 2, n % 2 + 1, n // 2 + 1)) for n in range(4)
    ]
    assert lookup_zones(spark, squares, [(1, 0.5), (0.5, 1), (1, 1)]) == [
        ["1"],
        ["2"],
        ["3"],
    ]


def test_handles_rays_through_vertices_and_invalid_coordinates(spark):
    diamond = [polygon(1, "d", [(0, -1), (1, 0), (0, 1), (-1, 0)])]
    points = [(0, 0), (-1.01, 0), (-0.5, 1), (-0.5, -1), (1e300, -1e300), (None, 0)]
    assert lookup_zones(spark, diamond, points) == [["d"], [], [], [], [], []]


def test_empty_or_zero_area_layer_matches_no_points(spark):
    assert lookup_zones(spark, [], [(0, 0)]) == [[]]
    assert lookup_zones(spark, [polygon(1, "line", box(0, 0, 0, 1))], [(0, 0.5)]) == [
        []
    ]


def test_index_stays_small_with_skewed_polygon_sizes(spark):
    polygons = [polygon(n, "tiny", box(n, 0, n + 1e-6, 1e-6)) for n in range(100)]
    polygons.append(polygon(100, "world", box(-180, -90, 180, 90)))
    assert ZoneIndex.build(make_df(spark, "boundaries", polygons)).cells.count() < 1_000


def test_imputes_only_missing_geography(spark):
    area = box(-132, 40, -131, 41)
    layers = {
        "00009": "zip",
        "00010": "zip",
        "7": "district",
        "1a": "district",
        "EAST": "precinct",
    }
    polygons = [
        polygon(n, zone, area, layer=layers[zone]) for n, zone in enumerate(layers)
    ]
    missing = {"zip_code": None, "council_district": "3.5", "police_precinct": ""}
    reports_df = raw(
        spark,
        {},
        missing,
        {**missing, "latitude": "0", "longitude": "0"},
        {**missing, "latitude": "50"},
    )
    imputed_df = impute_geography(
        clean_reports(reports_df), make_df(spark, "boundaries", polygons)
    )
    assert rows(imputed_df, "row_no", *missing, "zip_source") == [
        (1, "00401", 3, "NORTH", "reported"),
        (2, "00009", 7, "EAST", "imputed"),
        (3, None, None, "Unknown", "no_coordinates"),
        (4, None, None, "Unknown", "unmatched"),
    ]
    assert rows(zip_completeness(imputed_df)) == [(4, 0.25, 0.5)]


@pytest.mark.parametrize("line_delimited", [False, True])
def test_geojson_features_become_one_row_per_polygon(spark, tmp_path, line_delimited):
    exterior = box(0, 0, 4, 4)
    hole = box(1, 1, 2, 2)
    island = box(5.123456789012, 5, 6, 6)
    closed_rings = [[*ring, ring[0]] for ring in (exterior, hole, island)]
    geometries = [
        (
            "00401",
            {
                "type": "MultiPolygon",
                "coordinates": [closed_rings[:2], closed_rings[2:]],
            },
        ),
        (7, {"type": "Polygon", "coordinates": closed_rings[1:2]}),
        ("pin", {"type": "Point", "coordinates": [1, 2]}),
    ]
    features = [
        {"properties": {"code": code}, "geometry": shape} for code, shape in geometries
    ]
    json_lines = "\n".join(map(json.dumps, features))
    path = tmp_path / "zones.json"
    path.write_text(
        json_lines if line_delimited else json.dumps({"features": features}, indent=1)
    )

    actual_df = read_boundaries(spark, str(path), "zip", "code", line_delimited)
    expected = [polygon(1, "00401", exterior, hole), polygon(2, "00401", island)]
    expected.append(polygon(3, "7", hole))
    columns = ("layer", "zone_id", "rings")
    assert rows(actual_df, *columns) == rows(
        make_df(spark, "boundaries", expected), *columns
    )
    assert actual_df.select("boundary_id").distinct().count() == 3
