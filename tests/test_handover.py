"""Test export reads, writes, diffs and backlog history against hand-checked results.

The edge-case addresses and malformed files are synthetic.
"""

from datetime import date

import pytest

from curbstar.reports.differences import changed_requests
from curbstar.schema import LONG_HEADERS, SOURCE_FIELDS
from curbstar.sources.csv_exports import read_exports
from curbstar.sources.quoted_csv import read_multiline_export
from tests.builders import box, csv_text, polygon, raw, source_fields, update
from tests.comparing import rows


def test_multiline_records_are_preserved_across_input_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    locations = [
        'a\n\n"b"\r\n',
        "plain",
        csv_text([source_fields(1)] * 5),
        "\r",
        'c\\",\n',
    ] * 3
    for file_name, line_ending, step in ("a.csv", "\r\n", 1), ("b.csv", "\n\n", -1):
        records = [{"location": location} for location in locations]
        text = csv_text(records, SOURCE_FIELDS[::step], lineterminator=line_ending)
        (tmp_path / file_name).write_text(text, "utf-8-sig", newline="")
    result = rows(read_multiline_export(spark, str(tmp_path)), "record_no", "location")
    assert result == list(enumerate(locations * 2, start=1))

    (tmp_path / "c.csv").write_text(csv_text([]) + '"cut off')
    with pytest.raises(ValueError, match="never closed"):
        read_multiline_export(spark, str(tmp_path / "c.csv"))


def test_leftmost_header_alias_takes_precedence(spark, tmp_path):
    long_header = LONG_HEADERS["dumping_description"]
    text = csv_text(
        [source_fields(1) | {long_header: "Tires"}], (long_header, *SOURCE_FIELDS)
    )
    (tmp_path / "x.csv").write_text(text)
    exports = read_exports(spark, str(tmp_path))
    assert rows(exports.files) == [("x.csv", True, "", "", "", 1)]
    assert rows(exports.records, "dumping_description") == [("Tires",)]


def test_export_diff_compares_cleaned_values(spark):
    old_df = raw(
        spark, *({"request_id": key} for key in ("same", "edited", "gone", None))
    )
    new_df = raw(
        spark,
        {
            "request_id": " same",
            "created_date": "2022-03-04 09:30:00",
            "council_district": "3.0",
        },
        {"request_id": "same", "status": "Closed"},
        {"request_id": "edited", "status": "open", "zip_code": None},
        {"request_id": "new"},
    )
    assert rows(changed_requests(old_df, new_df)) == [
        ("edited", "changed", "status,zip_code", "Open", "open"),
        ("gone", "removed", None, "Open", None),
        ("new", "added", None, None, "Open"),
    ]


def test_backlog_uses_end_of_day_state(query):
    updates = [
        update(1, 0.2, request_id="a", status="Closed"),
        update(2, 0.2, request_id="a"),
        update(3, 0.5, request_id="b"),
        update(4, 2.0, request_id="a", police_precinct="WEST"),
        update(5, 2.9, request_id="b", status="Duplicate (Open)"),
        update(6, 3.0, request_id="b", status="Closed"),
        update(7, 9.0, request_id=None),
    ]
    snapshot = [{"request_id": "a"}, {"request_id": "a", "status": "Closed"}]
    assert query("backlog_history", snapshot, report_updates=updates * 2) == [
        ("NORTH", date(2026, 1, 1), 2, 1, 0),
        ("NORTH", date(2026, 1, 2), 2, 0, 0),
        ("NORTH", date(2026, 1, 3), 0, 0, 2),
        ("WEST", date(2026, 1, 3), 1, 1, 0),
        ("WEST", date(2026, 1, 4), 1, 0, 0),
    ]


def test_location_dimension_uses_imputed_geography_of_first_record(query):
    text = csv_text(
        [source_fields(1, zip_code=None, council_district=None), source_fields(2)]
    )
    lines = [(line_no, "a.csv", line) for line_no, line in enumerate(text.splitlines())]
    zip_polygons = [polygon(1, "00009", box(-132, 40, -131, 41))]
    result = query(
        "export_imputed_star", [], export_lines=lines, boundaries=zip_polygons
    )
    assert [row[4:] for row in result] == [
        ("00009", None, "NORTH", "00009", None, "NORTH"),
        ("00401", 3, "NORTH", "00009", None, "NORTH"),
    ]


def test_model_export_preserves_text_and_writes_booleans_as_true_false(query):
    edge_case = {"status": 'a "b",\r\nç', "zip_code": None}
    result = query("export_dashboard_model", [{"status": "Closed"}, edge_case])
    column_stats = {row[:2]: row[2:] for row in result}
    assert len(result) == 45
    assert column_stats["Dim_Status", "Status"] == (
        2,
        0,
        2,
        "Closed",
        edge_case["status"],
    )
    assert column_stats["Dim_Status", "IsClosed"] == (2, 0, 2, "False", "True")
    assert column_stats["Dim_Geography", "ZIPCode"] == (2, 1, 1, "00401", "00401")
    assert column_stats["Dim_Date", "Month"] == (2_191, 0, 12, "1", "9")
    assert column_stats["Fact", "CreatedDateOnly"] == (
        2,
        0,
        1,
        "2022-03-04",
        "2022-03-04",
    )
