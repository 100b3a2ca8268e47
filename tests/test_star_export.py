"""Tests for natural-key star schema validation, export, reload and quarantine, on synthetic data."""

from dataclasses import replace

import pytest

from curbstar.jobs.star_export import (
    ExportStyle,
    build_star_export,
    export_star,
    load_star,
    publish_with_quarantine,
)
from curbstar.models.star import build_star, denormalize_star
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.keying import with_keys
from curbstar.quality.gates import QualityGateError, check_star
from curbstar.quality.relationships import audit_star
from curbstar.sources.releases import IncompleteReleaseError, ReleaseFolder
from curbstar.sources.scratch import stage
from tests.builders import at, csv_text, raw, source_fields
from tests.comparing import column, rows

INVALID_LOCATION = {"latitude": None, "location": "###"}


def make_star(spark, *changes):
    return build_star(stage(with_keys(clean_reports(raw(spark, *changes)))))


@pytest.mark.parametrize(
    ("changes", "failures"),
    [
        ([{"request_id": None}, {}], {}),
        ([{"request_id": None}] * 2 + [{"request_id": "a"}] * 3, {"fact_grain": 3}),
        (
            [INVALID_LOCATION, {"violation_located_at": "sidewalk"}],
            {"null_location_key": 1, "dim_category_unique": 1},
        ),
    ],
)
def test_quality_gates_count_violations_and_report_first_failure(
    spark, changes, failures
):
    result = check_star(make_star(spark, *changes))
    assert {
        gate: count for gate, count in result.violations.items() if count
    } == failures
    assert result.first_failure == next(iter(failures), None)


@pytest.mark.parametrize(
    "style", [ExportStyle("csv"), ExportStyle("parquet", display_names=True)]
)
def test_export_round_trip_preserves_schema_and_values(spark, tmp_path, style):
    texts = [
        '"a", b',
        'c\\"',
        "d\\",
        "e\nf\r\ng\rh",
        "#i",
        " NA",
        '""',
        '"',
        "路 😀",
        "j\0k",
    ]
    changes = [
        at(n, location=text, status=text, request_id=text)
        for n, text in enumerate(texts)
    ]
    changes += [
        {
            "created_date": None,
            "zip_code": None,
            "request_id": None,
            "latitude": "1e-7",
        },
        {"created_date": "2022-03-13 02:30:07", "longitude": "-131.12345678901234"},
        {"created_date": "10/10/1582 0:00"},
    ]
    star = make_star(spark, *changes)
    export_star(star, str(tmp_path), style)
    loaded_star = load_star(spark, str(tmp_path))
    for name, expected_df in star.tables().items():
        assert loaded_star.tables()[name].dtypes == expected_df.dtypes
        assert rows(loaded_star.tables()[name]) == rows(expected_df)


def test_csv_export_has_header_iso_dates_and_empty_nulls(spark, tmp_path):
    star = make_star(spark, {"zip_code": None}, {"created_date": "1/1/2021 0:00"})
    export_star(star, str(tmp_path), ExportStyle(display_names=True))

    def read_lines(table_name):
        part_files = sorted(tmp_path.glob(f"release-000001/{table_name}/*.csv"))
        return "".join(path.read_text() for path in part_files).splitlines()

    assert read_lines("dim_date") == [
        "Date,Year,MonthNumber,MonthName,DayOfWeekNumber,DayOfWeekName,WeekOfYear",
        "2021-01-01,2021,1,January,4,Friday,53",
        "2022-03-04,2022,3,March,4,Friday,9",
    ]
    prefix = "22-00000001,2022-03-04 09:30:00,2022-03-04,Mobile App,Open,NORTH,3,,Sidewalk,Garbage"
    assert f'{prefix},"40.5,-131.5",SIDEWALK|GARBAGE' in read_lines("fact")


def test_audit_counts_orphaned_fact_rows(spark):
    star = make_star(
        spark, {}, {"status": "New"}, {"status": "New", "created_date": None}
    )
    incomplete_star = replace(
        star, dim_status=star.dim_status.filter("status = 'Open'")
    )
    unmatched_df = audit_star(incomplete_star).filter("unmatched_facts > 0")
    assert rows(unmatched_df, "table_name", "unmatched_facts") == [
        ("dim_date", 1),
        ("dim_status", 2),
    ]


def test_failed_quality_gate_writes_nothing_and_rerun_replaces_export(spark, tmp_path):
    export_star(make_star(spark, {}), str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(QualityGateError, match="null_location_key failed with 1"):
        export_star(make_star(spark, INVALID_LOCATION), str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before

    export_star(make_star(spark, {}, {}), str(tmp_path))
    load_star(spark, str(tmp_path)).create_views("exported_")
    join_sql = "SELECT count(*) FROM exported_fact JOIN exported_dim_location USING (location_key)"
    assert spark.sql(join_sql).first()[0] == 2


def test_load_rejects_export_with_missing_success_marker(spark, tmp_path):
    export_star(make_star(spark, {}), str(tmp_path))
    (tmp_path / "release-000001/dim_date/_SUCCESS").unlink()
    with pytest.raises(IncompleteReleaseError, match="dim_date"):
        load_star(spark, str(tmp_path))


def test_export_job_quarantines_and_logs_rejected_input(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    export_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        csv_text([source_fields(1, location="second")]) + '"open\n'
    )
    (input_dir / "a.csv").write_text(csv_text([source_fields(2, location="first")]))
    (input_dir / "c.csv").write_text("Status\nOpen\n")
    with caplog.at_level("INFO", "curbstar"):
        result = build_star_export(spark, str(input_dir), export_dir)

    assert result.row_counts["fact"] == 2
    assert (
        rows(denormalize_star(load_star(spark, export_dir)), "location")
        == [("first",)] * 2
    )
    quarantined = rows(result.release.read("quarantine"), "file_name", "reason")
    assert quarantined == [("b.csv", "unbalanced_quotes"), ("c.csv", "refused_file")]
    assert "such as c.csv, for lack of council_district" in caplog.text
    assert "'total_rows': 2" in caplog.text


def test_quarantines_invalid_rows_and_publishes_valid_rows(spark, tmp_path):
    reports_df = raw(
        spark,
        {**INVALID_LOCATION, "request_id": "a", "violation_located_at": "SIDEWALK"},
        {"request_id": " a "},
        {"request_id": "N/A"},
        {"violation_located_at": "sidewalk"},
        {},
    )
    result_df = publish_with_quarantine(reports_df, str(tmp_path))
    assert column(result_df, "violation_located_at") == [
        None,
        None,
        None,
        "sidewalk",
        "sidewalk",
    ]
    quarantine_df = ReleaseFolder(spark, str(tmp_path)).current().read("quarantine")
    assert rows(quarantine_df, "row_no", "request_id", "reason") == [
        (1, "a", "null_location_key"),
        (2, " a ", "repeated_request_id"),
        (3, "N/A", "null_request_id"),
    ]
    star = load_star(spark, str(tmp_path))
    assert star.fact.count() == 2
    assert check_star(star).first_failure is None
