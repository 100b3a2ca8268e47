"""Test the command-line interface."""

import json

import pytest

from curbstar.cli import main
from curbstar.jobs.star_export import load_star
from curbstar.plans.catalog import all_queries
from curbstar.schema import LONG_HEADERS, SOURCE_HEADERS
from curbstar.sources.releases import ReleaseFolder
from tests.builders import box, csv_text, reports, source_fields, update, write_tables
from tests.comparing import rows


@pytest.mark.parametrize("flags", [[], ["--multiline"]])
def test_export_accepts_header_overrides(spark, tmp_path, flags):
    source = tmp_path / "raw.csv"
    output_dir = str(tmp_path / "out")
    source.write_text(csv_text([source_fields(1)]).replace("ZIP Code", "Postcode"))
    header_args = ["--header", "zip_code=Postcode"]
    assert (
        main(
            [
                "export",
                "--input",
                str(source),
                "--export-dir",
                output_dir,
                *header_args,
                *flags,
            ]
        )
        == 0
    )
    assert rows(load_star(spark, output_dir).fact, "zip_code") == [("00401",)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (csv_text([source_fields(1)] * 2), "fact_grain failed with 1"),
        (
            csv_text([source_fields(1)]).replace("ZIP Code", "Postcode"),
            "raw.csv lacks zip_code",
        ),
        ("", "no export was found"),
    ],
    ids=["failed gate", "missing column", "empty file"],
)
def test_invalid_input_returns_error_exit_code(
    spark, tmp_path, caplog, text, complaint
):
    source = tmp_path / "raw.csv"
    output_dir = tmp_path / "out"
    source.write_text(text)
    assert (
        main(["export", "--input", str(source), "--export-dir", str(output_dir)]) == 1
    )
    assert complaint in caplog.text
    assert not output_dir.exists()


@pytest.mark.parametrize(
    ("command", "table", "count"),
    [
        (["query", "peak_hours"], "peak_hours", 24),
        (["publish"], "fact", 2),
        (["model", "--calendar", "2022", "2022"], "dim_calendar", 365),
        (
            ["pages", "--years", "2022", "2023", "--min-baseline", "1"],
            "top_zips_by_change",
            2,
        ),
        (["refresh", "requests"], "quarantined_updates", 1),
    ],
)
def test_commands_write_output_tables(spark, tmp_path, command, table, count):
    tables = {
        "dumping_reports": reports({}, {}),
        "report_updates": [update(1, 1, request_id="")],
    }
    data_dir = write_tables(tmp_path, **tables)
    output_dir = str(tmp_path / "out")
    assert main([*command, "--data-dir", data_dir, "--output", output_dir]) == 0
    assert ReleaseFolder(spark, output_dir).current().read(table).count() == count


@pytest.mark.parametrize(
    ("job", "table"), [("publish", "dim_intake"), ("model", "dim_geography")]
)
def test_audit_detects_model_type(spark, tmp_path, capsys, job, table):
    data_dir = write_tables(tmp_path, dumping_reports=reports({}))
    output_dir = str(tmp_path / "out")
    assert main(["audit", "--output", output_dir]) == 1
    main([job, "--data-dir", data_dir, "--output", output_dir])
    capsys.readouterr()
    assert main(["audit", "--output", output_dir]) == 0
    assert table in capsys.readouterr().out


def test_stream_ingests_available_files_and_exits(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a.csv").write_text(csv_text([source_fields(1)]))
    assert (
        main(["stream", "exports", "--inbox", str(inbox), "--output", output_dir]) == 0
    )
    assert ReleaseFolder(spark, output_dir).current().read("records").count() == 1


def with_long_headers(*records):
    _, _, body = csv_text(list(records)).partition("\n")
    return ",".join((SOURCE_HEADERS | LONG_HEADERS).values()) + "\n" + body


def read_csv_lines(table_dir):
    return [
        line
        for part in sorted(table_dir.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def test_export_imputes_zips_and_writes_to_stable_path(spark, tmp_path):
    ring = box(-132, 40, -131, 41)
    geometry = {"type": "Polygon", "coordinates": [[*ring, ring[0]]]}
    feature = {"type": "Feature", "properties": {"code": "00009"}, "geometry": geometry}
    source = tmp_path / "raw.csv"
    geojson_path = tmp_path / "zips.json"
    output_dir = tmp_path / "out"
    geojson_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature]})
    )
    command = ["export", "--input", str(source), "--export-dir", str(output_dir)]
    for request_no in (1, 2):
        source.write_text(with_long_headers(source_fields(request_no, zip_code=None)))
        assert (
            main([*command, "--stable", "--layer", "zip", str(geojson_path), "code"])
            == 0
        )
        _, record = read_csv_lines(output_dir / "current/fact")
        assert record.startswith(f"22-0000000{request_no},") and ",00009," in record
    assert rows(load_star(spark, str(output_dir)).dim_location, "zip_code") == [
        ("00009",)
    ]


def test_stable_path_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, dumping_reports=reports({}))
    output_dir = tmp_path / "out"
    (output_dir / "current").mkdir(parents=True)
    (output_dir / "current/notes.txt").write_text("mine")
    assert (
        main(
            ["publish", "--data-dir", data_dir, "--output", str(output_dir), "--stable"]
        )
        == 1
    )
    assert (output_dir / "current/notes.txt").read_text() == "mine"


def test_model_export_uses_display_names(spark, tmp_path):
    data_dir = write_tables(tmp_path, dumping_reports=reports({}))
    export_dir = tmp_path / "csv"
    output_args = ["--output", f"{tmp_path}/out", "--export-dir", str(export_dir)]
    assert main(["model", "--data-dir", data_dir, *output_args, "--stable"]) == 0
    assert read_csv_lines(export_dir / "current/Fact") == [
        "ServiceRequestID,CreatedDateOnly,Hour,GeographyKey,DumpTypeKey,DumpLocationKey,StatusKey,"
        "IntakeKey,RequestCount",
        "22-00000001,2022-03-04,9,1,1,1,1,1,1",
    ]
    headers = {
        table.name: read_csv_lines(table)[0]
        for table in export_dir.glob("current/Dim_*")
    }
    assert headers["Dim_DumpType"] == "CategoryKey,DumpType,ViolationType,TypeCategory"
    assert headers["Dim_RequestSource"] == "IntakeKey,Source,SourceCategory"
    assert len(headers) == 6 and headers["Dim_Date"].startswith(
        "Date,Year,Quarter,Month,MonthName"
    )


def test_stream_accepts_header_overrides_and_import_accepts_multiline_fields(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a.csv").write_text(
        with_long_headers(source_fields(1)).replace("ZIP Code", "Post")
    )
    flags = ["--header", "zip_code=Post", "--keep", "1"]
    assert (
        main(
            ["stream", "exports", "--inbox", str(inbox), "--output", output_dir, *flags]
        )
        == 0
    )
    assert rows(
        ReleaseFolder(spark, output_dir).current().read("records"), "zip_code"
    ) == [("00401",)]

    address = "5 Elm St\nbehind shed\nby the gate"
    (tmp_path / "raw.csv").write_text(csv_text([source_fields(1, location=address)]))
    assert (
        main(
            [
                "import",
                "--input",
                f"{tmp_path}/raw.csv",
                "--data-dir",
                output_dir,
                "--multiline",
            ]
        )
        == 0
    )
    assert rows(
        spark.read.parquet(f"{output_dir}/dumping_reports.parquet"), "location"
    ) == [(address,)]


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
