"""Test the CSV export readers. The malformed lines are synthetic."""

import csv
import random

import pytest

from curbstar.preparation.cleaning import MissingColumnsError
from curbstar.schema import NULL_TOKENS, SOURCE_FIELDS, SOURCE_HEADERS
from curbstar.sources.csv_exports import read_exports
from curbstar.sources.quoted_csv import read_multiline_export
from tests.builders import csv_text, source_fields
from tests.comparing import column, rows


def test_records_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    rng = random.Random(1)
    expected = []
    for file_name, line_ending in (("a b+%41.csv", "\n"), ("b.csv", "\r\n\r\n")):
        records = [
            {
                f: "".join(rng.choices('a0 ,"\\#é', k=rng.randint(0, 6)))
                for f in SOURCE_FIELDS
            }
            for _ in range(150)
        ]
        column_order = tuple(rng.sample(SOURCE_FIELDS, len(SOURCE_FIELDS)))
        text = csv_text(records, column_order, lineterminator=line_ending)
        (tmp_path / file_name).write_text(text, "utf-8-sig", newline="")
        expected += [
            (file_name, record_no, *(record[field] or None for field in SOURCE_FIELDS))
            for record_no, record in enumerate(records, start=1)
        ]
    assert rows(read_exports(spark, str(tmp_path)).records) == expected


def test_malformed_lines_are_quarantined_with_original_record_numbers(spark, tmp_path):
    lines = ['a,"cut off', "short,1/1/2022 1:00", "," * 16, "last"]
    (tmp_path / "x.csv").write_text(csv_text([]) + "\n".join(lines))
    exports = read_exports(spark, str(tmp_path / "x.csv"))
    valid_rows = rows(
        exports.records, "record_no", "request_id", "created_date", "status"
    )
    assert valid_rows == [(2, "short", "1/1/2022 1:00", None), (4, "last", None, None)]
    assert rows(exports.quarantine) == [
        ("x.csv", 1, "unbalanced_quotes", lines[0]),
        ("x.csv", 3, "surplus_fields", lines[2]),
    ]


def test_headers_are_validated_per_file(spark, tmp_path):
    def exclude_fields(*excluded):
        return tuple(field for field in SOURCE_FIELDS if field not in excluded)

    (tmp_path / "a.csv").write_text(
        csv_text([{}], (*exclude_fields("status"), "b", "A", "b"))
    )
    (tmp_path / "b.csv").write_text(
        csv_text([{}, {}], exclude_fields("zip_code", "latitude"))
    )
    exports = read_exports(spark, str(tmp_path))
    assert rows(exports.files) == [
        ("a.csv", True, "", "status", "A,b", 1),
        ("b.csv", False, "latitude,zip_code", "", "", 2),
    ]
    assert (
        rows(exports.quarantine, "file_name", "reason")
        == [("b.csv", "refused_file")] * 2
    )


def test_null_tokens_are_null_even_in_quotes_but_not_when_padded(spark, tmp_path):
    records = [{"status": text} for text in (*NULL_TOKENS, " NA")]
    (tmp_path / "x.csv").write_text(csv_text(records, quoting=csv.QUOTE_ALL))
    statuses = column(read_exports(spark, str(tmp_path)).records, "status", "record_no")
    assert statuses == [None] * len(NULL_TOKENS) + [" NA"]


def test_header_override_uses_first_duplicate_column(spark, tmp_path):
    header = csv_text([]).strip().replace("Status", "State")
    (tmp_path / "x.csv").write_text(f"State,{header}\nfirst,,,,second\n")
    exports = read_exports(spark, str(tmp_path), {**SOURCE_HEADERS, "status": "State"})
    assert rows(exports.records, "status") == [("first",)]


def test_long_fields_are_not_truncated(spark, tmp_path):
    long_value = 'a "b", ' * 50_000
    (tmp_path / "x.csv").write_text(csv_text([{"location": long_value}]))
    assert rows(read_exports(spark, str(tmp_path)).records, "location") == [
        (long_value,)
    ]


def test_multiline_reader_preserves_embedded_newlines(spark, tmp_path):
    locations = ['behind\nthe "shed"', "plain"]
    text = csv_text([source_fields(1, location=location) for location in locations])
    (tmp_path / "x.csv").write_text(text, "utf-8-sig")
    assert (
        column(read_multiline_export(spark, str(tmp_path)), "location", "record_no")
        == locations
    )


def test_multiline_reader_reports_missing_columns(spark, tmp_path):
    (tmp_path / "x.csv").write_text(csv_text([{}], SOURCE_FIELDS[1:]))
    with pytest.raises(MissingColumnsError, match="request_id"):
        read_multiline_export(spark, str(tmp_path))
