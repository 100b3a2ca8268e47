"""Test that exports with unusual file names are not silently dropped or renamed."""

import pytest

from curbstar.schema import MissingColumnsError
from curbstar.sources.csv_exports import read_exports
from curbstar.sources.quoted_csv import read_multiline_export
from curbstar.streaming.export_files import ExportLoader
from tests.builders import csv_text, source_fields
from tests.comparing import rows

NAMES = ["", "_2025.csv", "n" * 250, "x._COPYING_"]

# Each export has one record with the same location key and one deliberately truncated line.
LINES = [
    (10 * file_index + offset, file_name, line)
    for file_index, file_name in enumerate(NAMES)
    for offset, line in enumerate(
        [
            *csv_text(
                [source_fields(file_index, location=f"Spot {file_index}")]
            ).splitlines(),
            '"cut',
        ]
    )
]


@pytest.mark.parametrize(
    ("name", "after_the_name"),
    [
        ("ingest_csv_exports", 1),
        ("rejected_export_lines", 2),
        ("stream_export_files", True),
    ],
)
def test_archived_file_names_are_preserved(query, name, after_the_name):
    result = query(name, [], export_lines=LINES)
    assert [row[:2] for row in result] == [
        (file_name, after_the_name) for file_name in NAMES
    ]


def test_star_schema_loads_all_exports_in_original_file_name_order(query):
    assert ("fact", 4, True, None) in query("build_star_export", [], export_lines=LINES)
    assert [row[6] for row in query("load_exported_star", [], export_lines=LINES)] == [
        "Spot 0"
    ] * 4


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox/old").mkdir(parents=True)
    for file_name in "a.csv", "_2025.csv", "old/.b.csv", "_SUCCESS":
        (tmp_path / "inbox" / file_name).write_text(csv_text([source_fields(1)]))
    return tmp_path / "inbox"


def test_files_hidden_from_spark_are_reported(spark, inbox):
    assert rows(
        read_exports(spark, str(inbox)).files, "file_name", "missing_required"
    ) == [
        ("_2025.csv", "a visible name"),
        ("a.csv", ""),
        ("old/.b.csv", "a visible name"),
    ]
    with pytest.raises(MissingColumnsError, match="_2025.csv lacks a visible name"):
        read_exports(spark, str(inbox / "_2025.csv")).require_usable_file()
    with pytest.raises(MissingColumnsError, match="_2025.csv lacks a visible name"):
        read_multiline_export(spark, str(inbox))


def test_loader_logs_hidden_files_once(spark, tmp_path, inbox, caplog):
    loader = ExportLoader(spark, str(tmp_path / "output"), str(inbox))
    loader.catch_up(loader.watch())
    (inbox / "c.csv").write_text(csv_text([source_fields(2)]))
    loader.catch_up(loader.watch())
    assert rows(loader.read(), "file_name", "accepted") == [
        ("_2025.csv", False),
        ("a.csv", True),
        ("c.csv", True),
        ("old/.b.csv", False),
    ]
    assert "_2025.csv cannot be loaded" in caplog.text
