"""Tests for record boundaries and shuffle size in the multiline CSV reader, on synthetic data."""

from curbstar.sources.quoted_csv import read_multiline_export
from tests.builders import csv_text
from tests.comparing import rows
from tests.measuring import measured


def test_shuffles_only_multiline_records(spark, tmp_path):
    locations = [f"{i}\nElm St" if i % 100 == 0 else f"{i}" for i in range(5_000)]
    path = tmp_path / "x.csv"
    path.write_text(csv_text([{"location": value} for value in locations]))
    with measured(spark, tmp_path / "log") as metrics:
        actual = (
            read_multiline_export(spark, str(path))
            .select("record_no", "location")
            .collect()
        )
    assert sorted(actual) == list(enumerate(locations, start=1))
    assert 0 < metrics.shuffled_rows < 500


def test_task_reads_multiple_file_splits_starting_inside_quotes(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.openCostInBytes", 1)
    locations = ["first", "long\n" * 160, "plain", '"a"\n\nb', "last"]
    for name in "abcde":
        (tmp_path / f"{name}.csv").write_text(
            csv_text([{"location": value} for value in locations])
        )
    actual = rows(read_multiline_export(spark, str(tmp_path)), "record_no", "location")
    assert actual == list(enumerate(locations * 5, start=1))
