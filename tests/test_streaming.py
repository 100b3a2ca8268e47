"""Tests for crash recovery and late-arriving data in streaming jobs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbstar.operators.lookup import lookup
from curbstar.sources.replay import replay_table
from curbstar.sources.scratch import stage
from curbstar.sources.tables import TABLE_SCHEMAS
from curbstar.streaming.base import CheckpointMismatch
from curbstar.streaming.change_feed import CleanUpdates, OpenBacklog
from curbstar.streaming.export_files import ExportLoader
from curbstar.streaming.live_reports import DailyZipCounts, LocationEpisodes
from tests.builders import (
    arrow_table,
    at,
    box,
    class_tables,
    csv_text,
    make_df,
    polygon,
    raw,
    reports,
    source_fields,
    update,
)
from tests.comparing import rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def delete_last_commit(output):
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    commits_dir = output / "_checkpoint/commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def deliver(spark, inbox, output):
    """Return a helper that writes each batch to a file, runs a job on it and forces a replay."""

    def run_batches(job, table_name, *batches):
        for i, batch in enumerate(batches):
            pq.write_table(arrow_table(table_name, batch), inbox / f"{i}.parquet")
            stream_df = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
                str(inbox)
            )
            job.catch_up(stream_df)
            delete_last_commit(output)
            job.catch_up(stream_df)
        return job.read()

    return run_batches


def test_each_export_is_loaded_exactly_once(spark, inbox, output):
    files = {
        "b.csv": csv_text([source_fields(1), source_fields(2, created_date="?")])
        + '"open\n',
        "a.csv": "Status\nOpen\n",
    }
    loader = ExportLoader(spark, str(output), str(inbox))
    for name, text in files.items():
        (inbox / name).write_text(text)
        loader.catch_up(loader.watch())
        delete_last_commit(output)
        loader.catch_up(loader.watch())
    load_log = [row[:5] for row in rows(loader.read())]
    assert load_log == [("a.csv", False, 0, 1, 0), ("b.csv", True, 2, 1, 1)]
    release = loader.folder.current()
    assert (release.read("records").count(), release.read("quarantine").count()) == (
        2,
        2,
    )


def test_checkpoint_reset_raises_instead_of_losing_data(
    spark, tmp_path, output, deliver
):
    job = LocationEpisodes(spark, str(output))
    deliver(job, "dumping_reports", reports(at()))
    with pytest.raises(CheckpointMismatch, match="offers batch 2"):
        job.commit(spark.range(0), 2)
    (output / "_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="CheckpointMismatch"):
        deliver(job, "dumping_reports", reports(at(1)))
    assert rows(job.read(), "location_key") == [("40.5,-131.5",)]


def test_stream_static_join_with_table_too_large_to_broadcast(spark, inbox):
    spark.range(0, 90, 1, 5).write.mode("append").parquet(str(inbox))
    stream_df = (
        spark.readStream.schema("id long")
        .parquet(str(inbox))
        .selectExpr("id % 3 AS key")
    )
    lookup_df = stage(spark.range(2).selectExpr("id AS key", "id + 10 AS value"))
    writer = lookup(
        stream_df, lookup_df, ["key"], broadcast_limit=0
    ).writeStream.format("memory")
    writer.queryName("looked_up").trigger(availableNow=True).start().awaitTermination()
    actual_df = spark.table("looked_up").groupBy("key", "value").count()
    assert rows(actual_df) == [(0, 10, 30), (1, 11, 30), (2, None, 30)]


def test_running_loader_ingests_new_files(spark, tmp_path, inbox, output):
    loader = ExportLoader(spark, str(output), str(inbox))
    assert loader.read().isEmpty()
    query = loader.start(loader.watch(), every="100 milliseconds")
    try:
        for name in ("a.csv", "b.csv"):
            (tmp_path / name).write_text(csv_text([source_fields(1)]))
            (tmp_path / name).rename(inbox / name)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(loader.read(), "file_name", "loaded_records") == [
        ("a.csv", 1),
        ("b.csv", 1),
    ]


def test_updates_are_deduplicated_across_runs(spark, output, deliver):
    zips_df = make_df(
        spark, "boundaries", [polygon(1, "00009", box(-132, 40, -131, 41))]
    )
    first = update(1, 1, zip_code=None)
    second = update(2, 400, request_id=None)
    job = CleanUpdates(spark, str(output), zips_df)
    cleaned_df = deliver(
        job, "report_updates", [first, first, second], [first, update(3, 0)]
    )
    assert rows(cleaned_df, "update_id", "zip_code") == [
        (1, "00009"),
        (2, "00401"),
        (3, "00401"),
    ]


def test_backlog_tracks_status_and_precinct_changes(spark, output, deliver):
    job = OpenBacklog(spark, str(output), class_tables(spark)["status_classes"])
    west = {"police_precinct": "WEST"}
    first_batch = [update(1, 1, request_id="a"), update(2, 5, request_id="b", **west)]
    second_batch = [
        update(3, 2, request_id="a", status="Closed", **west),
        update(4, 4, request_id="b"),
    ]
    assert rows(deliver(job, "report_updates", first_batch, second_batch)) == [
        ("WEST", 2, 1, 1, 0.5)
    ]


def test_report_arriving_years_late_is_counted_by_event_date(spark, output, deliver):
    job = DailyZipCounts(spark, str(output), class_tables(spark)["material_classes"])
    first_batch = reports(
        {"zip_code": None}, {"created_date": "1/1/2026 0:00"}, {"created_date": None}
    )
    late_batch = reports({"zip_code": None, "dumping_description": "Furniture"})
    assert rows(deliver(job, "dumping_reports", first_batch, late_batch)) == [
        (date(2022, 3, 4), None, 2, 1, None),
        (date(2026, 1, 1), "00401", 1, None, None),
    ]


def test_late_report_merges_two_episodes(spark, output, deliver):
    first_batch = reports(
        at(hours=0), at(hours=144), at(1, hours=0), at(hours=24 * 365)
    )
    job = LocationEpisodes(spark, str(output))
    assert rows(
        deliver(job, "dumping_reports", first_batch, reports(at(hours=72)))
    ) == [
        ("40.5,-131.5", datetime(2022, 1, 1), datetime(2022, 1, 7), 3),
        ("40.5,-131.5", datetime(2023, 1, 1), datetime(2023, 1, 1), 1),
        ("40.5001,-131.5", datetime(2022, 1, 1), datetime(2022, 1, 1), 1),
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_entire_table_in_multiple_batches(
    spark, tmp_path, output, files
):
    reports_df = raw(spark, *[at()] * 60).repartition(files)
    reports_df.write.parquet(str(tmp_path / "dumping_reports.parquet"))
    job = LocationEpisodes(spark, str(output))
    job.catch_up(
        replay_table(spark, str(tmp_path), "dumping_reports", "row_no", batches=3)
    )
    assert job.folder.current().name == "release-000003"
    assert rows(job.read(), "requests") == [(60,)]
