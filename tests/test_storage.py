"""Tests for releases, keyed tables and the shared scratch folder."""

from types import SimpleNamespace

import pytest

from curbstar.concurrency import run_concurrently
from curbstar.sources.filesystem import Location, stored_bytes
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import (
    LATEST_POINTER,
    IncompleteReleaseError,
    ReleaseFolder,
    publish_table,
)
from curbstar.sources.scratch import scratch_folder, scratch_scope, shared_folder
from curbstar.sources.tables import create_small_df
from tests.comparing import assert_same_rows, rows


def test_publish_is_atomic_and_replaces_all_tables(spark, tmp_path):
    folder = ReleaseFolder(spark, str(tmp_path))
    with pytest.raises(IncompleteReleaseError):
        folder.current()
    publish_table(spark.range(1), str(tmp_path), "old")

    with pytest.raises(ZeroDivisionError), folder.publish() as draft:
        draft.write("old", spark.range(2))
        raise ZeroDivisionError
    assert rows(folder.current().read("old")) == [(0,)]

    publish_table(spark.range(3), str(tmp_path), "new")
    assert list(folder.current().tables) == ["new"]
    assert [path[-14:] for path in folder.expired()] == [
        "release-000001",
        "release-000002",
    ]


def test_amend_preserves_other_tables_and_records_progress(spark, tmp_path):
    folder = ReleaseFolder(spark, str(tmp_path))
    publish_table(spark.range(1), str(tmp_path), "kept")
    for day in (1, 2):
        with folder.amend({f"day {day}": day}) as draft:
            draft.append("log", spark.range(day, day + 1))
    assert rows(folder.current().read("log")) == [(1,), (2,)]
    assert rows(folder.current().read("kept")) == [(0,)]
    assert folder.progress() == {"day 1": 1, "day 2": 2}
    assert folder.expired() == []


def test_appends_are_compacted_to_stay_within_folder_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("curbstar.sources.releases.MAX_FOLDERS", 4)
    folder = ReleaseFolder(spark, str(tmp_path))
    for i in range(7):
        with folder.amend({}) as draft:
            assert rows(draft.append("log", spark.range(i, i + 1))) == [(i,)]
    assert len(folder.current().tables["log"].folders) <= 4
    assert rows(folder.current().read("log")) == rows(spark.range(7))


def test_commit_does_not_list_previous_releases(spark, tmp_path, monkeypatch):
    for version in range(1, 10_001):
        (tmp_path / f"release-{version:06d}").mkdir()
    publish_table(spark.range(1), str(tmp_path), "kept")
    monkeypatch.delattr(Location, "names")
    folder = ReleaseFolder(spark, str(tmp_path))
    with folder.amend({"batch": 1}):
        assert folder.progress() == {}
    assert (folder.current().name, folder.progress()) == (
        "release-010002",
        {"batch": 1},
    )


@pytest.mark.parametrize("pointer", ["1", "4", "", "torn"])
def test_crash_between_pointer_and_manifest_writes_loses_no_release(
    spark, tmp_path, pointer
):
    folder = ReleaseFolder(spark, str(tmp_path))
    for batch_id in (1, 2, 3):
        with folder.amend({"batch": batch_id}):
            pass
    (tmp_path / "release-000004").mkdir()
    (folder.root / LATEST_POINTER).write_text(pointer)
    assert folder.progress() == {"batch": 3}
    with folder.amend({"batch": 4}):
        pass
    assert folder.current().name == "release-000005"


def test_retention_removes_only_unreferenced_releases_from_same_run(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path), "total")
    folder = ReleaseFolder(spark, str(tmp_path), keep=2)
    for table_name in ("settled", "total", "total", "total", "total"):
        with folder.amend({}) as draft:
            draft.write(table_name, spark.range(1))
    assert sorted(int(path.name[-1]) for path in tmp_path.glob("release-*")) == [
        1,
        2,
        5,
        6,
    ]
    assert rows(folder.current().read("settled")) == [(0,)]


def test_only_file_backed_dataframes_have_stored_size(spark, tmp_path):
    spark.range(1_000).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table")
    expected_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("table/*.parquet")
    )
    assert stored_bytes(df.filter("id > 3")) == expected_bytes
    assert stored_bytes(df.union(spark.range(1))) is None


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        publish_table(spark.range(1), str(tmp_path), "table")
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("fold_at", [0, 1_000], ids=["folding", "never folding"])
def test_keyed_table_returns_latest_rows_per_key(spark, tmp_path, fold_at):
    folder = ReleaseFolder(spark, str(tmp_path))
    table = KeyedTable("table", ("key",), fold_at)
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6)],
        [],
        [("a", 7)],
    ]
    expected = []
    for batch in batches:
        with folder.amend({}) as draft:
            table.replace(draft, create_small_df(spark, batch, "key string, value int"))
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert_same_rows(table.read(folder.current()).collect(), expected)
    never_rewritten = folder.current().tables["table"].folders == [
        "release-000001/table"
    ]
    assert never_rewritten == (fold_at > 0)


def test_scratch_folders_are_created_under_configured_shared_folder(spark):
    assert shared_folder(spark).removeprefix("file:") in scratch_folder(spark)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    existing_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = run_concurrently(
            spark, {"made in a thread": lambda: scratch_folder(spark)}
        )
    folders = [existing_folder, *scoped_folders.values(), scratch_folder(spark)]
    assert [Location(spark, folder).exists() for folder in folders] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_must_be_configured_on_cluster(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session)
