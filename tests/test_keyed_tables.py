"""Test the I/O and shuffle cost of keyed table upserts."""

import re

import pytest
from pyspark.sql import functions as F

from curbstar.sources import keyed_tables
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import ReleaseFolder
from curbstar.sources.scratch import stage
from tests.comparing import explain_plan, rows

TABLE = KeyedTable("table", ("key",), bucket_bytes=200_000)


def batch(spark, start, stop, value):
    key = F.sha1(F.col("id").cast("string")).alias("key")
    return stage(
        spark.range(start, stop, 1, 1).select("id", key, F.lit(value).alias("value"))
    )


def apply(folder, staged_df):
    with folder.amend({}) as draft:
        return TABLE.replace(draft, staged_df)


@pytest.fixture
def folder(spark, tmp_path):
    folder = ReleaseFolder(spark, f"{tmp_path}/it's 100% odd")
    apply(folder, batch(spark, 0, 40_000, "first"))
    apply(folder, batch(spark, 0, 8_000, "second"))
    return folder


def test_single_row_upsert_after_large_batch_writes_one_row(spark, folder):
    initial_tables = folder.current().tables
    assert apply(folder, batch(spark, 5, 6, "third")).count() == 1
    assert all(
        folder.current().tables[name] == table for name, table in initial_tables.items()
    )
    counts_df = TABLE.read(folder.current()).groupBy("value").count()
    assert rows(counts_df) == [("first", 32_000), ("second", 7_999), ("third", 1)]
    assert not spark.catalog.listTables(pattern="curbstar_*")


def test_stored_rows_are_not_shuffled_when_broadcast_is_disabled(
    spark, folder, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(keyed_tables, "broadcast_if_small", lambda df: df)
    matched_df = TABLE.rows_matching(
        folder.current(), batch(spark, 7_000, 50_000, "new")
    )
    for plan, join_count in (explain_plan(matched_df), 2), (
        explain_plan(TABLE.read(folder.current())),
        1,
    ):
        stored_sides = re.findall(r"SortMergeJoin.*?FileScan[^\n]*", plan, re.DOTALL)
        assert len(stored_sides) == join_count
        assert all(
            "Bucketed: true" in side and "Exchange" not in side for side in stored_sides
        )
    assert rows(matched_df.groupBy("value").count()) == [
        ("first", 32_000),
        ("second", 1_000),
    ]


def test_small_batch_lookup_prunes_buckets(spark, folder):
    assert [table.buckets for table in folder.current().tables.values()] == [16, 2]
    matched_df = TABLE.rows_matching(folder.current(), batch(spark, 17, 18, "new"))
    assert explain_plan(matched_df, "formatted").count("EqualTo(_bucket,") == 2
    assert rows(matched_df, "id", "value") == [(17, "second")]


def test_compacts_small_layers_without_rewriting_large_layers(spark, folder):
    initial_tables = folder.current().tables
    for batch_no in range(5):
        apply(folder, batch(spark, batch_no, batch_no + 2, f"step {batch_no}"))
    release = folder.current()
    assert len(release.tables) <= 4 and all(
        release.tables[name] == initial_tables[name] for name in initial_tables
    )
    result = rows(TABLE.read(release).filter("id IN (0, 3, 5, 6)"), "id", "value")
    assert result == [(0, "step 0"), (3, "step 3"), (5, "step 4"), (6, "second")]


def test_large_layer_sort_and_write_are_split_across_tasks(spark, tmp_path):
    with ReleaseFolder(spark, str(tmp_path)).publish() as draft:
        written_df = KeyedTable("table", ("key",)).replace(
            draft, batch(spark, 0, 500_000, "first")
        )
    rows_per_file = [
        count for _, count in written_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 500_000 and max(rows_per_file) < 200_000
