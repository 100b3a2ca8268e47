"""Tests for the WARC data source and page archiving. All records are synthetic."""

import gzip
import io
import os
import random
import zlib
from functools import partial
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbstar.llm.warc import records
from curbstar.llm.warc.pages import archive_pages, restore_pages
from curbstar.llm.warc.source import read_warc, write_warc
from curbstar.sources.tables import create_small_df
from tests.comparing import explain_plan, rows
from tests.llm.samples import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "plain": b"".join,
    "sized members": lambda parts: b"".join(
        records.gzip_member(part, 4) for part in parts
    ),
    "ordinary members": lambda parts: b"".join(map(gzip.compress, parts)),
    "one member": lambda parts: gzip.compress(b"".join(parts)),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@given(st.lists(st.tuples(st.binary(max_size=40), st.integers(0, 900), st.booleans())))
def test_blocks_round_trip_when_others_are_skipped(layout, specs):
    blocks = [
        (prefix + b"\r\n\r\nWARC/1.1\r\n") * repeats for prefix, repeats, _ in specs
    ]
    serialized = [
        records.format_record({"N": n}, block) for n, block in enumerate(blocks)
    ]
    archive = LAYOUTS[layout](serialized)
    actual = [
        block.read() if specs[int(headers["n"])][2] else None
        for headers, block in records.read_records(io.BytesIO(archive))
    ]
    assert actual == [block if spec[2] else None for block, spec in zip(blocks, specs)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_even_if_block_is_skipped(layout):
    archive = LAYOUTS[layout]([records.format_record({}, os.urandom(50_000))])
    with pytest.raises(ValueError, match="ends inside"):
        list(records.read_records(io.BytesIO(archive[:-1_000])))


def read_in_ranges(
    archive: bytes, split_size: int, skip_blocks: bool = False
) -> list[list[tuple]]:
    return [
        [
            (int(headers["n"]), None if skip_blocks else block.read())
            for headers, block in records.read_records(io.BytesIO(archive), start, stop)
        ]
        for start, stop in pairwise([*range(0, len(archive), split_size), len(archive)])
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("step", [1, 2, 3, 50, 10_000])
def test_splitting_at_any_offset_reads_each_record_once(layout, step):
    blocks = list(enumerate([b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", b"x" * 500]))
    archive = LAYOUTS[layout](
        [records.format_record({"N": n}, block) for n, block in blocks]
    )
    assert sum(read_in_ranges(archive, step), []) == blocks


@pytest.mark.parametrize("level", [0, 4])
@pytest.mark.parametrize("pack", [records.gzip_member, gzip.compress])
def test_archive_nested_in_payload_is_not_parsed_as_records(pack, level):
    randbytes = random.Random(0).randbytes
    inner = [
        gzip.compress(records.format_record({"N": -1}, randbytes(3_000)))
        for _ in range(60)
    ]
    blocks = list(
        enumerate([b"".join(inner), randbytes(70_000), b"".join(inner), b"", inner[0]])
    )
    archive = b"".join(
        pack(records.format_record({"N": n}, block), level) for n, block in blocks
    )
    assert level or inner[1] in archive
    splits = read_in_ranges(archive, 20_011)
    assert sum(splits, []) == blocks and sum(map(bool, splits)) >= 4
    assert sum(read_in_ranges(archive, 20_011, True), []) == [
        (n, None) for n, _ in blocks
    ]


def test_corruption_at_split_boundary_raises():
    randbytes = random.Random(0).randbytes
    members = [
        gzip.compress(records.format_record({"N": n}, randbytes(9_000)))
        for n in range(30)
    ]
    # Corrupt the bytes at the start of the second split.
    corrupted = bytearray(b"".join(members))
    corrupted[140_000:150_000] = bytes(10_000)
    with pytest.raises((ValueError, zlib.error)):
        read_in_ranges(bytes(corrupted), 140_000)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    block = F.sha2(F.col("id").cast("string"), 512).cast("binary")
    df = spark.range(6_000).select(F.col("id").alias("page_id"), block.alias("block"))
    write_warc(df.coalesce(1), str(tmp_path))
    actual = read_warc(
        spark, str(tmp_path), "page_id long, payload binary", partition_bytes=2**18
    )
    actual = rows(actual.withColumn("task", F.spark_partition_id()))
    assert len(os.listdir(tmp_path)) == 1 and len({task for *_, task in actual}) >= 5
    assert [row[:2] for row in actual] == rows(df)


def test_decodes_records_from_other_crawlers(spark, tmp_path):
    body = gzip.compress(b"<p>hello</p>")
    http = (
        b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
        b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (body[:5], len(body) - 5, body[5:])
    )
    (tmp_path / "_crawl.warc").write_bytes(
        b"WARC/1.0\nwarc-type: warcinfo\nNote: one\n two\nContent-Length: 2\n\nhi\n\n"
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http)
    )
    (tmp_path / "empty.warc.gz").touch()
    actual = read_warc(spark, str(tmp_path)).withColumn(
        "note", F.col("headers")["note"]
    )
    assert rows(actual, "record_type", "http_status", "payload", "note") == [
        ("response", 404, b"<p>hello</p>", None),
        ("warcinfo", None, b"hi", "one two"),
    ]


def test_body_filtered_out_by_http_status_is_not_decompressed(spark, tmp_path):
    def make_response(status: int, body: bytes) -> bytes:
        block = b"HTTP/1.1 %d Status\r\n\r\n%b" % (status, body)
        record = records.format_record({"Content-Type": "application/http"}, block)
        return records.gzip_member(record, 4)

    # Corrupt the body well past the HTTP headers so they remain readable.
    corrupted_404 = bytearray(make_response(404, random.Random(0).randbytes(300_000)))
    corrupted_404[-2_000:-1_000] = bytes(1_000)
    non_http = records.gzip_member(records.format_record({}, b"no status"), 4)
    (tmp_path / "crawl.warc.gz").write_bytes(
        corrupted_404 + make_response(200, b"page") + non_http
    )
    read = partial(read_warc, spark, str(tmp_path), "http_status int, payload binary")
    assert rows(read("http_status NOT IN (404, 410)")) == [(200, b"page")]
    with pytest.raises(Exception, match="not a sound web archive"):
        rows(read("http_status >= 400"))


def test_payload_filtered_out_by_record_type_is_not_decompressed(spark, tmp_path):
    resource = records.format_record({"WARC-Type": "resource"}, os.urandom(90_000))
    # Corrupt the payload well past the headers so they remain readable.
    corrupted = bytearray(records.gzip_member(resource, 4))
    corrupted[-20_000:-10_000] = bytes(10_000)
    metadata = records.gzip_member(
        records.format_record({"WARC-Type": "metadata"}, b"kept"), 4
    )
    (tmp_path / "a.warc.gz").write_bytes(corrupted + metadata)
    filtered = read_warc(spark, str(tmp_path), where="record_type = 'metadata'")
    assert "= metadata" not in explain_plan(filtered) and rows(filtered, "payload") == [
        (b"kept",)
    ]
    assert read_warc(spark, str(tmp_path), "record_type string").count() == 2
    with pytest.raises(Exception, match="a.warc.gz is not a sound web archive"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_pushdown_matches_spark_and_does_not_leak_between_queries(
    spark, tmp_path
):
    input_rows = [
        (n, f"http://h{n % 3}.test/{n}" if n % 4 else None, b"x" * n) for n in range(40)
    ]
    df = create_small_df(
        spark, input_rows, "page_id long, target_uri string, block binary"
    )
    write_warc(df.coalesce(2), str(tmp_path), level=0, file_bytes=600)
    read = partial(read_warc, spark, str(tmp_path), "page_id long, target_uri string")
    archived = read()
    assert len(os.listdir(tmp_path)) > 10 and archived.rdd.getNumPartitions() > 1
    for condition in (
        "target_uri LIKE 'http://h1%' AND page_id >= 10",
        "NOT target_uri LIKE '%7' AND page_id NOT IN (1, 2) AND page_id % 2 = 1",
        "target_uri IS NULL AND page_id < 30",
        "page_id = 3 OR target_uri LIKE '%h2%'",
        "true",
    ):
        expected = rows(df.filter(condition).drop("block"))
        assert rows(read(condition)) == rows(archived.filter(condition)) == expected


def test_pages_round_trip_with_revisits(spark, tmp_path):
    at_threshold = "é" * 50
    small = "x" * 99
    large = "<p>\r\n\r\nWARC/1.1\r\n" * 200_000
    pages = [
        (5, "http://a.test/", at_threshold),
        (3, "http://b.test/\r\nWARC-Type: x", at_threshold),
        (None, None, at_threshold),
        (3, "http://c.test/", at_threshold),
        (6, "", small),
        (7, None, small),
        (8, None, None),
        (9, None, ""),
        (-2, None, large),
        (10, None, large),
        (10, None, large),
    ]
    archive_pages(
        with_clashing_columns(create_small_df(spark, pages, PAGES_SCHEMA)),
        str(tmp_path),
    )
    assert rows(restore_pages(spark, str(tmp_path))) == [
        (None, None, "revisit", 3, at_threshold),
        (-2, None, "response", None, large),
        (3, "http://b.test/%0D%0AWARC-Type: x", "response", None, at_threshold),
        (3, "http://c.test/", "response", None, at_threshold),
        (5, "http://a.test/", "revisit", 3, at_threshold),
        (6, "", "response", None, small),
        (7, None, "response", None, small),
        (8, None, "response", None, ""),
        (9, None, "response", None, ""),
        *[(10, None, "revisit", -2, large)] * 2,
    ]
    stored = b"".join(gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir())
    assert stored.count(large.encode()) == 1


def test_handles_empty_input(spark, tmp_path):
    archive_pages(create_small_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/new")
    assert restore_pages(spark, f"{tmp_path}/new").count() == 0
