"""Write pages to WARC archives with payload deduplication, and read them back."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.llm.frames import attach, attach_inner
from curbstar.llm.warc.source import read_warc, write_warc
from curbstar.sources.scratch import stage

# Below this size, a revisit reference takes more space than the payload itself.
MIN_REVISIT_BYTES = 100

# The WARC 1.1 profile for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame, archive_dir: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the HTML as UTF-8.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest id is
    written as a response and the others as revisits of it. Rows tied for the smallest id, such as
    duplicate rows, are all responses; null ids sort last. Null HTML becomes an empty payload, and
    long pages are not truncated. The header for a null id or URL is omitted. Empty input produces
    an empty directory. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = stage(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )
    is_revisit = F.isnotnull("first_id") & ~F.col("page_id").eqNullSafe(
        F.col("first_id")
    )
    http_headers = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "target_uri": F.col("url"),
        "page_id": F.col("page_id"),
        "payload_digest": F.concat(F.lit("sha256:"), "digest"),
        "refers_to": F.when(is_revisit, _record_id("first_id")),
        "profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "content_type": F.lit("application/http;msgtype=response"),
        "block": F.when(is_revisit, http_headers).otherwise(
            F.concat(http_headers, "payload")
        ),
    }
    write_warc(
        attach(captures, duplicate_digests, "digest")
        .withColumns(columns)
        .select(*columns),
        archive_dir,
    )


def restore_pages(
    spark: SparkSession,
    archive_dir: str,
    extract: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content`` is the payload as a string, or the result of applying ``extract`` to its bytes. It
    is computed once per response, and a revisit copies it from the response whose page id is in
    ``refers_to``. Both columns are null for a revisit whose response is not in ``archive_dir``.
    """
    content = extract(F.col("payload")) if extract else F.col("payload").cast("string")

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"page_id long, target_uri string, record_type string, {extra_fields}"
        return read_warc(
            spark, archive_dir, schema, F.col("record_type") == record_type
        )

    responses = read_records("response", "record_id string, payload binary")
    responses = stage(responses.withColumn("content", content).drop("payload"))
    revisits = read_records("revisit", "refers_to string")
    revisits = stage(revisits.withColumnRenamed("refers_to", "record_id"))
    referenced_responses = attach_inner(
        responses, stage(revisits.select("record_id").distinct()), "record_id"
    )
    originals = referenced_responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    resolved_revisits = attach(
        revisits, stage(originals.dropDuplicates(["record_id"])), "record_id"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        F.col("target_uri").alias("url"),
        "record_type",
        "refers_to",
        "content",
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from page id and digest, so a revisit can derive its response's id."""
    name_hash = F.sha2(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), "digest"), 256
    )
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
