"""Exact deduplication that exchanges compressed fingerprints before shuffling any text.

Follows Sanders, Schlag and Müller (Communication efficient algorithms for fundamental big data
problems, 2013). Each partition sorts short fingerprints of its texts and sends them, Golomb-coded,
to the owners of their hash ranges. An owner replies with one bit per fingerprint, indicating
whether another sender also has it. Only the candidate duplicates are then shuffled and compared
byte for byte, so a fingerprint collision costs an extra comparison but never affects the result.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.llm import golomb
from curbstar.llm.frames import BROADCAST_LIMIT_BYTES
from curbstar.llm.words import without_whitespace
from curbstar.operators.lookup import lookup
from curbstar.operators.sieve import BloomFilter
from curbstar.sources.scratch import stage

# Fraction of unique texts flagged as candidate duplicates because of a fingerprint collision.
FALSE_POSITIVE_RATE = 1 / 1024

# These limits bound task memory on the sending and receiving sides of the exchange.
ROWS_PER_SENDER = 1_000_000
ROWS_PER_OWNER = 2_000_000

_ROUTING_SCHEMA = (
    "doc_id long, sender long, owner long, rank long, repeated boolean, message binary"
)
_REPLY_SCHEMA = "sender long, owner long, bitmap array<long>"

Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_whitespace,
    false_suspect_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Rows are duplicates if their ``text`` is equal after ``normalize``; the digest is also computed
    on the normalised text. The row with the most code points in its original text is kept, with
    ties broken by the smallest ``doc_id``, nulls last. Null text is treated as empty, and empty
    texts are equal. Texts are compared in full regardless of length. Identical rows are each
    counted, and exactly one row per group is kept. Empty input returns no rows. Other columns are
    ignored.
    """
    doc_id = F.col("doc_id").cast("long")
    text = _normalized_text(normalize)
    digests = stage(docs.select(doc_id, F.sha2(text, 256).alias("text_sha256")))
    bloom_filter = _find_candidate_ids(
        digests.select("doc_id", F.xxhash64("text_sha256")), false_suspect_rate
    )
    unique = bloom_filter.misses(digests, doc_id).withColumns(
        {"keep_id": doc_id, "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}
    )

    candidates = stage(
        bloom_filter.hits(docs, doc_id)
        .select(doc_id, text.alias("bytes"), _dedup_order().alias("preference"))
        .withColumns(
            {
                "text_sha256": F.sha2("bytes", 256),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    groups = stage(
        candidates.groupBy("text_sha256", "bytes")
        .agg(
            F.count("*").alias("group_size"),
            F.min(F.struct("preference", "row", "doc_id")).alias("keeper"),
        )
        .select("text_sha256", "group_size", "keeper.doc_id", "keeper.row")
        .toDF("text_sha256", "group_size", "keep_id", "keep_row")
    )
    members = candidates.select("doc_id", "text_sha256", "row")
    verified = lookup(
        members, groups, ["text_sha256"], BROADCAST_LIMIT_BYTES
    ).withColumn("kept", F.col("row") == F.col("keep_row"))
    columns = "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    return unique.select(*columns).union(verified.select(*columns))


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_whitespace,
    false_suspect_rate: float = FALSE_POSITIVE_RATE,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    doc_id = F.col("doc_id").cast("long")
    text = _normalized_text(normalize)
    hashes = stage(docs.select(doc_id, F.xxhash64(text).alias("hash")))
    bloom_filter = _find_candidate_ids(hashes, false_suspect_rate)
    deduplicated = (
        bloom_filter.hits(docs, doc_id)
        .select(
            text.alias("bytes"),
            F.struct("*").alias("row"),
            _dedup_order().alias("preference"),
        )
        .groupBy("bytes")
        .agg(F.min_by("row", "preference").alias("row"))
    )
    return bloom_filter.misses(docs, doc_id).union(deduplicated.select("row.*"))


def _normalized_text(normalize: Normalizer) -> Column:
    return normalize(F.coalesce("text", F.lit(""))).cast("binary")


def _dedup_order() -> Column:
    """Return a sort key that ranks the row to keep first among its duplicates."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return F.struct(
        (-length).alias("shortness"), F.isnull("doc_id").alias("unnamed"), "doc_id"
    )


def _find_candidate_ids(hashes: DataFrame, false_suspect_rate: float) -> BloomFilter:
    """Run the exchange on staged (id, text hash) rows; return a Bloom filter of candidate ids."""
    if not 0 < false_suspect_rate <= 1:
        raise ValueError("false_suspect_rate must be above 0 and at most 1")
    num_rows = max(hashes.count(), 1)
    parallelism = hashes.sparkSession.sparkContext.defaultParallelism
    num_owners = max(parallelism, math.ceil(num_rows / ROWS_PER_OWNER))
    span = math.ceil(min(num_rows / false_suspect_rate, 2**62) / num_owners)
    fingerprints = hashes.toDF("doc_id", "hash").select(
        "doc_id", F.pmod("hash", F.lit(num_owners * span)).alias("fingerprint")
    )
    # Stage the routing table so reply bitmaps still line up with their rows after a task retry.
    routing = stage(
        fingerprints.mapInArrow(
            partial(_build_routing_batches, span=span), _ROUTING_SCHEMA
        )
    )
    messages = routing.filter(F.isnotnull("message")).select(
        "sender", "owner", "message"
    )
    replies = stage(
        messages.groupBy("owner").applyInArrow(_build_reply_bitmaps, _REPLY_SCHEMA)
    )

    joined = lookup(routing.drop("message"), replies, ["sender", "owner"])
    bitmap_word = F.get("bitmap", F.shiftright("rank", 6).cast("int"))
    is_flagged = F.getbit(bitmap_word, (F.col("rank") % 64).cast("int")) == 1
    return BloomFilter(
        stage(joined.filter(F.col("repeated") | is_flagged).select("doc_id"))
    )


def _build_routing_batches(
    batches: Iterator[pa.RecordBatch], span: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into bounded chunks, one per sender, and yield their routing batches."""
    sender = TaskContext.get().partitionId() << 32
    buffered = []
    num_rows = 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= ROWS_PER_SENDER:
            yield from _build_routing_table(
                pa.Table.from_batches(buffered), sender, span
            ).to_batches()
            sender, buffered, num_rows = sender + 1, [], 0
    if num_rows:
        yield from _build_routing_table(
            pa.Table.from_batches(buffered), sender, span
        ).to_batches()


def _build_routing_table(table: pa.Table, sender: int, span: int) -> pa.Table:
    """Map each row to its owner and reply bit. One row per owner carries the encoded message.

    A fingerprint repeated within a sender is already a candidate and is sent only once, so even a
    very large duplicate group reaches its owner as one entry per sender.
    """
    distinct, first_row, inverse, counts = np.unique(
        table["fingerprint"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    owners, offsets = np.divmod(distinct, span)
    message_start = np.searchsorted(owners, owners)
    messages = [None] * table.num_rows
    for start, stop in pairwise([*np.unique(message_start), len(distinct)]):
        messages[first_row[start]] = golomb.encode(offsets[start:stop])
    return pa.table(
        {
            "doc_id": table["doc_id"],
            "sender": np.full(table.num_rows, sender),
            "owner": owners[inverse],
            "rank": inverse - message_start[inverse],
            "repeated": counts[inverse] > 1,
            "message": pa.array(messages, pa.binary()),
        }
    )


def _build_reply_bitmaps(messages: pa.Table) -> pa.Table:
    """Build an owner's bitmaps of fingerprints sent by multiple senders, omitting all-zero ones."""
    received = [golomb.decode(message) for message in messages["message"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    flags = np.split(
        sender_counts[inverse] > 1, np.cumsum([len(part) for part in received])[:-1]
    )
    reply_mask = [bool(part.any()) for part in flags]
    bitmaps = [
        np.packbits(np.pad(part, (0, -len(part) % 64)), bitorder="little").view("<i8")
        for part, needs_reply in zip(flags, reply_mask)
        if needs_reply
    ]
    replies = messages.select(["sender", "owner"]).filter(reply_mask)
    return replies.append_column("bitmap", pa.array(bitmaps, pa.list_(pa.int64())))
