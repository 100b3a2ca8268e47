"""Pack documents into training sequences of several allowed lengths.

Only documents that exceed the maximum sequence length are split. Chunks are randomly assigned to
pools of bounded size, which separates duplicate documents and gives every pool the same length
distribution as the corpus. Each pool is packed with best-fit decreasing for bins of variable size
and cost (Crainic, Perboli, Rei and Tadei, 2011): a chunk goes into the open bin with the tightest
fit, or else into a new bin of the size with the lowest cost per token. Finally, each bin is
resized to the cheapest capacity that holds its contents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbstar.llm.frames import get_shuffle_partitions
from curbstar.llm.words import WHITESPACE, slice_texts

SEQUENCE_LENGTHS = 512, 1024, 2048, 4096, 8192

# Approximate bytes a task packs at a time. At this size, a pool's last bins waste well under 1%.
POOL_BYTES = 8 * 2**20
_BYTES_PER_CHUNK = 128

# Translation table that maps word bytes to 1 and whitespace to 0.
_IS_WORD_BYTE = bytes(chr(byte) not in WHITESPACE for byte in range(256))

_CHUNK_SCHEMA = "pool int, doc_id long, start long, length int, text string"
_SEQUENCE_SCHEMA = (
    "sequence_id long, capacity int, tokens int, doc_ids array<long>, starts array<long>,"
    " lengths array<int>, texts array<string>"
)

# Returns the starting byte offset of each token in a UTF-8 text.
TokenStarts = Callable[[bytes], np.ndarray]


def word_starts(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each whitespace-delimited word."""
    in_word = np.frombuffer(b"\0" + text.translate(_IS_WORD_BYTE), np.uint8)
    return np.flatnonzero(in_word[1:] > in_word[:-1])


def subword_starts(tokenizer_path: str) -> TokenStarts:
    """Build a token offset function from a ``tokenizers`` vocabulary file.

    If a chunk boundary falls between tokens of one character, the character goes to the later chunk.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_starts(text: bytes) -> np.ndarray:
        tokenizer.encode_special_tokens = True
        offsets = tokenizer.encode(text.decode(), add_special_tokens=False).offsets
        char_starts = np.flatnonzero(np.frombuffer(text + b" ", np.uint8) >> 6 != 0b10)
        return char_starts[[start for start, _ in offsets]]

    return get_token_starts


def attention_costs(lengths: Sequence[int] = SEQUENCE_LENGTHS) -> dict[int, float]:
    """Return each sequence length's cost in tokens: overhead + length + quadratic attention term."""
    return {length: 128 + length + length**2 / 32768 for length in lengths}


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    token_starts: TokenStarts = word_starts,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack the ``text`` column into sequences whose allowed lengths are the keys of ``costs``.

    Returns one row per sequence: ``sequence_id``, ``capacity``, the number of ``tokens`` used, and
    the arrays ``doc_ids``, ``starts`` (token offsets within the document), ``lengths`` and
    ``texts`` in chunk order. Concatenating a document's chunks by start offset restores its text.

    Texts without tokens, including null and empty ones, are dropped. Duplicate rows are packed
    once per occurrence, and null ids are preserved. Chunks of equal length are ordered by id,
    start and text. Empty input produces no sequences. Other columns are ignored.
    """
    costs = attention_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "costs must give a positive cost for at least one positive length"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    total_bytes = docs.agg(
        F.sum(F.octet_length("text").cast("long") + _BYTES_PER_CHUNK)
    ).first()[0]
    pools = math.ceil((total_bytes or 1) / pool_bytes)
    chunk_fn = partial(
        _chunk_documents, token_starts=token_starts, longest=max(costs), pools=pools
    )
    # Pools are equally sized, so round-robin assignment balances tasks better than hashing.
    num_partitions = min(pools, get_shuffle_partitions(docs.sparkSession))
    chunks = texts.mapInArrow(chunk_fn, _CHUNK_SCHEMA).repartitionById(
        num_partitions, F.col("pool")
    )
    return chunks.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, costs), _SEQUENCE_SCHEMA
    )


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items presorted by descending length and return each bin's capacity and item indices."""
    capacities = sorted(costs)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    remaining_length = sum(lengths)
    for item_index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            candidate_sizes = capacities[bisect_left(capacities, length) :]
            _, free_space = min(
                (costs[size] / min(size, remaining_length), size)
                for size in candidate_sizes
            )
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item_index)
        remaining_length -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))

    def find_cheapest_capacity(items: list[int]) -> int:
        used = sum(lengths[item_index] for item_index in items)
        return min(capacities[bisect_left(capacities, used) :], key=costs.get)

    return [(find_cheapest_capacity(items), items) for items in bins]


def _chunk_documents(
    batches: Iterator[pa.RecordBatch],
    token_starts: TokenStarts,
    longest: int,
    pools: int,
) -> Iterator[pa.RecordBatch]:
    """Split texts into chunks and assign each chunk to a pool.

    Duplicates of a row go to consecutive pools. This avoids skew for any number of duplicates, and
    a retried task assigns the same chunks to the same pools even if its row order changes.
    """
    partition_id = TaskContext.get().partitionId()
    chunk_counts = Counter()
    fields = {"pool": "int32", "doc_id": "int64", "start": "int64", "length": "int32"}
    chunk_type = pa.struct({**fields, "text": "string"})
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in slice_texts(batch["text"]):
            chunks = []
            for text, doc_id in zip(texts.cast(pa.large_binary()).to_pylist(), doc_ids):
                offsets = token_starts(text)
                row_hash = xxhash.xxh3_64_intdigest(
                    f"{partition_id} {doc_id} ".encode() + text
                )
                spans = pairwise([0, *offsets[longest::longest], len(text)])
                for start, (byte_start, byte_end) in zip(
                    range(0, len(offsets), longest), spans
                ):
                    length = min(longest, len(offsets) - start)
                    chunk_counts[row_hash] += 1
                    pool = (row_hash + chunk_counts[row_hash]) % pools
                    chunks.append(
                        (pool, doc_id, start, length, text[byte_start:byte_end])
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, chunk_type))


def _pack_pool(chunks: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    tiebreakers = [(name, "ascending") for name in ("doc_id", "start", "text")]
    chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
    capacities, bins = zip(*pack_best_fit(chunks["length"].to_pylist(), costs))
    packed_chunks = chunks.take(np.concatenate(bins))
    bin_offsets = np.cumsum([0, *map(len, bins)], dtype=np.int32)
    list_columns = {
        f"{name}s": pa.ListArray.from_arrays(
            bin_offsets, packed_chunks[name].combine_chunks()
        )
        for name in ("doc_id", "start", "length", "text")
    }
    scalar_columns = {
        "sequence_id": (chunks["pool"][0].as_py() << 32) + np.arange(len(bins)),
        "capacity": np.array(capacities, np.int32),
        "tokens": np.add.reduceat(
            packed_chunks["length"].to_numpy(), bin_offsets[:-1], dtype=np.int32
        ),
    }
    return pa.table({**scalar_columns, **list_columns})
