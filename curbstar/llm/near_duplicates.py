"""Near-duplicate detection using HyperMinHash, with exact verification on full shingle sets.

Documents that match on a band of registers share an LSH *bucket*. Candidate pairs are never
materialized. Each bucket picks one member as its *anchor*, and buckets with the same anchor are
searched together, so a document is shuffled once per anchor rather than once per band or pair. The
search has two passes: the sketch estimate filters out most false positives, and the remaining
candidates are verified on their texts. Only enough edges to connect similar documents are emitted.

An anchor group too large for one task is split into blocks. Each block is first searched with only
the anchor, which merges a large group of duplicates in linear time. If a bucket still spans several
components, an upper bound on shingle overlap prunes most of its members, such as pages that share
only a template. Among the rest, every block outside the largest component is compared with every
other block, so no candidate is skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.llm import hyperminhash
from curbstar.llm.frames import BROADCAST_LIMIT_BYTES, attach, attach_inner
from curbstar.llm.words import slice_texts
from curbstar.operators.components import connected_components
from curbstar.operators.lookup import lookup, unique_column_name
from curbstar.operators.sieve import BloomFilter
from curbstar.sources.scratch import stage

# Each task compares two blocks of about this many documents, or fewer if the documents are long.
BLOCK_DOCUMENTS = 1024
_SHINGLES_PER_DOCUMENT = 1024

_SKETCH_SCHEMA = "doc_id long, node long, n_shingles long, registers binary"
_COMPONENT_SHINGLE_SCHEMA = "component long, shingle long"
_CANDIDATE_SCHEMA = (
    "tile long, node long, component long, n_shingles long, registers binary, root long"
)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their word shingle sets, after ASCII
    lowercasing, is at least ``threshold``. Each connected component is identified by its smallest
    ``doc_id``, and that document is kept. There are no false positives; an edge exactly at the
    threshold is missed with a probability of about ``hyperminhash.FALSE_NEGATIVE_RATE``.

    Null or blank texts have no shingles and no edges. Texts are never truncated. Rows with the same
    id are treated as one document with the union of their edges. Rows with a null id have no edges
    or component, and are kept. Empty input produces empty output. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    # The node hash only serves as a join key and randomizes anchor order. Edges use real ids.
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "node", F.xxhash64("doc_id", "text")
    )
    sketches = stage(
        texts.mapInArrow(
            partial(_compute_sketches, shingle_words=shingle_words), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter((F.col("n_shingles") > 0) & F.isnotnull("doc_id"))
    finder = _LinkFinder(
        texts, valid_sketches, shingle_words, threshold, block_documents
    )

    buckets = _find_candidate_buckets(valid_sketches, threshold)
    edges, split_anchors = finder.run(
        buckets.withColumn("component", F.col("node")), all_blocks_meet=False
    )
    labels = _label_components(edges)
    if not split_anchors.isEmpty():
        unresolved = _find_unresolved_buckets(
            attach_inner(buckets, split_anchors, "anchor"), labels
        )
        extra_edges, _ = finder.run(
            finder.within_reach(unresolved), all_blocks_meet=True
        )
        if not extra_edges.isEmpty():
            labels = _label_components(edges.union(extra_edges))

    component = F.coalesce("component", "doc_id")
    return attach(sketches.select("doc_id", "n_shingles"), labels, "doc_id").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "_id")
    kept_col = unique_column_name(docs, "_kept")
    duplicate_ids = stage(
        find_near_duplicates(docs, shingle_words, threshold)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
        .select(F.col("doc_id").alias(key_col), F.col("kept").alias(kept_col))
    )
    flagged = attach(
        docs.withColumn(key_col, F.col("doc_id").cast("long")), duplicate_ids, key_col
    )
    deduplicated = flagged.filter(F.isnull(kept_col))
    if not duplicate_ids.filter(kept_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(kept_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(key_col, kept_col)


def _find_candidate_buckets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, each with its bucket's anchor."""
    band_registers = hyperminhash.registers_per_band(threshold)
    band_bytes = band_registers * hyperminhash.REGISTER_BYTES
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(hyperminhash.BUCKETS // band_registers)
    ]
    banded = sketches.select(
        "doc_id", "node", "n_shingles", F.explode(F.array(band_hashes)).alias("bucket")
    )
    anchors = stage(
        banded.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    return stage(attach_inner(banded, anchors, "bucket"))


def _find_unresolved_buckets(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with the largest component as the new anchor."""
    labelled = attach(buckets.drop("anchor"), labels, "doc_id")
    members = stage(labelled.withColumn("component", F.coalesce("component", "doc_id")))
    largest = F.max_by("component", F.struct("count", "component"))
    unresolved = (
        members.groupBy("bucket", "component")
        .agg(F.count("*").alias("count"), F.min("n_shingles").alias("fewest"))
        .groupBy("bucket")
        .agg(
            largest.alias("anchor"),
            F.count("*").alias("groups"),
            F.min("fewest").alias("fewest"),
        )
        .filter(F.col("groups") > 1)
    )
    return stage(attach_inner(members, stage(unresolved.drop("groups")), "bucket"))


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the graph with the smallest id in its ``component``."""
    labels = stage(connected_components(edges).toDF("doc_id", "label"))
    min_ids = stage(labels.groupBy("label").agg(F.min("doc_id").alias("component")))
    return stage(
        lookup(labels, min_ids, ["label"], BROADCAST_LIMIT_BYTES).drop("label")
    )


@dataclass(frozen=True)
class _LinkFinder:
    """Finds similarity edges among documents that share an anchor."""

    texts: DataFrame
    sketches: DataFrame
    shingle_words: int
    threshold: float
    block_documents: int

    def run(
        self, members: DataFrame, all_blocks_meet: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the edges (``a``, ``b``) between components, and the anchors split into blocks."""
        threshold = self.threshold
        shingle_words = self.shingle_words
        members = stage(
            members.select("anchor", "node", "component", "n_shingles").distinct()
        )
        block_counts = stage(self._count_blocks(members))
        tiles = _assign_tiles(
            lookup(members, block_counts, ["anchor"], BROADCAST_LIMIT_BYTES),
            all_blocks_meet,
        )
        candidates = stage(
            tiles.join(_filter_by_nodes(self.sketches.drop("doc_id"), members), "node")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _filter_candidates(tile, threshold), _CANDIDATE_SCHEMA
            )
        )
        edges = stage(
            candidates.join(
                _filter_by_nodes(self.texts.dropna(subset="doc_id"), candidates), "node"
            )
            .groupBy("tile", "root")
            .applyInArrow(
                lambda group: _verify_candidates(group, shingle_words, threshold),
                "a long, b long",
            )
        )
        return edges, block_counts.filter(F.col("outer") > 1).select("anchor")

    def within_reach(self, members: DataFrame) -> DataFrame:
        """Filter staged members to those whose Jaccard upper bound meets the threshold.

        A member's overlap is bounded by the number of its component's shingles that also occur in
        another component, and any match has at least the bucket's minimum shingle count, ``fewest``.
        """
        nodes = members.select("node", "component").distinct()
        component_shingles = stage(
            nodes.join(_filter_by_nodes(self.texts, members), "node")
            .mapInArrow(
                partial(_extract_shingles, shingle_words=self.shingle_words),
                _COMPONENT_SHINGLE_SCHEMA,
            )
            .distinct()
        )
        shingle_freqs = component_shingles.groupBy("shingle").agg(
            F.min("component").alias("component"), F.count("*").alias("holders")
        )
        unshared = shingle_freqs.filter(F.col("holders") == 1).select(
            "component", F.lit(-1).alias("one")
        )
        deltas = unshared.union(component_shingles.select("component", F.lit(1)))
        shared_counts = stage(
            deltas.groupBy("component").agg(F.sum("one").alias("common"))
        )
        max_overlap = F.least("common", "n_shingles")
        union_size = (
            F.col("n_shingles") + F.greatest("fewest", max_overlap) - max_overlap
        )
        member_stats = lookup(
            members, shared_counts, ["component"], BROADCAST_LIMIT_BYTES
        )
        return member_stats.filter(max_overlap / union_size >= self.threshold)

    def _count_blocks(self, members: DataFrame) -> DataFrame:
        """Count the blocks needed for the anchor's component (``inner``) and the rest (``outer``)."""
        is_inner = F.col("component") == F.col("anchor")
        doc_cost = F.greatest("n_shingles", F.lit(_SHINGLES_PER_DOCUMENT))
        block_capacity = self.block_documents * _SHINGLES_PER_DOCUMENT
        return members.groupBy("anchor").agg(
            F.coalesce(
                F.ceil(F.sum(F.when(is_inner, doc_cost)) / block_capacity), F.lit(1)
            ).alias("inner"),
            F.ceil(
                F.sum(F.when(is_inner, 0).otherwise(doc_cost)) / block_capacity
            ).alias("outer"),
        )


def _assign_tiles(members: DataFrame, all_blocks_meet: bool) -> DataFrame:
    """Replicate each member to one ``tile`` (block pair) per block its own block is compared with."""
    is_inner = F.col("component") == F.col("anchor")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    member_hash = F.xxhash64("anchor", "node")
    last_block = num_inner + num_outer - 1
    block = F.when(is_inner, F.pmod(member_hash, num_inner)).otherwise(
        num_inner + F.pmod(member_hash, num_outer)
    )
    other_blocks = F.when(is_inner, F.sequence(num_inner, last_block)).otherwise(
        F.sequence(F.lit(0), last_block if all_blocks_meet else num_inner - 1)
    )
    tile = F.xxhash64("anchor", F.least("block", "other"), F.greatest("block", "other"))
    return (
        members.filter(num_outer > 0)
        .select("*", block.alias("block"), F.explode(other_blocks).alias("other"))
        .filter(F.col("block") != F.col("other"))
        .select(tile.alias("tile"), "node", "component")
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Prefilter rows with a Bloom filter of ``nodes`` and deduplicate, to reduce the join shuffle."""
    return (
        BloomFilter(nodes.select("node"))
        .hits(df, F.col("node"))
        .distinct()
        .hint("merge")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, registers = [], []
        for texts in slice_texts(batch["text"]):
            shingle_sets = hyperminhash.shingle_sets(texts, shingle_words)
            sizes += map(len, shingle_sets)
            registers += [row.tobytes() for row in hyperminhash.sketch(shingle_sets)]
        columns = {
            "doc_id": batch["doc_id"],
            "node": batch["node"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "registers": pa.array(registers, pa.binary()),
        }
        yield pa.record_batch(columns)


def _extract_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        components = batch["component"].to_numpy()
        for texts in slice_texts(batch["text"]):
            shingle_sets = hyperminhash.shingle_sets(texts, shingle_words)
            chunk_components, components = np.split(components, [len(shingle_sets)])
            component_ids = chunk_components.repeat(
                [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "component": component_ids,
                    "shingle": np.hstack(shingle_sets).view(np.int64),
                }
            )


def _filter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Keep members with a candidate match by sketch, labelled with their spanning tree's ``root``."""
    find_matches = partial(_decode_sketches(tile).plausible, threshold=threshold)
    roots, edges = _spanning_forest(tile["component"].to_numpy(), find_matches)
    return tile.append_column("root", pa.array(roots)).filter(
        np.isin(roots, roots[edges[:, 0]])
    )


def _verify_candidates(
    group: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Return the edges of the group's spanning forest, verified by exact Jaccard similarity."""
    sketches = _decode_sketches(group)
    chunks = slice_texts(group["text"].combine_chunks())
    shingle_sets = [
        hashes
        for texts in chunks
        for hashes in hyperminhash.shingle_sets(texts, shingle_words)
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = sketches.plausible(row, candidates, threshold)
        if not len(candidates):
            return candidates
        shingles = np.concatenate([shingle_sets[candidate] for candidate in candidates])
        is_shared = (
            shingle_sets[row].take(
                shingle_sets[row].searchsorted(shingles), mode="clip"
            )
            == shingles
        )
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return candidates[
            overlap / (sizes[row] + sizes[candidates] - overlap) >= threshold
        ]

    _, edges = _spanning_forest(group["component"].to_numpy(), find_matches)
    ids = group["doc_id"].to_numpy()
    return pa.table({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})


def _decode_sketches(rows: pa.Table) -> hyperminhash.Sketches:
    registers = np.frombuffer(b"".join(rows["registers"].to_pylist()), "<u2")
    return hyperminhash.Sketches(
        registers.reshape(len(rows), -1), rows["n_shingles"].to_numpy()
    )


def _spanning_forest(
    components: np.ndarray, find_matches: Callable[[int, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest over known components, returning each row's root and the edges used.

    Each row is compared only with unvisited rows, so n duplicates cost n comparisons.
    """
    roots = np.zeros(len(components), np.int64)
    edges = []
    unvisited = np.arange(len(components))
    while len(unvisited):
        root, matches, frontier = unvisited[0], unvisited[:1], []
        while len(matches) or (frontier and len(unvisited)):
            if len(matches):
                is_connected = np.isin(
                    components[unvisited], components[matches], kind="sort"
                )
                roots[unvisited[is_connected]] = root
                frontier += unvisited[is_connected].tolist()
                unvisited, matches = unvisited[~is_connected], matches[:0]
            else:
                row = frontier.pop()
                matches = find_matches(row, unvisited)
                edges += [(row, neighbour) for neighbour in matches.tolist()]
    return roots, np.array(edges, np.int64).reshape(-1, 2)
