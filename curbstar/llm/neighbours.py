"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Based on the metric inverted file of Amato and Savino (2008). Similar vectors rank a set of pivots
in a similar order, so each vector is encoded as its nearest pivots, sorted by distance, and added
to each pivot's posting list with that position. A search scans the posting lists of the query's
nearest pivots, ranks vectors by Spearman's footrule, and reranks the top candidates by exact cosine.

The index is partitioned into segments by vector rather than by pivot, so hot pivots cause no skew
and footrule distances can be computed within one task. Only each segment's top results are shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstar.llm.frames import bounded_sample, uniform
from curbstar.sources.scratch import stage

# The pivots are the only fitted state: a sample of at most this many vectors.
NUM_PIVOTS = 2048
NUM_NEAREST_PIVOTS = 96

# A task holds one segment and one block of queries, each of about this many vector components.
COMPONENTS_PER_SEGMENT = 2**21

# Smaller datasets are still split into up to this many segments for parallelism.
_PARALLEL_SEGMENTS = 12
_MIN_SEGMENT_ROWS = 2048
_MATMUL_BATCH_ROWS = 512

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """Vector index whose ``entries`` hold ``vec_id``, ``embedding``, ``permutation`` and ``segment``."""

    entries: DataFrame
    segments: int
    pivots: np.ndarray
    nearest_pivots: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.1,
        least_reranked: int = 200,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries need a ``vec_id`` and an ``embedding``, and never match their own id. Each segment
        reranks the ``rerank_share`` fraction of its vectors with the lowest footrule distance, with
        a minimum of ``least_reranked`` and including ties at the cutoff. A fraction of 1 makes the
        search exact. The score is the double-precision cosine similarity of the original vectors,
        and ties resolve to the smaller id. An id with several vectors appears once, with its highest
        score. Queries that are invalid for this index produce no rows. If there are fewer than ``k``
        candidates, all are returned.
        """
        if k < 1 or not 0 <= rerank_share <= 1:
            raise ValueError("k must be positive, and rerank_share between 0 and 1")
        num_pivots, dimensions = self.pivots.shape
        valid_queries = (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == dimensions)
            .distinct()
        )
        encoded = stage(
            _with_permutations(valid_queries, self.pivots, self.nearest_pivots)
        )
        num_blocks = max(
            1, math.ceil(encoded.count() * _load(dimensions) / COMPONENTS_PER_SEGMENT)
        )

        def search_segment(entries: pa.Table, query_block: pa.Table) -> pa.Table:
            rerank_depth = max(
                math.ceil(rerank_share * entries.num_rows), least_reranked, k
            )
            return _search_segment(entries, query_block, num_pivots, k, rerank_depth)

        entries = self.entries.withColumn("block", _explode_partition_ids(num_blocks))
        query_blocks = encoded.withColumn("block", _hash_partition_id(num_blocks))
        query_blocks = query_blocks.withColumn(
            "segment", _explode_partition_ids(self.segments)
        )
        candidates = (
            entries.groupBy("segment", "block")
            .cogroup(query_blocks.groupBy("segment", "block"))
            .applyInArrow(search_segment, _NEIGHBOUR_SCHEMA)
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            candidates.groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id", F.row_number().over(window).alias("rank"), "vec_id", "score"
            )
            .filter(F.col("rank") <= k)
        )


def build_permutation_index(
    vectors: DataFrame,
    pivots: int = NUM_PIVOTS,
    nearest_pivots: int = NUM_NEAREST_PIVOTS,
    seed: int = 0,
) -> PermutationIndex:
    """Build a permutation index over ``embedding``, keyed by ``vec_id``.

    Pivots are sampled from the vectors and padded with random directions if there are too few.
    Rows are skipped if the id is null, or if the vector is null, empty or zero, contains a null or
    non-finite component, or does not have the most common length. Duplicate rows are indexed once.
    Empty input produces an empty index. Other columns are ignored.
    """
    if not 1 <= nearest_pivots <= pivots < 2**15:
        raise ValueError(
            "nearest_pivots must be between 1 and pivots, and pivots below 32768"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    dimensions, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    deduplicated = stage(
        valid_vectors.filter(F.size("embedding") == dimensions).distinct()
    )

    sample = bounded_sample(
        deduplicated, uniform(F.lit(seed), "vec_id", "embedding"), pivots
    ).toArrow()
    sampled_pivots = np.unique(
        _to_matrix(sample["embedding"], dimensions).astype(float), axis=0
    )
    random_pivots = np.random.default_rng(seed).normal(
        size=(pivots - len(sampled_pivots), dimensions)
    )
    pivot_vectors = _l2_normalize(np.concatenate([sampled_pivots, random_pivots]))

    num_segments = max(
        math.ceil(num_rows * _load(dimensions) / COMPONENTS_PER_SEGMENT),
        min(_PARALLEL_SEGMENTS, num_rows // _MIN_SEGMENT_ROWS + 1),
    )
    entries = _with_permutations(deduplicated, pivot_vectors, nearest_pivots)
    entries = stage(entries.withColumn("segment", _hash_partition_id(num_segments)))
    return PermutationIndex(entries, num_segments, pivot_vectors, nearest_pivots)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    # Spark orders NaN above infinity, so the upper bound rules out both.
    has_valid_norm = (squared_norm > 0) & (squared_norm < math.inf)
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .filter(has_valid_norm)
    )


def _load(dimensions: int) -> int:
    """Return a vector's memory cost, with a floor because postings don't shrink with dimensionality."""
    return max(dimensions, 32)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, length: int
) -> DataFrame:
    @F.arrow_udf("array<smallint>")
    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _l2_normalize(
            _to_matrix(embeddings, pivots.shape[1]).astype(float)
        )
        permutations = []
        for start in range(0, len(unit_vectors), _MATMUL_BATCH_ROWS):
            distances = -unit_vectors[start : start + _MATMUL_BATCH_ROWS] @ pivots.T
            nearest = distances.argpartition(length - 1, axis=1)[:, :length]
            order = np.take_along_axis(distances, nearest, axis=1).argsort(axis=1)
            permutations += list(
                np.take_along_axis(nearest, order, axis=1).astype(np.int16)
            )
        return pa.array(permutations, pa.list_(pa.int16()))

    return vectors.withColumn("permutation", find_nearest_pivots("embedding"))


class InvertedFile:
    """Posting lists mapping each pivot to the vectors whose permutation contains it, with positions."""

    def __init__(self, permutations: np.ndarray, pivots: int):
        self._vectors, self._length = permutations.shape
        postings = permutations.argsort(axis=None, kind="stable").astype(np.int32)
        self._sizes = np.bincount(permutations.ravel(), minlength=pivots)
        offsets = np.cumsum(self._sizes)[:-1]
        self._rows = np.split(postings // self._length, offsets)
        self._positions = np.split((postings % self._length).astype(np.int16), offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the Spearman footrule distance from ``permutation`` to each indexed vector.

        A missing pivot is ranked just after the last position. Disjoint permutations are therefore
        at a constant distance, and only shared pivots need to be scanned to subtract from it.
        """
        rows = np.concatenate([self._rows[pivot] for pivot in permutation.tolist()])
        entry_positions = np.concatenate(
            [self._positions[pivot] for pivot in permutation.tolist()]
        )
        query_positions = np.arange(self._length).repeat(self._sizes[permutation])
        reduction = np.bincount(
            rows,
            self._length - np.maximum(query_positions, entry_positions),
            self._vectors,
        )
        return self._length * (self._length + 1.0) - 2 * reduction


def _search_segment(
    entries: pa.Table, queries: pa.Table, pivots: int, k: int, rerank_depth: int
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if entries.num_rows and queries.num_rows:
        ids, vectors, permutations = _to_numpy_arrays(entries)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        inverted_file = InvertedFile(permutations, pivots)
        for query_id, query, permutation in zip(*_to_numpy_arrays(queries)):
            distances = np.where(
                ids == query_id, math.inf, inverted_file.footrule(permutation)
            )
            cutoff_idx = min(rerank_depth, len(ids)) - 1
            is_candidate = (
                distances <= np.partition(distances, cutoff_idx)[cutoff_idx]
            ) & (ids != query_id)
            # Sum row by row so that equal vectors get bit-identical scores and tie.
            scores = (vectors[is_candidate] * query).sum(axis=1) / (
                norms[is_candidate] * np.linalg.norm(query)
            )
            neighbours = _top_k(ids[is_candidate], scores, k)
            results["query_id"] += [query_id] * len(neighbours)
            results["vec_id"] += neighbours.keys()
            results["score"] += neighbours.values()
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    return pa.table(results, pa.schema(types))


def _top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> dict[int, float]:
    top_scores = {}
    for row in np.lexsort([ids, -scores]):
        top_scores.setdefault(ids[row], scores[row])
        if len(top_scores) == k:
            break
    return top_scores


def _to_numpy_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _to_matrix(rows["embedding"], len(rows["embedding"][0])).astype(float)
    permutations = _to_matrix(rows["permutation"], len(rows["permutation"][0]))
    return rows["vec_id"].to_numpy(), vectors, permutations


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
