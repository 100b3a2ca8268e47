"""Brute-force reference implementations of the approximate operators."""

import re
import string
from collections import Counter, defaultdict

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words((text or "").translate(_LOWER))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def near_duplicates(docs: list[tuple], width: int) -> list[tuple]:
    """Cluster documents with Jaccard similarity >= 0.8, checking every pair that shares a shingle.

    Return a (document ID, shingle count, component ID, kept flag) tuple for each document.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in sorted(docs)}
    parent = {doc_id: doc_id for doc_id in shingle_sets}
    inverted_index = defaultdict(list)

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted([find_root(doc_id), find_root(other_id)])
                parent[max_root] = min_root
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def nearest(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    """Return the exact k nearest neighbours as (query ID, rank, neighbour ID, cosine similarity)."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        results += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return results
