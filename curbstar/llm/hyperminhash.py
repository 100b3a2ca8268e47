"""HyperMinHash sketches of word shingles (Yu and Weber, MinHash in LogLog space, 2020).

The leading bits of a shingle's hash select a bucket. A 16-bit register encodes each bucket's minimum
hash as its number of leading zeros and the ten bits after the first set bit.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash

from curbstar.llm.words import split_words

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 30
REGISTER_BYTES = 2

# Probability that two sets exactly at the similarity threshold share no LSH band. It drops quickly
# above the threshold.
FALSE_NEGATIVE_RATE = 1e-5

# A pair is pruned only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5

_DENSIFIED_FLAG = 2**15


def registers_per_band(threshold: float) -> int:
    """Return the largest band width that satisfies :data:`FALSE_NEGATIVE_RATE`.

    Wider bands produce fewer false positive candidates.
    """
    widths = range(1, BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct ``width``-word shingles per non-null text.

    A text with fewer than ``width`` words forms a single shingle; a text with no words has none.
    """
    words = split_words(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padding = width - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + padding * words.text_of] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        hashes = _mix64(hashes + padded[offset : offset + len(hashes)])

    starts = np.cumsum(words.per_text + padding) - words.per_text - padding
    counts = np.maximum(words.per_text - padding, np.minimum(words.per_text, 1))
    return [
        _sorted_unique(hashes[start : start + count])
        for start, count in zip(starts, counts)
    ]


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per sorted set of hashes. An empty set gives all zeros."""
    min_hashes = np.zeros((len(hash_sets), BUCKETS), np.uint64)
    bucket_starts = np.arange(BUCKETS, dtype=np.uint64) << (64 - BUCKET_BITS)
    non_empty = np.array([len(hashes) > 0 for hashes in hash_sets], bool)
    for row in np.flatnonzero(non_empty):
        min_hashes[row] = hash_sets[row].take(
            hash_sets[row].searchsorted(bucket_starts), mode="clip"
        )
    occupied = non_empty[:, None] & (
        min_hashes >> (64 - BUCKET_BITS) == np.arange(BUCKETS)
    )

    fractions = (min_hashes << BUCKET_BITS >> 11) / 2.0**53
    significands, exponents = np.frexp(np.maximum(fractions, 0.5 ** (MAX_ZEROS + 1)))
    mantissas = ((2 * significands - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.where(
        occupied, (1 - exponents) << MANTISSA_BITS | mantissas, 0
    ).astype("<u2")
    return _densify(registers, non_empty)


def _densify(registers: np.ndarray, non_empty: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first occupied bucket in its own fixed random probe order.

    Without this, all short texts would collide on their empty bands (Shrivastava, Optimal
    densification for fast and accurate minwise hashing, 2017). Copied registers are flagged.
    """
    probe_keys = _mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & non_empty[:, None])
    for source_buckets in probe_keys.argsort(axis=1).T:
        if not len(rows):
            break
        probed = registers[rows, source_buckets[buckets]]
        dense[rows, buckets] = probed | _DENSIFIED_FLAG
        rows = rows[probed == 0]
        buckets = buckets[probed == 0]
    return dense


class Sketches:
    """The registers and cardinalities of a collection of non-empty sets."""

    def __init__(self, registers: np.ndarray, sizes: np.ndarray):
        self._registers = np.where(registers < _DENSIFIED_FLAG, registers, 0)
        self._sizes = sizes
        # For each set, the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros.
        bounds = 0.5 ** np.arange(MAX_ZEROS + 2) / BUCKETS
        self._zeros_law = np.diff(np.exp(sizes[:, None] * np.log1p(-bounds)), axis=1)

    def estimate(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated Jaccard similarities to ``query`` and the bucket count used for each.

        Different hashes can produce the same register value, so the expected number of collisions
        for sets of these sizes is subtracted from the match count.
        """
        equal_bits = np.packbits(
            self._registers[candidates] == self._registers[query], axis=1
        ).view(np.uint64)
        query_occupied = np.packbits(self._registers[query] > 0).view(np.uint64)
        matches = np.bitwise_count(equal_bits & query_occupied).sum(axis=1)
        num_occupied = BUCKETS - np.bitwise_count(equal_bits & ~query_occupied).sum(
            axis=1
        )
        collisions = (
            self._zeros_law[candidates]
            @ self._zeros_law[query]
            * BUCKETS
            / 2**MANTISSA_BITS
        )
        return (matches - collisions) / num_occupied, num_occupied

    def plausible(
        self, query: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose similarity to ``query`` may reach the threshold."""
        size = self._sizes[query]
        sizes = self._sizes[candidates]
        candidates = candidates[
            np.minimum(size, sizes) / np.maximum(size, sizes) >= threshold
        ]
        similarity, num_occupied = self.estimate(query, candidates)
        margin = (
            ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold) / BUCKETS)
            + 1 / num_occupied
        )
        return candidates[similarity >= threshold - margin]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    is_first = np.ones(len(sorted_hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return sorted_hashes[is_first]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
