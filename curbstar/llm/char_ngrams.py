"""Hashed character n-gram counts and TF-IDF features, computed over full texts."""

import numpy as np
import pyarrow as pa

from curbstar.llm.ftrl import SparseRows

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS

# Number of characters processed at a time, regardless of text length.
WINDOW = 2**21

# Maps ASCII digits, punctuation and control characters to spaces; they carry no language signal.
_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_PADDING = " " * (MAX_NGRAM_LENGTH - 1)

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the lower-case n-grams in each non-null text. No output row is empty."""
    padded = [
        _PADDING + text.translate(_LETTERS).decode(errors="replace").lower()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(
        "".join([*padded, _PADDING]).encode("utf-32-le"), np.uint32
    )
    key_type = np.min_scalar_type((len(texts) + 1) * NUM_FEATURES)
    row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], [len(text) for text in padded])

    keys, counts = _count_window(code_points, row_prefixes[:WINDOW])
    for start in range(WINDOW, len(row_prefixes), WINDOW):
        window_keys, window_counts = _count_window(
            code_points[start:], row_prefixes[start : start + WINDOW]
        )
        keys, inverse = np.unique(
            np.concatenate([keys, window_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts]))
    features = (keys & (NUM_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        keys.searchsorted(row_start_keys), features, counts.astype(np.float32)
    )


def _count_window(
    code_points: np.ndarray, row_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.ones(len(row_prefixes), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(row_prefixes)]
        ) * _HASH_MULTIPLIER
        keys.append(row_prefixes | hashes >> (32 - FEATURE_BITS))
    return np.unique(np.concatenate(keys), return_counts=True)


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency scaling."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(np.add.reduceat(values**2, counts.starts[:-1]))
    return SparseRows(
        counts.starts, counts.features, values / norms.repeat(np.diff(counts.starts))
    )
