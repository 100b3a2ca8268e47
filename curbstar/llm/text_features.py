"""Language-agnostic, full-text features for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbstar.llm.words import WHITESPACE, Tokens, slice_texts, split_words

# Each class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~/",
    "non_ascii": bytes(range(128, 256)),
}

_TOKEN_FEATURES = "log_count", "mean_bytes", "repeated", "echoed", "most_frequent"

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    *(f"words_{name}" for name in _TOKEN_FEATURES),
    *(f"lines_{name}" for name in _TOKEN_FEATURES),
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`FEATURE_NAMES` per text, with all zeros for null or empty text."""
    return np.concatenate([_compute_features(batch) for batch in slice_texts(texts)])


def _compute_features(texts: pa.Array) -> np.ndarray:
    lines = Tokens.of(pc.split_pattern(texts, "\n"))
    return np.column_stack(
        [
            *_byte_class_ratios(texts),
            *_token_statistics(split_words(texts)),
            *_token_statistics(lines),
        ]
    )


def _byte_class_ratios(texts: pa.Array) -> list[np.ndarray]:
    counts = np.zeros((len(texts), 256), np.int64)
    for row, text in zip(counts, texts.cast(pa.large_binary()).to_pylist()):
        row[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    sizes = np.maximum(counts.sum(axis=1), 1)
    return [
        counts[:, list(byte_class)].sum(axis=1) / sizes
        for byte_class in _BYTE_CLASSES.values()
    ]


def _token_statistics(tokens: Tokens) -> list[np.ndarray]:
    """Compute the log count, mean byte length and three repetition ratios of words or lines.

    The ratios measure repeats of any earlier token, the previous token and the most frequent token.
    """
    num_texts = len(tokens.per_text)
    vocab_size = max(len(tokens.vocabulary), 1)
    keys = tokens.text_of * vocab_size + tokens.codes
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys // vocab_size, frequencies - 1)
    token_lengths = pc.binary_length(tokens.vocabulary).to_numpy()[tokens.codes]
    totals = [
        np.bincount(tokens.text_of, token_lengths, num_texts),
        np.bincount(unique_keys // vocab_size, frequencies - 1, num_texts),
        np.bincount(tokens.text_of[1:], keys[1:] == keys[:-1], num_texts),
        max_repeats,
    ]
    return [
        np.log1p(tokens.per_text),
        *(np.array(totals) / np.maximum(tokens.per_text, 1)),
    ]
