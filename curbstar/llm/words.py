"""What a word is, as column expressions and for Arrow batches inside tasks.

A word is a run of characters other than the six ASCII white-space characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

# Tasks work on this much text at a time, which bounds their temporary arrays.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 256


def word_count(text: Column) -> Column:
    """The number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")), F.lit(0)).cast(
        "long"
    )


def without_whitespace(text: Column) -> Column:
    """The words run together."""
    return reduce(F.replace, map(F.lit, WHITESPACE), text)


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``size`` bytes, with nulls made empty."""
    texts = texts.fill_null("")
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // size)) + 1
    for start, stop in pairwise([0, *cuts, len(texts)]):
        yield texts[start:stop]


@dataclass(frozen=True)
class Tokens:
    """The non-empty parts of several texts in order, each as a position in ``vocabulary``."""

    codes: np.ndarray
    text_of: np.ndarray
    per_text: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, parts: pa.ListArray) -> "Tokens":
        encoded = parts.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_of = np.repeat(np.arange(len(parts)), parts.value_lengths().to_numpy())
        filled = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_of = text_of[filled]
        per_text = np.bincount(text_of, minlength=len(parts))
        return cls(codes[filled], text_of, per_text, encoded.dictionary)


def split_words(texts: pa.Array) -> Tokens:
    """The words of non-null texts, with A to Z in lower case."""
    return Tokens.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
