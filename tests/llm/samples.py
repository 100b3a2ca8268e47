"""Small test corpora. All texts, hosts and pages are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.sources.tables import create_small_df

# Names of the operators' internal columns, plus one name that needs quoting.
CLASHING_NAMES = (
    "_block",
    "_words",
    "_plan",
    "_guess",
    "_kept",
    "_id",
    "_found",
    "_hot",
    "_route",
    "_right_source",
    "_right_host",
    "block",
    "position",
    "draw",
    "row",
    "bytes",
    "hash",
    "size",
    "key",
    "node",
    "count",
    "copies",
    "pool",
    "digest",
    "a.b",
)


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows; source defaults to ``"web"``."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    df = create_small_df(spark, padded_rows, "doc_id long, text string, source string")
    return df.repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_survive(df: DataFrame) -> None:
    values = df.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    assert values == [CLASHING_NAMES]


def prose(
    seed: int, words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate a sequence of random pseudo-words that differs for each seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)
