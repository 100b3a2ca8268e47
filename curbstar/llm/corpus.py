"""Corpus table access and settings shared by the corpus queries and pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.llm.quality import QualityClassifier, train_quality_classifier
from curbstar.sources.tables import table_path

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = 1, 2, 3


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training, including null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def train_corpus_quality_classifier(
    spark: SparkSession, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on the corpus's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    return train_quality_classifier(
        read_corpus_table(spark, data_dir, "documents"), labels
    )
