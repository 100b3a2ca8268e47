"""Predefined queries that each apply one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.llm.corpus import (
    SOURCE_WEIGHTS,
    train_corpus_quality_classifier,
    held_out,
    read_corpus_table,
)
from curbstar.llm.exact_duplicates import find_exact_duplicates
from curbstar.llm.language import train_language_identifier
from curbstar.llm.mixing import cyclic_weights, mix_sources
from curbstar.llm.near_duplicates import find_near_duplicates
from curbstar.llm.neighbours import build_permutation_index
from curbstar.llm.packing import pack_documents
from curbstar.llm.quality import QUALITY_THRESHOLD
from curbstar.llm.sharding import shuffle_into_shards
from curbstar.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from curbstar.llm.warc.pages import archive_pages, restore_pages
from curbstar.sources.scratch import scratch_folder

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight equal-count shards and return positions, sizes and checksums."""
    sharded = shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    score = train_corpus_quality_classifier(spark, data_dir).score("text")
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_permutation_index(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a word bigram similarity threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, shingle_words=2, threshold=0.8)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shares = mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=3).shares
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return shares.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8,192 words."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back and return each record's resolved payload size and digest."""
    archive_dir = f"{scratch_folder(spark)}/archives"
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    restored = restore_pages(spark, archive_dir, _measure_payload)
    return restored.select("page_id", "content.*", "record_type", "refers_to")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_identifier(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict for each page's URL, with the matching rule and host scores."""
    classified_pages = filter_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _measure_payload(payload: Column) -> Column:
    size = F.length(payload).cast("long")
    return F.struct(
        size.alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest")
    )
