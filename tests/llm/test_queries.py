"""Tests for the predefined queries and the pipeline on the sample corpus."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbstar.llm import queries
from curbstar.llm.corpus import held_out, read_corpus_table
from curbstar.plans.plain_sql import plain_sql
from curbstar.sources.scratch import stage
from curbstar.sources.tables import table_path
from tests.comparing import assert_same_rows, rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_clashing_columns_survive,
    edited,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return read_corpus_table(spark, folder, "documents")


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.archive_round_trip]
)
def test_queries_match_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in "documents", "pages":
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{table_path(folder, table)}'"
        )
    expected = connection.sql(plain_sql(query))
    actual = query(spark, folder)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())


def test_sharding_preserves_every_text(spark, folder, docs):
    actual = queries.shuffled_shards(spark, folder)
    texts = [(doc_id, text.encode()) for doc_id, text in rows(docs, "doc_id", "text")]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert rows(actual, "doc_id", "size", "text_crc32") == expected
    assert rows(actual, "slot", "shard") == [divmod(n, 8) for n in range(len(texts))]


def test_near_duplicates_match_brute_force(spark, folder, docs):
    expected = brute_force.near_duplicates(rows(docs, "doc_id", "text"), 2)
    assert rows(queries.near_duplicates(spark, folder)) == expected


def test_nearest_neighbours_meet_recall_threshold(spark, folder):
    vectors = dict(
        rows(read_corpus_table(spark, folder, "embeddings"), "vec_id", "embedding")
    )
    expected = brute_force.nearest(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = rows(queries.nearest_neighbours(spark, folder), "query_id", "vec_id")
    assert len(actual) == len(expected)
    assert len(set(actual) & {row[::2] for row in expected}) >= 0.9 * len(expected)


def test_each_source_is_within_half_a_document_of_its_target(spark, folder):
    mix = queries.source_mix(spark, folder)
    source_stats = mix.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.sum("size")
    )
    _, targets, sampled_sizes, max_sizes, total_sizes = zip(*source_stats.collect())
    assert sum(targets) == pytest.approx(sum(total_sizes))
    assert all(
        abs(a - b) <= size / 2 for a, b, size in zip(targets, sampled_sizes, max_sizes)
    )


def test_packing_preserves_word_count_with_low_padding(spark, folder, docs):
    packed = queries.packed_sequences(spark, folder)
    tokens, capacity = packed.agg(F.sum("tokens"), F.sum("capacity")).first()
    assert tokens == sum(len(brute_force.words(text)) for (text,) in rows(docs, "text"))
    assert tokens / capacity > 0.99


def test_every_url_gets_a_verdict_and_suspicious_hosts_are_blocked(spark, folder):
    verdicts = queries.url_verdicts(spark, folder)
    assert verdicts.count() == read_corpus_table(spark, folder, "pages").count()
    unmatched = verdicts.filter("rule IS NULL")
    assert set(rows(unmatched, "verdict")) == {("allow",), ("block",)}
    assert unmatched.filter("host LIKE '%casino%' AND verdict = 'allow'").isEmpty()


def test_models_are_accurate_on_held_out_rows_without_label_leakage(
    spark, folder, docs, tmp_path
):
    labels = read_corpus_table(spark, folder, "labels")
    flipped_quality = F.when(held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    masked_lang = F.when(held_out(), "xx").otherwise(F.col("lang"))
    labels.withColumn("quality", flipped_quality).write.parquet(
        table_path(tmp_path, "labels")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        table_path(tmp_path, "documents")
    )

    def accuracy(predictions, ground_truth, is_correct):
        joined = predictions.filter("held_out").join(ground_truth, "doc_id")
        return joined.agg(F.avg(F.expr(is_correct).cast("int"))).first()[0]

    scores = queries.quality_scores(spark, str(tmp_path))
    assert rows(scores) == rows(queries.quality_scores(spark, folder))
    assert accuracy(scores, labels, "predicted = quality") >= 0.97
    languages = queries.languages(spark, str(tmp_path))
    assert accuracy(languages, docs, "lang_pred = lang") >= 0.98
    for doc_id, is_held_out in rows(languages, "doc_id", "held_out"):
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)


def test_every_stage_takes_effect_on_corpus_with_edge_case_rows(spark, folder, docs):
    labels = read_corpus_table(spark, folder, "labels")
    labelled = docs.join(labels, "doc_id")
    good_doc = (
        labelled.filter("quality = 1 AND n_chars > 3000").orderBy("doc_id").first()
    )
    edge_cases = [
        (-1, good_doc.text + "  \n ", None, None, None),
        (-1, good_doc.text + "  \n ", None, None, None),
        (10**6, edited(good_doc.text, 1, 2), "en", "src1", 0),
        (None, None, None, None, None),
        (10**6 + 1, "", "en", None, 0),
    ]
    df, id_counts = (
        with_clashing_columns(
            docs.union(spark.createDataFrame(edge_cases, docs.schema))
        ),
        [],
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        result = apply_stage(spark, df, folder)
        assert result.dtypes == df.dtypes
        df = stage(result)
        id_counts.append(Counter(doc_id for (doc_id,) in rows(df, "doc_id")))
    assert_clashing_columns_survive(df)

    filtered, exact_deduped, near_deduped, mixed = id_counts
    errors = [
        n
        for n, quality in rows(labels, "doc_id", "quality")
        if quality != (n in filtered)
    ]
    assert len(errors) <= 4
    assert (filtered[-1], exact_deduped[-1], near_deduped[-1], mixed[-1]) == (
        2,
        1,
        1,
        3,
    )
    assert good_doc.doc_id in filtered and good_doc.doc_id not in exact_deduped
    assert 10**6 in exact_deduped and 10**6 not in near_deduped
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(filtered)
    num_tokens = (
        corpus_pipeline.pack_sequences(spark, df, folder)
        .agg(F.sum("tokens"))
        .first()[0]
    )
    assert num_tokens == sum(
        len(brute_force.words(text)) for (text,) in rows(df, "text")
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in "documents", "labels":
        read_corpus_table(spark, folder, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and "doc_ids" in packed.columns
