"""Tests for resumable pipeline stages and the CLI."""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from curbstar.llm.cli import main
from curbstar.llm.stages import run_stages
from curbstar.sources.tables import table_path
from tests.comparing import rows
from tests.llm.samples import documents


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, [(n, "two words") for n in range(6)])
    docs.write.parquet(table_path(corpus_dir, "documents"))
    return corpus_dir


def make_filter_step(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def failing(spark, docs, data_dir):
    return docs.withColumn("text", F.expr("if(doc_id = 4, raise_error('lost'), text)"))


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    with pytest.raises(SparkRuntimeException, match="lost"):
        run_stages(
            spark,
            [("a", make_filter_step("doc_id > 1")), ("b", failing)],
            corpus,
            str(tmp_path),
        )
    assert (tmp_path / "a").exists() and not (tmp_path / "b").exists()

    resumed_stages = [
        ("a", failing),
        ("b", make_filter_step("doc_id < 4")),
        ("c", make_filter_step("false")),
    ]
    results = run_stages(spark, resumed_stages, corpus, str(tmp_path))
    assert rows(results["b"], "doc_id") == [(2,), (3,)]
    assert results["c"].count() == 0 and results["c"].dtypes == results["a"].dtypes


def test_outputs_with_different_lineage_are_rejected_and_preserved(
    spark, corpus, data_dir, tmp_path
):
    stage_a = ("a", make_filter_step("true"))
    stage_b = ("b", make_filter_step("true"))
    run_stages(spark, [stage_a, stage_b], corpus, str(tmp_path))
    (tmp_path / "notes").mkdir()
    paths_before = sorted(tmp_path.rglob("*"))
    cases = (
        (stage_a, data_dir("sf0.001")),
        (stage_b, corpus),
        (("notes", failing), corpus),
    )
    for stage, input_dir in cases:
        with pytest.raises(FileExistsError):
            run_stages(spark, [stage], input_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_cli_writes_query_output_and_does_not_overwrite(spark, corpus, tmp_path):
    argv = ["packed_sequences", "--data-dir", corpus, "--output", f"{tmp_path}/out"]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "tokens") == [(12,)]
