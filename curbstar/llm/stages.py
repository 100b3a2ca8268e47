"""Run a checkpointed pipeline over a corpus, so an interrupted run loses at most one stage."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from curbstar.llm.corpus import read_corpus_table
from curbstar.sources.filesystem import Location
from curbstar.sources.scratch import scratch_scope

# Takes the Spark session, the previous stage's output and the corpus directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# File listing the corpus and each stage run that an output derives from, ending with its own run.
_LINEAGE_NAME = "_lineage"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Apply named stages to the corpus documents and return their saved outputs by name.

    Each output is written to a temporary path and renamed to ``output_dir/<name>`` on completion.
    An existing output is reused if it came from the same corpus directory and the same upstream
    runs; otherwise ``FileExistsError`` is raised. Nothing is overwritten, so use a new directory
    when the corpus or stages change. Failed attempts remain under names starting with ``_``.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    results = {}
    root = Location(spark, output_dir)
    lineage = [str(Location(spark, data_dir))]
    for name, apply_stage in stages:
        target = root / name
        if not target.exists():
            attempt = f"_{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                apply_stage(spark, docs, data_dir).write.parquet(str(root / attempt))
            (root / attempt / _LINEAGE_NAME).write_text("\n".join([*lineage, attempt]))
            (root / attempt).move_to(target)
        lineage = _check_lineage(lineage, target)
        docs = results[name] = spark.read.parquet(str(target))
    return results


def _check_lineage(upstream_lineage: list[str], output_path: Location) -> list[str]:
    lineage_file = output_path / _LINEAGE_NAME
    recorded_lineage = (
        lineage_file.read_text().split("\n") if lineage_file.exists() else []
    )
    if recorded_lineage[:-1] != upstream_lineage:
        raise FileExistsError(
            f"{output_path} exists and was not made from {upstream_lineage[-1]}"
        )
    return recorded_lineage
