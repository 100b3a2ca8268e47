"""Build training sequences from raw documents: filter, deduplicate (exact and near), mix and pack.

Each stage consumes the previous stage's output, and all but the last preserve its columns. The
handling of nulls, empty text and duplicate rows comes from the underlying operator and is
summarised in each stage's docstring. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from curbstar.llm.cli import build_job_parser
from curbstar.llm.corpus import SOURCE_WEIGHTS, train_corpus_quality_classifier
from curbstar.llm.exact_duplicates import drop_exact_duplicates
from curbstar.llm.mixing import cyclic_weights, mix_sources
from curbstar.llm.near_duplicates import drop_near_duplicates
from curbstar.llm.packing import pack_documents
from curbstar.llm.stages import run_stages
from curbstar.session import build_session
from curbstar.sources.scratch import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is treated as empty.
    """
    return train_corpus_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, treating null and blank text as equal."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match at 80% similarity over five-word shingles. Rows with no words or no id are
    retained, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, using each row at most three times.

    A null source is weighted like any other.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=3).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents with words, including duplicates, into one row per training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the scratch folder."""
    *_, sequences = run_stages(spark, STAGES, sf_dir, scratch_folder(spark)).values()
    return sequences


def main() -> None:
    """Run or resume the pipeline, write each stage to the output folder and print row counts."""
    options = build_job_parser(main.__doc__).parse_args()
    results = run_stages(
        build_session(options.master), STAGES, options.data_dir, options.output
    )
    for name, result in results.items():
        print(f"{name}: {result.count():,} rows")


if __name__ == "__main__":
    main()
