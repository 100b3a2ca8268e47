"""Main ETL job: build a validated six-table star schema from raw CSV exports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.models.star import (
    CATEGORY_LABELS,
    DIMENSION_KEYS,
    STAR_COLUMNS,
    STAR_TABLES,
    Star,
    build_star,
    build_deduplicated_category_dimension,
)
from curbstar.operators.lookup import broadcast_if_small, lookup
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography, zip_completeness
from curbstar.preparation.keying import with_keys
from curbstar.quality.gates import GateResults, check_star
from curbstar.quality.profile import cleaned_quality_report
from curbstar.schema import CLEANED_COLUMNS, SOURCE_HEADERS
from curbstar.sources.csv_exports import read_exports
from curbstar.sources.quoted_csv import read_multiline_export
from curbstar.sources.releases import Release, ReleaseFolder
from curbstar.sources.scratch import checkpoint, scratch_folder, scratch_scope, stage
from curbstar.sources.stable_folder import copy_to_stable_folder
from curbstar.sources.tables import create_small_df

log = logging.getLogger(__name__)

DEFAULT_EXPORT_DIR = "exports"

_RECORD_ORDER = ("file_name", "record_no")

# These small dimensions are exported in key order for readability.
_SORTED_TABLES = ("dim_date", "dim_intake", "dim_status")
_CHECKED_DIMENSIONS = ("dim_location", "dim_category")


@dataclass(frozen=True)
class ExportStyle:
    """Output options: file format (``csv`` or ``parquet``) and column naming.

    With ``stable``, tables are also written to a fixed path.
    """

    file_format: str = "csv"
    display_names: bool = False
    stable: bool = False


@dataclass(frozen=True)
class ExportOutcome:
    """A star schema, its quality gate results, and the release if one was published."""

    star: Star
    gates: GateResults
    release: Release | None

    @cached_property
    def row_counts(self) -> dict[str, int]:
        """Row count per table. Only the three tables not counted by a gate need a query."""
        dim_counts = dict(
            _union_small_dimensions(self.star).groupBy("table").count().collect()
        )
        return dict.fromkeys(STAR_TABLES, 0) | self.gates.row_counts | dim_counts

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (table, count, self.release is not None, self.gates.first_failure)
            for table, count in self.row_counts.items()
        ]
        return create_small_df(
            spark,
            rows,
            "table_name string, row_count bigint, exported boolean, failed_gate string",
        )


def build_star_export(
    spark: SparkSession,
    input_path: str,
    export_dir: str = DEFAULT_EXPORT_DIR,
    headers: Mapping[str, str] = SOURCE_HEADERS,
    style: ExportStyle = ExportStyle(),
    strict: bool = True,
    boundaries: DataFrame | None = None,
) -> ExportOutcome:
    """Read, clean, profile, model, validate and export the CSV files at ``input_path``.

    Rejected files, quarantined lines and the data profile are logged and published with the star
    schema. In ``strict`` mode, input with no usable file raises instead of producing empty tables.
    If ``boundaries`` is given, it is used to impute missing ZIP codes, districts and precincts.
    """
    staging_dir = scratch_folder(spark)
    # The scope frees the copy of the raw lines as soon as they are parsed.
    with scratch_scope():
        exports = read_exports(spark, input_path, headers)
        if strict:
            exports.require_usable_file()
        lines = stage(
            _keyed(exports.lines, boundaries, "reason", "line_text"),
            f"{staging_dir}/lines",
        )
        exports = replace(
            exports, lines=lines, files=stage(exports.files, f"{staging_dir}/files")
        )
    log_rejections(exports.files, exports.quarantine)
    findings = {"files": exports.files, "quarantine": exports.quarantine}
    return _export_records(exports.records, export_dir, style, strict, findings)


def export_multiline(
    spark: SparkSession,
    input_path: str,
    export_dir: str = DEFAULT_EXPORT_DIR,
    headers: Mapping[str, str] = SOURCE_HEADERS,
    style: ExportStyle = ExportStyle(),
    strict: bool = True,
    boundaries: DataFrame | None = None,
) -> ExportOutcome:
    """Like :func:`build_star_export`, for well-formed files whose fields contain line breaks."""
    records = stage(
        _keyed(read_multiline_export(spark, input_path, headers), boundaries)
    )
    return _export_records(records, export_dir, style, strict, {})


def ingest_exports(
    spark: SparkSession,
    input_path: str,
    folder: str,
    headers: Mapping[str, str] = SOURCE_HEADERS,
) -> Release:
    """Ingest CSV exports into the raw tables ``records``, ``quarantine`` and ``files``."""
    with scratch_scope(), ReleaseFolder(spark, folder).publish() as draft:
        exports = read_exports(spark, input_path, headers)
        exports = replace(exports, lines=stage(exports.lines))
        draft.write_all(
            {
                "records": exports.records,
                "quarantine": exports.quarantine,
                "files": exports.files,
            }
        )
    log_rejections(draft.read("files"), draft.read("quarantine"))
    return draft


def log_rejections(files: DataFrame, quarantine: DataFrame) -> None:
    """Log one line per set of missing columns and one per reason for rejecting lines."""
    rejected = files.filter("NOT accepted").select("file_name", "missing_required")
    causes = rejected.unionByName(
        quarantine.select("file_name", "reason"), allowMissingColumns=True
    )
    totals = causes.groupBy("missing_required", "reason").agg(
        F.count("*"), F.min("file_name")
    )
    for missing, reason, count, example in totals.collect():
        if reason is None:
            log.warning(
                "refused %d file(s), such as %s, for lack of %s",
                count,
                example,
                missing,
            )
        else:
            log.warning("quarantined %d line(s): %s", count, reason)


def export_star(
    star: Star,
    export_dir: str = DEFAULT_EXPORT_DIR,
    style: ExportStyle = ExportStyle(),
    strict: bool = True,
    findings: Mapping[str, DataFrame] | None = None,
) -> ExportOutcome:
    """Publish the star schema and any ``findings`` as one release if all quality gates pass.

    A failed gate raises in ``strict`` mode; otherwise it is logged and returned. Either way,
    nothing is written and the previous export stays current.
    """
    spark = star.fact.sparkSession
    tasks = {
        name: partial(checkpoint, star.tables()[name]) for name in _CHECKED_DIMENSIONS
    }
    star = replace(star, **run_concurrently(spark, tasks))

    gates = check_star(star)
    if strict:
        gates.enforce()
    if failed := gates.first_failure:
        log.error(
            "export refused: gate %s has %d violation(s)",
            failed,
            gates.violations[failed],
        )
        return ExportOutcome(star, gates, None)

    star = _sort_small_dimensions(star)
    tables = (star.with_display_names() if style.display_names else star).tables()
    with ReleaseFolder(spark, export_dir).publish() as draft:
        draft.write_all(tables, style.file_format)
        draft.write_all(findings or {})
    log.info("exported to %s", draft.path)
    if style.stable:
        copy_to_stable_folder(draft, tables, style.file_format)
    return ExportOutcome(star, gates, draft)


def load_star(spark: SparkSession, export_dir: str = DEFAULT_EXPORT_DIR) -> Star:
    """Load the current export as typed tables. Raises if a table is missing or incomplete."""
    release = ReleaseFolder(spark, export_dir).current()
    return Star(**{name: release.read(name) for name in STAR_TABLES}).with_model_names()


def publish_with_quarantine(
    raw: DataFrame,
    export_dir: str = DEFAULT_EXPORT_DIR,
    style: ExportStyle = ExportStyle(),
) -> DataFrame:
    """Quarantine reports that would fail the gates, publish the rest, and return each outcome.

    Reports with a null id, a duplicate of an earlier id or a null location key go to the
    ``quarantine`` table with their raw fields. Spelling variants of a category are merged.
    """
    validated = stage(
        _with_outcome(with_keys(clean_reports(raw)).select("row_no", *STAR_COLUMNS))
    )
    is_published = F.col("outcome") == "published"

    published = validated.filter(is_published)
    dim_category = stage(build_deduplicated_category_dimension(published))
    reasons = stage(
        validated.filter(~is_published).select(
            "row_no", F.col("outcome").alias("reason")
        )
    )
    export_star(
        replace(build_star(published), dim_category=dim_category),
        export_dir,
        style,
        findings={"quarantine": raw.join(broadcast_if_small(reasons), "row_no")},
    )

    outcomes = validated.select(
        "row_no", "request_id", "outcome", "location_key", "category_key"
    )
    return lookup(outcomes, dim_category, ["category_key"]).withColumns(
        {label: F.when(is_published, F.col(label)) for label in CATEGORY_LABELS}
    )


def _keyed(
    records: DataFrame, boundaries: DataFrame | None, *extra_cols: str
) -> DataFrame:
    """Clean records, add keys, and select the columns the profile, gates and star schema need."""
    cleaned = clean_reports(records)
    if boundaries is not None:
        cleaned = impute_geography(cleaned, boundaries)
        extra_cols = (*extra_cols, "zip_source")
    columns = dict.fromkeys(
        [*_RECORD_ORDER, *CLEANED_COLUMNS, *STAR_COLUMNS, *extra_cols]
    )
    return with_keys(cleaned).select(*columns)


def _union_small_dimensions(star: Star) -> DataFrame:
    dimensions = [
        star.tables()[name].withColumn("table", F.lit(name)) for name in _SORTED_TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dimensions)


def _sort_small_dimensions(star: Star) -> Star:
    """Sort and materialize the three small dimensions in a single query."""
    keys = [DIMENSION_KEYS[name] for name in _SORTED_TABLES]
    unioned = checkpoint(_union_small_dimensions(star).orderBy("table", *keys))
    dimensions = {
        name: unioned.filter(F.col("table") == name).select(star.tables()[name].columns)
        for name in _SORTED_TABLES
    }
    return replace(star, **dimensions)


def _export_records(
    records: DataFrame,
    export_dir: str,
    style: ExportStyle,
    strict: bool,
    findings: Mapping[str, DataFrame],
) -> ExportOutcome:
    reports = {"profile": cleaned_quality_report(records)}
    if "zip_source" in records.columns:
        reports["zip_completeness"] = zip_completeness(records)
    findings = {
        **findings,
        **{name: _log_report(name, report) for name, report in reports.items()},
    }
    outcome = export_star(
        build_star(records, _RECORD_ORDER), export_dir, style, strict, findings
    )
    log.info("rows: %s", outcome.row_counts)
    return outcome


def _log_report(name: str, report: DataFrame) -> DataFrame:
    """Collect and log a small report, returning the collected rows to avoid recomputation."""
    arrow_table = report.toArrow()
    for row in arrow_table.to_pylist():
        log.info("%s: %s", name, row)
    return report.sparkSession.createDataFrame(arrow_table).coalesce(1)


def _with_outcome(records: DataFrame) -> DataFrame:
    """Add ``outcome``. Only duplicated ids are joined back, which keeps the lookup table small."""
    duplicate_ids = (
        records.groupBy("request_id")
        .agg(F.min("row_no").alias("first_row"), F.count("*").alias("uses"))
        .filter("uses > 1")
        .drop("uses")
    )
    outcome = (
        F.when(F.isnull("request_id"), "null_request_id")
        .when(F.col("row_no") > F.col("first_row"), "repeated_request_id")
        .when(F.isnull("location_key"), "null_location_key")
        .otherwise("published")
    )
    return lookup(records, stage(duplicate_ids), ["request_id"]).withColumn(
        "outcome", outcome
    )
