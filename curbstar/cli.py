"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from curbstar.jobs import dashboard, onboarding, refresh, star_export
from curbstar.jobs.model_refresh import CurrentModel
from curbstar.models.dashboard import DIMENSIONS, FACT_TABLE
from curbstar.plans import inputs
from curbstar.plans.catalog import all_queries
from curbstar.quality.gates import QualityGateError
from curbstar.quality.relationships import audit_model, audit_star
from curbstar.schema import SOURCE_HEADERS, MissingColumnsError
from curbstar.session import build_session
from curbstar.settings import Calendar, Comparison, ServiceArea
from curbstar.sources.geojson import read_boundaries
from curbstar.sources.releases import (
    FORMAT_OPTIONS,
    IncompleteReleaseError,
    ReleaseFolder,
)
from curbstar.sources.tables import TABLE_SCHEMAS, read_table
from curbstar.streaming.change_feed import CleanUpdates, OpenBacklog
from curbstar.streaming.export_files import ExportLoader
from curbstar.streaming.live_reports import DailyZipCounts, LocationEpisodes

log = logging.getLogger(__name__)

Options = argparse.Namespace

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 if validation fails or the output already exists, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        FileExistsError,
        QualityGateError,
        IncompleteReleaseError,
        MissingColumnsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_export(options: Options) -> None:
    """Build a validated star schema from CSV exports."""
    spark = build_session(options.master)
    layers = _layers(spark, options)
    boundaries = reduce(lambda a, b: a.unionByName(b), layers) if layers else None
    job = (
        star_export.export_multiline
        if options.multiline
        else star_export.build_star_export
    )
    settings = options.export_dir, _headers(options), _get_export_style(options)
    _show(job(spark, options.input, *settings, boundaries=boundaries).to_frame(spark))


def _run_import(options: Options) -> None:
    """Set up a data folder from CSV exports and GeoJSON boundaries."""
    spark = build_session(options.master)
    settings = _layers(spark, options), _headers(options), options.multiline
    onboarding.create_data_folder(spark, options.input, options.data_dir, *settings)


def _run_publish(options: Options) -> None:
    """Publish a star schema from the reports table, quarantining rows that fail quality checks."""
    reports = inputs.reports(build_session(options.master), options.data_dir)
    outcomes = star_export.publish_with_quarantine(
        reports, options.output, _get_export_style(options)
    )
    _show(outcomes.groupBy("outcome").count())


def _run_model(options: Options) -> None:
    """Build and publish the dashboard model, optionally exporting it as CSV."""
    if options.export_dir == options.output:
        raise SystemExit("the CSV export needs a folder of its own")
    area = ServiceArea(city=options.city, state=options.state)
    calendar = Calendar(*options.calendar)
    _show(
        dashboard.publish_model(
            *_read_dashboard_inputs(options), options.output, calendar, area
        )
    )
    if options.export_dir:
        model = dashboard.load_model(build_session(options.master), options.output)
        dashboard.export_model(model, options.export_dir, options.stable)


def _run_pages(options: Options) -> None:
    """Compute and publish the tables for the four dashboard pages."""
    calendar = Calendar(*options.calendar)
    if not all(
        calendar.first_year <= year <= calendar.last_year for year in options.years
    ):
        raise SystemExit("both compared years must lie in the calendar")
    comparison = Comparison(*options.years, options.min_baseline)
    tables = _read_dashboard_inputs(options)
    release = dashboard.publish_pages(*tables, options.output, comparison, calendar)
    _show(release.read("executive_summary"))


def _run_refresh(options: Options) -> None:
    """Incrementally refresh a stored table from the change feed."""
    spark = build_session(options.master)
    data_dir = options.data_dir
    output = options.output
    match options.table:
        case "requests":
            job = refresh.CurrentRequests(spark, output)
        case "locations":
            job = refresh.Locations(spark, output)
        case "model":
            tables = inputs.boundaries(spark, data_dir), inputs.class_tables(
                spark, data_dir
            )
            job = CurrentModel(spark, output, *tables)
        case "monthly-totals":
            statuses = read_table(spark, data_dir, "status_classes")
            job = refresh.MonthlyTotals(spark, output, statuses)
        case name:
            class_tables = inputs.class_tables(spark, data_dir)
            job = refresh.KeyedDimension(spark, output, _DIMENSIONS[name], class_tables)
    reports = inputs.reports(spark, data_dir)
    updates = inputs.updates(spark, data_dir)
    log.info(
        "%s has %d rows",
        options.table,
        job.run(reports, updates, options.batches).count(),
    )


def _stream(options: Options) -> None:
    """Stream CSV exports or Parquet files from a landing folder into a table."""
    spark = build_session(options.master)
    data_dir = options.data_dir
    output = options.output

    def read_stream(table: str) -> DataFrame:
        return spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(options.inbox)

    def read_class_table(table: str) -> DataFrame:
        return read_table(spark, data_dir, table)

    match options.table:
        case "exports":
            job = ExportLoader(
                spark, output, options.inbox, _headers(options), options.keep
            )
            source = job.watch()
        case "updates":
            job = CleanUpdates(
                spark, output, inputs.boundaries(spark, data_dir), options.keep
            )
            source = read_stream("report_updates")
        case "backlog":
            job = OpenBacklog(
                spark, output, read_class_table("status_classes"), options.keep
            )
            source = read_stream("report_updates")
        case "daily-counts":
            job = DailyZipCounts(
                spark, output, read_class_table("material_classes"), options.keep
            )
            source = read_stream("dumping_reports")
        case _:
            job = LocationEpisodes(spark, output, keep=options.keep)
            source = read_stream("dumping_reports")
    job.start(source, options.every).awaitTermination()


def _run_query(options: Options) -> None:
    """Preview a predefined query, or publish its full result."""
    spark = build_session(options.master)
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output is None:
        _show(result)
        return
    with ReleaseFolder(spark, options.output).publish() as draft:
        draft.write(options.name, result, options.format)
    log.info("stored in %s", draft.path)


def _run_audit(options: Options) -> None:
    """Check the referential integrity of a published star schema or dashboard model."""
    spark = build_session(options.master)
    if FACT_TABLE in ReleaseFolder(spark, options.output).current().tables:
        _show(audit_model(dashboard.load_model(spark, options.output)))
    else:
        _show(audit_star(star_export.load_star(spark, options.output)))


def _list_expired_releases(options: Options) -> None:
    """List a job's old releases that no current table references."""
    for path in ReleaseFolder(build_session(options.master), options.output).expired():
        print(path)


def _list_queries(options: Options) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _read_dashboard_inputs(
    options: Options,
) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    source: tuple[SparkSession, str] = (build_session(options.master), options.data_dir)
    return (
        inputs.reports(*source),
        inputs.boundaries(*source),
        inputs.class_tables(*source),
    )


def _get_export_style(options: Options) -> star_export.ExportStyle:
    return star_export.ExportStyle(
        options.format, options.display_names, options.stable
    )


def _headers(options: Options) -> dict[str, str]:
    return SOURCE_HEADERS | dict(options.header)


def _layers(spark: SparkSession, options: Options) -> list[DataFrame]:
    return [
        read_boundaries(spark, path, name, key) for name, path, key in options.layer
    ]


def _show(df: DataFrame) -> None:
    df.show(50, truncate=60)


def _parse_header_mapping(text: str) -> tuple[str, str]:
    field, _, header = text.partition("=")
    if field not in SOURCE_HEADERS or not header:
        raise argparse.ArgumentTypeError(
            f"FIELD must be one of {', '.join(SOURCE_HEADERS)}"
        )
    return field, header


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbstar", description="Jobs for waste reports."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    export = add_command("export", _run_export)
    export.add_argument("--export-dir", default=star_export.DEFAULT_EXPORT_DIR)

    setup = add_command("import", _run_import)
    publish = add_command("publish", _run_publish)

    model = add_command("model", _run_model)
    model.add_argument("--city", default=ServiceArea.city)
    model.add_argument("--state", default=ServiceArea.state)
    model.add_argument(
        "--export-dir", help="also write CSV tables for a dashboard file here"
    )

    pages = add_command("pages", _run_pages)
    year_pair = (Comparison.baseline_year, Comparison.comparison_year)
    pages.add_argument(
        "--years", nargs=2, type=int, default=year_pair, metavar=("BASE", "LATER")
    )
    pages.add_argument("--min-baseline", type=int, default=Comparison.min_baseline)

    update = add_command("refresh", _run_refresh)
    refreshable_tables = [
        "requests",
        "locations",
        "monthly-totals",
        "model",
        *_DIMENSIONS,
    ]
    update.add_argument("table", choices=refreshable_tables)
    update.add_argument(
        "--batches", type=int, default=1, help="steps in which to catch up"
    )

    stream = add_command("stream", _stream)
    streaming_tables = ["exports", "updates", "backlog", "daily-counts", "episodes"]
    stream.add_argument("table", choices=streaming_tables)
    stream.add_argument("--inbox", required=True, help="the folder in which files land")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.add_argument(
        "--keep", type=int, help="of this run's releases, keep just the last KEEP"
    )

    query = add_command("query", _run_query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--output", help="store the whole result in this folder")

    audit = add_command("audit", _run_audit)
    expired = add_command("expired", _list_expired_releases)
    add_command("list", _list_queries)

    for cmd in (export, setup):
        cmd.add_argument(
            "--input", required=True, help="a CSV export or a folder of them"
        )
        cmd.add_argument(
            "--multiline", action="store_true", help="fields contain line breaks"
        )
        cmd.add_argument(
            "--layer",
            action="append",
            default=[],
            nargs=3,
            metavar=("LAYER", "GEOJSON", "PROPERTY"),
            help="a map layer, its file and the property that names a zone; may be repeated",
        )
    for cmd in (export, setup, stream):
        cmd.add_argument(
            "--header",
            action="append",
            default=[],
            type=_parse_header_mapping,
            metavar="FIELD=HEADER",
            help="this portal's header for a field; may be repeated",
        )
    for cmd in (setup, publish, model, pages, update, stream, query):
        cmd.add_argument(
            "--data-dir", default=".", help="the folder of the Parquet input tables"
        )
    for cmd in (publish, model, pages, update, stream, audit, expired):
        cmd.add_argument(
            "--output", required=True, help="the folder of this job's releases"
        )
    for cmd in (export, publish, query):
        cmd.add_argument("--format", choices=FORMAT_OPTIONS, default="csv")
    for cmd in (export, publish):
        cmd.add_argument(
            "--display-names", action="store_true", help="ZIPCode, not zip_code"
        )
    for cmd in (export, publish, model):
        cmd.add_argument(
            "--stable", action="store_true", help="also export to the folder current"
        )
    for cmd in (model, pages):
        years = (Calendar.first_year, Calendar.last_year)
        cmd.add_argument(
            "--calendar", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
        )
    return parser
