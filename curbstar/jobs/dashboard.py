"""Jobs that publish the dashboard's model, page tables and pre-aggregated totals."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.concurrency import run_concurrently
from curbstar.functions.dates import weekday_name
from curbstar.models.calendar import with_calendar
from curbstar.models.classes import MATERIALS, STATUSES
from curbstar.models.dashboard import (
    CALENDAR_TABLE,
    DIMENSIONS,
    FACT_TABLE,
    MODEL_INPUTS,
    YEAR_PARTITION,
    DashboardModel,
    build_model,
)
from curbstar.models.facts import build_report_facts
from curbstar.models.measures import REQUESTS, change_between_years
from curbstar.models.time_intelligence import daily_requests
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography, impute_zip, index_layer
from curbstar.quality.gates import GateResults
from curbstar.quality.relationships import audit_model
from curbstar.reports import category, executive, geographic, temporal
from curbstar.schema import MODEL_TABLE_NAMES
from curbstar.settings import Calendar, Comparison, ServiceArea
from curbstar.sources.keyed_tables import KeyedTable
from curbstar.sources.releases import Release, ReleaseFolder
from curbstar.sources.scratch import checkpoint, stage
from curbstar.sources.stable_folder import copy_to_stable_folder
from curbstar.sources.tables import create_small_df

# Storage layout of the fact table when the model is refreshed from the change feed.
KEYED_FACT = KeyedTable(FACT_TABLE, ("request_id",))

# Grouping columns required by each page. Its tables are computed from aggregates at this grain.
_PAGE_GRAINS = {
    "executive": ("year", "month", "status"),
    "geographic": ("year", "region", "zip_code"),
    "category": ("year", "region", "location_type", "dump_type"),
    "temporal": ("created_date", "hour"),
}


def publish_model(
    raw: DataFrame,
    boundaries: DataFrame,
    class_tables: Mapping[str, DataFrame],
    folder: str,
    calendar: Calendar = Calendar(),
    area: ServiceArea = ServiceArea(),
) -> DataFrame:
    """Impute geography for raw reports, then build and publish the model's seven tables.

    The written tables are validated before the release is committed: keys must be unique, and
    every fact row must have a match in each dimension except the calendar. Returns one row of
    summary statistics per table.
    """
    spark = raw.sparkSession
    imputed = impute_geography(clean_reports(raw), boundaries)
    facts = stage(build_report_facts(imputed, calendar).select(*MODEL_INPUTS))
    model = build_model(facts, class_tables, calendar, area)
    daily_totals = daily_requests(with_calendar(facts, calendar), calendar)

    with ReleaseFolder(spark, folder).publish() as draft:
        draft.write_all({CALENDAR_TABLE: daily_totals, **model.dimensions})
        fact_with_year = model.fact.withColumn(YEAR_PARTITION, F.year("created_date"))
        draft.write(FACT_TABLE, fact_with_year, partition_by=[YEAR_PARTITION])
        audits = audit_model(_read_model(draft)).collect()
        non_calendar_audits = [
            row for row in audits if row.table_name != CALENDAR_TABLE
        ]
        GateResults(
            {f"{row.table_name}_unique": row.repeated_keys for row in audits}
            | {
                f"{row.table_name}_matched": row.unmatched_facts
                for row in non_calendar_audits
            }
        ).enforce()

    summary_rows = [(FACT_TABLE, audits[0].fact_rows, None, None)]
    summary_rows += [
        (r.table_name, r.row_count, r.members_used, r.unmatched_facts) for r in audits
    ]
    return create_small_df(
        spark,
        summary_rows,
        "table_name string, row_count bigint, members_used bigint, unmatched_facts bigint",
    )


def load_model(spark: SparkSession, folder: str) -> DashboardModel:
    """Load the latest model published by :func:`publish_model` or an incremental refresh."""
    return _read_model(ReleaseFolder(spark, folder).current())


def export_model(
    model: DashboardModel,
    export_dir: str,
    stable: bool = False,
    table_names: Mapping[str, str] = MODEL_TABLE_NAMES,
) -> Release:
    """Publish a model as seven CSV tables, using the names that dashboard files expect.

    If ``stable`` is set, also write the tables to a folder with a fixed path.
    """
    tables = model.display_tables(table_names)
    with ReleaseFolder(model.fact.sparkSession, export_dir).publish() as draft:
        draft.write_all(tables, "csv")
    if stable:
        copy_to_stable_folder(draft, tables, "csv")
    return draft


def publish_pages(
    raw: DataFrame,
    boundaries: DataFrame,
    class_tables: Mapping[str, DataFrame],
    folder: str,
    comparison: Comparison = Comparison(),
    calendar: Calendar = Calendar(),
) -> Release:
    """Publish the tables for the four dashboard pages, plus ``control_totals`` for reconciliation.

    The reports are scanned once, with ZIP codes imputed from the boundaries. The release is
    committed only if the totals match across all pages.
    """
    spark = raw.sparkSession
    facts = build_report_facts(
        impute_zip(clean_reports(raw), index_layer(boundaries, "zip")), calendar
    )
    pages = _aggregate_page_totals(facts)
    pages["executive"] = STATUSES.attach(
        pages["executive"], class_tables[STATUSES.table]
    )
    pages["category"] = MATERIALS.attach(
        pages["category"], class_tables[MATERIALS.table]
    )
    pages["temporal"] = with_calendar(pages["temporal"], calendar)
    report_builders = [
        partial(executive.executive_summary, pages["executive"], comparison),
        partial(executive.monthly_trend, pages["executive"], comparison),
        partial(geographic.top_zips_by_change, pages["geographic"], comparison),
        partial(geographic.top_zip_hotspots, pages["geographic"]),
        partial(geographic.region_summary, pages["geographic"], comparison),
        partial(category.category_ranking, pages["category"]),
        partial(category.category_counter_trend, pages["category"], comparison),
        partial(category.top_site_per_region, pages["category"]),
        partial(temporal.day_hour_heatmap, pages["temporal"]),
        partial(temporal.weekly_volume, pages["temporal"]),
        partial(control_totals, pages, comparison),
    ]
    with ReleaseFolder(spark, folder).publish() as draft:
        draft.write_all(
            run_concurrently(spark, {fn.func.__name__: fn for fn in report_builders})
        )
        totals = draft.read("control_totals").groupBy("page")
        totals = totals.sum(
            "requests", "baseline_requests", "comparison_requests"
        ).drop("page")
        GateResults({"pages_agree": max(len(set(totals.collect())) - 1, 0)}).enforce()
    return draft


def control_totals(pages: Mapping[str, DataFrame], comparison: Comparison) -> DataFrame:
    """Aggregate each page's request counts by its primary attribute."""
    member_columns = {
        "executive": F.lit("ALL"),
        "geographic": F.col("zip_code"),
        "category": F.col("dump_type"),
        "temporal": weekday_name(F.col("created_date")),
    }
    page_dfs = [
        pages[page]
        .withColumns({"page": F.lit(page), "member": member})
        .select("page", "member", "year", "request_count")
        for page, member in member_columns.items()
    ]
    aggregates = [REQUESTS.total(), *change_between_years(comparison)]
    return (
        reduce(lambda a, b: a.union(b), page_dfs)
        .groupBy("page", "member")
        .agg(*aggregates)
    )


def _aggregate_page_totals(facts: DataFrame) -> dict[str, DataFrame]:
    """Aggregate the facts to each page's grain in a single pass using grouping sets."""
    group_columns = sorted({name for grain in _PAGE_GRAINS.values() for name in grain})
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in group_columns)
    )
    totals = checkpoint(
        facts.groupingSets(list(_PAGE_GRAINS.values()), *group_columns).agg(
            F.sum("request_count").alias("request_count"),
            grouped_by.alias("grouped_by"),
        )
    )

    def select_grain(grain: Sequence[str]) -> DataFrame:
        grain_totals = totals.filter(F.col("grouped_by") == ",".join(sorted(grain)))
        return grain_totals.select(*grain, "request_count")

    return {page: select_grain(grain) for page, grain in _PAGE_GRAINS.items()}


def _read_model(release: Release) -> DashboardModel:
    dimensions = {
        dimension.name: release.read(dimension.name) for dimension in DIMENSIONS
    }
    is_bucketed = FACT_TABLE in release.tables and release.tables[FACT_TABLE].buckets
    fact = KEYED_FACT.read(release) if is_bucketed else release.read(FACT_TABLE)
    return DashboardModel(fact, release.read(CALENDAR_TABLE), dimensions)
