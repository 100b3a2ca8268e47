"""Test the published dashboard model and page tables."""

from dataclasses import replace

import pytest

from curbstar.jobs.dashboard import load_model, publish_model, publish_pages
from curbstar.models.classes import CLASSIFICATIONS
from curbstar.models.facts import build_report_facts
from curbstar.models.slicers import apply_slicers
from curbstar.plans import inputs
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography, impute_zip, index_layer
from curbstar.quality.gates import QualityGateError
from curbstar.quality.relationships import audit_model
from curbstar.reports import category, executive, geographic, temporal
from curbstar.sources.releases import ReleaseFolder
from curbstar.sources.scratch import stage
from tests.comparing import assert_same_rows, column, explain_plan, rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    source_args = (spark, data_dir("messy"))
    return (
        inputs.reports(*source_args),
        inputs.boundaries(*source_args),
        inputs.class_tables(*source_args),
    )


@pytest.fixture(scope="module")
def model(spark, tables, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    publish_model(*tables, model_dir)
    return load_model(spark, model_dir)


def build_classified_facts(cleaned_df, class_tables):
    facts_df = build_report_facts(cleaned_df)
    for classification in CLASSIFICATIONS:
        facts_df = classification.attach(facts_df, class_tables[classification.table])
    return stage(facts_df)


def test_slicers_select_same_rows_from_published_model_and_source_reports(
    tables, model
):
    reports_df, boundaries_df, class_tables = tables
    facts_df = build_classified_facts(
        impute_geography(clean_reports(reports_df), boundaries_df), class_tables
    )
    slicers = {
        "year": 2022,
        "is_weekend": False,
        "zip_code": ["00401", None],
        "is_closed": True,
        "hour": [0, 4],
    }
    expected = column(apply_slicers(facts_df, slicers), "row_no")
    assert expected
    assert column(model.slice(slicers).fact, "row_no") == expected


def test_year_slicer_prunes_partitions(model):
    plan = explain_plan(model.slice({"year": 2025}).fact, "formatted")
    assert "PartitionFilters: [" in plan
    assert "2025" in plan.split("PartitionFilters: [")[1].splitlines()[0]


def test_flatten_joins_only_requested_dimensions(model):
    assert (
        explain_plan(model.flatten(["region", "hour"])).count("BroadcastHashJoin") == 1
    )
    with pytest.raises(ValueError, match="colour"):
        model.flatten(["colour"])


def test_audit_detects_missing_and_duplicate_dimension_keys(model):
    status_df = model.dimensions["dim_status_class"]
    invalid_df = status_df.filter("status_key > 1").union(
        status_df.filter("status_key = 2")
    )
    invalid_model = replace(
        model, dimensions={**model.dimensions, "dim_status_class": invalid_df}
    )
    audit_df = audit_model(invalid_model).filter("table_name = 'dim_status_class'")
    orphan_count = model.fact.filter("status_key = 1").count()
    assert rows(audit_df, "repeated_keys", "unmatched_facts") == [(1, orphan_count)]


def test_pages_from_aggregates_match_pages_from_row_level_facts(tables, tmp_path):
    reports_df, boundaries_df, class_tables = tables
    imputed_df = impute_zip(
        clean_reports(reports_df), index_layer(boundaries_df, "zip")
    )
    facts_df = build_classified_facts(imputed_df, class_tables)
    release = publish_pages(*tables, str(tmp_path))
    page_builders = vars(category) | vars(executive) | vars(geographic) | vars(temporal)
    page_names = set(release.tables) - {"control_totals"}
    assert len(page_names) == 10
    for name in page_names:
        assert_same_rows(
            release.read(name).collect(), page_builders[name](facts_df).collect()
        )


@pytest.mark.parametrize(
    ("publish", "gate"),
    [(publish_model, "dim_dump_type_unique"), (publish_pages, "pages_agree")],
)
def test_duplicate_lookup_labels_block_release(spark, tables, tmp_path, publish, gate):
    reports_df, boundaries_df, class_tables = tables
    materials_df = class_tables["material_classes"]
    tables_with_duplicates = {
        **class_tables,
        "material_classes": materials_df.union(materials_df),
    }
    with pytest.raises(QualityGateError, match=gate):
        publish(reports_df, boundaries_df, tables_with_duplicates, str(tmp_path))
    assert ReleaseFolder(spark, str(tmp_path)).latest() is None
