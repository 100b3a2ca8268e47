"""Tests for incremental refreshes with late, replayed and interrupted batches."""

from datetime import date

import pytest

from curbstar.jobs.dashboard import load_model
from curbstar.jobs.model_refresh import CurrentModel
from curbstar.jobs.refresh import (
    CurrentRequests,
    KeyedDimension,
    Locations,
    MonthlyTotals,
)
from curbstar.models.dashboard import DUMP_TYPE, GEOGRAPHY, MODEL_INPUTS
from curbstar.models.facts import build_report_facts
from curbstar.plans import inputs
from curbstar.plans.plain_sql import with_ctes
from curbstar.plans.refresh.queries import (
    extend_geography_keys,
    incremental_dashboard_model,
)
from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_geography
from tests.builders import at, box, class_tables, make_df, polygon, raw, update
from tests.comparing import assert_same_rows, rows, run_sql


def make_updates_df(spark, *updates):
    return make_df(spark, "report_updates", list(updates))


def test_late_and_replayed_batches_do_not_overwrite_newer_state(spark, tmp_path):
    job = CurrentRequests(spark, str(tmp_path))
    job.start(
        raw(
            spark,
            *({"request_id": key, "status": f"{n}"} for n, key in enumerate("aab ")),
        )
    )
    newer_batch = [
        update(2, 5, request_id="b", status="new"),
        update(3, 5, request_id=None),
    ]
    older_batch = [update(9, 1, request_id="b"), update(1, 5, request_id="b")]
    older_batch.append(update(4, 1, request_id="c"))
    for batch in (newer_batch, older_batch, newer_batch):
        job.apply(make_updates_df(spark, *batch))

    assert rows(job.read(), "request_id", "origin", "last_update_id", "status") == [
        ("a", "export", None, "0"),
        ("b", "updated", 2, "new"),
        ("c", "inserted", 4, "Open"),
    ]
    release = job.folder.current()
    assert rows(release.read("quarantined_reports"), "row_no") == [(4,)]
    assert rows(release.read("quarantined_updates"), "update_id") == [(3,)]


def test_interrupted_run_resumes_with_consistent_fact_and_totals(spark, tmp_path):
    class FailsOnSecondBatch(MonthlyTotals):
        def _follow(self, draft, newer_df):
            if len(draft.progress) == 2:
                raise ConnectionError("made up for the test")
            super()._follow(draft, newer_df)

    job_args = (spark, str(tmp_path), class_tables(spark)["status_classes"])
    reports_df = raw(spark, {"request_id": "a"})
    updates_df = make_updates_df(
        spark,
        update(1, 1, request_id="a", zip_code="00002"),
        update(2, 2, request_id="a", zip_code=None, created_date=None),
    )
    with pytest.raises(ConnectionError):
        FailsOnSecondBatch(*job_args).run(reports_df, updates_df)
    job = MonthlyTotals(*job_args)
    march = date(2022, 3, 1)
    assert rows(job.read()) == [("00002", march, 0, 1, 1), ("00401", march, 1, 0, 0)]

    assert rows(job.run(reports_df, updates_df)) == [
        (None, None, 0, 1, 1),
        ("00401", march, 1, 0, 0),
    ]
    final_release_name = job.folder.current().name
    job.run(reports_df, updates_df)
    assert job.folder.current().name == final_release_name


def test_day_with_new_updates_is_reprocessed_without_duplicating_locations(
    spark, tmp_path
):
    invalid_location = {"latitude": None, "location": "###"}
    morning = [
        update(2, 1.1, **at(0, location="renamed")),
        update(3, 1.2, **invalid_location),
    ]
    evening = [
        update(1, 1.8, **invalid_location),
        update(5, 1.9, **at(1)),
        update(4, 1.9, **at(1)),
    ]
    job = Locations(spark, str(tmp_path))
    reports_df = raw(spark, at(0))
    job.run(reports_df, make_updates_df(spark, *morning))
    locations_df = job.run(reports_df, make_updates_df(spark, *morning, *evening))
    assert rows(locations_df, "location_key", "location", "added_by_update") == [
        (None, "###", 3),
        ("40.5,-131.5", "5 Elm St", None),
        ("40.5001,-131.5", "5 Elm St", 4),
    ]


def test_geography_refresh_is_idempotent(spark, tmp_path):
    job = KeyedDimension(spark, str(tmp_path), GEOGRAPHY)
    job.start(raw(spark, {}))
    for _ in range(2):
        job.apply(
            make_updates_df(
                spark, update(1, 1), update(2, 1, zip_code=None, council_district=None)
            )
        )
    assert rows(job.read(), "geography_key", "zip_code") == [(1, "00401"), (2, None)]


def test_new_material_is_classified_and_gets_next_surrogate_key(spark, tmp_path):
    job = KeyedDimension(spark, str(tmp_path), DUMP_TYPE, class_tables(spark))
    materials_df = job.run(
        raw(spark, {}),
        make_updates_df(spark, update(1, 1, dumping_description="Furniture")),
    )
    assert rows(materials_df) == [
        (1, "Garbage", "General", "General", 1),
        (2, "Furniture", "Bulk Items", "Bulk", None),
    ]


def test_model_applies_change_feed_and_preserves_surrogate_keys(spark, tmp_path):
    zips_df = make_df(
        spark, "boundaries", [polygon(1, "00009", box(-132, 40, -131, 41))]
    )
    job = CurrentModel(spark, str(tmp_path), zips_df, class_tables(spark))
    job.start(raw(spark, {"request_id": "a"}, {"request_id": "b"}))
    close_update = update(1, 5, request_id="b", status="Closed", zip_code=None)
    job.apply(
        make_updates_df(
            spark,
            close_update,
            update(2, 5, request_id="c", dumping_description="Furniture"),
        )
    )
    job.apply(
        make_updates_df(
            spark, close_update, update(3, 1, request_id="b", status="Outdated")
        )
    )

    model = load_model(spark, str(tmp_path))
    columns = (
        "request_id",
        "status_key",
        "is_closed",
        "zip_code",
        "dump_type_key",
        "type_category",
    )
    assert rows(model.flatten(columns), *columns) == [
        ("a", 1, False, "00401", 1, "General"),
        ("b", 2, True, "00009", 1, "General"),
        ("c", 1, False, "00401", 2, "Bulk"),
    ]
    lineage = rows(
        model.fact, "origin", "last_update_id", "geography_key", "geography_key_before"
    )
    assert lineage == [
        ("export", None, 1, 1),
        ("inserted", 2, 1, None),
        ("updated", 1, 2, 1),
    ]
    assert model.dimensions["dim_status_class"].count() == 2


def test_incremental_model_matches_full_rebuild_from_latest_records(spark, data_dir):
    dataset_dir = data_dir("messy")
    history_df = inputs.reports(spark, dataset_dir).unionByName(
        inputs.updates(spark, dataset_dir), True
    )
    facts_df = build_report_facts(
        impute_geography(
            clean_reports(history_df), inputs.boundaries(spark, dataset_dir)
        )
    )
    actual_df = incremental_dashboard_model(spark, dataset_dir).select(
        *MODEL_INPUTS[1:-1]
    )
    sorted_df = facts_df.orderBy("updated_at", "update_id", -facts_df.row_no).select(
        actual_df.columns
    )
    latest_by_id = {
        row.request_id: row for row in sorted_df.collect() if row.request_id is not None
    }
    assert_same_rows(actual_df.collect(), list(latest_by_id.values()))


@pytest.mark.parametrize("tables", ["messy", "sf0.01"])
def test_existing_surrogate_keys_are_stable_and_new_keys_are_contiguous(
    spark, data_dir, tables
):
    dataset_dir = data_dir(tables)
    members_sql = (
        "SELECT DISTINCT region, council_district, zip_code FROM {} ORDER BY ALL"
    )
    existing, incoming = (
        run_sql(with_ctes(members_sql.format(cte_name)), dataset_dir)[1]
        for cte_name in ("keyed_reports", "keyed_updates")
    )
    actual = (
        extend_geography_keys(spark, dataset_dir).orderBy("geography_key").collect()
    )
    assert [row.geography_key for row in actual] == list(
        range(1, len({*existing, *incoming}) + 1)
    )
    assert actual[: len(existing)] == [
        (*member, False, n, n) for n, member in enumerate(existing, start=1)
    ]
    new_members = {(*member, True, None) for member in set(incoming) - set(existing)}
    assert {row[:5] for row in actual[len(existing) :]} == new_members
