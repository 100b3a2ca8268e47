"""Test importing portal exports into a queryable data folder."""

import json

import pytest

from curbstar.cli import main
from curbstar.jobs.onboarding import create_data_folder
from curbstar.plans import inputs
from curbstar.plans.measures.queries import category_measures
from curbstar.plans.preparation.queries import impute_zip
from curbstar.plans.refresh.queries import daily_refresh_upsert
from tests.builders import box, csv_text, make_df, source_fields
from tests.comparing import column, rows


@pytest.fixture
def exports(tmp_path):
    """Write two exports with the same file name to different folders and return their root."""
    furniture = {"dumping_description": "Furniture"}
    records_by_month = {
        "2": [source_fields(3, zip_code=None)],
        "1": [source_fields(2), source_fields(1, **furniture)],
    }
    for month, records in records_by_month.items():
        (tmp_path / "raw" / month).mkdir(parents=True)
        (tmp_path / "raw" / month / "export.csv").write_text(csv_text(records))
    return str(tmp_path / "raw")


def test_imported_exports_and_boundaries_can_be_queried(spark, tmp_path, exports):
    ring = box(-132, 40, -131, 41)
    geometry = {"type": "Polygon", "coordinates": [[*ring, ring[0]]]}
    zips_path = tmp_path / "zips.json"
    data_dir = str(tmp_path / "data")
    zips_path.write_text(
        json.dumps(
            {"features": [{"properties": {"id": "00009"}, "geometry": geometry}]}
        )
    )
    layer_args = ["--layer", "zip", str(zips_path), "id"]
    assert (
        main(["import", "--input", exports, "--data-dir", data_dir, *layer_args]) == 0
    )

    ids = column(inputs.reports(spark, data_dir), "request_id")
    assert ids == [f"22-{n:08d}" for n in (2, 1, 3)]
    assert column(impute_zip(spark, data_dir), "zip_code") == [
        "00401",
        "00401",
        "00009",
    ]
    assert rows(category_measures(spark, data_dir), "bulk_requests") == [(None,), (1,)]
    assert rows(daily_refresh_upsert(spark, data_dir), "origin") == [("export",)] * 3


def test_existing_tables_are_never_overwritten(spark, tmp_path, exports):
    existing_df = make_df(
        spark, "material_classes", [("Garbage", "Hazardous", "Hazardous")]
    )
    existing_df.write.parquet(str(tmp_path / "material_classes.parquet"))
    create_data_folder(spark, exports, str(tmp_path))
    assert rows(category_measures(spark, str(tmp_path)), "hazmat_requests") == [
        (1,),
        (1,),
    ]
    with pytest.raises(FileExistsError):
        create_data_folder(spark, exports, str(tmp_path))
