"""Test field-level cleaning. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from curbstar.preparation.cleaning import (
    MissingColumnsError,
    clean_reports,
    conform_columns,
)
from curbstar.schema import CLEANED_COLUMNS, NULL_TOKENS, SOURCE_HEADERS
from tests.builders import raw
from tests.comparing import column, rows


def assert_cleans(spark, input_col, expected, output_col=None):
    cleaned_df = clean_reports(raw(spark, *({input_col: text} for text in expected)))
    assert dict(zip(expected, column(cleaned_df, output_col or input_col))) == expected


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_trims_whitespace_normalizes_null_tokens_and_preserves_case(spark):
    expected = {
        "\ta  b\n": "a  b",
        "\u3000\xa0é \x85": "é",
        "~x ": "~x",
        "\u200bx": "\u200bx",
        " nan ": None,
        " None": None,
        "   ": None,
        "NONE": "NONE",
        " N/A ": "N/A",
        **dict.fromkeys(NULL_TOKENS),
    }
    assert_cleans(spark, "request_id", expected)


def test_created_date_is_parsed_as_timezone_naive_timestamp(spark, either_mode):
    expected = {
        "3/4/2022 0:03": datetime(2022, 3, 4, 0, 3),
        "\xa003/04/2022 23:59\n": datetime(2022, 3, 4, 23, 59),
        "3/13/2022 2:30": datetime(2022, 3, 13, 2, 30),
        "12/12/2022 12:12:12 AM": datetime(2022, 12, 12, 0, 12, 12),
        "12/12/2022 12:00:01 PM": datetime(2022, 12, 12, 12, 0, 1),
        " 12/1/2022 1:12:00 PM": datetime(2022, 12, 1, 13, 12),
        "03/13/2022 01:30:00 PM": datetime(2022, 3, 13, 13, 30),
        "2024-02-29 02:30:09 ": datetime(2024, 2, 29, 2, 30, 9),
        "1/1/0001 0:00": datetime(1, 1, 1),
        **dict.fromkeys(
            ["2/30/2022 1:00", "13/1/2022 1:00", "1/1/2022 24:00", "1/1/22 1:00"]
        ),
        **dict.fromkeys(
            ["1/1/2022 13:00:00 PM", "1/1/2022 0:30:00 AM", "1/1/0000 1:00"]
        ),
        **dict.fromkeys(
            ["2022-01-01", "2022-01-01T01:00:00", "2022-01-01 01:00:60", "pending"]
        ),
    }
    assert_cleans(spark, "created_date", expected, "created_ts")


def test_zip_is_the_first_five_digits(spark):
    expected = {
        "02134": "02134",
        "ZZ 98107-1234": "98107",
        "981071": "98107",
        "9810": None,
    }
    assert_cleans(spark, "zip_code", {**expected, "１２３４５": None})


def test_numbers_must_be_finite_decimals(spark, either_mode):
    expected = {"-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "\u30001E3 ": 1000.0, "0E-8": 0.0}
    invalid_values = [
        "1d",
        "1f",
        "Infinity",
        " NaN",
        "0x1p3",
        "1e999",
        "9" * 400,
        "40,5",
        ".",
        "1 2",
    ]
    assert_cleans(spark, "x_value", {**expected, **dict.fromkeys(invalid_values)})


def test_districts_must_be_integers_in_bigint_range(spark, either_mode):
    expected = {
        "3": 3,
        "3.0": 3,
        " -4 ": -4,
        "3e1": 30,
        "0.0": 0,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_values = ["3.5", "1d", "D4", "0.5", str(2**63), "1e-30", "1e999999999"]
    assert_cleans(
        spark, "council_district", {**expected, **dict.fromkeys(invalid_values)}
    )


def test_zero_coordinates_become_null_only_when_both_are_zero(spark):
    coordinates = [("0", "-0.0"), ("0", "5"), (None, "0")]
    cleaned_df = clean_reports(
        raw(spark, *({"latitude": y, "longitude": x} for y, x in coordinates))
    )
    expected = [(1, None, None), (2, 0.0, 5.0), (3, None, 0.0)]
    assert rows(cleaned_df, "row_no", "latitude", "longitude") == expected


def test_missing_labels_are_filled_with_configurable_defaults(spark):
    blank_fields = {"status": "", "dumping_description": None, "zip_code": None}
    cleaned_df = clean_reports(
        raw(spark, blank_fields), {"dumping_description": "Other"}
    )
    assert rows(cleaned_df, *blank_fields) == [("Unknown", "Other", None)]
    assert cleaned_df.columns == ["row_no", *CLEANED_COLUMNS]


def test_date_parts_are_derived_from_created_timestamp(spark):
    cleaned_df = clean_reports(
        raw(spark, {"created_date": "3/13/2022 2:30"}, {"created_date": "?"})
    )
    date_parts = rows(cleaned_df, "year", "month", "day", "weekday", "hour")
    assert date_parts == [(None,) * 5, (2022, 3, 13, "Sunday", 2)]


def test_conform_columns_accepts_source_headers(spark):
    typed_df = raw(spark, {}).drop("status").withColumn("latitude", F.lit(40.25))
    conformed_df = conform_columns(typed_df.withColumnsRenamed(SOURCE_HEADERS))
    assert rows(conformed_df, "row_no", "latitude", "status") == [(1, "40.25", None)]


def test_error_lists_all_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="latitude, zip_code$"):
        conform_columns(raw(spark, {}).drop("zip_code", "latitude", "status"))


def test_rejects_fractional_districts_that_round_to_integers_as_doubles(spark):
    raw_values = [
        "1e-400",
        "0." + "9" * 23,
        "3." + "0" * 22 + "1",
        "3." + "0" * 40,
        "0e-400",
        "30e-1",
    ]
    cleaned_df = clean_reports(
        raw(spark, *({"council_district": text} for text in raw_values))
    )
    assert column(cleaned_df, "council_district") == [None, None, None, 3, 0, 3]
