"""Test location and category key generation."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbstar.functions.keys import address_key, category_key, coordinate_tick, geo_key
from curbstar.sources.tables import create_small_df
from tests.builders import facts
from tests.comparing import column


def apply(spark, transform, values, data_type="string"):
    df = create_small_df(
        spark, list(enumerate(values)), f"row_no int, value {data_type}"
    )
    return column(df.withColumn("value", transform(F.col("value"))), "value")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(" \t\n-&#aZ9ßéﬁ路"), min_size=30, max_size=60))
def test_address_keys_keep_only_uppercase_alphanumerics_and_single_spaces(
    spark, addresses
):
    expected = [
        " ".join(re.sub("[^A-Z0-9 ]", "", a.upper()).split()) or None for a in addresses
    ]
    assert apply(spark, address_key, addresses) == expected


def test_coordinate_quantization_matches_numpy_half_even_rounding(spark):
    ties = [float(f"47.{digits:04d}5") for digits in range(10_000)]
    expected = np.rint(np.array(ties) * 10_000).tolist()
    assert apply(spark, coordinate_tick, ties, "double") == expected


def test_geo_key_formats_full_coordinate_range_as_plain_decimals(spark):
    expected_text = F.regexp_replace(F.expr("string(id * 0.0001BD)"), "0{1,3}$", "")
    is_mismatch = geo_key(F.col("id"), F.lit(0)) != F.concat(
        expected_text, F.lit(",0.0")
    )
    assert spark.range(-1_800_100, 1_800_100).filter(is_mismatch).isEmpty()


def test_location_key_prefers_coordinates_to_the_address(spark):
    cases = {
        ("40.60001", "-131", "x"): "40.6,-131.0",
        ("0.0001", "5", "x"): "0.0001,5.0",
        ("-0.00001", "0.00001", "x"): "0.0,0.0",
        ("987654321.1234", "-1e300", "x"): "987654321.1234,-10000000000.0",
        ("0", "0", "1st Ave & Oak St."): "1ST AVE OAK ST",
        ("40.5", None, "A-B"): "AB",
        (None, None, None): "UNKNOWN",
        (None, None, "###"): None,
    }
    overrides = [
        dict(zip(("latitude", "longitude", "location"), case)) for case in cases
    ]
    assert column(facts(spark, overrides), "location_key") == list(cases.values())


def test_category_key_is_case_insensitive_and_requires_both_parts(spark):
    keys = apply(
        spark, lambda site: category_key(site, F.lit("Tires")), [" straße ", " ", None]
    )
    assert keys == ["STRASSE|TIRES", None, None]
