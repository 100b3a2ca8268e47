"""Test anomalous pattern detection against brute-force counts and check its memory usage."""

import random
from collections import Counter
from datetime import date
from itertools import combinations
from math import log, sqrt

from curbstar.learning.patterns import ATTRIBUTES, find_anomalous_patterns
from curbstar.sources.tables import create_small_df
from tests.comparing import assert_same_rows, rows
from tests.measuring import MB, measured


def test_anomalous_patterns_match_brute_force(spark):
    rng = random.Random(1)
    mondays = [date(2022, 1, 3), date(2022, 1, 10)]
    values = [["00001", "00002", None], mondays, [0, 1, 2], "abc", "xy"]
    templates = [tuple(map(rng.choice, values)) for _ in range(40)]
    reports = [
        template for template in templates for _ in range(rng.choice([1, 3, 10, 200]))
    ]
    counts = Counter(
        itemset
        for report in reports
        for size in range(1, 6)
        for itemset in combinations(zip(ATTRIBUTES, report), size)
    )
    expected_rows = []
    for itemset, observed in counts.items():
        splits = [
            (counts[(item,)], counts[tuple(x for x in itemset if x != item)])
            for item in itemset
        ]
        expected = max(
            item_count * rest_count for item_count, rest_count in splits
        ) / len(reports)
        is_candidate = (
            len(itemset) > 1 and observed - expected > 4 and observed >= 1.1 * expected
        )
        if (
            is_candidate
            and sqrt(2 * (observed * log(observed / expected) - observed + expected))
            >= 5
        ):
            pattern = ", ".join(
                f"{name}={'' if value is None else value}" for name, value in itemset
            )
            expected_rows.append((pattern, observed, expected))

    schema = "zip_code string, created_date date, hour int, dump_type string, source_name string"
    facts = create_small_df(spark, reports, schema).selectExpr(
        "*", "1L AS request_count"
    )
    assert len(expected_rows) > 20
    assert_same_rows(
        rows(find_anomalous_patterns(facts), "pattern", "requests", "expected"),
        expected_rows,
    )


def test_task_memory_stays_bounded_with_high_cardinality_attributes(spark, tmp_path):
    facts = spark.range(0, 120_000, 1, 1).selectExpr(
        "string(id) AS zip_code",
        "date_add(DATE '2022-01-03', int(id % 50000) * 7) AS created_date",
        "int(id % 24) AS hour",
        "string(id) AS dump_type",
        "string(id % 7) AS source_name",
        "1L AS request_count",
    )
    with measured(spark, tmp_path / "log") as metrics:
        assert find_anomalous_patterns(facts).isEmpty()
    assert 0 < metrics.task_memory < 250 * MB
