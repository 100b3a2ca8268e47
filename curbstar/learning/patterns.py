"""Detect anomalously frequent combinations of location, time, dump type and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.dates import day_of_week, week_start
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.operators.lookup import join_null_safe, lookup
from curbstar.operators.numbering import with_row_numbers
from curbstar.operators.ranking import grand_total
from curbstar.sources.scratch import stage

ATTRIBUTES = ("zip_code", "week_start", "hour_of_week", "dump_type", "source_name")

# Rolling up the highest-cardinality attributes first minimizes the input to later aggregations.
_ATTRIBUTES_BY_CARDINALITY = (
    "week_start",
    "hour_of_week",
    "zip_code",
    "dump_type",
    "source_name",
)

# ``totalled`` is a grouping bitmask with a bit set for each rolled-up attribute.
_COMBINATION_KEY = ("totalled", *ATTRIBUTES)


def find_anomalous_patterns(
    facts: DataFrame,
    min_surprise: float = 5.0,
    min_lift: float = 1.1,
    min_excess: float = 4.0,
) -> DataFrame:
    """Return significantly overrepresented combinations of attribute values, ranked by surprise.

    The baseline comes from the frequencies of all smaller combinations. A pattern's expected count
    assumes one of its values is independent of the rest, using the value that gives the highest
    expectation, so a known pair is not reported again with every third value. ``surprise`` is the
    excess in standard deviations: the square root of the Poisson deviance. In large samples even
    tiny effects are significant, so a pattern must also reach ``min_lift`` times its expected count
    and exceed that count by more than ``min_excess`` reports. Undated reports are excluded, and
    hour 0 of the week starts on Monday at midnight.
    """
    counts = stage(_count_combinations(facts, min_excess))
    pattern_size = len(ATTRIBUTES) - F.bit_count("totalled")
    total_requests = grand_total(counts.filter(pattern_size == 0), "requests")
    marginals = stage(
        counts.filter(pattern_size == 1).withColumn("everything", total_requests)
    )

    observed = F.col("requests")
    expected = F.col("expected")
    surprise = F.sqrt(
        2 * F.abs(observed * F.log(observed / expected) - observed + expected)
    )
    meets_effect_size = (observed - expected > min_excess) & (
        observed >= min_lift * expected
    )
    value_count = F.col("one_requests").cast("double")
    parent_count = F.col("rest_requests")
    baseline = value_count * parent_count / F.col("everything")
    patterns = counts.filter(pattern_size > 1).withColumn(
        "expected", F.lit(None).cast("double")
    )
    for name in reversed(_ATTRIBUTES_BY_CARDINALITY):
        # Later attributes can only raise the expected count, so prune failing patterns early.
        patterns = (
            _add_marginal_counts(patterns, name, marginals, counts)
            .withColumn(
                "expected", F.greatest(expected, F.when(_has_attribute(name), baseline))
            )
            .select(*_COMBINATION_KEY, observed, expected)
            .filter(
                expected.isNull() | (meets_effect_size & (surprise >= min_surprise))
            )
        )

    items = [
        F.when(_has_attribute(name), F.concat_ws("", F.lit(f"{name}="), name))
        for name in ATTRIBUTES
    ]
    scored = patterns.select(
        F.concat_ws(", ", *items).alias("pattern"),
        *ATTRIBUTES,
        observed,
        expected,
        (observed / expected).alias("lift"),
        surprise.alias("surprise"),
    )
    ordered = scored.withColumn("order", -F.col("surprise"))
    return with_row_numbers(
        ordered, ["order", "pattern", *ATTRIBUTES], "pattern_rank"
    ).drop("order")


def _count_combinations(facts: DataFrame, min_excess: float) -> DataFrame:
    """Count every combination, keeping those frequent enough to be a pattern or part of one.

    Reports are aggregated once by all attributes. The accumulated counts are then rolled up one
    attribute at a time, so no task holds more groups than it has input rows.
    """
    day = F.col("created_date")
    counts = stage(
        filter_derived(facts, day.isNotNull())
        .withColumn("week_start", week_start(day))
        .withColumn("hour_of_week", (day_of_week(day) - 1) * 24 + F.col("hour"))
        .groupBy(*ATTRIBUTES)
        .agg(REQUESTS.total())
        .withColumn("totalled", F.lit(0))
    )
    for name in _ATTRIBUTES_BY_CARDINALITY:
        grouped = counts.withColumn(
            "totalled", F.col("totalled") + _attribute_mask(name)
        ).groupBy(_key_columns_except(name))
        subtotals = grouped.agg(F.sum("requests").alias("requests"))
        if name != _ATTRIBUTES_BY_CARDINALITY[-1]:
            subtotals = stage(subtotals)
        counts = counts.unionByName(subtotals, allowMissingColumns=True)
    return counts.filter(F.col("requests") > min_excess)


def _add_marginal_counts(
    patterns: DataFrame, name: str, marginals: DataFrame, counts: DataFrame
) -> DataFrame:
    """Add the counts of each pattern's ``name`` value and of its parent pattern without it.

    Patterns per join key are bounded by the cardinality of ``name``, so there are no hot keys.
    """
    value_counts = marginals.filter(_has_attribute(name)).withColumnRenamed(
        "requests", "one_requests"
    )
    parent_counts = (
        counts.filter(~_has_attribute(name))
        .withColumn("totalled", F.col("totalled") - _attribute_mask(name))
        .select(*_key_columns_except(name), F.col("requests").alias("rest_requests"))
    )
    # Use a sort-merge join: counts compress so well that file size understates broadcast size.
    joined = join_null_safe(
        patterns, parent_counts.hint("merge"), _key_columns_except(name), "left"
    )
    return lookup(
        joined, value_counts.select(name, "one_requests", "everything"), [name]
    )


def _attribute_mask(name: str) -> int:
    return 1 << ATTRIBUTES.index(name)


def _has_attribute(name: str) -> Column:
    return F.col("totalled").bitwiseAND(_attribute_mask(name)) == 0


def _key_columns_except(name: str) -> list[str]:
    return [column for column in _COMBINATION_KEY if column != name]
