"""Audits of model assumptions: temporal coverage, ZIP boundaries, hierarchy and foreign keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstar.functions.ratios import safe_ratio, coalesce_zero, sum_where
from curbstar.models.calendar import in_calendar
from curbstar.models.measures import REQUESTS
from curbstar.operators.filtering import filter_derived
from curbstar.operators.ranking import most_frequent
from curbstar.preparation.imputation import index_layer
from curbstar.schema import UNKNOWN
from curbstar.settings import Calendar, Comparison
from curbstar.sources.scratch import checkpoint


def temporal_coverage(
    facts: DataFrame,
    calendar: Calendar = Calendar(),
    comparison: Comparison = Comparison(),
) -> DataFrame:
    """Measure coverage per year, to rule out baseline years with low volume or date gaps."""
    day = F.col("created_date")
    daily_counts = filter_derived(
        facts.groupBy(day).agg(REQUESTS.total()), day.isNotNull()
    )
    calendar_years = facts.sparkSession.range(
        calendar.first_year, calendar.last_year + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("year"))

    day_of_year = F.dayofyear(day)
    previous_day = F.lag(day_of_year, 1, 0).over(
        Window.partitionBy("year").orderBy(day)
    )
    year_length = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    return (
        daily_counts.withColumn("year", F.year(day))
        .withColumn("gap_before", day_of_year - previous_day - 1)
        .unionByName(calendar_years, allowMissingColumns=True)
        .groupBy("year")
        .agg(
            F.col("year")
            .between(calendar.first_year, calendar.last_year)
            .alias("in_calendar"),
            coalesce_zero(F.sum("requests")).alias("requests"),
            F.count(day).cast("int").alias("days_with_requests"),
            F.size(F.collect_set(F.month(day))).alias("months_with_requests"),
            F.greatest(
                F.max("gap_before"), year_length - coalesce_zero(F.max(day_of_year))
            ).alias("longest_gap_days"),
        )
        .withColumn("too_thin", F.col("requests") < comparison.min_baseline)
    )


def zip_boundary_audit(cleaned: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compare each reported ZIP with a boundary lookup, to estimate ZIP imputation accuracy."""
    is_testable = (
        F.isnotnull("zip_code") & F.isnotnull("latitude") & F.isnotnull("longitude")
    )
    points = filter_derived(
        cleaned.select("zip_code", "latitude", "longitude"), is_testable
    )
    is_match = F.array_contains("zones", F.col("zip_code"))
    is_outside = F.size("zones") == 0
    match_counts = (
        index_layer(boundaries, "zip")
        .locate(points, "zones")
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(is_match).alias("agreeing"),
            F.count_if(~is_match & ~is_outside).alias("elsewhere"),
            F.count_if(is_outside).alias("outside"),
        )
    )
    boundary_zips = (
        boundaries.filter(F.col("layer") == "zip")
        .select(F.col("zone_id").alias("zip_code"), F.lit(True).alias("has_boundary"))
        .distinct()
    )
    return boundary_zips.join(match_counts, "zip_code", "right").fillna(
        {"has_boundary": False}
    )


def zip_hierarchy_conflicts(facts: DataFrame) -> DataFrame:
    """Check whether each ZIP maps to one region and district, and find its most frequent pair."""
    is_complete = (
        F.isnotnull("zip_code")
        & F.isnotnull("council_district")
        & (F.col("region") != UNKNOWN)
    )
    parent_counts = facts.groupBy("zip_code", "region", "council_district").agg(
        REQUESTS.total()
    )
    main_parent = most_frequent("requests", "region", "council_district")
    return (
        filter_derived(parent_counts, is_complete)
        .groupBy("zip_code")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("region").alias("regions"),
            F.count_distinct("council_district").alias("districts"),
            main_parent["region"].alias("main_region"),
            main_parent["council_district"].alias("main_district"),
            safe_ratio(F.max("requests"), F.sum("requests")).alias("main_share"),
        )
        .withColumn("nests", (F.col("regions") == 1) & (F.col("districts") == 1))
    )


def missing_zip_bias(imputed_facts: DataFrame) -> DataFrame:
    """Compare each region's true share with its share when missing ZIPs are dropped or imputed."""
    region_counts = checkpoint(
        imputed_facts.groupBy("region").agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("zip_source") == "reported").alias("with_reported_zip"),
            F.count("zip_code").alias("with_filled_zip"),
        )
    )
    shares = {
        "true_share": "requests",
        "share_if_dropped": "with_reported_zip",
        "share_if_imputed": "with_filled_zip",
    }
    totals = region_counts.select(
        F.struct(*(F.sum(c).alias(c) for c in shares.values()))
    ).scalar()
    return region_counts.withColumns(
        {share: safe_ratio(count, totals[count]) for share, count in shares.items()}
    )


def orphan_keys(
    modelled: DataFrame,
    incoming: DataFrame,
    source_names: tuple[str, str] = ("modelled", "incoming"),
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Count foreign keys in both tables that are missing from dimensions built from ``modelled``.

    Those dimensions contain exactly the keys that ``modelled`` uses, so a single aggregation over
    both tables' keys checks every relationship. This replaces twelve joins and avoids hot-key skew.
    """
    day = F.col("created_date")
    # Districts and ZIPs cannot contain a slash, so the concatenated key cannot collide.
    sep = F.lit("/")
    geography_key = F.concat_ws(
        "", "council_district", sep, "zip_code", sep, "police_precinct"
    )
    keys = {
        "calendar": day.cast("string"),
        "location": F.col("location_key"),
        "category": F.col("category_key"),
        "intake": F.col("method_received"),
        "status": F.col("status"),
        "geography": geography_key,
    }
    is_modelled = F.col("is_modelled")

    def unpivot_keys(facts: DataFrame, from_model: bool) -> DataFrame:
        return facts.select(
            F.lit(from_model).alias("is_modelled"),
            in_calendar(day, calendar).alias("in_calendar"),
            *(key.alias(name) for name, key in keys.items()),
        ).unpivot(["is_modelled", "in_calendar"], list(keys), "relationship", "key")

    is_date = F.col("relationship") == "calendar"
    in_dimension = F.when(is_date, F.col("in_calendar")).otherwise(is_modelled)
    key_counts = (
        unpivot_keys(modelled, True)
        .unionByName(unpivot_keys(incoming, False))
        .groupBy("relationship", "key")
        .agg(
            F.bool_or(in_dimension).alias("listed"),
            F.count_if(is_modelled).alias(source_names[0]),
            F.count_if(~is_modelled).alias(source_names[1]),
        )
    )
    all_relationships = modelled.sparkSession.range(1).select(
        F.explode(F.lit(list(keys))).alias("relationship")
    )
    is_orphan = F.isnotnull("key") & ~F.col("listed") & (F.col("rows") > 0)
    return (
        key_counts.unionByName(all_relationships, allowMissingColumns=True)
        .unpivot(
            ["relationship", "key", "listed"], list(source_names), "fact_source", "rows"
        )
        .groupBy("fact_source", "relationship")
        .agg(
            coalesce_zero(F.sum("rows")).alias("fact_rows"),
            sum_where("rows", F.isnull("key")).alias("null_keys"),
            sum_where("rows", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
