"""Data completeness profiling. The number of passes does not depend on the number of columns."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.codegen import isolate_codegen
from curbstar.functions.ratios import safe_ratio, coalesce_zero, rounded_percent
from curbstar.functions.text import standardize_text, nullify_null_tokens
from curbstar.operators.ranking import top_k_rows
from curbstar.operators.sieve import flag_matching_keys
from curbstar.preparation.cleaning import SPARSE_FIELDS, clean_reports, cleaned_name
from curbstar.preparation.imputation import impute_geography
from curbstar.schema import CLEANED_COLUMNS, SOURCE_FIELDS, UNKNOWN
from curbstar.settings import ServiceArea
from curbstar.sources.scratch import stage

_REQUEST_ID_FORMAT = r"\A[0-9]{2}-[0-9]{8}\z"

# Reports whose id is missing or reused still differ in their address, with few exceptions.
_HIGH_CARDINALITY_COLUMNS = "request_id", "location"


def data_quality_report(
    df: DataFrame, top: int = 5, telling: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top`` columns by null percentage, with table-level metrics on every row.

    The metrics are the row and column counts, the percentage of rows with a null and the number of
    duplicate rows. Exclude row numbers from the input, or no duplicates will be found.

    The first pass shuffles only a hash of each row's ``telling`` columns (all by default). Any
    choice gives the same result, but a few high-cardinality columns are fastest. The second pass
    compares rows with a duplicate hash in full and counts the rest without shuffling them.
    """
    names = df.columns
    aliases = [f"column_{index}" for index in range(len(names))]
    row_hash = _row_hash([aliases[names.index(name)] for name in telling] or aliases)
    hashed = df.toDF(*aliases).withColumn("row_hash", row_hash)
    duplicate_hashes = stage(
        hashed.groupBy("row_hash").count().filter("count > 1").drop("count")
    )
    group_counts = (
        flag_matching_keys(hashed, duplicate_hashes, "row_hash", "is_suspect")
        .groupBy(
            F.when(F.col("is_suspect"), F.struct(aliases)).alias("suspect"),
            F.array([F.isnull(column) for column in aliases]).alias("is_null"),
        )
        .count()
    )

    def count_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    metrics = group_counts.agg(
        coalesce_zero(F.sum("count")).alias("total_rows"),
        count_where(F.array_contains("is_null", True)).alias("rows_with_nulls"),
        coalesce_zero(F.sum(F.when(F.isnotnull("suspect"), F.col("count") - 1))).alias(
            "duplicate_rows"
        ),
        _aggregates_to_map(
            {
                name: count_where(F.col("is_null")[index])
                for index, name in enumerate(names)
            }
        ),
    )
    column_metrics = _explode_column_metrics(metrics, "nulls").select(
        "column_name",
        rounded_percent("nulls", "total_rows").alias("missing_pct"),
        "total_rows",
        F.lit(len(names)).alias("total_columns"),
        rounded_percent("rows_with_nulls", "total_rows").alias("rows_with_nulls_pct"),
        "duplicate_rows",
    )
    return top_k_rows(
        column_metrics, [F.desc("missing_pct"), "column_name"], top, "missing_rank"
    )


def cleaned_quality_report(reports: DataFrame, top: int = 5) -> DataFrame:
    """Run :func:`data_quality_report` on the cleaned columns of ``reports``."""
    return data_quality_report(
        reports.select(*CLEANED_COLUMNS), top, _HIGH_CARDINALITY_COLUMNS
    )


def column_sparsity(
    raw: DataFrame, fields: Sequence[str] = SOURCE_FIELDS, threshold: float = 0.75
) -> DataFrame:
    """Compute the missing share of each raw text field and flag those above ``threshold``."""
    missing_counts = {
        field: F.count_if(_standardized(field).isNull()) for field in fields
    }
    counts = raw.agg(F.count("*").alias("rows"), _aggregates_to_map(missing_counts))
    share = safe_ratio("missing_rows", "rows")
    return _explode_column_metrics(counts, "missing_rows").select(
        "column_name",
        "missing_rows",
        share.alias("missing_share"),
        (share > threshold).eqNullSafe(True).alias("dropped"),
    )


def drop_sparse_columns(raw: DataFrame, sparsity: DataFrame) -> DataFrame:
    """Drop the columns flagged by :func:`column_sparsity` from ``raw``, keeping all rows."""
    return raw.drop(*(row.column_name for row in sparsity.filter("dropped").collect()))


def completeness_change(raw: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each source field's raw null percentage and its cleaned and imputed completeness.

    Each row keeps null flags from the earlier steps, so all three are measured in one pass.
    """
    names = {
        field: cleaned_name(field)
        for field in SOURCE_FIELDS
        if field not in SPARSE_FIELDS
    }
    imputed = (
        raw.withColumns(_raw_null_flags())
        .transform(clean_reports)
        .withColumns(
            {f"cleaned_{field}": F.isnotnull(name) for field, name in names.items()}
        )
        .transform(impute_geography, boundaries)
    )

    def count_by_step(field: str) -> Column:
        non_null = (
            [F.count_if(f"cleaned_{field}"), F.count(names[field])]
            if field in names
            else []
        )
        return F.array(F.count_if(f"raw_null_{field}"), *non_null)

    totals = imputed.agg(
        F.count("*").alias("rows"),
        _aggregates_to_map({field: count_by_step(field) for field in SOURCE_FIELDS}),
    )
    steps = ("raw_null_pct", "cleaned_complete_pct", "imputed_complete_pct")
    return _explode_column_metrics(totals, "counts").select(
        "column_name",
        *(
            F.try_divide(100 * F.get("counts", i), "rows").alias(s)
            for i, s in enumerate(steps)
        ),
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count each field's ``missing``, ``padded`` and ``discarded`` values during cleaning.

    A discarded value was present but invalid, such as an impossible date, a fractional district or
    the coordinates (0, 0). ``discarded_example`` is the lexicographically smallest such value.
    """
    fields = [field for field in SOURCE_FIELDS if field not in SPARSE_FIELDS]
    raw_columns = {f"raw_{field}": F.col(field) for field in fields}
    text_columns = {f"text_{field}": _standardized(field) for field in fields}

    def summarize_field(field: str) -> Column:
        text = F.col(f"text_{field}")
        discarded = F.when(F.isnull(cleaned_name(field)), text)
        return F.struct(
            F.count_if(text.isNull()).alias("missing"),
            F.count_if(text != F.col(f"raw_{field}")).alias("padded"),
            F.count(discarded).alias("discarded"),
            F.min(discarded).alias("discarded_example"),
        )

    totals = clean_reports(raw.withColumns({**raw_columns, **text_columns})).agg(
        F.count("*").alias("total_rows"),
        _aggregates_to_map({field: summarize_field(field) for field in fields}),
    )
    return _explode_column_metrics(totals, "fates").select(
        "column_name", "total_rows", "fates.*"
    )


def quality_scorecard(
    cleaned: DataFrame, area: ServiceArea = ServiceArea()
) -> DataFrame:
    """Return one row with four data quality scores from 0 to 1 and the latest report date.

    Completeness is the share of non-null cells. Accuracy is the share of rows with no district or
    coordinate out of range for the area. Consistency is the share with a well-formed id and a known
    precinct. Uniqueness is the ratio of distinct ids to rows.
    """
    ranges = {
        "council_district": area.districts,
        "latitude": area.latitudes,
        "longitude": area.longitudes,
    }
    in_range = F.array(
        *(F.col(name).between(*bounds) for name, bounds in ranges.items())
    )
    is_accurate = ~F.array_contains(in_range, False).eqNullSafe(True)
    is_known_precinct = F.col("police_precinct").isin(*area.regions, UNKNOWN)
    is_consistent = F.col("request_id").rlike(_REQUEST_ID_FORMAT) & is_known_precinct
    non_null_cells = sum(F.isnotnull(name).cast("int") for name in CLEANED_COLUMNS)
    row_count = F.count("*")
    return cleaned.agg(
        row_count.alias("total_rows"),
        safe_ratio(F.sum(non_null_cells), row_count * len(CLEANED_COLUMNS)).alias(
            "completeness"
        ),
        safe_ratio(F.count_if(is_accurate), row_count).alias("accuracy"),
        safe_ratio(F.count_if(is_consistent), row_count).alias("consistency"),
        safe_ratio(F.count_distinct("request_id"), row_count).alias("uniqueness"),
        F.max("created_ts").cast("date").alias("latest_date"),
    )


@cache
def _standardized(field: str) -> Column:
    return isolate_codegen(standardize_text(F.col(field)))


@cache
def _raw_null_flags() -> dict[str, Column]:
    return {
        f"raw_null_{field}": nullify_null_tokens(F.col(field)).isNull()
        for field in SOURCE_FIELDS
    }


def _aggregates_to_map(aggregates: Mapping[str, Column]) -> Column:
    names = F.lit(list(aggregates))
    values = F.array(*aggregates.values())
    return F.map_from_arrays(names, values).alias("by_name")


def _explode_column_metrics(metrics: DataFrame, value_column: str) -> DataFrame:
    return metrics.select("*", F.explode("by_name").alias("column_name", value_column))


def _row_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*columns)
