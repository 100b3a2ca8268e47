"""Diagnostics for failed quality gates, detailed enough to fix the data at its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstar.functions.keys import category_key
from curbstar.models.star import CATEGORY_LABELS
from curbstar.operators.filtering import derived_once
from curbstar.operators.lookup import broadcast_if_small
from curbstar.operators.ranking import most_frequent
from curbstar.schema import CLEANED_COLUMNS
from curbstar.sources.scratch import checkpoint, stage


def repeated_request_ids(keyed: DataFrame) -> DataFrame:
    """Return duplicate ids that violate the fact grain, with a ``cause`` that determines the fix.

    ``copied`` rows are identical in every cleaned field and can be dropped. A ``revised`` request
    was re-exported with the same creation time and location. Otherwise the id was ``reused``.
    """
    duplicates = stage(
        keyed.groupBy("request_id").count().filter("count > 1").select("request_id")
    )
    cause = (
        F.when(F.col("versions") == 1, "copied")
        .when(F.col("filings") == 1, "revised")
        .otherwise("reused")
    )
    return (
        derived_once(keyed, "request_id")
        .join(broadcast_if_small(duplicates), "request_id", "left_semi")
        .groupBy(*CLEANED_COLUMNS, "location_key")
        .agg(F.count("*").alias("reports"), F.min("row_no").alias("first_row_no"))
        .groupBy("request_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("*").alias("versions"),
            F.min("first_row_no").alias("first_row_no"),
            F.count_distinct(F.struct("created_ts", "location_key")).alias("filings"),
        )
        .select(
            "request_id", "reports", "versions", "first_row_no", cause.alias("cause")
        )
    )


def category_spelling_conflicts(cleaned: DataFrame) -> DataFrame:
    """Return site and material spellings that differ from the most frequent one for their key."""
    spellings = checkpoint(
        cleaned.groupBy(*CATEGORY_LABELS)
        .agg(F.count("*").alias("reports"))
        .withColumn("category_key", category_key(*map(F.col, CATEGORY_LABELS)))
    )
    top_spellings = spellings.groupBy("category_key").agg(
        most_frequent("reports", *CATEGORY_LABELS).alias("usual")
    )
    return (
        spellings.join(top_spellings, "category_key")
        .filter(F.struct(*CATEGORY_LABELS) != F.col("usual"))
        .select(
            "category_key",
            *CATEGORY_LABELS,
            "reports",
            F.col("usual.violation_located_at").alias("usual_site"),
            F.col("usual.dumping_description").alias("usual_material"),
        )
    )
