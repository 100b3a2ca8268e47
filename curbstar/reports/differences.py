"""Snapshot diff between two full exports, for portals that offer no change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstar.functions.text import standardize_text
from curbstar.operators.filtering import derived_once, filter_derived
from curbstar.operators.ranking import first_per_key
from curbstar.operators.sieve import flag_matching_keys
from curbstar.preparation.cleaning import SPARSE_FIELDS, clean_reports
from curbstar.schema import CLEANED_COLUMNS, SOURCE_FIELDS
from curbstar.sources.scratch import stage

_EXCLUDED_COLUMNS = {"request_id", "year", "month", "day", "weekday", "hour"}
_COMPARED_COLUMNS = sorted(set(CLEANED_COLUMNS) - _EXCLUDED_COLUMNS)
_HASHED_FIELDS = [field for field in SOURCE_FIELDS if field not in SPARSE_FIELDS]


def changed_requests(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Return the requests that were ``added``, ``removed`` or ``changed`` between two raw exports.

    Values are compared after cleaning, so padding and date format differences are ignored. Rows
    without an id are excluded, and duplicate ids keep their first row.

    Requests that are identical in both exports are detected using 120 bits of their SHA-256 digest.
    Only the remaining requests are cleaned, shuffled and compared field by field.
    """
    candidates = stage(_candidate_id_hashes(old_export, new_export))
    old, new = F.col("old"), F.col("new")
    changed_fields = [
        F.when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    ]
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _requests(old_export, candidates, "old")
        .join(_requests(new_export, candidates, "new"), "request_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "request_id",
            change_type.alias("change_type"),
            F.when(change_type == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            old.status.alias("old_status"),
            new.status.alias("new_status"),
        )
    )


def _candidate_id_hashes(old_export: DataFrame, new_export: DataFrame) -> DataFrame:
    """Return the hashes of ids that appear in only one export or whose raw rows differ."""
    in_one_export = F.min("is_new") == F.max("is_new")
    digests_differ = (F.min("high") != F.max("high")) | (F.min("low") != F.max("low"))
    return (
        _hash_rows(old_export, is_new=False)
        .union(_hash_rows(new_export, is_new=True))
        .groupBy("_id_hash")
        .agg((in_one_export | digests_differ).alias("is_suspect"))
        .filter("is_suspect")
        .select("_id_hash")
    )


def _hash_rows(raw: DataFrame, is_new: bool) -> DataFrame:
    # Prefix the field lengths so that different rows never serialize to the same string.
    lengths = [
        F.coalesce(F.octet_length(field), F.lit(-1)).cast("string")
        for field in _HASHED_FIELDS
    ]
    digest = F.sha2(F.concat_ws(",", *lengths, *_HASHED_FIELDS), 256).alias("digest")
    digest_parts = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("long").alias(name)
        for name, start in (("high", 1), ("low", 16))
    ]
    hashed = derived_once(raw.select(_id_hash(), digest), "digest")
    return hashed.select("_id_hash", F.lit(is_new).alias("is_new"), *digest_parts)


def _id_hash() -> Column:
    return F.xxhash64(standardize_text(F.col("request_id"))).alias("_id_hash")


def _requests(raw: DataFrame, candidates: DataFrame, side: str) -> DataFrame:
    flagged = flag_matching_keys(
        raw.select("*", _id_hash()), candidates, "_id_hash", "_is_suspect"
    )
    cleaned = clean_reports(flagged.filter("_is_suspect"))
    states = cleaned.select(
        "request_id", "row_no", F.struct(_COMPARED_COLUMNS).alias(side)
    )
    states_with_id = filter_derived(states, F.isnotnull("request_id"))
    return first_per_key(states_with_id, ["request_id"], ["row_no"]).drop("row_no")
