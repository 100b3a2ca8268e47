"""Jobs that publish the output of a single preparation step with its data quality metrics."""

import logging

from pyspark.sql import DataFrame

from curbstar.preparation.cleaning import clean_reports
from curbstar.preparation.imputation import impute_zip, index_layer, zip_completeness
from curbstar.quality.profile import column_sparsity, drop_sparse_columns
from curbstar.sources.releases import Release, ReleaseFolder

log = logging.getLogger(__name__)


def publish_zip_codes(raw: DataFrame, boundaries: DataFrame, folder: str) -> Release:
    """Publish reported and imputed ZIP codes as ``zip_codes``, with ``completeness`` metrics."""
    imputed = impute_zip(clean_reports(raw), index_layer(boundaries, "zip"))
    with ReleaseFolder(raw.sparkSession, folder).publish() as draft:
        draft.write(
            "zip_codes",
            imputed.select("row_no", "request_id", "zip_code", "zip_source"),
        )
        draft.write("completeness", zip_completeness(draft.read("zip_codes")))
    log.info("ZIP completeness: %s", draft.read("completeness").first().asDict())
    return draft


def publish_without_sparse_columns(
    raw: DataFrame, folder: str, threshold: float = 0.75
) -> Release:
    """Publish per-column ``sparsity`` metrics and the ``reports`` with sparse columns dropped."""
    with ReleaseFolder(raw.sparkSession, folder).publish() as draft:
        draft.write("sparsity", column_sparsity(raw, threshold=threshold))
        draft.write("reports", drop_sparse_columns(raw, draft.read("sparsity")))
    return draft
