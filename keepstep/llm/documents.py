"""Conventions for document tables. Operators select only the columns they need, which avoids name collisions."""

from pyspark.sql import DataFrame

# Represents a null doc_id where ids are non-nullable integers. Sorts after every real id.
NULL_ID_SENTINEL = 2**63 - 1

ORDERED_ID = f"coalesce(CAST(doc_id AS bigint), {NULL_ID_SENTINEL})"
TEXT_BYTES = "CAST(coalesce(text, '') AS binary)"
TEXT_DIGEST = f"unhex(sha2({TEXT_BYTES}, 256))"


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `documents` with `rejected` on doc_id, preserving all columns. Rows with a null doc_id are kept."""
    keyed_documents = documents.selectExpr("doc_id", "struct(*) AS document")
    return keyed_documents.join(
        rejected.select("doc_id"), "doc_id", "left_anti"
    ).select("document.*")
