"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries summary finds candidate frequent digests, and an exact count verifies them. The doc_id to
keep for each is broadcast, so rows in the largest groups are resolved map-side. Only the remaining
digests are shuffled.

Texts are compared by SHA-256 digest, and null is treated as empty text. Each duplicate group keeps its
largest doc_id, with null ids ranked last. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from keepstep.llm.documents import TEXT_DIGEST
from keepstep.llm.storage import materialize, stores_result
from keepstep.operators.frames import aggregate, first_per_key

MAX_COUNTERS = 4096

_GROUP_AGGREGATES = {"keep_id": "max(doc_id)", "group_size": "count(*)"}
_SUMMARY_SCHEMA = pa.schema({"digest": pa.binary(), "seen": pa.int64()})


def mark_duplicates(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and the text digest for each input row.

    Identical rows each count towards group_size. All copies of the retained row are marked as kept,
    since they are indistinguishable.
    """
    digests = _compute_digests(documents)
    joined = digests.join(broadcast(heavy_hitters(digests, counters)), "digest", "left")
    infrequent = joined.where("group_size IS NULL").select("digest", "doc_id")
    marked = joined.where("group_size IS NOT NULL").unionByName(
        infrequent.join(
            aggregate(infrequent, ["digest"], **_GROUP_AGGREGATES), "digest"
        )
    )
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_duplicates(documents: DataFrame, counters: int = MAX_COUNTERS) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns. Identical rows are also deduplicated."""
    frequent = broadcast(heavy_hitters(_compute_digests(documents), counters))
    hashed_documents = documents.selectExpr(
        "doc_id", f"{TEXT_DIGEST} AS digest", "struct(*) AS document"
    )
    candidates = hashed_documents.join(frequent, "digest", "left").where(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    return first_per_key(candidates, ["digest"], "doc_id DESC NULLS LAST").select(
        "document.*"
    )


@stores_result
def heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return keep_id and exact group_size for up to `counters` digests, each in over 1 / (counters + 1) of the rows."""
    summaries = digests.select("digest").mapInArrow(
        partial(_misra_gries, counters), "digest binary, seen long"
    )
    candidates = (
        aggregate(summaries, ["digest"], seen="sum(seen)")
        .orderBy(desc("seen"), "digest")
        .limit(counters)
    )
    exact_counts = aggregate(
        digests.join(broadcast(candidates), "digest", "left_semi"),
        ["digest"],
        **_GROUP_AGGREGATES,
    )
    return exact_counts.where(
        col("group_size") > max(1, digests.count() // (counters + 1))
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    return materialize(documents.selectExpr("doc_id", f"{TEXT_DIGEST} AS digest"))


def _misra_gries(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise one partition. After each batch, decrement all counts until at most `counters` remain positive."""
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(batch.num_rows, np.int64)], schema=_SUMMARY_SCHEMA
        )
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("digest", use_threads=False)
            .aggregate([("seen", "sum")])
        )
        counts = merged["seen_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], counts], schema=_SUMMARY_SCHEMA).filter(
            counts > 0
        )
    yield from summary.to_batches()
