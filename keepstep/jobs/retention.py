"""Retention for the raw layer."""

from datetime import datetime

from pyspark.sql import DataFrame

from keepstep.functions.text import first_matching_label
from keepstep.functions.times import timestamp_literal
from keepstep.jobs.staging import write_raw
from keepstep.model import tables
from keepstep.model.vocabulary import LINE_KEY
from keepstep.operators import arrivals
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    flag_matches,
    union_all,
    without,
)
from keepstep.operators.records import apply_layouts, extract_distinct_payloads
from keepstep.operators.selection import filter_by_batches
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Warehouse


def archive_raw(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Archive the raw rows of completed batches that landed before `cutoff`.

    A batch is retained in full if it is recent, missing from the ledger, not completed or has an invalid
    record. Replays also read the archive. A second commit removes rows from the live table, and only
    if they are already in the archive. Returns each batch with its size and its `keep_reason`.
    """
    with warehouse.commit() as commit:
        write_raw(commit, extract_distinct_payloads(views.lines(warehouse)))
    live_rows = warehouse.read(tables.RAW_EVENTS)
    retention_decisions = materialize(
        _evaluate_batch_retention(warehouse, live_rows, timestamp_literal(cutoff))
    )
    with warehouse.commit() as commit:
        commit.insert_new(
            tables.RAW_ARCHIVE,
            filter_by_batches(live_rows, retention_decisions.where("is_archived")),
        )
    with warehouse.commit() as commit:
        commit.replace(
            tables.RAW_EVENTS,
            without(live_rows, warehouse.read(tables.RAW_ARCHIVE), LINE_KEY),
        )
    return retention_decisions


def _evaluate_batch_retention(
    warehouse: Warehouse, live_rows: DataFrame, cutoff: str
) -> DataFrame:
    files = aggregate(
        views.lines(warehouse), ["batch_id", "object_id"], landed_at="max(landed_at)"
    )
    landing_stats = aggregate(
        files, ["batch_id"], last_landed_at="max(landed_at)", file_count="count(*)"
    )
    ledger = views.read_ledger(warehouse)
    ledger_updates = arrivals.roll_ledger(
        ledger, arrivals.attempts(warehouse.read(tables.QUEUE_DELIVERIES))
    )
    statuses = ledger.join(
        ledger_updates.selectExpr("batch_id", "status AS rolled"), "batch_id", "left"
    ).selectExpr("batch_id", "coalesce(rolled, status) AS status")
    keep_reasons = {
        "recent": f"last_landed_at >= {cutoff}",
        "unknown_batch": "status IS NULL",
        "not_completed": "status <> 'completed'",
    }
    classified_batches = materialize(
        with_columns(
            landing_stats.join(statuses, "batch_id", "left"),
            keep_reason=first_matching_label(keep_reasons),
        )
    )

    # Parse only the batches that are otherwise eligible for archiving.
    candidate_rows = with_columns(
        filter_by_batches(live_rows, classified_batches.where("keep_reason IS NULL")),
        line_text="payload",
    )
    records = apply_layouts(candidate_rows, views.config(warehouse), warehouse.layouts)
    invalid_batches = aggregate(
        records, ["batch_id"], is_clean="bool_and(is_valid)"
    ).where("NOT is_clean")
    # Avoid double counting: a run interrupted between commits leaves rows in both tables.
    archived_rows = warehouse.read(tables.RAW_ARCHIVE)
    batch_sizes = aggregate(
        union_all(without(live_rows, archived_rows, LINE_KEY), archived_rows),
        ["batch_id"],
        record_count="count(*)",
        payload_bytes="sum(octet_length(payload))",
    )
    retention_decisions = with_columns(
        flag_matches(
            classified_batches, invalid_batches, ["batch_id"], "is_flawed"
        ).join(batch_sizes, "batch_id", "left"),
        keep_reason="coalesce(keep_reason, IF(is_flawed, 'quarantined', NULL))",
    )
    return retention_decisions.fillna(0, ["record_count", "payload_bytes"]).selectExpr(
        *landing_stats.columns,
        "record_count",
        "payload_bytes",
        "keep_reason IS NULL AS is_archived",
        "keep_reason",
    )
