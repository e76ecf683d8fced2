"""Queue worker: load and stage the files referenced by messages, then acknowledge the messages."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepstep.jobs.staging import (
    get_staging_tables,
    filter_new_lines,
    write_raw,
    write_staged,
)
from keepstep.model import tables
from keepstep.operators import arrivals
from keepstep.operators.frames import aggregate, with_columns, matching
from keepstep.operators.records import (
    apply_layouts,
    extract_distinct_payloads,
    extract_payloads,
)
from keepstep.sources import landing, views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Commit, Warehouse
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, start

logger = logging.getLogger(__name__)


def process_messages(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW, landing_root: str | None = None
) -> StreamingQuery:
    """Start a streaming query that processes queue deliveries.

    A message is validated using the body of its first delivery, and revalidated on each redelivery
    because a missing file or adapter may have become available. Failed messages go to a dead-letter table.
    Files are read from `landing_root` if it is set, otherwise from the landed-lines table.
    """
    deliveries = warehouse.read_stream(tables.QUEUE_DELIVERIES, pace.max_files)
    messages = aggregate(
        deliveries, ["message_id"], first="min(struct(received_at, delivery_id, body))"
    ).select("message_id", "first.received_at", "first.body")
    process_batch = partial(_process_messages, landing_root=landing_root)
    return start(warehouse, "worker", messages, process_batch, pace, stateful=True)


def _process_messages(
    commit: Commit, messages: DataFrame, landing_root: str | None
) -> None:
    warehouse = commit.warehouse
    entries = materialize(arrivals.parse_message_entries(messages).drop("body"))
    files = materialize(
        arrivals.locate_files(
            entries,
            warehouse.read(tables.LANDING_OBJECTS),
            views.read_ledger(warehouse),
        )
    )
    files, lines = (
        _read_files(files, landing_root)
        if landing_root
        else (files, _lookup_payloads(warehouse, files))
    )
    records = materialize(
        apply_layouts(lines, views.config(warehouse), warehouse.layouts).drop(
            "line_text"
        )
    )
    validated_files = arrivals.validate_file_contents(
        files, records, views.read_adapters(warehouse)
    )
    load_statuses = materialize(arrivals.with_load_status(entries, validated_files))

    accepted_records = matching(
        records, load_statuses.where("is_loaded"), ["object_id"]
    )
    write_raw(commit, with_columns(accepted_records, line_text="payload"))
    write_staged(
        commit, filter_new_lines(warehouse, accepted_records, get_staging_tables())
    )
    outcomes = materialize(arrivals.message_outcomes(load_statuses))
    commit.wait()

    commit.upsert(tables.MESSAGE_OUTCOMES, outcomes)
    commit.delete(
        tables.DEAD_LETTER_MESSAGES, outcomes.where("acknowledged").select("message_id")
    )
    failed_messages = messages.join(outcomes.where("NOT acknowledged"), "message_id")
    commit.upsert(tables.DEAD_LETTER_MESSAGES, failed_messages)
    _log_errors(commit.number, outcomes)


def _read_files(files: DataFrame, landing_root: str) -> tuple[DataFrame, DataFrame]:
    """Return the files, with an error on any that cannot be fully read, and the payloads of the readable ones."""
    valid_files = files.where("file_error IS NULL")
    lines, record_counts = landing.read_files(valid_files, landing_root)
    checked_files = with_columns(
        files.join(record_counts, "object_id", "left"),
        file_error="coalesce(file_error, IF(record_count IS NULL, 'unreadable_file', NULL))",
    ).drop("record_count")
    return checked_files, extract_payloads(lines.join(valid_files, "object_id"))


def _lookup_payloads(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Look up the files' payloads in the landed-lines table. The id range filter enables data skipping."""
    valid_files = files.where("file_error IS NULL")
    min_id, max_id = valid_files.selectExpr(
        "coalesce(min(object_id), 1)", "coalesce(max(object_id), 0)"
    ).first()
    lines_in_range = views.lines(warehouse).where(
        f"object_id BETWEEN {min_id} AND {max_id}"
    )
    return extract_distinct_payloads(
        matching(lines_in_range, valid_files, ["object_id"])
    )


def _log_errors(commit_number: int, outcomes: DataFrame) -> None:
    """Log one summary line per error code. Bodies and payloads contain PII and are never logged."""
    summary = aggregate(
        outcomes,
        ["error_code"],
        messages="count(*)",
        files="sum(files_loaded)",
        records="sum(records_loaded)",
        first_message_id="min(message_id)",
    )
    for row in summary.collect():
        details = " ".join(f"{name}={value}" for name, value in row.asDict().items())
        logger.log(
            logging.WARNING if row.error_code else logging.INFO,
            "commit=%d %s",
            commit_number,
            details,
        )
