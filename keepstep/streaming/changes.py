"""Streaming jobs over change events: latest state per key, and confirmation against pulled records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepstep.model import tables
from keepstep.model.kinds import GAME
from keepstep.operators import changes
from keepstep.operators.frames import matching, union_all
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Commit, Warehouse
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, start


def track_state(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain the latest state per key. Tombstones never expire, so arbitrarily late events are handled."""
    events_df = warehouse.read_stream(tables.CHANGE_EVENTS, pace.max_files)

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        commit.upsert(tables.CHANGE_STATE, updates_df)

    state_df = changes.get_latest_state(changes.filter_valid_events(events_df))
    return start(warehouse, "change_state", state_df, write_batch, pace, stateful=True)


def quarantine_events(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Deduplicate and quarantine the invalid events that `track_state` skips."""
    events_df = warehouse.read_stream(tables.CHANGE_EVENTS, pace.max_files)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.insert_new(
            tables.CHANGE_QUARANTINE, changes.deduplicate_events(batch_df)
        )

    rejected_df = changes.validate_events(events_df).where("reason_code IS NOT NULL")
    return start(warehouse, "change_quarantine", rejected_df, write_batch, pace)


def confirm_changes(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Track which insert and update events are confirmed by pulled records, and when.

    Both inputs feed one query, so they resume from the same checkpoint. When either has new data for a key,
    that key is re-evaluated against its full history. A stream-stream join would pair every event of a key
    with every record, and would delay emitting the latest unconfirmed events.
    """
    events_df = changes.filter_valid_events(
        warehouse.read_stream(tables.CHANGE_EVENTS, pace.max_files)
    )
    upserts_df = events_df.where("op <> 'delete'").select(
        "log_seq", "business_key", "event_time"
    )
    lines_df = views.filter_by_kinds(
        warehouse.read_stream(tables.LANDING_LINES, pace.max_files), [GAME]
    )

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        new_lines_df = batch_df.where("log_seq IS NULL").select(lines_df.columns)
        records_df = views.parse_lines(warehouse, new_lines_df, [GAME])
        incoming_df = materialize(
            union_all(
                records_df.where("is_valid").select(tables.CONFIRMING_RECORDS.columns),
                batch_df.where("log_seq IS NOT NULL").select(upserts_df.columns),
            ).distinct()
        )

        def union_with_history(new_df: DataFrame, table: tables.Table) -> DataFrame:
            if not warehouse.has(table):
                return new_df
            history_df = matching(warehouse.read(table), incoming_df, ["business_key"])
            return new_df.unionByName(history_df.select(new_df.columns)).distinct()

        new_records_df = incoming_df.where("log_seq IS NULL").select(
            tables.CONFIRMING_RECORDS.columns
        )
        new_upserts_df = incoming_df.where("log_seq IS NOT NULL").select(
            upserts_df.columns
        )
        commit.append(tables.CONFIRMING_RECORDS, new_records_df)
        confirmations_df = changes.confirm_events(
            union_with_history(new_upserts_df, tables.CONFIRMATIONS),
            union_with_history(new_records_df, tables.CONFIRMING_RECORDS),
        )
        commit.upsert(tables.CONFIRMATIONS, confirmations_df)

    return start(
        warehouse, "confirm_changes", union_all(upserts_df, lines_df), write_batch, pace
    )
