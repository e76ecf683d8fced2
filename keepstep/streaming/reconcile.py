"""Keep the final game table in sync as batches arrive, file by file and in any order.

Lines are staged on arrival, but a batch is applied only once it is complete: when it reaches the record
count in the ledger, or when the caller declares that the input has ended. Elapsed time never implies
completeness. Batches are applied in arrival order, and one that is superseded by a later pull neither
deletes nor reactivates records.

A late-arriving batch is inserted at its correct position by rolling back only the keys it affects. The
final table is therefore independent of micro-batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepstep.jobs.applying import Application, failure_audited, moved_backlog
from keepstep.jobs.staging import get_staging_tables, filter_new_lines, write_staged
from keepstep.model import tables
from keepstep.model.kinds import GAME
from keepstep.operators.frames import aggregate, with_columns, without
from keepstep.operators.selection import exclude_batches
from keepstep.sources import views
from keepstep.sources.scratch import frees_scratch, materialize
from keepstep.sources.warehouse import Commit, Warehouse
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, await_queries, start


def reconcile_arrivals(warehouse: Warehouse, pace: Pace) -> StreamingQuery:
    """Start the reconciliation stream, applying newly complete batches after each micro-batch."""
    lines_df = warehouse.read_stream(tables.LANDING_LINES, pace.max_files)
    return start(
        warehouse,
        "reconcile",
        lines_df,
        _ingest_lines,
        pace,
        afterwards=lambda: apply_arrived(warehouse),
    )


def reconcile(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW, *, input_ended: bool = False
) -> None:
    """Run the stream. With `input_ended`, batches still pending when it stops are treated as complete."""
    await_queries(reconcile_arrivals(warehouse, pace))
    apply_arrived(warehouse, input_ended=input_ended)


@frees_scratch
def apply_arrived(warehouse: Warehouse, *, input_ended: bool = False) -> None:
    """Apply the pending batches that are complete. On failure, they remain pending for the next attempt."""
    pending_df = warehouse.read(tables.ARRIVED_BATCHES).where("is_waiting")
    batches_df = views.read_ledger(warehouse, [GAME]).join(pending_df, "batch_id")
    if not input_ended:
        staged_df = views.read_staged_records(
            warehouse, views.get_earliest_landing_literal(batches_df)
        )
        counts_df = batches_df.join(
            aggregate(staged_df, ["batch_id"], staged="count(*)"), "batch_id", "left"
        )
        batches_df = counts_df.where("coalesce(staged, 0) >= api_record_count").drop(
            "staged"
        )
    batches_df = materialize(batches_df)
    if batches_df.isEmpty():
        return

    # Streamed batches are ordered only by arrival time, so assign them all to the latest run.
    processed_df = warehouse.read(tables.PROCESSED_BATCHES)
    run_number = (
        processed_df.selectExpr("max(applied_in)").first()[0] or warehouse.next_run()
    )
    scheduled_df = with_columns(
        batches_df,
        applied_in=str(run_number),
        applied_at="arrived_at",
        is_undone="false",
        portion_count="bigint(NULL)",
    )
    with failure_audited(
        warehouse, without(scheduled_df, processed_df, ["batch_id"])
    ), warehouse.commit() as commit:
        backlog = moved_backlog(
            warehouse, scheduled_df.drop("arrived_at", "is_waiting"), [GAME]
        )
        Application(warehouse, backlog, [GAME]).write(commit)
        commit.upsert(
            tables.ARRIVED_BATCHES, with_columns(batches_df, is_waiting="false")
        )


def _ingest_lines(commit: Commit, lines: DataFrame) -> None:
    """Stage the new lines, update their batches' arrival times, and mark those batches as pending."""
    warehouse = commit.warehouse
    # A file can land before its ledger row, so exclude only batches known to belong to other entities.
    other_batches_df = views.read_ledger(warehouse).where(
        f"source_entity <> '{GAME.entities[0]}'"
    )
    candidate_lines_df = exclude_batches(lines, other_batches_df)
    landing_times_df = aggregate(
        candidate_lines_df,
        ["batch_id"],
        earliest="min(landed_at)",
        latest="max(landed_at)",
    )
    arrivals_df = with_columns(
        landing_times_df.join(
            warehouse.read(tables.ARRIVED_BATCHES), "batch_id", "left"
        ),
        first_landed_at="least(first_landed_at, earliest)",
        arrived_at="greatest(arrived_at, latest)",
        is_waiting="true",
    )
    commit.upsert(tables.ARRIVED_BATCHES, arrivals_df)
    write_staged(
        commit,
        views.parse_lines(
            warehouse,
            filter_new_lines(warehouse, candidate_lines_df, get_staging_tables()),
        ),
    )
