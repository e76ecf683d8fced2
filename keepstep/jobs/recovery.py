"""Jobs that rebuild the final tables from landed batches after data loss or a bad pull."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from keepstep.functions.text import quote
from keepstep.functions.times import timestamp_literal
from keepstep.jobs.applying import Application, moved_backlog
from keepstep.model import tables
from keepstep.model.kinds import KINDS, get_value_types
from keepstep.model.vocabulary import ROW_KEY
from keepstep.operators.frames import with_columns, matching, without
from keepstep.operators.merges import find_state_differences
from keepstep.operators.records import case_by_kind
from keepstep.operators.timeline import Backlog, apply_backlog, get_final_rows
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Warehouse


def replay(warehouse: Warehouse, until: datetime, target: str) -> DataFrame:
    """Rebuild the final tables in the new warehouse `target` from the batches started before `until`.

    The live tables are neither read nor changed. Returns the rebuilt rows with `first_batch_id`.
    """
    target_warehouse = Warehouse.create(warehouse.spark, target)
    batches = views.read_ledger(warehouse).where(
        f"started_at < {timestamp_literal(until)}"
    )
    records = views.read_batch_records(warehouse, batches)
    backlog = Backlog.gather(
        records, batches, views.rules(warehouse), list(get_value_types(KINDS))
    )
    final_rows = materialize(
        get_final_rows(apply_backlog(views.read_final_rows(target_warehouse), backlog))
    )
    routed = with_columns(
        final_rows,
        target=case_by_kind({kind: quote(kind.final.name) for kind in KINDS}),
    )
    with target_warehouse.commit() as commit:
        commit.route(
            [kind.final for kind in KINDS], routed, sort_by=["source_created_at"]
        )
    return final_rows


def roll_back(warehouse: Warehouse, batch_ids: DataFrame) -> DataFrame:
    """Roll back the given batches, preserving the effects of all others.

    Only the affected keys are rewritten, along with their versions, their delete history, and the
    audit rows and counters of later batches that processed them. Raw rows are retained for auditing,
    and `sync` will not reapply a rolled-back batch. Returns the rows whose state changed.
    """
    requested_batches = matching(views.read_ledger(warehouse), batch_ids, ["batch_id"])
    rollback_batches = with_columns(
        without(
            requested_batches,
            warehouse.read(tables.PROCESSED_BATCHES).where("is_undone"),
            ["batch_id"],
        ),
        is_undone="true",
        applied_in="bigint(NULL)",
        applied_at="timestamp(NULL)",
        portion_count="bigint(NULL)",
        first_landed_at="timestamp(NULL)",
    )
    backlog = moved_backlog(warehouse, rollback_batches, KINDS)
    batches_with_reasons = with_columns(
        backlog.batches, skip_reason="IF(is_undone, 'undone', skip_reason)"
    )
    application = Application(
        warehouse, replace(backlog, batches=batches_with_reasons), KINDS
    )
    if application.rewind and not application.rewind.sealed_keys.isEmpty():
        raise ValueError(
            "change events or other jobs have since changed rows of these batches, and that would be lost"
        )
    previous_rows = views.read_final_rows(warehouse)
    with warehouse.commit() as commit:
        application.write(commit)
    rewind = application.rewind
    previous_rows = (
        matching(previous_rows.where(rewind.sieve), rewind.keys, ROW_KEY)
        if rewind
        else previous_rows.limit(0)
    )
    return find_state_differences(
        previous_rows, get_final_rows(application.timeline), KINDS
    )
