"""Jobs that merge CDC events into the final game table, on their own or together with API batches."""

from pyspark.sql import DataFrame

from keepstep.functions.batches import IS_SNAPSHOT
from keepstep.jobs.applying import Application, write_sealed
from keepstep.jobs.pending import PendingBatches
from keepstep.model import tables
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import CDC_DELETE_REASON, ROW_KEY, ROW_TIMESTAMP_COLUMNS
from keepstep.operators import changes, interleave
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    flag_matches,
    matching,
    union_all,
    without,
)
from keepstep.operators.history import delete_history
from keepstep.operators.scopes import get_delete_eligible_snapshots
from keepstep.operators.sieve import filter_by_keys
from keepstep.operators.timeline import Backlog
from keepstep.sources import views
from keepstep.sources.scratch import frees_scratch, materialize
from keepstep.sources.warehouse import Commit, Warehouse

_DELETED_BY = "coalesce(batch_id, concat('event-', log_seq))"


@frees_scratch
def apply_changes(warehouse: Warehouse) -> None:
    """Validate new CDC events and merge them into the final game table.

    Each key's previous events are replayed with its new ones. The replay is idempotent and ensures
    that a late-arriving event is applied in order, so it cannot reactivate a row deleted later.
    """
    prior_events = warehouse.read(tables.STAGED_CHANGES)
    with warehouse.commit() as commit:
        new_events, invalid_events = _ingest_events(commit)
        events = new_events
        if warehouse.has(tables.STAGED_CHANGES):
            events = union_all(
                new_events,
                _get_events_to_replay(
                    warehouse, matching(prior_events, new_events, ["business_key"])
                ),
            )
        applied_events = materialize(
            changes.apply_events(warehouse.read(GAME.final), events)
        )

        deletes = delete_history(
            with_columns(applied_events, batch_id="string(NULL)"), GAME, _DELETED_BY
        )
        commit.insert_new(GAME.delete_history, deletes)
        commit.wait()
        write_sealed(commit, GAME, changes.get_rows_changed_by_events(applied_events))
        new_outcomes = with_columns(
            without(applied_events, prior_events, ["log_seq"]), origin="'cdc'"
        )
        _write_audit(commit, new_outcomes, invalid_events)


@frees_scratch
def sync_with_changes(warehouse: Warehouse) -> None:
    """Apply pending game batches and new CDC events together in arrival order.

    The two inputs are interleaved only for keys that have an event or were deleted by one. All other
    keys are processed as in `sync`. Late-arriving records from earlier batches are applied first.
    """
    pending = PendingBatches(warehouse, views.read_ledger(warehouse, [GAME]))
    backlog = pending.backlog(list(GAME.values), pending.stage())
    if pending.has_reopened():
        _reapply_reopened_batches(warehouse, backlog.where("is_reopened"))
    backlog = backlog.where("NOT is_reopened")
    with warehouse.commit() as commit:
        events, invalid_events = _ingest_events(commit)
        existing_rows = views.read_final_rows(warehouse, [GAME])
        cdc_deleted_rows = matching(
            existing_rows.where(f"source_delete_reason = '{CDC_DELETE_REASON}'"),
            backlog.sightings,
            ROW_KEY,
        )
        cdc_keys = materialize(
            events.select(*ROW_KEY).union(cdc_deleted_rows.select(*ROW_KEY)).distinct()
        )
        application = Application(warehouse, backlog, [GAME], spared=cdc_keys)
        application.write_history(commit)
        interleaved = interleave.apply_batches_and_events(
            filter_by_keys(existing_rows, cdc_keys), backlog.of(cdc_keys), events
        )
        interleaved = materialize(interleaved.where("origin IS NOT NULL"))

        commit.append(
            GAME.delete_history, delete_history(interleaved, GAME, _DELETED_BY)
        )
        commit.append(tables.KEY_OUTCOMES, interleaved.where("origin = 'api'"))
        commit.wait()
        application.write_rows(commit)
        write_sealed(commit, GAME, interleaved.where("is_last"))
        _write_audit(
            commit,
            interleaved,
            invalid_events,
            *_get_batch_audit_rows(application.outcomes, application.batches),
        )
        commit.wait()
        application.write_marks(commit)


def _reapply_reopened_batches(warehouse: Warehouse, backlog: Backlog) -> None:
    """Reapply reopened batches at their original positions and reverse the audit counts of superseded outcomes."""
    application = Application(warehouse, backlog, [GAME])
    audited_batches = matching(
        warehouse.read(tables.PROCESSED_BATCHES), application.batches, ["batch_id"]
    )
    superseded_outcomes = matching(
        warehouse.read(tables.KEY_OUTCOMES),
        application.revised_steps,
        tables.KEY_OUTCOMES.key,
    )
    with warehouse.commit() as commit:
        application.write_history(commit)
        commit.wait()
        application.write_rows(commit)
        _write_audit(
            commit,
            *_get_batch_audit_rows(application.outcomes, application.batches),
            *_get_batch_audit_rows(superseded_outcomes, audited_batches, sign=-1),
        )
        commit.wait()
        application.write_marks(commit)


def compare_with_snapshots(warehouse: Warehouse) -> DataFrame:
    """Record keys where CDC events and delete-eligible snapshots disagree, and return counts per snapshot."""
    events = materialize(
        changes.filter_valid_events(
            changes.deduplicate_events(warehouse.read(tables.CHANGE_EVENTS))
        )
    )
    batches = matching(
        views.read_ledger(warehouse, [GAME]).where(IS_SNAPSHOT), events, ["brand_key"]
    )
    backlog = Backlog.gather(
        views.read_batch_records(warehouse, batches),
        batches,
        views.rules(warehouse),
        [*ROW_TIMESTAMP_COLUMNS, "bet_amount", "payout_amount"],
    )
    snapshots = get_delete_eligible_snapshots(backlog.batches, "batch_id", "started_at")
    existing_rows = views.read_final_rows(warehouse, [GAME])
    applied_events = materialize(changes.apply_events(existing_rows, events))
    comparison = materialize(
        changes.compare_with_snapshots(
            existing_rows, applied_events, snapshots, backlog.sightings
        )
    )
    with warehouse.commit() as commit:
        commit.replace(tables.DISAGREEMENTS, comparison.where("verdict <> 'agree'"))
    return changes.count_verdicts(comparison, snapshots)


def _get_events_to_replay(warehouse: Warehouse, prior_events: DataFrame) -> DataFrame:
    """Return prior events, excluding upserts that would reactivate rows since deleted by a snapshot."""
    snapshot_deleted_rows = warehouse.read(GAME.final).where(
        "is_source_deleted AND source_deleted_batch_id IS NOT NULL"
    )
    flagged_events = flag_matches(
        changes.validate_events(prior_events),
        snapshot_deleted_rows,
        ["business_key"],
        "is_gone",
    )
    return flagged_events.where("op = 'delete' OR NOT is_gone")


def _ingest_events(commit: Commit) -> tuple[DataFrame, DataFrame]:
    """Write new events to the raw table, then stage or quarantine them. Return the valid and invalid events."""
    warehouse = commit.warehouse
    source_events = warehouse.read(tables.CHANGE_EVENTS)
    ingested_events = warehouse.read(tables.RAW_CHANGES)
    new_events = materialize(
        changes.deduplicate_events(without(source_events, ingested_events, ["log_seq"]))
    )
    validated = changes.validate_events(new_events)
    valid_events = validated.where("reason_code IS NULL")
    invalid_events = validated.where("reason_code IS NOT NULL")
    commit.append(tables.RAW_CHANGES, new_events)
    commit.append(tables.STAGED_CHANGES, valid_events)
    commit.insert_new(tables.CHANGE_QUARANTINE, invalid_events)
    return valid_events, with_columns(
        invalid_events, origin="'cdc'", outcome="'quarantined'"
    )


def _get_batch_audit_rows(
    outcomes: DataFrame, batches: DataFrame, sign: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return weighted audit rows for the batches' outcomes and quarantined records."""
    quarantined = with_columns(
        batches,
        origin="'api'",
        outcome="'quarantined'",
        weight=f"{sign} * (raw_count - staging_count)",
    )
    return with_columns(outcomes, origin="'api'", weight=f"{sign}L"), quarantined


def _write_audit(commit: Commit, *outcomes: DataFrame) -> None:
    """Append row counts by `origin` and `outcome` to the audit table, summing `weight` (default: 1)."""
    weighted_dfs = (
        df if "weight" in df.columns else with_columns(df, weight="1L")
        for df in outcomes
    )
    audit_rows = union_all(
        *(df.select("origin", "outcome", "weight") for df in weighted_dfs)
    )
    counts = aggregate(
        audit_rows, ["origin", "outcome"], row_count="sum(weight)"
    ).where("row_count <> 0")
    commit.append(
        tables.INPUT_AUDIT, with_columns(counts, commit_number=str(commit.number))
    )
