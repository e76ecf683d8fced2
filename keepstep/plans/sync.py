"""Queries that apply pulled batches to the final tables and report the resulting change history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.batches import IS_ABORTED, IS_LANDED, IS_SNAPSHOT
from keepstep.functions.text import fold, quote
from keepstep.functions.times import timestamp_literal
from keepstep.jobs import merges, recovery, reports, staging
from keepstep.jobs import sync as jobs
from keepstep.jobs.pending import preview_pending_batches
from keepstep.model import tables
from keepstep.model.kinds import (
    GAME,
    KINDS,
    PLAYER,
    WALLET,
    RecordKind,
    get_value_types,
)
from keepstep.model.vocabulary import (
    DELETE_FIELDS,
    FEED_KEY,
    REACTIVATION_FIELDS,
    ROW_KEY,
    ROW_TIMESTAMP_COLUMNS,
)
from keepstep.operators import files, history
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    matching,
    union_all,
    without,
)
from keepstep.operators.ordering import top_n
from keepstep.operators.records import main_amount
from keepstep.plans.period import RECOVERY_POINT, RUN_CUTS
from keepstep.plans.staging import PLAIN_GAME_LAYOUT
from keepstep.sources import views
from keepstep.sources.scratch import materialize, scratch_path
from keepstep.sources.warehouse import Warehouse


def sync_game_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending deletes, upserts and reactivations and return the final game table."""
    final = _sync_and_read_final(spark, folder, GAME)
    return final.selectExpr("business_key", "* EXCEPT (business_key, player_id)")


def sync_wallet_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending batches and return the final wallet table. Deposit batches never delete withdrawals."""
    final = _sync_and_read_final(spark, folder, WALLET)
    return final.selectExpr("source_entity", "* EXCEPT (source_entity, id, player_id)")


def sync_players(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all pending batches and return the final player table."""
    return _sync_and_read_final(spark, folder, PLAYER).drop("id")


def sync_in_several_runs(
    spark: SparkSession, folder: str, cutoffs: Sequence[datetime] = RUN_CUTS
) -> DataFrame:
    """Simulate incremental loading with one sync per cutoff plus a final sync, and return all final tables.

    Each run sees the lines read before its cutoff, and the final run sees all lines. Before the final run, game
    feeds without an adapter fall back to the plain layout and their quarantined records are reprocessed.
    `first_run` is the run that first inserted a key, or 0 if the key already existed.
    """
    source = Warehouse(spark, folder)
    warehouse = source.branch()
    unread_lines = source.read(tables.LANDING_LINES)
    file_reads = source.read(tables.FILE_READS)
    snapshots = [with_columns(views.read_final_rows(warehouse), run="0")]
    for run, cutoff in enumerate([*cutoffs, None], start=1):
        with warehouse.commit() as commit:
            write = commit.replace if run == 1 else commit.append
            write(
                tables.LANDING_LINES,
                (
                    files.filter_lines_read_before(
                        unread_lines, file_reads, timestamp_literal(cutoff)
                    )
                    if cutoff
                    else unread_lines
                ),
            )
        if cutoff:
            unread_lines = files.filter_lines_read_before(
                unread_lines, file_reads, timestamp_literal(cutoff), "left_anti"
            )
        else:
            warehouse = warehouse.with_layouts(PLAIN_GAME_LAYOUT.as_fallback())
            staging.reprocess_quarantine(warehouse)
        jobs.sync(warehouse)
        snapshots.append(with_columns(views.read_final_rows(warehouse), run=str(run)))
    first_runs = aggregate(union_all(*snapshots), ROW_KEY, first_run="min(run)")
    return (
        views.read_final_rows(warehouse)
        .join(first_runs, list(ROW_KEY))
        .selectExpr(
            "source_entity",
            "business_key",
            "brand_key",
            "player_username",
            f"{main_amount()} AS amount",
            *ROW_TIMESTAMP_COLUMNS,
            "is_source_deleted",
            *DELETE_FIELDS,
            *REACTIVATION_FIELDS,
            "first_run",
        )
    )


def bulk_upsert_game_tx(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all game records in one step, without deletes. Return each key's outcome and new values."""
    merged = merges.bulk_upsert(Warehouse(spark, folder).branch(), GAME)
    return merged.select("business_key", "outcome", *GAME.values)


def write_delete_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sync game records and return the before-image of every row deleted by a snapshot."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.sync(warehouse, [GAME])
    return warehouse.read(GAME.delete_history).selectExpr(
        "batch_id",
        "business_key",
        "deleted_detected_at",
        "brand_key",
        *GAME.key_parts,
        "player_username",
        "bet_amount",
        "payout_amount",
        "source_created_at AS creation_date",
        "delete_reason",
        "delete_method",
        "old_row",
    )


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each game row with its validity period (SCD Type 2)."""
    warehouse = Warehouse(spark, folder).branch()
    initial_rows = views.read_final_rows(warehouse, [GAME])
    jobs.sync(warehouse, [GAME])
    return history.get_all_versions(
        warehouse.read(GAME.versions), initial_rows, GAME
    ).select(
        "business_key",
        "version",
        "change_type",
        "batch_id",
        "valid_from",
        "valid_to",
        "is_current",
        "bet_amount",
        "payout_amount",
        *ROW_TIMESTAMP_COLUMNS,
        "is_source_deleted",
    )


def audit_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed batch's checked, deleted and reactivated row counts, or why reconciliation was skipped."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.audit_pending(warehouse)
    detail_columns = (
        "run_type",
        "comparison_scope",
        "started_at",
        "completed_at",
        "error_message",
        "is_preview",
    )
    return warehouse.read(tables.DELETE_AUDIT).drop(*detail_columns)


def count_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger's record counts by outcome for each batch."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.count_pending(warehouse)
    return views.read_ledger(warehouse).select(
        "batch_id", *tables.parse_column_types(tables.BATCH_COUNTERS_SCHEMA)
    )


def find_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the soft-deleted rows that pending batches reactivate, each with the delete it reverses."""
    warehouse = Warehouse(spark, folder)
    _, timeline = preview_pending_batches(
        warehouse, views.read_ledger(warehouse), list(get_value_types(KINDS))
    )
    return history.reactivations(timeline)


def latest_delete_audits(
    spark: SparkSession, folder: str, limit: int = 20
) -> DataFrame:
    """Return the latest snapshot reconciliation audits, showing why deletes were applied or skipped."""
    warehouse = Warehouse(spark, folder)
    newest_first = "started_at DESC, batch_id DESC"
    ledger = with_columns(views.read_ledger(warehouse), brand=fold("brand_key"))
    latest_snapshots = materialize(
        top_n(ledger.where(f"{IS_LANDED} AND {IS_SNAPSHOT}"), limit, newest_first)
    )
    # Only batches that can share business keys with these snapshots affect their audits.
    related_batches = matching(ledger, latest_snapshots, ["brand", "source_entity"])
    persisted = warehouse.read(tables.DELETE_AUDIT)
    audits = union_all(
        persisted,
        without(
            jobs.preview_audit(warehouse, related_batches), persisted, ["batch_id"]
        ),
    )
    return audits.join(
        latest_snapshots.select("batch_id", "position"), "batch_id"
    ).select(
        "batch_id",
        "position",
        *FEED_KEY,
        "started_at",
        "status",
        "skip_reason",
        "final_rows_checked",
        "source_rows_in_batch",
        "rows_marked_deleted",
        "rows_reactivated",
    )


def latest_deletes(
    spark: SparkSession, folder: str, limit: int = 20, batch_id: str | None = None
) -> DataFrame:
    """Return the latest game deletes, including pending ones, optionally filtered by `batch_id`."""
    warehouse = Warehouse(spark, folder)
    _, timeline = preview_pending_batches(
        warehouse,
        views.read_ledger(warehouse, [GAME]),
        [*GAME.key_parts, *ROW_TIMESTAMP_COLUMNS],
        [GAME],
    )
    columns = [
        "batch_id",
        "business_key",
        "brand_key",
        *GAME.key_parts,
        "source_created_at",
    ]
    persisted = warehouse.read(GAME.delete_history).select(
        *columns, "delete_reason", "deleted_detected_at"
    )
    pending = timeline.where("outcome = 'delete'").select(
        *columns, "source_delete_reason", "source_deleted_at"
    )
    deletes = persisted.union(pending).withColumnRenamed(
        "source_created_at", "creation_date"
    )
    if batch_id is not None:
        deletes = deletes.where(f"batch_id = {quote(batch_id)}")
    return top_n(
        deletes, limit, "deleted_detected_at DESC, batch_id DESC, business_key"
    ).selectExpr(
        "batch_id",
        "business_key",
        "position",
        "* EXCEPT (batch_id, business_key, position)",
    )


def restate_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each brand's daily bet and payout totals before and after applying the pending batches."""
    warehouse = Warehouse(spark, folder).branch()
    reports.restate_daily_totals(warehouse)
    return warehouse.read(tables.DAILY_TOTALS)


def replay_to_point_in_time(
    spark: SparkSession, folder: str, until: datetime = RECOVERY_POINT
) -> DataFrame:
    """Rebuild all final tables using only the batches that started before `until`."""
    return recovery.replay(
        Warehouse(spark, folder), until, scratch_path(spark)
    ).selectExpr(
        "source_entity",
        "business_key",
        f"{main_amount()} AS amount",
        *ROW_TIMESTAMP_COLUMNS,
        "first_batch_id",
        "is_source_deleted",
        "source_deleted_batch_id",
    )


def rollback_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full sync, roll back failed and cancelled batches, and return the rows changed by the rollback."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.sync(warehouse)
    return recovery.roll_back(warehouse, views.read_ledger(warehouse).where(IS_ABORTED))


def _sync_and_read_final(
    spark: SparkSession, folder: str, kind: RecordKind
) -> DataFrame:
    warehouse = Warehouse(spark, folder).branch()
    jobs.sync(warehouse, [kind])
    return warehouse.read(kind.final)
