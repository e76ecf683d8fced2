"""Jobs that turn landed lines into raw rows, typed staging rows and quarantine entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.text import is_in, quote
from keepstep.functions.times import timestamp_literal
from keepstep.model import tables
from keepstep.model.kinds import KINDS, PLAYER, RecordKind
from keepstep.model.layouts import Layout
from keepstep.model.tables import Table
from keepstep.model.vocabulary import FEED_KEY, LINE_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    matching,
    union_all,
    without,
)
from keepstep.operators.keys import source_rule_keys
from keepstep.operators.players import reject_unknown_players
from keepstep.operators.records import (
    select_adapter_config,
    apply_layouts,
    case_by_kind,
    extract_distinct_payloads,
    read_records,
    with_payload_hash,
)
from keepstep.sources import views
from keepstep.sources.scratch import frees_scratch, materialize
from keepstep.sources.warehouse import Commit, Warehouse

_REASON_DETAIL = """CASE reason_code
    WHEN 'malformed_json' THEN 'the line is not a JSON object'
    WHEN 'unknown_feed' THEN 'the feed has no adapter'
    WHEN 'missing_key' THEN 'the source id is absent or blank'
    WHEN 'unknown_player' THEN 'the brand has no player of this name'
    ELSE concat(bad_column, ' is unreadable') END"""


@frees_scratch
def stage(
    warehouse: Warehouse,
    kinds: Sequence[RecordKind] | None = None,
    batch_id: str | None = None,
    *,
    restage: bool = False,
    require_known_player: bool = False,
) -> None:
    """Write valid records to their feed's staging table and quarantine the rest.

    Lines that are already staged or quarantined are skipped. With `restage` they are parsed again,
    for instance after a layout change, and replace only the rows of their own batch.
    """
    target_tables = get_staging_tables(kinds or KINDS)
    lines = views.lines(warehouse, kinds)
    if batch_id is not None:
        lines = lines.where(f"batch_id = {quote(batch_id)}")
    records = views.parse_lines(
        warehouse,
        lines if restage else filter_new_lines(warehouse, lines, target_tables),
        kinds,
    )
    if require_known_player:
        records = reject_unknown_players(records, warehouse.read(PLAYER.final))
    with warehouse.commit() as commit:
        if restage:
            for table in target_tables:
                commit.delete(
                    table,
                    matching(warehouse.read(table), lines, ["batch_id", *FEED_KEY]),
                )
        write_staged(commit, records, kinds or KINDS)


@frees_scratch
def stage_unadapted(warehouse: Warehouse, layout: Layout) -> None:
    """Stage the feeds of the layout's kind that have no adapter, parsing them with `layout`."""
    kinds = [layout.kind]
    lines_without_adapter = without(
        views.lines(warehouse, kinds), views.read_adapters(warehouse), FEED_KEY
    )
    new_lines = filter_new_lines(
        warehouse, lines_without_adapter, get_staging_tables(kinds)
    )
    records = read_records(new_lines, views.config(warehouse), [layout.as_fallback()])
    with warehouse.commit() as commit:
        write_staged(commit, records, kinds)


@frees_scratch
def quarantine_invalid(warehouse: Warehouse) -> None:
    """Quarantine invalid records without staging the valid ones."""
    records = views.parse_lines(
        warehouse,
        filter_new_lines(warehouse, views.lines(warehouse), get_staging_tables()),
    )
    with warehouse.commit() as commit:
        commit.append(
            tables.QUARANTINE, _with_quarantine_columns(records.where("NOT is_valid"))
        )


@frees_scratch
def reprocess_quarantine(
    warehouse: Warehouse,
    *,
    require_known_player: bool = False,
    retry_failed: bool = False,
) -> None:
    """Revalidate the pending quarantine entries and stage those that now pass.

    A batch that gains records or keys is reopened for the next sync. Malformed lines are unrecoverable,
    so they are marked ignored. With `require_known_player`, staged players also count as known.
    """
    statuses = ["pending", "failed"] if retry_failed else ["pending"]
    pending = warehouse.read(tables.QUARANTINE).where(
        is_in("reprocess_status", statuses)
    )
    lines = pending.selectExpr(
        *tables.parse_column_types(tables.LINEAGE_SCHEMA),
        "payload AS line_text",
        "reason_code AS first_reason",
        "reason_detail AS first_detail",
        "business_key AS first_key",
    )
    records = views.parse_lines(warehouse, lines)
    if require_known_player:
        player_keys = (
            warehouse.read(table).select("business_key")
            for table in (PLAYER.final, PLAYER.staging)
        )
        records = reject_unknown_players(records, union_all(*player_keys))
    revalidated_records = materialize(records.drop("line_text"))
    valid_records = revalidated_records.where("is_valid")
    batches_to_reopen = (
        revalidated_records.where("is_valid OR NOT (business_key <=> first_key)")
        .select("batch_id")
        .distinct()
    )
    quarantine_updates = with_columns(
        revalidated_records,
        reason_code="first_reason",
        reason_detail="first_detail",
        last_reason="reason_code",
        reprocess_status="""CASE WHEN first_reason = 'malformed_json' THEN 'ignored'
            WHEN is_valid THEN 'reprocessed' ELSE 'failed' END""",
        reprocessed_at=timestamp_literal(),
    )
    with warehouse.commit() as commit:
        write_staged(commit, valid_records)
        commit.upsert(tables.QUARANTINE, quarantine_updates)
        if warehouse.has(tables.PROCESSED_BATCHES):
            commit.update(
                tables.PROCESSED_BATCHES,
                with_columns(batches_to_reopen, portion_count="NULL"),
            )


@frees_scratch
def extract_rule_keys(warehouse: Warehouse, batch_id: str | None = None) -> None:
    """Extract and upsert each batch's keys, as defined by its feed's rule."""
    batches = views.read_ledger(warehouse, batch_id=batch_id)
    keys = source_rule_keys(
        views.read_batch_records(warehouse, batches), batches, views.rules(warehouse)
    )
    with warehouse.commit() as commit:
        commit.upsert(tables.SOURCE_RULE_KEYS, keys.sortWithinPartitions("batch_id"))


def filter_new_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    target_tables: Sequence[Table],
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the lines not yet in any of `target_tables`. Pass `files` if it is a cheaper source of their file list.

    Only the existing line keys of those files are read. Their earliest landing date and id range are pushed
    down to the scan, so a small delivery does not scan the full history.
    """
    target_tables = list(filter(warehouse.has, target_tables))
    if not target_tables:
        return lines
    landed_files = materialize(
        aggregate(
            lines if files is None else files, ["object_id"], landed_at="min(landed_at)"
        )
    )
    min_id, max_id, min_landed_micros = landed_files.selectExpr(
        "min(object_id)", "max(object_id)", "unix_micros(min(landed_at))"
    ).first()
    if min_id is None:
        return lines
    key_dfs = (
        warehouse.read(table, since=f"timestamp_micros({min_landed_micros})").select(
            *LINE_KEY
        )
        for table in target_tables
    )
    existing_keys = union_all(*key_dfs).where(
        f"object_id BETWEEN {min_id} AND {max_id}"
    )
    return without(
        lines, matching(existing_keys, landed_files, ["object_id"]), LINE_KEY
    )


def take_in(commit: Commit, lines: DataFrame) -> None:
    """Ingest lines into the raw table and into staging or quarantine, skipping those already present."""
    warehouse = commit.warehouse
    payloads = extract_distinct_payloads(lines)
    write_raw(commit, payloads, files=lines)
    unstaged = filter_new_lines(warehouse, payloads, get_staging_tables(), files=lines)
    write_staged(
        commit,
        apply_layouts(
            unstaged, select_adapter_config(views.config(warehouse)), warehouse.layouts
        ),
    )


def write_raw(
    commit: Commit, payloads: DataFrame, files: DataFrame | None = None
) -> None:
    """Append deduplicated payloads and their hashes to the raw table, skipping any already in it or its archive."""
    new_payloads = filter_new_lines(
        commit.warehouse, payloads, tables.RAW_TABLES, files
    )
    commit.append(tables.RAW_EVENTS, with_payload_hash(new_payloads))


def write_staged(
    commit: Commit, records: DataFrame, kinds: Sequence[RecordKind] = KINDS
) -> None:
    """Append valid records to the staging tables and invalid ones to quarantine, in one pass.

    Files are sorted by batch, so single-batch reads can use Parquet statistics for data skipping.
    """
    staging_table_sql = case_by_kind({kind: quote(kind.staging.name) for kind in kinds})
    routed = with_columns(
        _with_quarantine_columns(records),
        target=f"IF(is_valid, {staging_table_sql}, {quote(tables.QUARANTINE.name)})",
        transaction_type="""CASE source_entity
            WHEN 'deposits' THEN 'deposit' WHEN 'withdrawals' THEN 'withdrawal' END""",
    )
    commit.route(get_staging_tables(kinds), routed, sort_by=["batch_id"])


def get_staging_tables(kinds: Sequence[RecordKind] = KINDS) -> list[Table]:
    """Return the staging tables for `kinds`, plus the quarantine table."""
    return [*(kind.staging for kind in kinds), tables.QUARANTINE]


def _with_quarantine_columns(records: DataFrame) -> DataFrame:
    return with_columns(
        records,
        payload="rejected_payload",
        reason_detail=f"IF(is_valid, NULL, {_REASON_DETAIL})",
        reprocess_status="IF(is_valid, NULL, 'pending')",
    )
