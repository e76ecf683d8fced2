"""Read-only views over warehouse tables, shared by jobs and queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.batches import IS_APPLIED
from keepstep.functions.text import is_in, quote
from keepstep.functions.times import VERSION_TIME
from keepstep.model import tables
from keepstep.model.kinds import KINDS, RecordKind, get_entities
from keepstep.model.layouts import get_layouts_for_kinds
from keepstep.model.vocabulary import FEED_KEY
from keepstep.operators.frames import first_per_key, union_all
from keepstep.operators.records import resolve_feed_adapters, read_records
from keepstep.operators.selection import filter_by_batches
from keepstep.sources.warehouse import Warehouse


def filter_by_kinds(df: DataFrame, kinds: Sequence[RecordKind] | None) -> DataFrame:
    """Filter to rows of the given kinds. `None` keeps all rows, including those of unknown entities."""
    return (
        df if kinds is None else df.where(is_in("source_entity", get_entities(kinds)))
    )


def config(warehouse: Warehouse) -> DataFrame:
    """Return the latest config for each feed. Parquet does not enforce unique keys, so duplicates can occur."""
    return first_per_key(warehouse.read(tables.PULL_CONFIG), FEED_KEY, "config_id DESC")


def rules(warehouse: Warehouse) -> DataFrame:
    """Return the latest rule for each feed that has one."""
    return first_per_key(warehouse.read(tables.RULES), FEED_KEY, "rule_id DESC")


def read_ledger(
    warehouse: Warehouse,
    kinds: Sequence[RecordKind] | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Return the batches of the given kinds, or only `batch_id`. Raise `ValueError` if it is not among them."""
    batches_df = filter_by_kinds(warehouse.read(tables.LEDGER), kinds)
    if batch_id is not None:
        batches_df = batches_df.where(f"batch_id = {quote(batch_id)}")
        if batches_df.isEmpty():
            raise ValueError(f"Unknown batch_id: {batch_id}")
    return batches_df


def read_applied_batches(warehouse: Warehouse) -> DataFrame:
    """Return the ledger rows of applied batches, with their apply order and gate results."""
    return read_ledger(warehouse).join(
        warehouse.read(tables.PROCESSED_BATCHES).where(IS_APPLIED), "batch_id"
    )


def get_earliest_landing_literal(batches_df: DataFrame) -> str | None:
    """Return the batches' earliest `first_landed_at` as a SQL literal, for partition pruning."""
    micros = batches_df.selectExpr("unix_micros(min(first_landed_at))").first()[0]
    return None if micros is None else f"timestamp_micros({micros})"


def lines(
    warehouse: Warehouse,
    kinds: Sequence[RecordKind] | None = None,
    portions: Sequence[str] | None = None,
) -> DataFrame:
    """Return lines from the landing table and the raw loader, optionally only from the Parquet files in `portions`."""

    def read_table(table: tables.Table) -> DataFrame:
        if portions is None:
            return warehouse.read(table)
        return warehouse.read(table, with_portion=True).where(
            is_in("portion", portions)
        )

    raw_dfs = (
        read_table(table)
        .where("s3_key IS NOT NULL")
        .withColumnRenamed("payload", "line_text")
        for table in filter(warehouse.has, tables.RAW_TABLES)
    )
    line_dfs = (
        df.select(tables.LANDING_LINES.columns)
        for df in (read_table(tables.LANDING_LINES), *raw_dfs)
    )
    return filter_by_kinds(union_all(*line_dfs), kinds)


def read_batch_lines(warehouse: Warehouse, batches_df: DataFrame) -> DataFrame:
    return filter_by_batches(lines(warehouse), batches_df)


def read_adapters(warehouse: Warehouse) -> DataFrame:
    """Return the feeds that have an adapter."""
    return resolve_feed_adapters(config(warehouse), warehouse.layouts)


def parse_lines(
    warehouse: Warehouse, lines_df: DataFrame, kinds: Sequence[RecordKind] | None = None
) -> DataFrame:
    """Parse lines into records and validate them. Pass their `kinds` to skip unrelated layouts."""
    return read_records(
        lines_df,
        config(warehouse),
        get_layouts_for_kinds(kinds or KINDS, warehouse.layouts),
    )


def records(
    warehouse: Warehouse, kinds: Sequence[RecordKind] | None = None
) -> DataFrame:
    """Return all landed records of the given kinds, including invalid ones."""
    return parse_lines(warehouse, lines(warehouse, kinds), kinds)


def read_batch_records(warehouse: Warehouse, batches_df: DataFrame) -> DataFrame:
    """Return all records whose batch ID is in `batches_df`, regardless of their file's feed."""
    return parse_lines(warehouse, read_batch_lines(warehouse, batches_df))


def read_valid_records(
    warehouse: Warehouse, kinds: Sequence[RecordKind] = KINDS
) -> DataFrame:
    return records(warehouse, kinds).where("is_valid")


def read_staged_records(warehouse: Warehouse, since: str | None = None) -> DataFrame:
    """Return parsed records from staging and quarantine, optionally only those landed at or after `since`."""
    staged_dfs = [
        warehouse.read(kind.staging, since=since).selectExpr("*", "true AS is_valid")
        for kind in KINDS
    ]
    rejected_df = warehouse.read(tables.QUARANTINE, since=since).where(
        "reprocess_status <> 'reprocessed'"
    )
    records_df = union_all(
        *staged_dfs, rejected_df.selectExpr("*", "false AS is_valid")
    )
    return records_df.selectExpr("*", f"{VERSION_TIME} AS version_time")


def read_final_rows(
    warehouse: Warehouse, kinds: Sequence[RecordKind] = KINDS
) -> DataFrame:
    """Union the final tables of `kinds`, with `source_entity` set on every row."""

    def read_with_entity(kind: RecordKind) -> DataFrame:
        extra_columns = (
            [] if kind.is_shared else [f"{quote(kind.entities[0])} AS source_entity"]
        )
        if not kind.is_transaction:
            extra_columns.append("string(NULL) AS player_id")
        return warehouse.read(kind.final).selectExpr("*", *extra_columns)

    return union_all(*map(read_with_entity, kinds))
