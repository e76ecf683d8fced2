"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.text import quote
from keepstep.functions.times import VERSION_TIME
from keepstep.model import tables
from keepstep.model.kinds import FIRST_SIGHTINGS, GAME, KINDS
from keepstep.model.vocabulary import LINE_KEY, ROW_TIMESTAMP_COLUMNS
from keepstep.operators.records import case_by_kind, main_amount
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse
from keepstep.streaming import changes, landing, reconcile, worker
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, await_queries


def process_arrival_messages(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Process queue messages and return the loaded files and acknowledgement status for each."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(worker.process_messages(warehouse, config))
    return warehouse.read(tables.MESSAGE_OUTCOMES)


def stream_stage_landing(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stage records as they arrive and return each record's target table or quarantine reason."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(landing.stage_arrivals(warehouse, config))
    table_expr = case_by_kind({kind: quote(kind.name) for kind in KINDS})
    return views.read_staged_records(warehouse).selectExpr(
        *LINE_KEY,
        "batch_id",
        f"IF(is_valid, {table_expr}, 'quarantine') AS target",
        "IF(is_valid, business_key, NULL) AS business_key",
        f"{main_amount()} AS amount",
        f"{VERSION_TIME} AS version_time",
        "reason_code",
    )


def stream_reconcile_batches(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Apply complete batches in arrival order and return the final game table."""
    warehouse = Warehouse(spark, folder).branch()
    reconcile.reconcile(warehouse, config, input_ended=True)
    return warehouse.read(GAME.final).drop("id", "player_id")


def stream_drop_overlap(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate records from overlapping pulls and return one row per record version."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(landing.drop_overlap(warehouse, config))
    return warehouse.read(FIRST_SIGHTINGS).selectExpr(
        "source_entity",
        "business_key",
        f"{case_by_kind({kind: kind.source_id for kind in KINDS})} AS source_id",
        f"{main_amount()} AS amount",
        *ROW_TIMESTAMP_COLUMNS,
    )


def stream_feed_health(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Count files, records and rejected records per feed and landing hour."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(landing.watch_feed_health(warehouse, config))
    return warehouse.read(tables.FEED_HEALTH)


def stream_pair_manifests(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Match data files to their manifests and report each pair as ready, incomplete or mismatched."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(landing.pair_manifests(warehouse, config))
    return warehouse.read(tables.FILE_PAIRS)


def stream_cdc_state(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return each transaction's current state or tombstone from out-of-order CDC events."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(
        changes.track_state(warehouse, config),
        changes.quarantine_events(warehouse, config),
    )
    return warehouse.read(tables.CHANGE_STATE)


def stream_confirm_cdc(
    spark: SparkSession, folder: str, config: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Return each CDC insert or update event with the time a pulled record first confirmed it."""
    warehouse = Warehouse(spark, folder).branch()
    await_queries(changes.confirm_changes(warehouse, config))
    return warehouse.read(tables.CONFIRMATIONS)
