"""Queries on CDC events, on their own and combined with API pulls."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs import changes as jobs
from keepstep.model import tables
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import REACTIVATION_FIELDS
from keepstep.operators import changes
from keepstep.operators.merges import lookup_keys
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def apply_cdc_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final game table after applying all valid CDC events in event-time order."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.apply_changes(warehouse)
    return warehouse.read(GAME.final).drop("id", "player_id", *REACTIVATION_FIELDS)


def sync_api_and_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final game table after applying both API batches and CDC events.

    Events provide low-latency updates, while snapshots confirm the source's state.
    """
    warehouse = Warehouse(spark, folder).branch()
    jobs.sync_with_changes(warehouse)
    return warehouse.read(GAME.final).drop("id", "player_id", *REACTIVATION_FIELDS)


def combine_api_and_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one change per key across API records and CDC events, resolved by source timestamp."""
    warehouse = Warehouse(spark, folder)
    events = changes.filter_valid_events(
        changes.deduplicate_events(warehouse.read(tables.CHANGE_EVENTS))
    )
    return changes.combine_with_records(
        views.read_valid_records(warehouse, [GAME]), events
    )


def compare_cdc_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Report how closely each delete-eligible snapshot matches the state derived from CDC events."""
    return jobs.compare_with_snapshots(Warehouse(spark, folder).branch())


def lookup_final_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the keys of delete events in the final table and label each as active, deleted or absent."""
    warehouse = Warehouse(spark, folder)
    delete_events = changes.filter_valid_events(
        warehouse.read(tables.CHANGE_EVENTS).where("op = 'delete'")
    )
    return lookup_keys(warehouse.read(GAME.final), delete_events).select(
        "business_key",
        "row_state",
        "id",
        "external_id",
        "bet_amount",
        "source_created_at",
        "source_deleted_at",
        "source_delete_reason",
    )
