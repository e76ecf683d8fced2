"""Jobs that maintain the arrival log, dead letters and batch statuses from queue deliveries."""

from pyspark.sql import DataFrame

from keepstep.model import tables
from keepstep.operators import arrivals
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def log_arrivals(warehouse: Warehouse) -> None:
    """Upsert an arrival log entry for each object referenced in the queue deliveries."""
    attempts = arrivals.attempts(warehouse.read(tables.QUEUE_DELIVERIES))
    with warehouse.commit() as commit:
        commit.upsert(tables.ARRIVAL_LOG, arrivals.arrival_log(attempts))


def collect_dead_letters(warehouse: Warehouse) -> None:
    """Rebuild the table of dead-lettered files, each with a message body for redelivery."""
    attempts = arrivals.attempts(warehouse.read(tables.QUEUE_DELIVERIES))
    with warehouse.commit() as commit:
        commit.replace(tables.DEAD_LETTER_FILES, arrivals.find_dead_letters(attempts))


def roll_ledger(warehouse: Warehouse, deliveries: DataFrame | None = None) -> None:
    """Update the batch ledger from the given deliveries (default: all deliveries).

    Attempts are persisted between runs, so the result does not depend on how deliveries are batched.
    """
    if deliveries is None:
        deliveries = warehouse.read(tables.QUEUE_DELIVERIES)
    with warehouse.commit() as commit:
        commit.insert_new(tables.DELIVERY_ATTEMPTS, arrivals.attempts(deliveries))
    ledger_updates = arrivals.roll_ledger(
        views.read_ledger(warehouse), warehouse.read(tables.DELIVERY_ATTEMPTS)
    )
    with warehouse.commit() as commit:
        commit.upsert(tables.LEDGER, ledger_updates)
