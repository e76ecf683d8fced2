"""Queries on the notification queue for landed files."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs import arrivals as jobs
from keepstep.model import tables
from keepstep.model.vocabulary import OBJECT_KEY
from keepstep.operators import arrivals
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def decode_arrival_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivery and referenced object, with the object key decoded."""
    notifications = arrivals.extract_object_notifications(
        Warehouse(spark, folder).read(tables.QUEUE_DELIVERIES)
    )
    return notifications.select(
        "delivery_id",
        "entry_number",
        "message_id",
        *OBJECT_KEY,
        "event_name",
        "event_time"
    )


def log_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrival log: one row per object with a notification, including its retries and duplicates."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.log_arrivals(warehouse)
    return warehouse.read(tables.ARRIVAL_LOG)


def dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that failed five times and never succeeded."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.collect_dead_letters(warehouse)
    return warehouse.read(tables.DEAD_LETTER_FILES).drop("message_id", "body")


def find_lost_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that would never be processed because the ledger, object store and queue are inconsistent."""
    warehouse = Warehouse(spark, folder)
    return arrivals.lost_arrivals(
        views.read_ledger(warehouse),
        warehouse.read(tables.LANDING_OBJECTS),
        warehouse.read(tables.QUEUE_DELIVERIES),
    )


def roll_batch_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's status, error and completion time after applying its deliveries to the ledger."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.roll_ledger(warehouse)
    return views.read_ledger(warehouse).selectExpr(
        "batch_id",
        "status",
        "coalesce(delivery_count, 0) AS delivery_count",
        "error_message",
        "completed_at",
    )


def queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of deliveries, failures and messages that are still unacknowledged."""
    return arrivals.compute_queue_backlog(
        Warehouse(spark, folder).read(tables.QUEUE_DELIVERIES)
    )


# Equivalent DuckDB query, over a view named after the table. The tests compare the two results.

QUEUE_BACKLOG_SQL = """
WITH happenings AS (
    SELECT received_at AS moment, if(succeeded, 'done', 'failed') AS what FROM queue_deliveries
    UNION ALL SELECT min(received_at), 'opened' FROM queue_deliveries GROUP BY message_id
    UNION ALL SELECT min(coalesce(finished_at, received_at)), 'closed'
        FROM queue_deliveries WHERE succeeded GROUP BY message_id
), hourly AS (
    SELECT to_timestamp(floor(epoch(moment) / 3600) * 3600) AS hour_start,
        count(*) FILTER (WHERE what IN ('done', 'failed')) AS deliveries,
        count(*) FILTER (WHERE what = 'failed') AS failed_deliveries,
        count(*) FILTER (WHERE what = 'opened') AS opened,
        count(*) FILTER (WHERE what = 'closed') AS closed
    FROM happenings GROUP BY hour_start
)
SELECT *, (sum(opened - closed) OVER (ORDER BY hour_start))::BIGINT AS backlog FROM hourly"""
