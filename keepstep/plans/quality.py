"""Queries for data quality checks and feed profiling."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.times import timestamp_literal
from keepstep.jobs import reports
from keepstep.model import tables
from keepstep.model.kinds import GAME, TRANSACTION_KINDS
from keepstep.operators import keys, profiling
from keepstep.plans.period import LEDGER_START
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that violate integrity constraints a database would normally enforce."""
    warehouse = Warehouse(spark, folder).branch()
    reports.check_constraints(warehouse)
    return warehouse.read(tables.VIOLATIONS)


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate payloads per feed, to measure the overhead of overlap and lookback."""
    return profiling.find_duplicate_payloads(views.lines(Warehouse(spark, folder)))


def business_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return business keys shared by distinct identifiers after normalization."""
    warehouse = Warehouse(spark, folder)
    return keys.find_key_collisions(
        views.read_final_rows(warehouse, TRANSACTION_KINDS),
        views.records(warehouse, TRANSACTION_KINDS),
    )


def profile_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each feed's payload fields, to help define layouts and detect schema drift."""
    return profiling.payload_fields(views.lines(Warehouse(spark, folder)))


def late_arrival_coverage(
    spark: SparkSession, folder: str, since: datetime = LEDGER_START
) -> DataFrame:
    """Count new records by the type of pull that first ingested them, to tune overlap and lookback."""
    warehouse = Warehouse(spark, folder)
    return profiling.count_first_seen_keys(
        views.read_valid_records(warehouse),
        views.read_ledger(warehouse),
        timestamp_literal(since),
    )


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct key and player counts per feed, to size the final tables."""
    return profiling.estimate_distinct_keys(views.records(Warehouse(spark, folder)))


def approx_arrival_lag(
    spark: SparkSession, folder: str, since: datetime = LEDGER_START
) -> DataFrame:
    """Estimate percentiles of the lag between a record's creation and its first arrival."""
    records = views.read_valid_records(Warehouse(spark, folder))
    return profiling.estimate_arrival_lag(records, timestamp_literal(since))


def approx_heavy_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in each brand's game records, such as shared or automated accounts."""
    return profiling.find_heavy_hitter_players(
        views.read_valid_records(Warehouse(spark, folder), [GAME])
    )
