"""Queries that use historical data to forecast volumes, score false deletes and suggest rules for new feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.times import timestamp_literal
from keepstep.jobs.pending import preview_pending_batches
from keepstep.learning import false_deletes, onboarding, volume
from keepstep.plans.period import FORECAST_START
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def forecast_batch_volume(
    spark: SparkSession, folder: str, training_cutoff: datetime = FORECAST_START
) -> DataFrame:
    """Forecast the record count of each recent pull and flag pulls with unexpectedly low volume."""
    return volume.forecast_volume(
        views.read_ledger(Warehouse(spark, folder)), timestamp_literal(training_cutoff)
    )


def score_false_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the pending batches' deletes that remain active by their likelihood of being false positives."""
    warehouse = Warehouse(spark, folder)
    backlog, timeline = preview_pending_batches(
        warehouse, views.read_ledger(warehouse), false_deletes.COLUMNS
    )
    examples = false_deletes.build_delete_examples(timeline, backlog.batches)
    return false_deletes.rank_active_deletes(examples)


def suggest_feed_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a date field, business key and field mapping for each feed."""
    warehouse = Warehouse(spark, folder)
    return onboarding.suggest_rules(
        views.lines(warehouse),
        views.read_ledger(warehouse),
        views.config(warehouse),
        views.rules(warehouse),
        warehouse.layouts,
    )
