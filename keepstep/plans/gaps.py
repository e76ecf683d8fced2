"""Queries on failed pulls, coverage gaps and backfills."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs import control as jobs
from keepstep.model import tables
from keepstep.model.vocabulary import FEED_KEY
from keepstep.operators import gaps
from keepstep.operators.ordering import with_position
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse

_GAP_COLUMNS = ("related_batch_id", *FEED_KEY, "gap_from", "gap_to")


def log_gaps_and_backfills(spark: SparkSession, folder: str) -> DataFrame:
    """Log each failed pull as a critical gap and return the gaps with their backfill requests."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.log_gaps(warehouse)
    return _read_gaps_with_requests(warehouse).select(
        *_GAP_COLUMNS,
        "detected_at",
        "reason_code",
        "severity",
        "error_message",
        "backfill_status",
        "backfill_priority",
        "backfill_reason",
    )


def resolve_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gap with the duration not covered by later pulls, or the pull that resolved it."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.log_gaps(warehouse)
    jobs.resolve_gaps(warehouse)
    return _read_gaps_with_requests(warehouse).select(
        *_GAP_COLUMNS,
        "uncovered_seconds",
        "backfill_status",
        "resolved_by",
        "resolved_at",
    )


def open_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return unresolved gaps, ranked newest first."""
    detail_columns = [
        *_GAP_COLUMNS[1:],
        "first_uncovered",
        "detected_at",
        "error_message",
    ]
    unresolved = gaps.find_open_gaps(views.read_ledger(Warehouse(spark, folder)))
    ranked = with_position(
        unresolved.select("related_batch_id", *detail_columns),
        "detected_at DESC, related_batch_id DESC",
    )
    return ranked.select("related_batch_id", "position", *detail_columns)


def pending_backfills(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending backfills, merging overlapping windows to avoid duplicate pulls."""
    return gaps.merge_backfills(
        gaps.find_open_gaps(views.read_ledger(Warehouse(spark, folder)))
    )


def find_coverage_holes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source time ranges not covered by any successful current pull or backfill."""
    return gaps.coverage_holes(views.read_ledger(Warehouse(spark, folder)))


def failed_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return failed pulls, ranked newest first, with consecutive failure counts and recovery times."""
    return gaps.get_failed_pulls(views.read_ledger(Warehouse(spark, folder)))


def _read_gaps_with_requests(warehouse: Warehouse) -> DataFrame:
    requests = warehouse.read(tables.BACKFILLS).selectExpr(
        "related_batch_id",
        *(f"{name} AS backfill_{name}" for name in ("status", "priority", "reason")),
    )
    return warehouse.read(tables.GAPS).join(requests, "related_batch_id")


# Equivalent DuckDB queries over views named after the tables. Tests compare their results with Spark's.

_LEDGER_CTES = """
WITH successful AS (
    SELECT * FROM batch_run
    WHERE s3_key IS NOT NULL AND requested_from < requested_to AND pagination_complete
        AND status NOT IN ('failed', 'cancelled')
), gaps AS (
    SELECT batch_id AS related_batch_id, brand_key, source_entity, requested_from AS gap_from,
        requested_to AS gap_to, coalesce(completed_at, started_at) AS detected_at, error_message, started_at
    FROM batch_run WHERE status = 'failed' AND requested_from < requested_to
)"""

LOG_GAPS_AND_BACKFILLS_SQL = f"""{_LEDGER_CTES}
SELECT * EXCLUDE (error_message, started_at), '{gaps.GAP_REASON}' AS reason_code, '{gaps.GAP_SEVERITY}' AS severity,
    error_message, 'pending' AS backfill_status, {gaps.BACKFILL_PRIORITY} AS backfill_priority,
    '{gaps.BACKFILL_REASON}' AS backfill_reason
FROM gaps"""

OPEN_GAPS_SQL = f"""{_LEDGER_CTES}, covers AS (
    SELECT related_batch_id, requested_from, requested_to
    FROM gaps g JOIN successful s USING (brand_key, source_entity) WHERE s.started_at > g.started_at
), moments AS (
    SELECT related_batch_id, gap_from AS moment FROM gaps UNION SELECT related_batch_id, requested_to FROM covers
), bare AS (
    SELECT related_batch_id, min(moment) AS first_uncovered
    FROM moments m JOIN gaps USING (related_batch_id)
    WHERE gap_from <= moment AND moment < gap_to AND NOT EXISTS (
        SELECT 1 FROM covers c
        WHERE c.related_batch_id = m.related_batch_id AND requested_from <= moment AND moment < requested_to)
    GROUP BY related_batch_id
)
SELECT related_batch_id, row_number() OVER (ORDER BY detected_at DESC, related_batch_id DESC) AS position,
    brand_key, source_entity, gap_from, gap_to, first_uncovered, detected_at, error_message
FROM gaps JOIN bare USING (related_batch_id)"""

FAILED_PULLS_SQL = f"""{_LEDGER_CTES}, numbered AS (
    SELECT *, batch_id IN (SELECT batch_id FROM successful) AS is_successful,
        row_number() OVER (PARTITION BY brand_key, source_entity, run_type ORDER BY started_at, batch_id) AS turn
    FROM batch_run
), placed AS (
    SELECT *, turn - coalesce(max(turn) FILTER (WHERE status <> 'failed') OVER earlier, 0) AS failures_in_row,
        min(started_at) FILTER (WHERE is_successful) OVER later AS recovered_at
    FROM numbered
    WINDOW earlier AS (PARTITION BY brand_key, source_entity, run_type ORDER BY turn),
        later AS (PARTITION BY brand_key, source_entity, run_type ORDER BY turn DESC)
)
SELECT batch_id, row_number() OVER (ORDER BY started_at DESC, batch_id DESC) AS position, brand_key, source_entity,
    run_type, requested_from, requested_to, started_at, error_message, failures_in_row, recovered_at
FROM placed WHERE status = 'failed'"""
