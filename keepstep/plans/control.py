"""Queries on feeds, rules, scopes and watermarks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.times import timestamp_literal
from keepstep.jobs import control as jobs
from keepstep.jobs import cycle, sync
from keepstep.model import tables
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators import feeds
from keepstep.operators.frames import flag_matches, without
from keepstep.plans.period import AS_OF
from keepstep.sources import views
from keepstep.sources.warehouse import Warehouse


def plan_pull_cycle(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the pulls to run at `as_of`: each feed's current window and its due scopes."""
    return jobs.plan_pulls(Warehouse(spark, folder).branch(), as_of)


def open_planned_batches(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Open and return batches for the pulls planned at `as_of` and for pending backfills."""
    warehouse = Warehouse(spark, folder).branch()
    existing_batches = views.read_ledger(warehouse)
    cycle.open_planned_batches(warehouse, as_of)
    pulls = warehouse.read(tables.PULL_LOG).selectExpr(
        "batch_id", "status AS pull_status"
    )
    return (
        without(views.read_ledger(warehouse), existing_batches, ["batch_id"])
        .join(pulls, "batch_id")
        .selectExpr(
            "batch_id",
            "source_system",
            *FEED_KEY,
            "run_type",
            *WINDOW_COLUMNS,
            "scope_id",
            "date_field",
            "status",
            "pull_status",
            "is_complete_snapshot",
            "pagination_complete",
            "bigint(api_record_count) AS api_record_count",
            "external_batch_id",
            "started_at",
        )
    )


def reschedule_scopes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each scope's enabled flag, next run time and last delete count after the cycle at `as_of`."""
    warehouse = Warehouse(spark, folder).branch()
    sync.audit_pending(warehouse)
    cycle.reschedule_scopes(warehouse, as_of, count_previews=True)
    scopes = flag_matches(
        warehouse.read(tables.SCOPES),
        jobs.plan_pulls(warehouse, as_of),
        ["scope_id"],
        "was_planned",
    )
    return scopes.select(
        "scope_id",
        *FEED_KEY,
        "was_planned",
        "enabled",
        "next_run_at",
        "last_delete_count",
    )


def feed_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feeds to pull, each with its config, rule and watermark."""
    warehouse = Warehouse(spark, folder)
    watermarks = feeds.watermarks(views.read_ledger(warehouse))
    worklist = feeds.build_worklist(
        views.config(warehouse), views.rules(warehouse), watermarks
    )
    return worklist.drop("max_lookback_slices_per_run")


def effective_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return every feed with its effective pull settings, ranked by feed key."""
    warehouse = Warehouse(spark, folder)
    return feeds.resolve_effective_config(
        views.config(warehouse), views.rules(warehouse)
    )


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each feed's watermark to its latest-ending successful window and return the watermarks."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.advance_watermarks(warehouse)
    return warehouse.read(tables.WATERMARKS)


def watermark_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each enabled feed's watermark lag, ranked by most recent update."""
    warehouse = Warehouse(spark, folder)
    watermarks = feeds.watermarks(views.read_ledger(warehouse))
    return feeds.get_watermark_status(
        views.config(warehouse), watermarks, timestamp_literal(as_of)
    )


def register_lookback_scopes(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each feed's lookback snapshot slices, flagging those newly registered as scopes."""
    slices = jobs.register_lookback_scopes(Warehouse(spark, folder).branch(), as_of)
    return slices.drop("scope_type")


def record_scope_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scope updated with the result of its latest batch."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.record_scope_results(warehouse)
    return warehouse.read(tables.SCOPES).select(
        "scope_id",
        "run_count",
        "last_batch_id",
        "last_status",
        "last_record_count",
        "last_run_at",
        "last_success_at",
    )


def add_default_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Add a default rule for each configured feed that has none and return all rules."""
    warehouse = Warehouse(spark, folder).branch()
    existing_rules = warehouse.read(tables.RULES)
    jobs.add_default_rules(warehouse)
    return flag_matches(
        warehouse.read(tables.RULES), existing_rules, FEED_KEY, "is_old"
    ).selectExpr("* EXCEPT (rule_id, source_system, is_old)", "NOT is_old AS is_new")


def latest_batches(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    """Return the latest batches with their file keys, completeness flags and record counts."""
    warehouse = Warehouse(spark, folder)
    return feeds.get_latest_batches(
        views.read_ledger(warehouse), views.lines(warehouse), limit
    )


# Equivalent DuckDB queries over views named after the tables. Tests compare their results with Spark's.

_WATERMARK_BATCHES_SQL = """
    SELECT * FROM batch_run
    WHERE s3_key IS NOT NULL AND requested_from < requested_to AND pagination_complete
        AND status NOT IN ('failed', 'cancelled')
    QUALIFY row_number() OVER (
        PARTITION BY brand_key, source_entity ORDER BY requested_to DESC, started_at DESC, batch_id DESC) = 1"""

ADVANCE_WATERMARKS_SQL = f"""
SELECT brand_key, source_entity, requested_from AS last_successful_from, requested_to AS last_successful_to,
    batch_id AS last_batch_id, s3_bucket AS last_s3_bucket, s3_key AS last_s3_key, started_at AS updated_at
FROM (SELECT brand_key, source_entity FROM api_pull_config UNION SELECT brand_key, source_entity FROM batch_run)
LEFT JOIN ({_WATERMARK_BATCHES_SQL}) USING (brand_key, source_entity)"""

FEED_WORKLIST_SQL = f"""
SELECT c.* EXCLUDE (config_id, adapter, enabled), source_batch_date_field, final_scope_date_column,
    business_key_fields, allow_delete_reconciliation, rolling_lookback_days, lookback_slice_minutes,
    requested_from AS last_successful_from, requested_to AS last_successful_to, batch_id AS last_batch_id
FROM api_pull_config c
LEFT JOIN entity_batch_rule r USING (brand_key, source_entity)
LEFT JOIN ({_WATERMARK_BATCHES_SQL}) USING (brand_key, source_entity)
WHERE c.enabled AND r.enabled IS NOT FALSE"""

WATERMARK_STATUS_SQL = f"""
SELECT brand_key, source_entity,
    row_number() OVER (ORDER BY started_at DESC NULLS LAST, brand_key, source_entity) AS position,
    requested_to AS last_successful_to, started_at AS updated_at,
    floor((epoch_us(TIMESTAMPTZ '{AS_OF}') - epoch_us(requested_to)) / 60e6)::BIGINT AS lag_minutes,
    coalesce(lag_minutes > pull_frequency_minutes + safety_delay_minutes, true) AS is_behind
FROM api_pull_config LEFT JOIN ({_WATERMARK_BATCHES_SQL}) USING (brand_key, source_entity)
WHERE enabled"""

EFFECTIVE_CONFIG_SQL = """
WITH feeds AS (
    SELECT brand_key, source_entity FROM api_pull_config UNION SELECT brand_key, source_entity FROM entity_batch_rule
), settings AS (
    SELECT brand_key, source_entity, api_endpoint, pull_frequency_minutes, overlap_minutes, safety_delay_minutes,
        default_run_type, ifnull(source_batch_date_field, 'createdDate') AS source_batch_date_field,
        allow_delete_reconciliation IS TRUE AS allow_delete_reconciliation
    FROM api_pull_config c LEFT JOIN entity_batch_rule USING (brand_key, source_entity)
    WHERE c.enabled
)
SELECT brand_key, source_entity, row_number() OVER (ORDER BY brand_key, source_entity) AS position,
    default_run_type IS NOT NULL AS can_pull, settings.* EXCLUDE (brand_key, source_entity)
FROM feeds LEFT JOIN settings USING (brand_key, source_entity)"""

RECORD_SCOPE_RESULTS_SQL = """
SELECT s.scope_id, count(batch_id) AS run_count,
    last(batch_id ORDER BY started_at, batch_id) AS last_batch_id,
    last(status ORDER BY started_at, batch_id) AS last_status,
    last(api_record_count ORDER BY started_at, batch_id)::BIGINT AS last_record_count,
    greatest(max(started_at), max(s.last_run_at)) AS last_run_at,
    max(started_at) FILTER (WHERE s3_key IS NOT NULL AND requested_from < requested_to AND pagination_complete
        AND status NOT IN ('failed', 'cancelled')) AS last_success_at
FROM reconciliation_scope s
LEFT JOIN batch_run b ON b.brand_key = s.brand_key AND b.source_entity = s.source_entity
    AND run_type = scope_type AND requested_from = scope_from AND requested_to = scope_to
GROUP BY s.scope_id"""

LATEST_BATCHES_SQL = r"""
SELECT batch_id, (row_number() OVER (ORDER BY started_at DESC, batch_id DESC))::INTEGER AS position, brand_key,
    source_entity, run_type, requested_from, requested_to, status, is_complete_snapshot, pagination_complete,
    api_record_count::BIGINT AS api_record_count,
    (SELECT count(DISTINCT (object_id, line_number)) FROM landing_lines l
        WHERE l.batch_id = b.batch_id AND regexp_matches(line_text, '[^ \t\r]')) AS raw_record_count,
    s3_key, error_message, started_at
FROM batch_run b
ORDER BY position
LIMIT 20"""
