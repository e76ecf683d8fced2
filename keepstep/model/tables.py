"""Table names, keys and schemas. Tables specific to a record kind are defined in `kinds`."""

import re
from dataclasses import dataclass, replace

from keepstep.model.vocabulary import FEED_KEY, LINE_KEY, OBJECT_KEY, ROW_KEY


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat `name type, ...` DDL string into an ordered mapping of column names to types."""
    return dict(re.findall(r"(\w+) ([\w<>]+(?:\(\d+,\d+\))?)", schema))


@dataclass(frozen=True)
class Table:
    """A table definition with a schema and primary key.

    If `dated_by` names a timestamp column, the table is partitioned by that column's date.
    """

    name: str
    key: tuple[str, ...]
    schema: str
    dated_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return parse_column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# External input tables.

API_PAGES = Table(
    "api_pages",
    ("response_id",),
    "response_id bigint, batch_id string, page_number int, fetched_at timestamp, body string",
)
LANDING_OBJECTS = Table(
    "landing_objects",
    OBJECT_KEY,
    """object_id bigint, s3_bucket string, s3_key string, size_bytes bigint,
    checksum_sha256 string, landed_at timestamp, manifest string""",
)
LINEAGE_SCHEMA = """object_id bigint, line_number int, batch_id string, brand_key string,
    source_entity string, landed_at timestamp"""
LANDING_LINES = Table("landing_lines", LINE_KEY, f"{LINEAGE_SCHEMA}, line_text string")
FILE_READS = Table(
    "file_reads",
    ("read_id",),
    "read_id bigint, object_id bigint, read_at timestamp, first_line int, last_line int",
)
QUEUE_DELIVERIES = Table(
    "queue_deliveries",
    ("delivery_id",),
    """delivery_id bigint, message_id string, received_at timestamp, finished_at timestamp,
    succeeded boolean, error_message string, body string""",
)
CHANGE_EVENTS = Table(
    "cdc_game_tx",
    ("log_seq",),
    """log_seq bigint, op string, event_time timestamp, captured_at timestamp, brand_key string,
    platform string, external_id string, player_username string, round_id string,
    provider_name string, game_name string, game_type string, bet_amount decimal(18,4),
    valid_bet decimal(18,4), payout_amount decimal(18,4), source_created_at timestamp""",
)

# Control tables.

PULL_CONFIG = Table(
    "api_pull_config",
    FEED_KEY,
    """config_id bigint, source_system string, brand_key string, source_entity string,
    adapter string, api_endpoint string, pull_frequency_minutes int, overlap_minutes int,
    safety_delay_minutes int, enabled boolean, default_run_type string, s3_bucket string,
    s3_prefix string""",
)
RULES = Table(
    "entity_batch_rule",
    FEED_KEY,
    """rule_id bigint, source_system string, brand_key string, source_entity string,
    source_batch_date_field string, final_scope_date_column string,
    business_key_fields array<string>, allow_delete_reconciliation boolean,
    require_complete_snapshot boolean, rolling_lookback_days int, lookback_slice_minutes int,
    max_lookback_slices_per_run int, enabled boolean""",
)
BATCH_COUNTERS_SCHEMA = """raw_record_count bigint, staging_record_count bigint, quarantine_count bigint,
    final_insert_count bigint, final_update_count bigint, reactivated_count bigint,
    duplicate_count bigint, stale_count bigint"""
LEDGER = Table(
    "batch_run",
    ("batch_id",),
    f"""batch_id string, source_system string, brand_key string, source_entity string,
    run_type string, date_field string, requested_from timestamp, requested_to timestamp,
    status string, is_complete_snapshot boolean, pagination_complete boolean,
    api_record_count int, s3_bucket string, s3_key string, external_batch_id string,
    error_message string, started_at timestamp, completed_at timestamp, delivery_count bigint,
    follows_deliveries boolean, scope_id bigint, scope_allows_deletes boolean, {BATCH_COUNTERS_SCHEMA}""",
)
SCOPES = Table(
    "reconciliation_scope",
    ("scope_id",),
    """scope_id bigint, source_system string, brand_key string, source_entity string,
    scope_type string, scope_from timestamp, scope_to timestamp, priority int, enabled boolean,
    last_run_at timestamp, next_run_at timestamp, run_count bigint, last_batch_id string,
    last_status string, last_record_count bigint, last_success_at timestamp, last_delete_count bigint,
    allow_delete_reconciliation boolean""",
)
WATERMARKS = Table(
    "watermarks",
    FEED_KEY,
    """brand_key string, source_entity string, last_successful_from timestamp,
    last_successful_to timestamp, last_batch_id string, last_s3_bucket string, last_s3_key string,
    updated_at timestamp""",
)
PULL_PLAN = Table(
    "pull_plan",
    ("planned_at", *FEED_KEY, "position"),
    """planned_at timestamp, brand_key string, source_entity string, position int,
    scope_id bigint, run_type string, window_from timestamp, window_to timestamp""",
)
PULL_LOG = Table(
    "pull_log",
    ("batch_id",),
    """batch_id string, brand_key string, source_entity string, status string, page_count bigint,
    api_record_count bigint, is_complete_snapshot boolean, folder string, error_message string,
    finished_at timestamp""",
)
GAPS = Table(
    "gap_log",
    ("related_batch_id",),
    """related_batch_id string, brand_key string, source_entity string, gap_from timestamp,
    gap_to timestamp, detected_at timestamp, error_message string, reason_code string,
    severity string, details string, uncovered_seconds double, resolved_by string,
    resolved_at timestamp""",
)
BACKFILLS = Table(
    "backfill_requests",
    ("related_batch_id",),
    """related_batch_id string, brand_key string, source_entity string, backfill_from timestamp,
    backfill_to timestamp, status string, priority int, reason string, requested_at timestamp,
    completed_at timestamp""",
)

# File registry and arrival tracking.

FILE_REGISTRY = Table(
    "file_registry",
    OBJECT_KEY,
    """object_id bigint, s3_bucket string, s3_key string, batch_id string, brand_key string,
    source_entity string, size_bytes bigint, checksum_sha256 string, line_count bigint,
    load_status string, error_code string""",
)
FILE_PAIRS = Table(
    "file_pairs",
    OBJECT_KEY,
    """s3_bucket string, s3_key string, file_object_id bigint, manifest_object_id bigint,
    state string, ready_at timestamp, record_count bigint""",
)
DELIVERY_ATTEMPTS = Table(
    "delivery_attempts",
    ("delivery_id", *OBJECT_KEY),
    """delivery_id bigint, s3_bucket string, s3_key string, message_id string,
    received_at timestamp, finished_at timestamp, succeeded boolean, error_message string""",
)
ARRIVAL_LOG = Table(
    "arrival_log",
    OBJECT_KEY,
    """s3_bucket string, s3_key string, batch_id string, first_delivery_id bigint,
    received_at timestamp, delivery_count bigint, duplicate_count bigint, status string,
    completed_at timestamp""",
)
DEAD_LETTER_FILES = Table(
    "dead_letter_files",
    OBJECT_KEY,
    """s3_bucket string, s3_key string, batch_id string, attempts bigint,
    first_attempt_at timestamp, last_attempt_at timestamp, last_error string, message_id string,
    body string""",
)
DEAD_LETTER_MESSAGES = Table(
    "dead_letter_messages",
    ("message_id",),
    "message_id string, error_code string, received_at timestamp, body string",
)
MESSAGE_OUTCOMES = Table(
    "message_outcomes",
    ("message_id",),
    """message_id string, acknowledged boolean, error_code string, files_announced bigint,
    files_loaded bigint, records_loaded bigint""",
)

# Intermediate tables for records and CDC events.

RAW_EVENTS = Table(
    "raw_events",
    LINE_KEY,
    f"{LINEAGE_SCHEMA}, s3_key string, payload string, payload_hash string",
    "landed_at",
)
RAW_ARCHIVE = replace(RAW_EVENTS, name="raw_archive")
RAW_TABLES = (RAW_EVENTS, RAW_ARCHIVE)
QUARANTINE = Table(
    "quarantine",
    LINE_KEY,
    f"""{LINEAGE_SCHEMA}, business_key string, reason_code string, reason_detail string, payload string,
    reprocess_status string, last_reason string, reprocessed_at timestamp""",
    "landed_at",
)
SOURCE_KEYS = Table(
    "source_keys",
    ("batch_id", *ROW_KEY),
    """batch_id string, brand_key string, source_entity string, business_key string,
    record_count bigint""",
)
SOURCE_RULE_KEYS = Table(
    "source_rule_keys",
    ("batch_id", "rule_key"),
    """batch_id string, rule_key string, scope_from timestamp, scope_to timestamp,
    object_id bigint, line_number int, record_count bigint""",
)
RAW_CHANGES = Table("raw_changes", ("log_seq",), CHANGE_EVENTS.schema)
STAGED_CHANGES = Table(
    "staging_changes",
    ("log_seq",),
    f"{CHANGE_EVENTS.schema}, source_updated_at timestamp, business_key string",
)
CHANGE_QUARANTINE = Table(
    "change_quarantine", ("log_seq",), f"{CHANGE_EVENTS.schema}, reason_code string"
)

# Progress tracking and audit tables.

LINE_PORTIONS = Table(
    "line_portions",
    ("portion", "batch_id"),
    "portion string, batch_id string, first_landed_at timestamp",
)
PROCESSED_BATCHES = Table(
    "processed_batches",
    ("batch_id",),
    """batch_id string, portion_count bigint, first_landed_at timestamp, applied_in bigint,
    applied_at timestamp, is_undone boolean, is_overtaken boolean, raw_count bigint,
    staging_count bigint, keyed_count bigint, scoped_by_update boolean, may_delete boolean,
    skip_reason string""",
)
LENIENTLY_RECONCILED = Table("leniently_reconciled", ("batch_id",), "batch_id string")
ARRIVED_BATCHES = Table(
    "arrived_batches",
    ("batch_id",),
    "batch_id string, first_landed_at timestamp, arrived_at timestamp, is_waiting boolean",
)
KEY_OUTCOMES = Table(
    "key_outcomes",
    ("batch_id", *ROW_KEY),
    """batch_id string, business_key string, source_entity string, applied_in bigint,
    applied_at timestamp, outcome string, was_checked boolean, valid_count bigint""",
)
SEALED_KEYS = Table(
    "sealed_keys",
    ROW_KEY,
    "business_key string, source_entity string, sealed_in bigint",
)
DELETE_AUDIT = Table(
    "delete_audit",
    ("batch_id",),
    """batch_id string, brand_key string, source_entity string, creation_from timestamp,
    creation_to timestamp, status string, skip_reason string, final_rows_checked bigint,
    source_rows_in_batch bigint, rows_written_to_history bigint, rows_marked_deleted bigint,
    rows_reactivated bigint, run_type string, comparison_scope string, started_at timestamp,
    completed_at timestamp, error_message string, is_preview boolean""",
)
INPUT_AUDIT = Table(
    "input_audit",
    ("commit_number", "origin", "outcome"),
    "commit_number bigint, origin string, outcome string, row_count bigint",
)

# Reports and tables maintained by streaming jobs.

VIOLATIONS = Table(
    "constraint_violations",
    ("check_name", "row_id"),
    "check_name string, row_id string",
)
DISAGREEMENTS = Table(
    "cdc_disagreements",
    ("batch_id", "business_key"),
    """batch_id string, business_key string, verdict string, cdc_bet_amount decimal(18,4),
    cdc_payout_amount decimal(18,4), snapshot_bet_amount decimal(18,4),
    snapshot_payout_amount decimal(18,4)""",
)
DAILY_TOTALS = Table(
    "daily_restatement",
    ("brand_key", "created_day"),
    """brand_key string, created_day date, rows_before bigint, rows_after bigint,
    bet_before decimal(38,4), bet_after decimal(38,4), payout_before decimal(38,4),
    payout_after decimal(38,4), deleted_rows bigint, deleted_bet decimal(38,4)""",
)
CHANGE_STATE = Table(
    "cdc_state",
    ("business_key",),
    """business_key string, last_op string, event_time timestamp, log_seq bigint,
    is_deleted boolean, player_username string, bet_amount decimal(18,4),
    payout_amount decimal(18,4), source_created_at timestamp""",
)
CONFIRMATIONS = Table(
    "cdc_confirmations",
    ("log_seq",),
    """log_seq bigint, business_key string, event_time timestamp, is_confirmed boolean,
    confirmed_at timestamp""",
)
CONFIRMING_RECORDS = Table(
    "confirming_records",
    ("business_key", "version_time", "landed_at"),
    "business_key string, version_time timestamp, landed_at timestamp",
)
FILE_HEALTH = Table(
    "file_health",
    (*FEED_KEY, "hour_start", "object_id", "block"),
    """brand_key string, source_entity string, hour_start timestamp, object_id bigint, block int,
    seen bigint, rejected bigint, newest_version_time timestamp""",
)
FEED_HEALTH = Table(
    "feed_health",
    (*FEED_KEY, "hour_start"),
    """brand_key string, source_entity string, hour_start timestamp, file_count bigint,
    record_count bigint, rejected_count bigint, newest_version_time timestamp""",
)

# External writers append files to these tables, so jobs must not overwrite them.
SHARED_TABLES = (
    API_PAGES,
    LANDING_OBJECTS,
    LANDING_LINES,
    FILE_READS,
    QUEUE_DELIVERIES,
    CHANGE_EVENTS,
    PULL_CONFIG,
    RULES,
    LEDGER,
    SCOPES,
)
