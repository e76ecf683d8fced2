"""Column groups, status values and default settings shared across jobs."""

FEED_KEY = ("brand_key", "source_entity")
LINE_KEY = ("object_id", "line_number")
OBJECT_KEY = ("s3_bucket", "s3_key")
ROW_KEY = ("business_key", "source_entity")
WINDOW_COLUMNS = ("requested_from", "requested_to")
# Sort order for applied batches: by run, then by time within the run.
APPLY_ORDER = ("applied_in", "applied_at", "batch_id")
ROW_TIMESTAMP_COLUMNS = ("source_created_at", "source_updated_at")
DELETE_FIELDS = ("source_deleted_at", "source_deleted_batch_id", "source_delete_reason")
REACTIVATION_FIELDS = ("source_reactivated_at", "source_reactivated_batch_id")

# Allowed values for the ledger columns.
SOURCE_SYSTEM = "Provider API"
RUN_TYPES = (
    "incremental",
    "incremental_current",
    "createddate_snapshot",
    "backfill",
    "manual_replay",
    "manual_replay_snapshot",
)
SNAPSHOT_RUN_TYPES = ("createddate_snapshot", "manual_replay_snapshot")
BATCH_STATUSES = (
    "created",
    "pulling",
    "s3_written",
    "queued",
    "processing",
    "completed",
    "failed",
    "cancelled",
)
IN_FLIGHT_STATUSES = ("s3_written", "queued", "processing")
ABORTED_STATUSES = ("failed", "cancelled")

# Delete reasons and method, as stored in the final tables and the delete history.
SNAPSHOT_DELETE_REASON = "missing_from_createddate_snapshot"
CDC_DELETE_REASON = "cdc_delete_event"
DELETE_METHOD = "soft_delete_before_final_upsert"

# Defaults for feeds without their own rule or config.
DEFAULT_DATE_FIELD = "createdDate"
DEFAULT_KEY_PREFIX = "raw"
DEFAULT_LOOKBACK_DAYS = 3
DEFAULT_SLICE_MINUTES = 60
DEFAULT_SLICES_PER_RUN = 2
DEFAULT_SCOPE_PRIORITY = 100
MAX_DELIVERY_ATTEMPTS = 5
