"""Parse queued S3 object-created notifications and track their processing status."""

from pyspark.sql import DataFrame

from keepstep.functions import documents, paths
from keepstep.functions.batches import IS_IN_FLIGHT
from keepstep.functions.times import utc_hour
from keepstep.functions.values import read_time
from keepstep.model.vocabulary import FEED_KEY, MAX_DELIVERY_ATTEMPTS, OBJECT_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    block_filter_pushdown,
    first_per_key,
    flag_matches,
    matching,
    union_all,
)

# Subset of the object-created notification schema that is parsed.
_ENTRIES_SCHEMA = """array<struct<eventName: string, eventTime: string,
    s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>"""
_LAST_ERROR = """max(IF(error_message IS NULL, NULL,
    struct(received_at, delivery_id, error_message))).error_message"""
_OBJECT_STATUS = f"""CASE WHEN bool_or(succeeded) THEN 'completed'
    WHEN count(*) >= {MAX_DELIVERY_ATTEMPTS} THEN 'failed' ELSE 'processing' END"""


def parse_message_entries(messages: DataFrame) -> DataFrame:
    """Explode each message `body` into one row per entry, or a single row if it has none.

    Unwraps at most one envelope. `s3_key` is the decoded key, or null if the entry does not
    reference an object. `is_readable` is false if the body is not a JSON object.
    """
    inner_body_expr = f"try_parse_json({documents.member('_outer', 'Message')})"
    unwrapped = with_columns(
        with_columns(messages, _outer="try_parse_json(body)"),
        _body=f"IF({documents.is_json_string('_outer', 'Message')}, {inner_body_expr}, _outer)",
    )
    entries = with_columns(
        unwrapped, is_readable=documents.is_object("_body")
    ).selectExpr(
        "* EXCEPT (_outer, _body)",
        f"posexplode_outer({documents.member('_body', 'Records', _ENTRIES_SCHEMA)}) AS (_index, _entry)",
    )
    has_bucket_and_key = "_entry.s3.bucket.name <> '' AND _entry.s3.object.key <> ''"
    return entries.selectExpr(
        "* EXCEPT (_index, _entry)",
        "_index + 1 AS entry_number",
        "_entry.s3.bucket.name AS s3_bucket",
        f"IF({has_bucket_and_key}, {paths.decode_key('_entry.s3.object.key')}, NULL) AS s3_key",
        "_entry.eventName AS event_name",
        f"{read_time('_entry.eventTime')} AS event_time",
    )


def extract_object_notifications(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and entry that references an S3 object."""
    return block_filter_pushdown(parse_message_entries(deliveries)).where(
        "s3_key IS NOT NULL"
    )


def attempts(deliveries: DataFrame) -> DataFrame:
    """Return object notifications deduplicated by delivery and S3 object."""
    return first_per_key(
        extract_object_notifications(deliveries),
        ["delivery_id", *OBJECT_KEY],
        "entry_number",
    )


def arrival_log(delivery_attempts: DataFrame) -> DataFrame:
    """Summarize attempts per object. Additional messages count as duplicates; retries do not."""
    object_stats = aggregate(
        delivery_attempts,
        OBJECT_KEY,
        first="min(struct(received_at, delivery_id))",
        delivery_count="count(*)",
        duplicate_count="count(DISTINCT message_id) - 1",
        status=_OBJECT_STATUS,
        completed_at="min(IF(succeeded, finished_at, NULL))",
    )
    return with_columns(
        object_stats,
        batch_id=paths.named_batch("s3_key"),
        first_delivery_id="first.delivery_id",
        received_at="first.received_at",
    ).drop("first")


def find_dead_letters(
    delivery_attempts: DataFrame, max_attempts: int = MAX_DELIVERY_ATTEMPTS
) -> DataFrame:
    """Return objects with at least `max_attempts` attempts and no success, with their last message."""
    attempt_stats = aggregate(
        delivery_attempts,
        OBJECT_KEY,
        attempts="count(*)",
        successes="count_if(succeeded)",
        first_attempt_at="min(received_at)",
        last_attempt_at="max(received_at)",
        last_error=_LAST_ERROR,
        last="max_by(struct(message_id, body), struct(received_at, delivery_id))",
    )
    return attempt_stats.where(
        f"attempts >= {max_attempts} AND successes = 0"
    ).selectExpr(
        "* EXCEPT (successes, last)",
        "last.*",
        f"{paths.named_batch('s3_key')} AS batch_id",
    )


def lost_arrivals(
    batches: DataFrame, objects: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Reconcile the ledger, object store and queue, returning each mismatch with its first `problem`."""
    object_refs = union_all(
        objects.selectExpr(*OBJECT_KEY, "'store' AS witness"),
        extract_object_notifications(deliveries).selectExpr(
            *OBJECT_KEY, "'queue' AS witness"
        ),
        batches.dropna(subset=list(OBJECT_KEY)).selectExpr(
            *OBJECT_KEY, "'ledger' AS witness"
        ),
    )
    presence_flags = aggregate(
        object_refs,
        OBJECT_KEY,
        in_store="count_if(witness = 'store') > 0",
        is_announced="count_if(witness = 'queue') > 0",
        in_ledger="count_if(witness = 'ledger') > 0",
    ).where(f"is_announced OR in_ledger OR {paths.is_data_file('s3_key')}")
    with_batch_id = with_columns(presence_flags, batch_id=paths.named_batch("s3_key"))
    classified = flag_matches(
        with_batch_id, batches, ["batch_id"], "is_known"
    ).selectExpr(
        *OBJECT_KEY,
        "batch_id",
        "in_store",
        "is_announced",
        """CASE WHEN NOT in_store THEN 'missing_object'
            WHEN batch_id IS NULL THEN 'bad_path'
            WHEN NOT is_known THEN 'unknown_batch'
            WHEN NOT is_announced THEN 'never_announced' END AS problem""",
    )
    return classified.where("problem IS NOT NULL")


def roll_ledger(batches: DataFrame, delivery_attempts: DataFrame) -> DataFrame:
    """Return the ledger rows that have deliveries, updated from their full delivery history.

    `follows_deliveries` flags rows with a derived status so that later deliveries also update them.
    """
    with_batch_id = with_columns(
        delivery_attempts, batch_id=paths.named_batch("s3_key")
    )
    batch_statuses = aggregate(
        aggregate(with_batch_id, ["batch_id", *OBJECT_KEY], status=_OBJECT_STATUS),
        ["batch_id"],
        reached="""CASE WHEN bool_or(status = 'failed') THEN 'failed'
            WHEN bool_and(status = 'completed') THEN 'completed' ELSE 'processing' END""",
    )
    delivery_stats = aggregate(
        with_batch_id,
        ["batch_id"],
        deliveries="count(DISTINCT delivery_id)",
        last_finish="max(coalesce(finished_at, received_at))",
        last_error=_LAST_ERROR,
    )
    should_update = f"({IS_IN_FLIGHT} OR follows_deliveries IS TRUE)"
    return with_columns(
        batches.join(batch_statuses.join(delivery_stats, "batch_id"), "batch_id"),
        status=f"IF({should_update}, reached, status)",
        completed_at=f"IF({should_update}, IF(reached = 'processing', NULL, last_finish), completed_at)",
        error_message=f"IF({should_update}, coalesce(last_error, error_message), error_message)",
        delivery_count="deliveries",
        follows_deliveries=should_update,
    ).select(batches.columns)


def compute_queue_backlog(deliveries: DataFrame) -> DataFrame:
    """Return hourly counts of deliveries, failures, opened and closed messages, and the backlog."""
    messages = aggregate(
        deliveries,
        ["message_id"],
        opened_at="min(received_at)",
        closed_at="min(IF(succeeded, coalesce(finished_at, received_at), NULL))",
    )
    queue_events = union_all(
        deliveries.selectExpr(
            "IF(succeeded, 'done', 'failed') AS what", "received_at AS moment"
        ),
        messages.selectExpr(
            "stack(2, 'opened', opened_at, 'closed', closed_at) AS (what, moment)"
        ),
    )
    hourly_counts = aggregate(
        with_columns(
            queue_events.where("moment IS NOT NULL"), hour_start=utc_hour("moment")
        ),
        ["hour_start"],
        deliveries="count_if(what IN ('done', 'failed'))",
        failed_deliveries="count_if(what = 'failed')",
        opened="count_if(what = 'opened')",
        closed="count_if(what = 'closed')",
    )
    # The unpartitioned window is safe: there is only one row per hour, regardless of queue size.
    return with_columns(
        hourly_counts, backlog="sum(opened - closed) OVER (ORDER BY hour_start)"
    )


def locate_files(
    entries: DataFrame, objects: DataFrame, batches: DataFrame
) -> DataFrame:
    """Look up each referenced object's `object_id` and set `file_error` if it cannot be opened."""
    object_keys = entries.where("s3_key IS NOT NULL").select(*OBJECT_KEY).distinct()
    matched_objects = matching(
        objects.select(*OBJECT_KEY, "object_id", "size_bytes", "landed_at"),
        object_keys,
        OBJECT_KEY,
    )
    latest_objects = first_per_key(matched_objects, OBJECT_KEY, "object_id DESC")
    files = with_columns(
        object_keys.join(latest_objects, list(OBJECT_KEY), "left"),
        **paths.parse_partition_columns("s3_key"),
    )
    return with_columns(
        flag_matches(files, batches, ["batch_id"], "_is_known"),
        file_error="""CASE WHEN batch_id IS NULL THEN 'bad_path'
            WHEN object_id IS NULL THEN 'missing_object'
            WHEN NOT _is_known THEN 'unknown_batch' END""",
    ).drop("_is_known")


def validate_file_contents(
    files: DataFrame, records: DataFrame, adapters: DataFrame
) -> DataFrame:
    """Add `record_count` and report content errors in `file_error`. One bad record fails the file."""
    record_stats = aggregate(
        records,
        ["object_id"],
        record_count="count(*)",
        malformed="count_if(reason_code = 'malformed_json')",
        unreadable="count(bad_column)",
    )
    validated = with_columns(
        files.join(record_stats, "object_id", "left").join(
            adapters, list(FEED_KEY), "left"
        ),
        record_count="coalesce(record_count, 0)",
        file_error="""coalesce(file_error, CASE WHEN malformed > 0 THEN 'malformed_json'
            WHEN adapter IS NULL THEN 'unknown_feed' WHEN unreadable > 0 THEN 'bad_value' END)""",
    )
    return validated.select(*OBJECT_KEY, "object_id", "record_count", "file_error")


def with_load_status(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add `is_loaded` and `error_code`. A message's files load in order until the first failure.

    Each window partition holds one message's entries, so it is bounded by the queue message size.
    """
    failure_expr = "IF(file_error IS NULL, NULL, struct(entry_number, file_error))"
    with_first_failure = with_columns(
        entries.join(files, list(OBJECT_KEY), "left"),
        failure=f"min({failure_expr}) OVER (PARTITION BY message_id)",
    )
    return with_columns(
        with_first_failure,
        is_loaded="s3_key IS NOT NULL AND (entry_number >= failure.entry_number) IS NOT TRUE",
        error_code="IF(is_readable, failure.file_error, 'bad_message')",
    ).select(
        "message_id", "s3_key", "object_id", "record_count", "is_loaded", "error_code"
    )


def message_outcomes(load_statuses: DataFrame) -> DataFrame:
    """Aggregate `with_load_status` output into load counts and an acknowledgement flag per message."""
    return aggregate(
        load_statuses,
        ["message_id", "error_code"],
        files_announced="count(s3_key)",
        files_loaded="count_if(is_loaded)",
        records_loaded="sum(IF(is_loaded, record_count, 0))",
    ).selectExpr("*", "error_code IS NULL AS acknowledged")
