"""Process change data capture (CDC) events: inserts, updates and deletes of game transactions."""

from pyspark.sql import DataFrame

from keepstep.functions.marks import EVENT_DELETION
from keepstep.functions.text import business_key, fold, stable_uuid
from keepstep.functions.times import MICROS_PER_DAY, VERSION_TIME, micros_between
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import (
    DEFAULT_LOOKBACK_DAYS,
    DELETE_FIELDS,
    FEED_KEY,
    REACTIVATION_FIELDS,
    ROW_KEY,
    ROW_TIMESTAMP_COLUMNS,
)
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    matching,
    struct_of,
    union_all,
)
from keepstep.operators.ordering import (
    after,
    before,
    with_range_number,
    running_inclusive,
    with_running_aggregates,
)
from keepstep.operators.scopes import active, join_scopes

_EVENT_ORDER = ("event_time", "log_seq")
_SUMMARY_COLUMNS = (
    "player_username",
    "bet_amount",
    "payout_amount",
    "source_created_at",
)
_AMOUNT_COLUMNS = ("bet_amount", "payout_amount")


def validate_events(events: DataFrame) -> DataFrame:
    """Add game record columns and set `reason_code` on invalid events. Supports streaming input."""
    return with_columns(
        events,
        source_entity=f"'{GAME.entities[0]}'",
        business_key=business_key("brand_key", *GAME.key_parts),
        player_username=fold("player_username"),
        source_updated_at="event_time",
        reason_code="""CASE WHEN (op IN ('insert', 'update', 'delete')) IS NOT TRUE THEN 'unknown_op'
            WHEN coalesce(trim(external_id), '') = '' THEN 'missing_key' END""",
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by log sequence number."""
    return first_per_key(events, ["log_seq"], "log_seq")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Run `validate_events` and keep the inserts, updates and deletes that have a source ID."""
    return validate_events(events).where("reason_code IS NULL")


def apply_events(target: DataFrame, events: DataFrame) -> DataFrame:
    """Apply deduplicated, valid events to the target rows in event-time order.

    Returns one row per event with its `outcome`: insert, update, reactivate, delete, tombstone (a
    delete of an unknown key), stale or none. When `changes_row` is true, the other columns hold the
    final table row after the event. Each result depends only on the target row, the previous event
    and the last preceding upsert, so it can be computed with running aggregates.
    """
    values_struct = struct_of(*GAME.values)
    existing_rows = matching(target, events, ["business_key"]).selectExpr(
        "business_key",
        "id",
        "player_id",
        *REACTIVATION_FIELDS,
        "brand_key AS stored_brand",
        "is_source_deleted AS stored_deleted",
        f"{VERSION_TIME} AS stored_version",
        f"{values_struct} AS stored_content",
        f"{struct_of(*DELETE_FIELDS)} AS stored_deletion",
    )
    changes = events.selectExpr(
        *ROW_KEY,
        *_EVENT_ORDER,
        "brand_key",
        "op = 'delete' AS is_delete",
        f"{values_struct} AS content",
    )
    changes = with_range_number(changes, ["business_key"], _EVENT_ORDER).join(
        existing_rows, "business_key", "left"
    )

    def build_event_struct(field: str, condition: str = "true") -> str:
        return (
            f"IF(NOT is_stale AND {condition}, {struct_of(*_EVENT_ORDER, field)}, NULL)"
        )

    with_history = with_running_aggregates(
        with_columns(changes, is_stale="coalesce(event_time < stored_version, false)"),
        ["business_key"],
        _EVENT_ORDER,
        "range_number",
        previous=before("max", build_event_struct("is_delete")),
        last_upsert=before("max", build_event_struct("content", "NOT is_delete")),
        first_event=running_inclusive("min", build_event_struct("brand_key")),
    )
    classified = with_columns(
        with_columns(
            with_history, was_deleted="coalesce(previous.is_delete, stored_deleted)"
        ),
        outcome="""CASE WHEN is_stale THEN 'stale'
            WHEN was_deleted IS NULL THEN IF(is_delete, 'tombstone', 'insert')
            WHEN was_deleted THEN IF(is_delete, 'none', 'reactivate')
            ELSE IF(is_delete, 'delete', 'update') END""",
        content="IF(is_delete, coalesce(last_upsert.content, stored_content), content)",
        deletion=f"IF(is_delete, {EVENT_DELETION}, NULL)",
    )
    return classified.selectExpr(
        *ROW_KEY,
        f"coalesce(id, {stable_uuid(*ROW_KEY)}) AS id",
        "player_id",
        "coalesce(stored_brand, first_event.brand_key) AS brand_key",
        "content.*",
        "is_delete AS is_source_deleted",
        "deletion.*",
        *REACTIVATION_FIELDS,
        *_EVENT_ORDER,
        "outcome",
        "outcome NOT IN ('stale', 'none') AS changes_row",
        "IF(previous IS NULL, stored_deletion, NULL) AS old_deletion",
    )


def get_rows_changed_by_events(applied_events: DataFrame) -> DataFrame:
    """Return the latest version of each row changed by `apply_events`."""
    return first_per_key(
        applied_events.where("changes_row"),
        ["business_key"],
        "event_time DESC, log_seq DESC",
    )


def get_latest_state(events: DataFrame) -> DataFrame:
    """Return the latest valid event and the latest upsert values for each key.

    Both use `max`, so duplicates and arrival order have no effect. Supports streaming input.
    """
    latest = aggregate(
        events,
        ["business_key"],
        last_event=f"max({struct_of(*_EVENT_ORDER, 'op')})",
        last_upsert=f"max(IF(op = 'delete', NULL, {struct_of(*_EVENT_ORDER, *_SUMMARY_COLUMNS)}))",
    )
    return latest.selectExpr(
        "business_key",
        "last_event.op AS last_op",
        "last_event.event_time",
        "last_event.log_seq",
        "last_event.op = 'delete' AS is_deleted",
        *(f"last_upsert.{name}" for name in _SUMMARY_COLUMNS),
    )


def combine_with_records(valid_records: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest API or CDC change per key. Ties prefer deletes, then other CDC events."""
    api_changes = valid_records.selectExpr(
        "business_key",
        "version_time",
        "0 AS strength",
        "object_id AS major",
        "line_number AS minor",
        *_SUMMARY_COLUMNS,
    )
    cdc_changes = events.selectExpr(
        "business_key",
        "event_time AS version_time",
        "IF(op = 'delete', 2, 1) AS strength",
        "log_seq AS major",
        "0 AS minor",
        *(f"IF(op = 'delete', NULL, {name}) AS {name}" for name in _SUMMARY_COLUMNS),
    )
    latest_changes = aggregate(
        api_changes.unionByName(cdc_changes),
        ["business_key"],
        winner=f"max({struct_of('version_time', 'strength', 'major', 'minor', *_SUMMARY_COLUMNS)})",
        api_count="count_if(strength = 0)",
        cdc_count="count_if(strength > 0)",
    )
    return latest_changes.selectExpr(
        "business_key",
        "IF(winner.strength = 0, 'api', 'cdc') AS origin",
        "IF(winner.strength = 2, 'delete', 'upsert') AS op",
        *(f"winner.{name}" for name in ("version_time", *_SUMMARY_COLUMNS)),
        "api_count",
        "cdc_count",
    )


def confirm_events(
    upserts: DataFrame, records: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Find when each event was first confirmed by an API record with the same or a later version.

    A record confirms every event up to the earlier of its version and landing times. Sorting both
    inputs by that time lets a running minimum find the earliest such record without a range join.
    """
    confirming_records = records.where("version_time IS NOT NULL").selectExpr(
        "business_key", "least(version_time, landed_at) AS event_time", "landed_at"
    )
    timeline = union_all(
        upserts.select("log_seq", "business_key", "event_time"), confirming_records
    )
    with_first_landed_at = with_running_aggregates(
        with_range_number(
            timeline, ["business_key"], ["event_time", "landed_at", "log_seq"]
        ),
        ["business_key"],
        ["event_time", "landed_at"],
        "range_number",
        first_landed_at=after("min", "landed_at"),
    )
    delay_micros = micros_between("event_time", "first_landed_at")
    return with_first_landed_at.where("log_seq IS NOT NULL").selectExpr(
        "log_seq",
        "business_key",
        "event_time",
        f"coalesce({delay_micros} < {lookback_days * MICROS_PER_DAY}, false) AS is_confirmed",
        "IF(is_confirmed, first_landed_at, NULL) AS confirmed_at",
    )


def compare_with_snapshots(
    target: DataFrame,
    applied_events: DataFrame,
    snapshots: DataFrame,
    batch_records: DataFrame,
) -> DataFrame:
    """Compare each snapshot, by key, with the CDC-derived state as of the snapshot's start.

    `applied_events` is the output of `apply_events`. Each row version gets a validity period, so
    all snapshots are compared in one pass. `verdict` is agree, differ, only_cdc or only_snapshot.
    """
    columns = [
        "business_key",
        *FEED_KEY,
        *ROW_TIMESTAMP_COLUMNS,
        *_AMOUNT_COLUMNS,
        "is_source_deleted",
    ]
    versions = union_all(
        target.select(*columns),
        applied_events.where("changes_row").select(*columns, *_EVENT_ORDER),
    )
    validity_periods = with_running_aggregates(
        with_range_number(
            matching(versions, snapshots, FEED_KEY), ["business_key"], _EVENT_ORDER
        ),
        ["business_key"],
        _EVENT_ORDER,
        "range_number",
        held_until=after("min", "event_time"),
    )
    cdc_rows = join_scopes(
        active(validity_periods),
        snapshots,
        "(event_time > started_at) IS NOT TRUE AND (held_until <= started_at) IS NOT TRUE",
    )
    snapshot_rows = matching(
        batch_records.where("valid_count > 0"), snapshots, ["batch_id", *FEED_KEY]
    )

    def select_amounts(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "batch_id", "business_key", f"{struct_of(*_AMOUNT_COLUMNS)} AS {alias}"
        )

    joined = select_amounts(cdc_rows, "cdc").join(
        select_amounts(snapshot_rows, "snapshot"), ["batch_id", "business_key"], "full"
    )
    return joined.selectExpr(
        "batch_id",
        "business_key",
        """CASE WHEN snapshot IS NULL THEN 'only_cdc' WHEN cdc IS NULL THEN 'only_snapshot'
            WHEN cdc <=> snapshot THEN 'agree' ELSE 'differ' END AS verdict""",
        *(
            f"{alias}.{column} AS {alias}_{column}"
            for alias in ("cdc", "snapshot")
            for column in _AMOUNT_COLUMNS
        ),
    )


def count_verdicts(comparisons: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the keys with each `compare_with_snapshots` verdict per snapshot."""
    count_exprs = {
        f"{verdict}_count": f"count_if(verdict = '{verdict}')"
        for verdict in ("agree", "differ", "only_cdc", "only_snapshot")
    }
    counts = aggregate(comparisons, ["batch_id"], **count_exprs)
    snapshot_brands = snapshots.select("batch_id", "brand_key")
    return snapshot_brands.join(counts, "batch_id", "left").fillna(0, list(count_exprs))
