"""Apply batches and CDC events to the game table on a single timeline.

Unlike batch-only processing, this requires a sequential replay of each key's steps: a tombstone
determines which versions are accepted, and those determine which snapshots cover the row. Spark
builds, partitions and sorts the steps, and `keepstep.operators.walk` replays them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keepstep.functions.marks import (
    BATCH_REACTIVATION,
    EVENT_DELETION,
    SNAPSHOT_DELETION,
)
from keepstep.functions.text import stable_uuid
from keepstep.functions.times import VERSION_TIME
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import (
    CDC_DELETE_REASON,
    FEED_KEY,
    ROW_KEY,
    ROW_TIMESTAMP_COLUMNS,
)
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    struct_of,
    union_all,
    without,
)
from keepstep.operators.ordering import (
    after,
    before,
    with_range_number,
    running_inclusive,
    with_running_aggregates,
)
from keepstep.operators.scopes import get_delete_eligible_snapshots, join_scopes
from keepstep.operators.timeline import Backlog, build_initial_steps
from keepstep.operators.walk import NULL_TIMESTAMP, Step, walk
from keepstep.sources.scratch import materialize

_KEY = ["business_key"]
# Batches have no log sequence number, so they sort before events with the same timestamp.
_ORDER = ("applied_at", "log_seq", "batch_id")
_ORDER_STRUCT = struct_of(*_ORDER)
_RUNNING_WINDOW_ARGS = (_KEY, _ORDER, "range_number")


def apply_batches_and_events(
    stored: DataFrame, backlog: Backlog, events: DataFrame
) -> DataFrame:
    """Return one row per step with the resulting final-table row, its `outcome` and its `origin` (api or cdc).

    Batches are ordered by start time and events by capture time. `is_last` marks the step that
    holds each key's final row. Events that are guaranteed no-ops are returned without row values.
    """
    batch_timing = backlog.batches.select(
        "batch_id", *FEED_KEY, "started_at", "applied_at", "is_overtaken"
    )
    batch_records = backlog.sightings.join(batch_timing, ["batch_id", *FEED_KEY])
    batch_steps = with_columns(batch_records.where("valid_count > 0"), step="'offer'")
    event_steps = events.selectExpr(
        *ROW_KEY,
        "brand_key",
        *(f"IF(op = 'delete', NULL, {name}) AS {name}" for name in GAME.values),
        "event_time",
        "log_seq",
        "captured_at AS applied_at",
        "IF(op = 'delete', 'delete', 'upsert') AS step",
    )
    versions = union_all(
        build_initial_steps(stored, list(GAME.values)), batch_steps, event_steps
    )
    steps = _with_parts_and_facts(
        union_all(versions, _find_candidate_deletes(versions, backlog))
    )
    return _replay_runs_in_parallel(steps).selectExpr(
        *ROW_KEY,
        f"coalesce(owner.id, {stable_uuid(*ROW_KEY)}) AS id",
        "owner.player_id",
        "owner.brand_key",
        "content.*",
        "is_source_deleted",
        "deletion.*",
        "reactivation.*",
        "batch_id",
        "log_seq",
        "CASE WHEN log_seq IS NOT NULL THEN 'cdc' WHEN batch_id IS NOT NULL THEN 'api' END AS origin",
        "outcome",
        "valid_count",
        "old_deletion",
        "is_last",
    )


def _find_candidate_deletes(versions: DataFrame, backlog: Backlog) -> DataFrame:
    """Find delete-eligible snapshots that omit a key but cover a timestamp of one of its versions so far."""
    key_timestamps = aggregate(
        versions,
        [*ROW_KEY, *ROW_TIMESTAMP_COLUMNS],
        first=f"min(struct({_ORDER_STRUCT} AS turn, brand_key))",
    )
    key_brands = aggregate(key_timestamps, ROW_KEY, brand_key="min(first).brand_key")
    snapshots = get_delete_eligible_snapshots(
        backlog.batches, "batch_id", "started_at", "applied_at"
    )
    covered_keys = join_scopes(
        key_timestamps.join(key_brands, list(ROW_KEY)),
        snapshots,
        "(applied_at < first.turn.applied_at) IS NOT TRUE",
    ).select("business_key", *snapshots.columns)
    missing_keys = without(
        covered_keys.distinct(),
        backlog.sightings,
        ["batch_id", "business_key", *FEED_KEY],
    )
    return with_columns(missing_keys, step="'absent'")


def _with_parts_and_facts(steps: DataFrame) -> DataFrame:
    """Pack each step's row values into structs and add the `facts` that determine its outcome."""

    def to_micros(timestamp_expr: str) -> str:
        return f"coalesce(unix_micros({timestamp_expr}), {NULL_TIMESTAMP})"

    fact_exprs = Step(
        name="step",
        time=to_micros(f"coalesce(event_time, {VERSION_TIME})"),
        created_at=to_micros("source_created_at"),
        updated_at=to_micros("source_updated_at"),
        deleted_at=to_micros("deletion.source_deleted_at"),
        scope_from=to_micros("requested_from"),
        scope_to=to_micros("requested_to"),
        scoped_by_update="scoped_by_update",
        leaves_deleted="coalesce(stored_deleted, step IN ('absent', 'delete'))",
        deleted_by_event=f"deletion.source_delete_reason <=> '{CDC_DELETE_REASON}'",
        is_overtaken="is_overtaken",
    )
    deletion_expr = f"""CASE step WHEN 'stored' THEN stored_deletion
        WHEN 'absent' THEN {SNAPSHOT_DELETION} WHEN 'delete' THEN {EVENT_DELETION} END"""
    return with_columns(steps, deletion=deletion_expr).selectExpr(
        *ROW_KEY,
        *_ORDER,
        "valid_count",
        "IF(step = 'absent', NULL, struct(brand_key, id, player_id)) AS owner",
        f"{struct_of(*GAME.values)} AS content",
        "deletion",
        f"IF(step = 'offer', {BATCH_REACTIVATION}, stored_reactivation) AS reactivation",
        f"{struct_of(*(f'{sql} AS {name}' for name, sql in fact_exprs._asdict().items()))} AS facts",
    )


def _replay_steps(steps: DataFrame, run_keys: list[str]) -> DataFrame:
    """Replay the steps of each `run_keys` group in order, starting from an empty state."""
    window_spec = f"PARTITION BY {', '.join(run_keys)} ORDER BY {', '.join(_ORDER)}"
    sorted_steps = with_columns(
        steps,
        owner=f"first(owner, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        starts_run=f"row_number() OVER ({window_spec}) = 1",
        is_last=f"lead(business_key) OVER ({window_spec}) IS NULL",
    ).sortWithinPartitions(*run_keys, *_ORDER)
    output_template = sorted_steps.drop("facts").withColumns(
        {
            "old_deletion": col("deletion"),
            "outcome": lit(""),
            "is_source_deleted": lit(False),
        }
    )
    return sorted_steps.mapInArrow(walk, output_template.schema.toNullable())


def _replay_runs_in_parallel(steps: DataFrame) -> DataFrame:
    """Replay the runs of all keys in parallel. Only a row's last reactivation must propagate across runs."""
    steps_with_runs = split_into_runs(steps)
    replayed = _replay_steps(
        steps_with_runs.where("idle_as IS NULL").select(
            *steps.columns, "run", "range_number"
        ),
        [*_KEY, "run"],
    )
    merged_runs = with_running_aggregates(
        materialize(replayed),
        *_RUNNING_WINDOW_ARGS,
        last=running_inclusive(
            "max",
            f"IF(reactivation IS NULL, NULL, struct({_ORDER_STRUCT}, reactivation))",
        ),
        steps_left=after("sum", "1"),
    )
    noop_steps = steps_with_runs.where("idle_as IS NOT NULL").selectExpr(
        *ROW_KEY, *_ORDER, "idle_as AS outcome", "false AS is_last"
    )
    return union_all(
        with_columns(
            merged_runs, reactivation="last.reactivation", is_last="steps_left = 0"
        ),
        noop_steps,
    )


def split_into_runs(steps: DataFrame) -> DataFrame:
    """Add `run`, so that a hot key can be replayed in parallel, and `idle_as`, the outcome of no-op events.

    An upsert event that is at least as new as every prior version, and newer than every prior delete, is
    always applied and leaves the row active, so it can start a run. Later events with an older timestamp
    are stale. A delete that is at least as new as every prior version always leaves the row deleted, so
    the deletes immediately following it are no-ops.
    """
    steps_with_history = with_running_aggregates(
        with_range_number(steps, _KEY, _ORDER),
        *_RUNNING_WINDOW_ARGS,
        newest_version=before("max", "IF(facts.name = 'delete', NULL, facts.time)"),
        newest_delete=before("max", "facts.deleted_at"),
        last_version=before(
            "max", f"IF(facts.name IN ('offer', 'upsert'), {_ORDER_STRUCT}, NULL)"
        ),
        first=running_inclusive(
            "min", f"IF(owner IS NULL, NULL, struct({_ORDER_STRUCT}, owner))"
        ),
    )
    is_newest = "(facts.time < newest_version) IS NOT TRUE"
    is_run_start = f"facts.name = 'upsert' AND {is_newest} AND (facts.time <= newest_delete) IS NOT TRUE"
    steps_with_runs = with_running_aggregates(
        with_columns(steps_with_history, owner="first.owner"),
        *_RUNNING_WINDOW_ARGS,
        run=running_inclusive(
            "max",
            f"IF({is_run_start}, struct({_ORDER_STRUCT} AS turn, facts.time), NULL)",
        ),
        sure_delete=before(
            "max", f"IF(facts.name = 'delete' AND {is_newest}, {_ORDER_STRUCT}, NULL)"
        ),
    )
    noop_outcome = """CASE WHEN facts.name = 'delete' AND coalesce(sure_delete > last_version, sure_delete IS NOT NULL)
        THEN 'none' WHEN log_seq IS NOT NULL AND facts.time < run.time THEN 'stale' END"""
    return materialize(
        with_columns(steps_with_runs, idle_as=noop_outcome).select(
            *steps.columns, "range_number", "run", "idle_as"
        )
    )
