"""Apply any number of batches to the final tables, with the same result as applying them sequentially.

A delete-eligible batch first soft-deletes the active rows in its scope that are missing from it. Each
batch then upserts its latest valid record per key, which inserts, updates or reactivates the row.

There is no loop over batches. Everything that can happen to a key is modeled as a *step*:

- `stored`: the existing row before the first batch;
- `offer`: a batch has a valid record for the key;
- `listed`: a batch has the key, but only in invalid records;
- `absent`: a delete-eligible snapshot covers the row but does not contain the key.

Soft deletes never change a row's values, so those always come from the latest version so far. That
determines the row's scope date at every step, and therefore the `absent` steps. One window over each
key's steps then resolves everything else. Records are first deduplicated by batch and key, so even
a hot key has at most one step per batch of its feed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from keepstep.functions.marks import BATCH_REACTIVATION, NO_DELETION, SNAPSHOT_DELETION
from keepstep.functions.text import stable_uuid
from keepstep.functions.times import VERSION_TIME, is_older
from keepstep.model.vocabulary import (
    DELETE_FIELDS,
    FEED_KEY,
    REACTIVATION_FIELDS,
    ROW_KEY,
    ROW_TIMESTAMP_COLUMNS,
    APPLY_ORDER,
    WINDOW_COLUMNS,
)
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    flag_matches,
    struct_of,
    union_all,
    without,
)
from keepstep.operators.gate import (
    block_deletes,
    count_by_batch,
    check_delete_eligibility,
)
from keepstep.operators.keys import RECORD_ORDER
from keepstep.operators.scopes import get_delete_eligible_snapshots, join_scopes
from keepstep.operators.shards import compute_shard_counts, with_shard
from keepstep.operators.sieve import build_key_bloom_filter, filter_by_keys
from keepstep.session import SKEW_JOIN_SETTINGS, defaults_applied
from keepstep.sources.scratch import materialize

IS_ROW_CHANGE = "(outcome IN ('insert', 'update', 'delete', 'reactivate'))"
IS_STATE = f"(outcome = 'stored' OR {IS_ROW_CHANGE})"
# Each key maps to one shard. Including `shard` tells Spark that the key's steps are already co-located.
PARTITION_BY_KEY = f"PARTITION BY {', '.join(ROW_KEY)}, shard"

_KEY_WINDOW_SPEC = f"{PARTITION_BY_KEY} ORDER BY {', '.join(APPLY_ORDER)}"
_OVER_THROUGH_CURRENT = f"OVER ({_KEY_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
_OVER_PRECEDING = (
    f"OVER ({_KEY_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_APPLY_ORDER_STRUCT = struct_of(*APPLY_ORDER)
_HAS_VALUES = "(step IN ('stored', 'offer'))"
# Batch metadata that each step needs.
_BATCH_APPLY_COLUMNS = (
    "applied_in",
    "applied_at",
    *WINDOW_COLUMNS,
    "started_at",
    "may_delete",
    "is_overtaken",
    "scoped_by_update",
)


@dataclass(frozen=True)
class Backlog:
    """Batches that are ready to be applied, and their deduplicated records.

    `batches` holds ledger rows with their delete eligibility, apply order and `is_overtaken`.
    `sightings` has one row per batch and key, with the `columns` of its latest valid record. Its optional
    `turns` column is copied from `batches`, so drop it whenever the apply order or delete eligibility changes.

    `rewound` optionally lists keys to replay. If it is set, a batch flagged `is_past` can delete only those keys,
    starting at each key's `rewound_to` position, and a record flagged `is_muted` acts as if its batch were superseded.
    """

    batches: DataFrame
    sightings: DataFrame
    columns: Sequence[str]
    rewound: DataFrame | None = None

    @classmethod
    def gather(
        cls,
        records: DataFrame,
        batches: DataFrame,
        rules: DataFrame,
        columns: Sequence[str],
        superseded_batches: DataFrame | None = None,
        *,
        are_staged: bool = False,
    ) -> "Backlog":
        """Build a backlog by deduplicating the records and checking each batch's delete eligibility.

        The apply order defaults to start time. `columns` are the value columns to track, and must include both
        row timestamps. `superseded_batches` may insert and update rows, but cannot delete or reactivate them.

        Eligibility is checked first so that a single shuffle both deduplicates the records and attaches their
        batch metadata. This reads the records twice, so they are materialized unless `are_staged` is set.
        """
        records = records.select(
            "batch_id", *ROW_KEY, "brand_key", "is_valid", *RECORD_ORDER, *columns
        )
        if not are_staged:
            records = materialize(records)
        if "applied_in" not in batches.columns:
            batches = with_columns(batches, applied_in="0L", applied_at="started_at")
        if superseded_batches is None:
            batches = with_columns(batches, is_overtaken="false")
        else:
            batches = flag_matches(
                batches, superseded_batches, ["batch_id"], "is_overtaken"
            )
        checked_batches = check_delete_eligibility(
            batches,
            count_by_batch(records),
            rules,
            more_checks={"superseded": "is_overtaken"},
        )
        checked_batches = materialize(checked_batches)
        with defaults_applied(records.sparkSession, SKEW_JOIN_SETTINGS):
            deduped_records = materialize(
                aggregate_by_batch_and_key(
                    _with_batch_applications(records, checked_batches),
                    columns,
                    turns="first(turns)",
                )
            )
        return cls(checked_batches, deduped_records, list(columns))

    def forbid_deletes(self, batch_ids: DataFrame, reason: str) -> "Backlog":
        """Return a copy of the backlog with deletes blocked for the given batches."""
        return self._with_batches(
            materialize(block_deletes(self.batches, batch_ids, reason))
        )

    def where(self, condition: str) -> "Backlog":
        """Filter the backlog to the batches that meet the condition."""
        if self.batches.where(f"({condition}) IS NOT TRUE").isEmpty():
            return self
        return self._with_batches(self.batches.where(condition))

    def of(self, keys: DataFrame) -> "Backlog":
        """Filter `sightings` to the given keys. Delete eligibility is still based on all records."""
        return replace(self, sightings=filter_by_keys(self.sightings, keys))

    def _with_batches(self, batches: DataFrame) -> "Backlog":
        return replace(self, batches=batches, sightings=self.sightings.drop("turns"))


def aggregate_by_batch_and_key(
    records: DataFrame, columns: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return one row per batch and key, with record counts, the latest valid record's `columns` and any `extra_aggs`."""
    aggregated = aggregate(
        records,
        ["batch_id", *ROW_KEY, "brand_key"],
        record_count="count(*)",
        valid_count="count_if(is_valid)",
        latest=f"max(IF(is_valid, {struct_of(*RECORD_ORDER, *columns)}, NULL))",
        **extra_aggs,
    )
    return aggregated.select("*", *(f"latest.{name}" for name in columns)).drop(
        "latest"
    )


def apply_backlog(
    stored: DataFrame, backlog: Backlog, *, by_key: bool = False
) -> DataFrame:
    """Return the timeline of every stored or incoming key; see `resolve_timeline` for its columns.

    The result is partitioned by shard, or by key if `by_key` is set. The latter moves more data but avoids
    a shuffle in a later join on the key.
    """
    records = backlog.sightings.where("business_key IS NOT NULL")
    if "turns" not in records.columns:
        records = _with_batch_applications(records, backlog.batches)
    record_steps = with_columns(
        records.selectExpr("* EXCEPT (turns)", "inline(turns)"),
        step="IF(valid_count > 0, 'offer', 'listed')",
    )
    if backlog.rewound is not None:
        record_steps = with_columns(
            record_steps, is_overtaken="is_overtaken OR is_muted IS TRUE"
        )
    steps = union_all(build_initial_steps(stored, backlog.columns), record_steps)
    shard_counts = (
        None
        if by_key
        else compute_shard_counts(
            union_all(stored.select(*ROW_KEY), backlog.sightings.select(*ROW_KEY))
        )
    )
    delete_steps = _find_snapshot_deletes(
        _partition_and_sort(steps, shard_counts), backlog
    )
    return resolve_timeline(
        _partition_and_sort(union_all(steps, delete_steps), shard_counts),
        backlog.columns,
    )


def select_candidate_rows(
    stored: DataFrame, backlog: Backlog, *extra_keys: DataFrame
) -> DataFrame:
    """Return the stored rows the backlog could change: those with an incoming key or in its snapshots' date range.

    Keys in `extra_keys` count as incoming. Keys are checked with a Bloom filter, so the rows are scanned but not
    shuffled. A false positive has only its own `stored` step, so it stays unchanged.
    """
    snapshot_ranges = aggregate(
        get_delete_eligible_snapshots(backlog.batches),
        FEED_KEY,
        _from="min(requested_from)",
        _to="max(requested_to)",
    )
    keys = union_all(*(df.select(*ROW_KEY) for df in (backlog.sightings, *extra_keys)))
    passes_bloom_filter = build_key_bloom_filter(keys) & expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ROW_KEY)
    )
    # Exclude false positives with duplicate keys, which would otherwise be merged into a single timeline.
    duplicate_keys = materialize(
        aggregate(
            stored.where(passes_bloom_filter), ROW_KEY, row_count="count(*)"
        ).where("row_count > 1")
    )
    false_positive_keys = materialize(
        without(
            duplicate_keys,
            keys.join(duplicate_keys, list(ROW_KEY), "left_semi"),
            ROW_KEY,
        )
    )
    flagged_rows = stored.join(
        false_positive_keys.selectExpr(*ROW_KEY, "true AS _is_stray"),
        list(ROW_KEY),
        "left",
    )
    in_snapshot_range = " OR ".join(
        f"{name} BETWEEN _from AND _to" for name in ROW_TIMESTAMP_COLUMNS
    )
    is_candidate = (passes_bloom_filter & isnull("_is_stray")) | expr(in_snapshot_range)
    return (
        flagged_rows.join(materialize(snapshot_ranges), list(FEED_KEY), "left")
        .where(is_candidate)
        .drop("_is_stray", "_from", "_to")
    )


def build_initial_steps(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert each stored row into the first step for its key."""
    return stored.selectExpr(
        *ROW_KEY,
        "brand_key",
        "id",
        "player_id",
        *columns,
        "'stored' AS step",
        "is_source_deleted AS stored_deleted",
        f"{struct_of(*DELETE_FIELDS)} AS stored_deletion",
        f"{struct_of(*REACTIVATION_FIELDS)} AS stored_reactivation",
    )


def resolve_timeline(steps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply each key's steps in order. Return one row per step, with the resulting final-table row and:

    - the step's `shard`, apply order, `started_at` and `valid_count`;
    - `outcome`: stored, insert, update, duplicate, stale, reactivate, delete or none;
    - `values_changed`, and `old_deletion`, the delete fields before the step;
    - `was_checked`: whether a delete-eligible snapshot found the row active in its scope;
    - `first_batch_id`: the batch that inserted the row;
    - `state_number`, `state_ends_at` and `is_last_state`: the state's position in the key's history;
    - `is_last`, and `is_changed`: whether any step so far has changed the row.
    """
    # First, find the row's values before each step, and the step that created the row.
    values_expr = struct_of(*columns)
    versioned_values_expr = f"""IF({_HAS_VALUES},
        struct({VERSION_TIME} AS version, {', '.join(APPLY_ORDER)}, {values_expr} AS content), NULL)"""
    origin_expr = f"IF({_HAS_VALUES}, struct(id, player_id, brand_key, batch_id), NULL)"
    with_prior_values = with_columns(
        steps,
        held=f"max({versioned_values_expr}) {_OVER_PRECEDING}",
        origin=f"first({origin_expr}, true) {_OVER_THROUGH_CURRENT}",
        is_last=f"lead(step) OVER ({_KEY_WINDOW_SPEC}) IS NULL",
    )

    # Next, find whether the row is deleted before each step, which determines the outcome.
    is_deleted_after = """CASE WHEN step = 'stored' THEN stored_deleted
        WHEN step = 'absent' THEN true
        WHEN step = 'offer' AND (held IS NULL OR NOT is_overtaken) THEN false END"""
    is_accepted = f"({_HAS_VALUES} AND NOT {is_older(VERSION_TIME, 'held.version')})"
    prior_scope_date = "IF(scoped_by_update, held.content.source_updated_at, held.content.source_created_at)"
    with_change_flags = with_columns(
        with_prior_values,
        is_new="held IS NULL",
        is_taken=is_accepted,
        content=f"IF({is_accepted}, {values_expr}, held.content)",
        values_changed=f"{is_accepted} AND NOT ({values_expr} <=> held.content)",
        is_covered=f"""may_delete AND brand_key = origin.brand_key
            AND requested_from <= {prior_scope_date} AND {prior_scope_date} < requested_to""",
        leaves_deleted=is_deleted_after,
    )
    with_outcomes = with_columns(
        with_columns(
            with_change_flags,
            was_deleted=f"last(leaves_deleted, true) {_OVER_PRECEDING}",
        ),
        outcome="""CASE WHEN step = 'stored' THEN 'stored'
            WHEN step = 'absent' AND NOT was_deleted THEN 'delete'
            WHEN step <> 'offer' THEN 'none'
            WHEN is_new THEN 'insert'
            WHEN was_deleted AND NOT is_overtaken THEN 'reactivate'
            WHEN NOT is_taken THEN 'stale'
            WHEN values_changed THEN 'update'
            ELSE 'duplicate' END""",
    )

    # Finally, forward-fill the delete and reactivation fields from the steps that set them.
    deletion_expr = f"""CASE outcome WHEN 'stored' THEN stored_deletion
        WHEN 'delete' THEN {SNAPSHOT_DELETION} WHEN 'reactivate' THEN {NO_DELETION} END"""
    reactivation_expr = f"""CASE outcome WHEN 'stored' THEN stored_reactivation
        WHEN 'reactivate' THEN {BATCH_REACTIVATION} END"""
    with_history = with_columns(
        with_columns(with_outcomes, new_deletion=deletion_expr),
        old_deletion=f"last(new_deletion, true) {_OVER_PRECEDING}",
        reactivation=f"last({reactivation_expr}, true) {_OVER_THROUGH_CURRENT}",
        is_changed=f"max({IS_ROW_CHANGE}) {_OVER_THROUGH_CURRENT}",
        state_number=f"int(count(IF({IS_STATE}, true, NULL)) {_OVER_THROUGH_CURRENT})",
        state_ends_at=f"lead(IF({IS_STATE}, started_at, NULL)) IGNORE NULLS OVER ({_KEY_WINDOW_SPEC})",
        is_last_state=f"lead(IF({IS_STATE}, true, NULL)) IGNORE NULLS OVER ({_KEY_WINDOW_SPEC}) IS NULL",
    )
    return with_columns(
        with_history, deletion="coalesce(new_deletion, old_deletion)"
    ).selectExpr(
        *ROW_KEY,
        f"coalesce(origin.id, {stable_uuid(*ROW_KEY)}) AS id",
        "origin.player_id",
        "origin.brand_key",
        "content.*",
        "coalesce(leaves_deleted, was_deleted) AS is_source_deleted",
        "deletion.*",
        "reactivation.*",
        "shard",
        *APPLY_ORDER,
        "started_at",
        "valid_count",
        "outcome",
        "values_changed",
        "old_deletion",
        "coalesce(NOT was_deleted AND (step = 'absent' OR is_covered), false) AS was_checked",
        "origin.batch_id AS first_batch_id",
        "state_number",
        "state_ends_at",
        "is_last_state",
        "is_last",
        "is_changed",
    )


def get_final_rows(timeline: DataFrame) -> DataFrame:
    """Return each key's row after its last step."""
    return timeline.where("is_last AND is_source_deleted IS NOT NULL")


def get_changed_rows(timeline: DataFrame) -> DataFrame:
    """Return the final state of each row that the timeline inserted or changed."""
    return timeline.where("is_last AND is_changed")


def _with_batch_applications(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Add a `turns` array with one entry per match in `batches` on batch id and feed, without duplicating rows."""
    batch_applications = aggregate(
        batches,
        ["batch_id", *FEED_KEY],
        turns=f"collect_list({struct_of(*_BATCH_APPLY_COLUMNS)})",
    )
    return rows.join(batch_applications, ["batch_id", *FEED_KEY], "left")


def _partition_and_sort(steps: DataFrame, shard_counts: DataFrame | None) -> DataFrame:
    """Co-locate each key's steps and sort them in apply order.

    Without this, Spark evaluates the window functions' arguments first and shuffles them too.
    """
    if shard_counts is None:
        partitioned_steps = with_columns(
            steps.repartition(*ROW_KEY), shard="hash(source_entity)"
        )
    else:
        partitioned_steps = with_shard(steps, shard_counts).repartition("shard")
    return partitioned_steps.sortWithinPartitions(*ROW_KEY, "shard", *APPLY_ORDER)


def _find_snapshot_deletes(steps: DataFrame, backlog: Backlog) -> DataFrame:
    """For each step, find the first delete-eligible snapshot that covers the row before the key's next step.

    A snapshot containing the key would itself be a step, so any snapshot between two steps must be missing it.
    """
    versioned_dates_expr = struct_of(
        f"{VERSION_TIME} AS version", *APPLY_ORDER, *ROW_TIMESTAMP_COLUMNS
    )
    step_intervals = steps.selectExpr(
        *ROW_KEY,
        f"first(IF({_HAS_VALUES}, brand_key, NULL), true) {_OVER_THROUGH_CURRENT} AS brand_key",
        f"max(IF({_HAS_VALUES}, {versioned_dates_expr}, NULL)) {_OVER_THROUGH_CURRENT} AS held",
        f"{_APPLY_ORDER_STRUCT} AS since",
        f"lead({_APPLY_ORDER_STRUCT}) OVER ({_KEY_WINDOW_SPEC}) AS until",
    ).select("*", *(f"held.{name}" for name in ROW_TIMESTAMP_COLUMNS))
    columns = [f"{_APPLY_ORDER_STRUCT} AS turn", "started_at"]
    join_condition = "turn > since AND (until IS NULL OR turn < until)"
    if backlog.rewound is not None:
        step_intervals = step_intervals.join(backlog.rewound, list(ROW_KEY), "left")
        columns = [*columns, "is_past"]
        join_condition = f"{join_condition} AND (NOT is_past OR turn >= rewound_to)"
    delete_candidates = join_scopes(
        step_intervals,
        get_delete_eligible_snapshots(backlog.batches, *columns),
        join_condition,
    )
    earliest_deletes = aggregate(
        delete_candidates, [*ROW_KEY, "since"], first="min(struct(turn, started_at))"
    )
    return earliest_deletes.selectExpr(
        *ROW_KEY, "first.turn.*", "first.started_at", "'absent' AS step"
    )
