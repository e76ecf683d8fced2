"""Reconciliation checks on a batch's scope: the stored rows of its feed whose scope date is in its window.

All checks are read-only. Each snapshot is compared with the current state of the final tables.
"""

from pyspark.sql import DataFrame

from keepstep.functions.batches import IS_SNAPSHOT
from keepstep.functions.times import utc_day
from keepstep.model.vocabulary import (
    FEED_KEY,
    ROW_KEY,
    ROW_TIMESTAMP_COLUMNS,
    WINDOW_COLUMNS,
)
from keepstep.operators.frames import aggregate, with_columns, without
from keepstep.operators.gate import (
    check_delete_eligibility,
    sum_counts_by_batch,
    with_scope_rule,
)
from keepstep.operators.intervals import join_windows
from keepstep.operators.keys import with_rule_key
from keepstep.sources.scratch import materialize

SCOPE_DATE = "IF(scoped_by_update, source_updated_at, source_created_at)"


def join_scopes(rows: DataFrame, batches: DataFrame, where: str = "true") -> DataFrame:
    """Join rows to the batches whose scope contains them. `batches` must have `scoped_by_update`."""
    return join_windows(
        rows, batches, SCOPE_DATE, where=where, feed_settings=["scoped_by_update"]
    )


def active(rows: DataFrame) -> DataFrame:
    return rows.where("NOT is_source_deleted")


def get_delete_eligible_snapshots(
    checked_batches: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the scopes of the delete-eligible batches, plus any extra columns or expressions."""
    return checked_batches.where("may_delete").selectExpr(
        *FEED_KEY, *WINDOW_COLUMNS, "scoped_by_update", *extra_columns
    )


def find_missing_rows(
    stored: DataFrame,
    records: DataFrame,
    batches: DataFrame,
    rules: DataFrame | None,
    join_key_expr: str,
) -> DataFrame:
    """Return, for each delete-eligible snapshot, the active rows in its scope that match none of its records.

    `join_key_expr` is evaluated on both rows and records. Any record with a key counts as present, even if
    it is invalid or dated outside the window. Adds the snapshot's `batch_id` and `started_at`.
    """
    key_counts = materialize(
        aggregate(
            with_columns(
                records, business_key=f"IF(business_key IS NULL, NULL, {join_key_expr})"
            ),
            ["batch_id", "business_key", *FEED_KEY],
            record_count="count(*)",
            valid_count="count_if(is_valid)",
        )
    )
    checked_batches = check_delete_eligibility(
        batches, sum_counts_by_batch(key_counts), rules
    )
    snapshots = materialize(
        get_delete_eligible_snapshots(checked_batches, "batch_id", "started_at")
    )
    in_scope_rows = join_scopes(
        with_columns(active(stored), _match=join_key_expr), snapshots
    )
    present_keys = key_counts.withColumnRenamed("business_key", "_match")
    return without(in_scope_rows, present_keys, ["batch_id", "_match", *FEED_KEY]).drop(
        "_match"
    )


def find_missing_by_rule_key(
    stored: DataFrame, records: DataFrame, batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Run `find_missing_rows` on the key fields of each feed's rule, adding `rule_key` and `scope_date`."""
    keyed_dfs = (with_rule_key(df, rules) for df in (stored, records))
    return with_columns(
        find_missing_rows(*keyed_dfs, batches, rules, "rule_key"), scope_date=SCOPE_DATE
    )


def find_missing_by_key_hash(
    stored: DataFrame, records: DataFrame, batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Run `find_missing_rows` on a 64-bit hash of the business key, which is cheaper to shuffle and compare.

    A hash collision can hide a missing row, but never causes a present row to be reported as missing.
    """
    return find_missing_rows(stored, records, batches, rules, "xxhash64(business_key)")


def check_count_parity(
    stored: DataFrame, records: DataFrame, batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each batch's row counts at every layer, with `warnings` for any mismatches."""
    key_counts = aggregate(
        with_columns(records, valid_key="IF(is_valid, business_key, NULL)"),
        ["batch_id", "valid_key"],
        records="count(*)",
    )
    batch_counts = aggregate(
        key_counts,
        ["batch_id"],
        raw_count="sum(records)",
        staging_count="sum(IF(valid_key IS NULL, 0, records))",
        key_count="count(valid_key)",
    )
    scopes = with_scope_rule(
        batches.where(IS_SNAPSHOT).select(*FEED_KEY, *WINDOW_COLUMNS).distinct(), rules
    )
    active_counts = aggregate(
        join_scopes(active(stored), scopes),
        [*FEED_KEY, *WINDOW_COLUMNS],
        held="count(*)",
    )
    batches_with_counts = (
        batches.join(active_counts, [*FEED_KEY, *WINDOW_COLUMNS], "left")
        .join(batch_counts, "batch_id", "left")
        .fillna(0, ["raw_count", "staging_count", "key_count", "held"])
    )
    return batches_with_counts.selectExpr(
        "batch_id",
        "bigint(api_record_count) AS api_record_count",
        "raw_count",
        "staging_count",
        "key_count",
        f"IF({IS_SNAPSHOT}, held, NULL) AS active_in_scope",
        """array_compact(array(
            IF(api_record_count <> raw_count, 'raw_differs', NULL),
            IF(staging_count < raw_count, 'rows_rejected', NULL),
            IF(key_count < staging_count, 'keys_repeated', NULL),
            IF(key_count < active_in_scope, 'snapshot_smaller', NULL))) AS warnings""",
    )


def compute_snapshot_coverage(
    stored: DataFrame, checked_batches: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return, per feed and day, how many active rows were checked by delete-eligible snapshots, and how often.

    Snapshots are pre-aggregated by window so that a row joins to each window only once.
    """
    scopes = materialize(
        aggregate(
            get_delete_eligible_snapshots(checked_batches, "started_at"),
            [*FEED_KEY, *WINDOW_COLUMNS],
            snapshots="count(*)",
            checked_at="max(started_at)",
        )
    )
    active_rows = with_columns(
        with_scope_rule(active(stored), rules), scope_date=SCOPE_DATE
    )
    counts_by_date = aggregate(
        active_rows.where("scope_date IS NOT NULL"),
        [*FEED_KEY, "scope_date"],
        row_count="count(*)",
    )
    checks_by_date = aggregate(
        join_windows(counts_by_date, scopes, "scope_date"),
        [*FEED_KEY, "scope_date", "row_count"],
        snapshots="sum(snapshots)",
        checked_at="max(checked_at)",
    )
    day_key = [*FEED_KEY, "scope_day"]
    daily_totals = aggregate(
        with_columns(counts_by_date, scope_day=utc_day("scope_date")),
        day_key,
        active_rows="sum(row_count)",
    )
    daily_checks = aggregate(
        with_columns(checks_by_date, scope_day=utc_day("scope_date")),
        day_key,
        checked_rows="sum(row_count)",
        checks="sum(row_count * snapshots)",
        last_checked_at="max(checked_at)",
    )
    coverage = daily_totals.join(daily_checks, day_key, "left").fillna(
        0, ["checked_rows", "checks"]
    )
    return coverage.selectExpr(
        *day_key,
        "active_rows",
        "checked_rows",
        "active_rows - checked_rows AS unchecked_rows",
        "checks",
        "last_checked_at",
    )


def find_scope_date_changes(
    stored: DataFrame, valid_records: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the keys that appear with more than one scope date."""
    columns = [*ROW_KEY, "brand_key", *ROW_TIMESTAMP_COLUMNS]
    row_versions = with_scope_rule(
        stored.select(*columns).union(valid_records.select(*columns)), rules
    )
    date_ranges = aggregate(
        row_versions.selectExpr(*ROW_KEY, f"{SCOPE_DATE} AS scope_date").distinct(),
        ["source_entity", "business_key"],
        distinct_dates="count(scope_date)",
        earliest_date="min(scope_date)",
        latest_date="max(scope_date)",
    )
    return with_columns(
        date_ranges.where("distinct_dates > 1"),
        crosses_day=f"{utc_day('earliest_date')} <> {utc_day('latest_date')}",
    )
