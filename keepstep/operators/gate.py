"""Delete eligibility checks: whether a batch is complete and safe enough to treat missing rows as deleted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.batches import HAS_WINDOW, IS_ABORTED, IS_SNAPSHOT
from keepstep.functions.text import first_matching_label, quote
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import aggregate, with_columns, flag_matches
from keepstep.operators.intervals import join_windows

# Skip reasons recorded in the audit, mapped to their conditions. The first match is reported.
_BASIC_CHECKS = {
    "Unknown batch_id": "run_type IS NULL",
    "run_type is not allowed to perform delete reconciliation": f"NOT {IS_SNAPSHOT}",
    "raw or staging rows are empty; unsafe to compare for deletes": "staging_count = 0",
}
_SAFETY_CHECKS = {
    "deletes_not_allowed": "deletes_allowed IS NOT TRUE OR scope_allows_deletes IS FALSE",
    "batch_failed": IS_ABORTED,
    "incomplete_snapshot": "NOT pagination_complete OR (require_complete_snapshot AND NOT is_complete_snapshot)",
    "invalid_window": f"NOT {HAS_WINDOW}",
    "records_missing": "raw_count < api_record_count",
    "unreadable_keys": "keyed_count < raw_count",
}
_COUNT_COLUMNS = ["raw_count", "staging_count", "keyed_count"]


def count_by_batch(records: DataFrame) -> DataFrame:
    """Count each batch's total records, valid records and records with a business key."""
    return aggregate(
        records,
        ["batch_id"],
        raw_count="count(*)",
        staging_count="count_if(is_valid)",
        keyed_count="count(business_key)",
    )


def sum_counts_by_batch(key_counts: DataFrame) -> DataFrame:
    """Compute the same counts as `count_by_batch` from `record_count` and `valid_count` per batch and key."""
    return aggregate(
        key_counts,
        ["batch_id"],
        raw_count="sum(record_count)",
        staging_count="sum(valid_count)",
        keyed_count="sum(IF(business_key IS NULL, 0, record_count))",
    )


def check_delete_eligibility(
    batches: DataFrame,
    counts: DataFrame,
    rules: DataFrame | None,
    *,
    include_unknown: bool = False,
    more_checks: dict[str, str] | None = None,
) -> DataFrame:
    """Return the ledger rows with their counts, `skip_reason`, `may_delete` and `scoped_by_update`.

    Without `rules` only the basic checks apply, so any snapshot with a valid record is eligible.
    `include_unknown` adds batches that are in `counts` but not in the ledger. `more_checks` maps
    additional skip reasons to their conditions.
    """
    batches_with_counts = batches.join(
        counts, "batch_id", "full" if include_unknown else "left"
    )
    batches_with_counts = batches_with_counts.fillna(0, _COUNT_COLUMNS)
    if rules is None:
        checks = _BASIC_CHECKS
        candidates = with_columns(batches_with_counts, scoped_by_update="false")
    else:
        checks = _BASIC_CHECKS | _SAFETY_CHECKS
        candidates = with_scope_rule(
            batches_with_counts,
            rules,
            "enabled AND allow_delete_reconciliation AS deletes_allowed",
            "require_complete_snapshot",
        )
    checked_batches = with_columns(
        candidates, skip_reason=first_matching_label(checks | (more_checks or {}))
    )
    return with_columns(checked_batches, may_delete="skip_reason IS NULL")


def with_scope_rule(df: DataFrame, rules: DataFrame, *rule_columns: str) -> DataFrame:
    """Add `rule_columns` and `scoped_by_update`, true if the feed's windows use update time, not creation time."""
    settings = rules.selectExpr(
        *FEED_KEY,
        "final_scope_date_column = 'source_updated_at' AS scoped_by_update",
        *rule_columns,
    )
    return df.join(settings, list(FEED_KEY), "left").fillna({"scoped_by_update": False})


def block_deletes(
    checked_batches: DataFrame, batch_ids: DataFrame, reason: str
) -> DataFrame:
    """Disable deletes for the listed batches, setting `skip_reason` to `reason` where it is null."""
    return with_columns(
        flag_matches(checked_batches, batch_ids, ["batch_id"], "_listed"),
        skip_reason=f"coalesce(skip_reason, IF(_listed, {quote(reason)}, NULL))",
        may_delete="may_delete AND NOT _listed",
    ).drop("_listed")


def superseded(batches: DataFrame, apply_order: Sequence[str]) -> DataFrame:
    """Return the IDs of batches that are applied after a newer pull of an overlapping window.

    `apply_order` lists the columns that order the batches, ending with `batch_id`. Two windows overlap
    if and only if both contain the start of one of them, so batches are compared at each window
    start instead of pairwise.
    """
    windows = batches.select(*apply_order, *FEED_KEY, *WINDOW_COLUMNS, "started_at")
    window_starts = windows.selectExpr(
        *FEED_KEY, "requested_from AS shared_at"
    ).distinct()
    running_max_expr = f"""max(started_at) OVER (
        PARTITION BY shared_at, {", ".join(FEED_KEY)} ORDER BY {", ".join(apply_order)} ROWS UNBOUNDED PRECEDING)"""
    overlaps = with_columns(
        join_windows(window_starts, windows, "shared_at"), newest=running_max_expr
    )
    return overlaps.where("newest > started_at").select("batch_id").distinct()
