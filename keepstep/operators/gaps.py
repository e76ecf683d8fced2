"""Source time ranges that were not ingested: failed pulls, gaps, backfills and coverage holes."""

from pyspark.sql import DataFrame

from keepstep.functions.batches import (
    BATCH_ORDER,
    IS_SNAPSHOT,
    IS_SUCCESSFUL,
    IS_FAILED_WITH_WINDOW,
)
from keepstep.functions.times import MICROS_PER_SECOND, micros_between, epoch_minute
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import aggregate, with_columns
from keepstep.operators.intervals import (
    split_into_elementary_intervals,
    join_windows,
    with_merged_interval_start,
)
from keepstep.operators.ordering import (
    after,
    before,
    running_inclusive,
    with_position,
    with_running_aggregates,
)
from keepstep.sources.scratch import materialize

# Values recorded in the gap log and backfill requests for a failed pull.
GAP_REASON = "api_dumper_failed"
GAP_SEVERITY = "critical"
BACKFILL_PRIORITY = 10
BACKFILL_REASON = "API Dumper failed; needs rerun"


def build_gaps(batches: DataFrame) -> DataFrame:
    """Build one gap row per failed batch with a valid window."""
    return batches.where(IS_FAILED_WITH_WINDOW).selectExpr(
        "batch_id AS related_batch_id",
        *FEED_KEY,
        "requested_from AS gap_from",
        "requested_to AS gap_to",
        "coalesce(completed_at, started_at) AS detected_at",
        "error_message",
        f"'{GAP_REASON}' AS reason_code",
        f"'{GAP_SEVERITY}' AS severity",
        "to_json(map('error_message', error_message)) AS details",
    )


def build_backfill_requests(gaps: DataFrame) -> DataFrame:
    """Build one pending backfill request per gap, covering its whole window."""
    return gaps.selectExpr(
        "related_batch_id",
        *FEED_KEY,
        "gap_from AS backfill_from",
        "gap_to AS backfill_to",
        "'pending' AS status",
        f"{BACKFILL_PRIORITY} AS priority",
        f"'{BACKFILL_REASON}' AS reason",
        "detected_at AS requested_at",
    )


def compute_gap_coverage(batches: DataFrame) -> DataFrame:
    """For each gap, return the time not covered by later successful pulls, or the pull that resolved it.

    To avoid a pairwise join of gaps and pulls, each feed's time range is split at every window boundary.
    Within each interval, every failure is matched to the first successful pull that started after it.
    """
    windows = batches.where(f"{IS_FAILED_WITH_WINDOW} OR {IS_SUCCESSFUL}").selectExpr(
        "batch_id",
        *FEED_KEY,
        *WINDOW_COLUMNS,
        "started_at",
        f"{IS_FAILED_WITH_WINDOW} AS is_gap",
    )
    # Sort gaps first on ties in start time, so that only strictly later pulls count.
    first_covering_pull = f"""min(IF(is_gap, NULL, {BATCH_ORDER})) OVER (
        PARTITION BY span_from, {", ".join(FEED_KEY)} ORDER BY started_at DESC, is_gap DESC
        ROWS UNBOUNDED PRECEDING)"""
    intervals = with_columns(
        join_windows(split_into_elementary_intervals(windows), windows, "span_from"),
        cover=first_covering_pull,
    )
    coverage = aggregate(
        intervals.where("is_gap"),
        ["batch_id"],
        uncovered=f"sum(IF(cover IS NULL, {micros_between('span_from', 'span_to')}, 0))",
        first_uncovered="min(IF(cover IS NULL, span_from, NULL))",
        last_needed="max(cover)",
    )
    return coverage.selectExpr(
        "batch_id AS related_batch_id",
        f"uncovered / {MICROS_PER_SECOND} AS uncovered_seconds",
        "first_uncovered",
        "IF(uncovered = 0, last_needed.batch_id, NULL) AS resolved_by",
        "IF(uncovered = 0, last_needed.started_at, NULL) AS resolved_at",
    )


def find_open_gaps(batches: DataFrame) -> DataFrame:
    """Return the gaps not fully covered by later pulls, with their `first_uncovered` timestamp."""
    unresolved = compute_gap_coverage(batches).where("first_uncovered IS NOT NULL")
    return build_gaps(batches).join(unresolved, "related_batch_id")


def merge_backfills(gaps: DataFrame) -> DataFrame:
    """Merge each feed's overlapping or adjacent gaps into one backfill per interval, ranked by priority."""
    requests = materialize(build_backfill_requests(gaps))
    merged_requests = aggregate(
        with_merged_interval_start(
            requests, "backfill_from", "backfill_to", "related_batch_id"
        ),
        [*FEED_KEY, "stretch_from"],
        backfill_to="max(backfill_to)",
        request_count="count(*)",
        priority="min(priority)",
        requested_at="min(requested_at)",
    ).withColumnRenamed("stretch_from", "backfill_from")
    return with_position(
        merged_requests,
        "priority, requested_at, brand_key, source_entity, backfill_from",
    )


def coverage_holes(batches: DataFrame) -> DataFrame:
    """Return the uncovered intervals between each feed's successful current pulls and backfills.

    A sweep line over all window boundaries counts the open windows at each timestamp. A hole starts
    where the count of non-snapshot pulls falls to zero and ends where it next rises.
    """
    boundaries = batches.where(
        f"{IS_FAILED_WITH_WINDOW} OR {IS_SUCCESSFUL}"
    ).selectExpr(
        *FEED_KEY,
        f"""CASE WHEN {IS_FAILED_WITH_WINDOW} THEN 'failure'
            WHEN {IS_SNAPSHOT} THEN 'snapshot' ELSE 'pull' END AS sort""",
        "stack(2, requested_from, 1, requested_to, -1) AS (moment, change)",
    )
    boundary_deltas = aggregate(
        boundaries,
        [*FEED_KEY, "moment"],
        pull_change="sum(IF(sort = 'pull', change, 0))",
        snapshot_change="sum(IF(sort = 'snapshot', change, 0))",
        failure_starts="count_if(sort = 'failure' AND change > 0)",
        failure_ends="count_if(sort = 'failure' AND change < 0)",
    )
    window_args = (FEED_KEY, ["moment"], epoch_minute("moment"))
    running_counts = with_running_aggregates(
        boundary_deltas,
        *window_args,
        pulls=running_inclusive("sum", "pull_change"),
        snapshots=running_inclusive("sum", "snapshot_change"),
        failures_begun=before("sum", "failure_starts"),
        failures_ended=running_inclusive("sum", "failure_ends"),
    )
    with_hole_starts = with_running_aggregates(
        materialize(running_counts.where("pulls = 0 OR pulls = pull_change")),
        *window_args,
        hole=before("max", "IF(pull_change < 0, struct(moment, failures_ended), NULL)"),
        last_bare=before("max", "IF(snapshots = 0, moment, NULL)"),
    )
    return with_hole_starts.where("pulls > 0 AND hole IS NOT NULL").selectExpr(
        *FEED_KEY,
        "hole.moment AS hole_from",
        "moment AS hole_to",
        "(last_bare >= hole.moment) IS NOT TRUE AS snapshot_covered",
        "failures_begun - hole.failures_ended AS failed_batches",
    )


def get_failed_pulls(batches: DataFrame) -> DataFrame:
    """Return the failed batches, ranked newest first, with their consecutive failure count and recovery time."""
    partition_keys = [*FEED_KEY, "run_type"]
    order_by = ["started_at", "batch_id"]
    minute_bucket = epoch_minute("started_at")
    with_outages = with_running_aggregates(
        batches,
        partition_keys,
        order_by,
        minute_bucket,
        outage=before("sum", "int(status <> 'failed')"),
        recovered_at=after("min", f"IF({IS_SUCCESSFUL}, started_at, NULL)"),
    )
    output_columns = [*partition_keys, *WINDOW_COLUMNS, "started_at", "error_message"]
    failures = materialize(
        with_outages.where("status = 'failed'").select(
            "batch_id", *output_columns, "outage", "recovered_at"
        )
    )
    with_failure_counts = with_running_aggregates(
        failures,
        [*partition_keys, "outage"],
        order_by,
        minute_bucket,
        failures_in_row=running_inclusive("sum", "1"),
    )
    return with_position(with_failure_counts, "started_at DESC, batch_id DESC").select(
        "batch_id", "position", *output_columns, "failures_in_row", "recovered_at"
    )
