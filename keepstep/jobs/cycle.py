"""Jobs that start and finish a pull cycle: open the planned batches and reschedule the planned scopes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from keepstep.functions.text import quote
from keepstep.functions.times import timestamp_literal
from keepstep.jobs.control import plan_pulls
from keepstep.model import tables
from keepstep.model.vocabulary import FEED_KEY, RUN_TYPES
from keepstep.operators import feeds, gaps, schedule
from keepstep.operators.frames import with_columns, matching, union_all
from keepstep.sources import views
from keepstep.sources.scratch import frees_scratch, materialize
from keepstep.sources.warehouse import Warehouse


@frees_scratch
def open_planned_batches(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Open a batch for each pull planned at `as_of`, and for the pending backfills of the planned feeds.

    Skips windows that have a pull in progress or were already opened for the same `as_of`.
    """
    as_of = as_of or datetime.now(UTC)
    plan = plan_pulls(warehouse, as_of)
    backfills = matching(
        gaps.merge_backfills(gaps.find_open_gaps(views.read_ledger(warehouse))),
        plan,
        FEED_KEY,
    ).selectExpr(
        *FEED_KEY,
        "'backfill' AS run_type",
        "backfill_from AS window_from",
        "backfill_to AS window_to",
    )
    _register_and_dispatch_batches(
        warehouse, union_all(plan, backfills), timestamp_literal(as_of)
    )


@frees_scratch
def open_batch(
    warehouse: Warehouse,
    feed: tuple[str, str],
    run_type: str | None = None,
    window_from: datetime | None = None,
    window_to: datetime | None = None,
    as_of: datetime | None = None,
) -> None:
    """Open one batch for a feed, using its current window unless both window bounds are given."""
    if run_type not in (None, *RUN_TYPES):
        raise ValueError(f"run_type must be one of {', '.join(RUN_TYPES)}")
    as_of_sql = timestamp_literal(as_of)
    feed_filter = "brand_key = {} AND source_entity = {}".format(*map(quote, feed))
    config = views.config(warehouse).where(f"enabled AND {feed_filter}")
    if config.isEmpty():
        raise ValueError(f"{'/'.join(feed)} has no enabled config")
    watermarks = feeds.watermarks(
        views.read_ledger(warehouse).where(feed_filter),
        warehouse.read(tables.WATERMARKS),
    )
    explicit_window = (
        (timestamp_literal(window_from), timestamp_literal(window_to))
        if window_from and window_to
        else None
    )
    request = feeds.compute_current_windows(
        config.join(watermarks, list(FEED_KEY), "left"), as_of_sql, explicit_window
    )
    _register_and_dispatch_batches(
        warehouse,
        with_columns(request, run_type=quote(run_type)) if run_type else request,
        as_of_sql,
    )


@frees_scratch
def reschedule_scopes(
    warehouse: Warehouse, as_of: datetime, *, count_previews: bool = False
) -> None:
    """Reschedule the scopes planned at `as_of`, disable expired ones, and record their delete counts.

    With `count_previews`, the counts include deletes that were only previewed in the audit table.
    """
    plan = plan_pulls(warehouse, as_of)
    scopes = feeds.with_scope_results(
        warehouse.read(tables.SCOPES), views.read_ledger(warehouse)
    )
    audits = warehouse.read(tables.DELETE_AUDIT).where(
        f"{count_previews} OR NOT is_preview"
    )
    delete_counts = audits.selectExpr(
        "batch_id AS last_batch_id", "rows_marked_deleted"
    )
    next_runs = schedule.next_turns(
        scopes,
        plan,
        views.config(warehouse),
        views.rules(warehouse),
        timestamp_literal(as_of),
    )
    scope_updates = next_runs.join(delete_counts, "last_batch_id", "left").selectExpr(
        "scope_id", "enabled", "next_run_at", "rows_marked_deleted AS last_delete_count"
    )
    with warehouse.commit() as commit:
        commit.update(tables.SCOPES, scope_updates)


def _register_and_dispatch_batches(
    warehouse: Warehouse, requests: DataFrame, as_of_sql: str
) -> None:
    """Register the batches, then dispatch them to the puller along with any left by an interrupted run."""
    settings = (
        views.config(warehouse),
        views.rules(warehouse),
        warehouse.read(tables.SCOPES),
    )
    new_batches = materialize(
        schedule.build_new_batches(
            requests, views.read_ledger(warehouse), *settings, as_of_sql
        )
    )
    with warehouse.commit() as commit:
        commit.append(tables.LEDGER, new_batches)
        commit.append(tables.PULL_LOG, with_columns(new_batches, status="'started'"))
    started_pulls = warehouse.read(tables.PULL_LOG).where("status = 'started'")
    undispatched_batches = matching(
        views.read_ledger(warehouse).where("status = 'created'"),
        started_pulls,
        ["batch_id"],
    )
    with warehouse.commit() as commit:
        commit.upsert(
            tables.LEDGER, with_columns(undispatched_batches, status="'pulling'")
        )
        commit.upsert(
            tables.PULL_LOG, with_columns(started_pulls, status="'api_calling'")
        )
