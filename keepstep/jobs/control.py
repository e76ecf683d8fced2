"""Jobs that maintain the control tables: rules, scopes, watermarks, the pull plan and gaps."""

from datetime import datetime

from pyspark.sql import DataFrame

from keepstep.functions.times import timestamp_literal
from keepstep.model import tables
from keepstep.model.vocabulary import FEED_KEY
from keepstep.operators import feeds, gaps
from keepstep.operators.frames import with_columns, union_all
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Commit, Warehouse


def add_default_rules(warehouse: Warehouse) -> None:
    """Add the entity's default rule for each configured feed that has no rule."""
    default_rules = feeds.build_default_rules(
        views.config(warehouse), warehouse.read(tables.RULES)
    )
    with warehouse.commit() as commit:
        commit.append(tables.RULES, default_rules)


def register_lookback_scopes(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Register a scope for each lookback slice that has none. Return all slices with an `is_new` flag."""
    as_of_expr = timestamp_literal(as_of)
    slices = materialize(
        feeds.generate_lookback_slices(
            views.rules(warehouse), warehouse.read(tables.SCOPES), as_of_expr
        )
    )
    with warehouse.commit() as commit:
        commit.append(tables.SCOPES, feeds.build_new_scopes(slices, as_of_expr))
    return slices


def record_scope_results(warehouse: Warehouse) -> None:
    """Update each scope with the result of its latest pull, leaving its settings unchanged."""
    results = feeds.with_scope_results(
        warehouse.read(tables.SCOPES), views.read_ledger(warehouse)
    )
    with warehouse.commit() as commit:
        commit.upsert(tables.SCOPES, results)


def advance_watermarks(warehouse: Warehouse, batches: DataFrame | None = None) -> None:
    """Advance watermarks monotonically using the given batches (default: the entire ledger)."""
    with warehouse.commit() as commit:
        write_watermarks(
            commit, views.read_ledger(warehouse) if batches is None else batches
        )


def plan_pulls(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Create and store the pull plan for `as_of` if none exists. Return the stored plan."""
    as_of_expr = timestamp_literal(as_of)

    def read_stored_plan() -> DataFrame:
        return (
            warehouse.read(tables.PULL_PLAN)
            .where(f"planned_at = {as_of_expr}")
            .drop("planned_at")
        )

    if not warehouse.has(tables.PULL_PLAN) or read_stored_plan().isEmpty():
        watermarks = feeds.watermarks(
            views.read_ledger(warehouse), warehouse.read(tables.WATERMARKS)
        )
        worklist = materialize(
            feeds.build_worklist(
                views.config(warehouse), views.rules(warehouse), watermarks
            )
        )
        plan = union_all(
            feeds.compute_current_windows(worklist, as_of_expr),
            feeds.select_due_scopes(
                worklist, warehouse.read(tables.SCOPES), as_of_expr
            ),
        )
        with warehouse.commit() as commit:
            commit.append(tables.PULL_PLAN, with_columns(plan, planned_at=as_of_expr))
    return read_stored_plan()


def log_gaps(warehouse: Warehouse) -> None:
    """Log a gap and request a backfill for each failed pull that has none."""
    with warehouse.commit() as commit:
        write_gaps(commit, views.read_ledger(warehouse))


def resolve_gaps(warehouse: Warehouse) -> None:
    """Resolve logged gaps covered by later pulls and mark their backfills as completed."""
    coverage = materialize(
        gaps.compute_gap_coverage(views.read_ledger(warehouse)).drop("first_uncovered")
    )
    completed_backfills = coverage.where("resolved_at IS NOT NULL").selectExpr(
        "related_batch_id", "'completed' AS status", "resolved_at AS completed_at"
    )
    with warehouse.commit() as commit:
        commit.update(tables.GAPS, coverage)
        commit.update(tables.BACKFILLS, completed_backfills)


def write_watermarks(commit: Commit, batches: DataFrame) -> None:
    """Upsert watermarks from the given batches. New feeds are initialized with a null watermark."""
    warehouse = commit.warehouse
    watermarks = feeds.watermarks(batches, warehouse.read(tables.WATERMARKS))
    feed_keys = batches.select(*FEED_KEY).union(
        warehouse.read(tables.PULL_CONFIG).select(*FEED_KEY)
    )
    commit.upsert(
        tables.WATERMARKS, feed_keys.distinct().join(watermarks, list(FEED_KEY), "left")
    )


def write_gaps(commit: Commit, batches: DataFrame) -> None:
    """Insert a gap and a backfill request for each failed batch, unless they already exist."""
    detected_gaps = gaps.build_gaps(batches)
    commit.insert_new(tables.GAPS, detected_gaps)
    commit.insert_new(tables.BACKFILLS, gaps.build_backfill_requests(detected_gaps))
