"""Find pending batches and preview the effect of applying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keepstep.functions.batches import HAS_ARRIVED, IS_APPLIED
from keepstep.functions.text import is_in
from keepstep.jobs.staging import take_in
from keepstep.model import tables
from keepstep.model.kinds import KINDS, RecordKind
from keepstep.model.vocabulary import FEED_KEY, APPLY_ORDER
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    matching,
    union_all,
    without,
)
from keepstep.operators.gate import superseded
from keepstep.operators.selection import filter_by_batches
from keepstep.operators.timeline import Backlog, apply_backlog, select_candidate_rows
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from keepstep.sources.warehouse import Warehouse


class PendingBatches:
    """The batches in the given ledger that were never applied, or received new lines after being applied.

    Lines are tracked by portion: one Parquet file of a table that stores them. A registry maps each
    known file to the batches it contains, so a run reads only new files and those of its pending
    batches, regardless of how much history exists.

    A batch's apply order is set by the first run that sees its lines, and is preserved if it `is_reopened`.
    """

    def __init__(self, warehouse: Warehouse, ledger: DataFrame):
        self._warehouse = warehouse
        self._is_first_run = not warehouse.has(tables.PROCESSED_BATCHES)
        self._new_portions = materialize(_find_unregistered_files(warehouse))
        self._own_portions, self._since = None, None
        line_files = union_all(warehouse.read(tables.LINE_PORTIONS), self._new_portions)
        arrival_stats = aggregate(
            line_files,
            ["batch_id"],
            portion_count="count(DISTINCT portion)",
            first_landed_at="min(first_landed_at)",
        )
        processed = warehouse.read(tables.PROCESSED_BATCHES).selectExpr(
            "batch_id", "struct(*) AS earlier"
        )
        batches = ledger.join(arrival_stats, "batch_id", "left").fillna(
            {"portion_count": 0}
        )
        self.batches = (
            with_columns(
                batches.join(processed, "batch_id", "left"),
                is_reopened="earlier.applied_in IS NOT NULL",
                applied_in=f"coalesce(earlier.applied_in, IF(portion_count > 0, {warehouse.next_run()}, NULL))",
                applied_at="coalesce(earlier.applied_at, started_at)",
                is_undone="earlier.is_undone IS TRUE",
            )
            .where("NOT is_undone AND NOT (portion_count <=> earlier.portion_count)")
            .drop("earlier")
        )
        if not self._is_first_run:
            self.batches = materialize(self.batches)
            pending_files = (
                matching(line_files, self.batches, ["batch_id"])
                .select("portion")
                .distinct()
            )
            self._own_portions = [row.portion for row in pending_files.collect()]
            self._since = views.get_earliest_landing_literal(self.batches)

    def is_caught_up(self) -> bool:
        """Return whether previous runs have processed every batch that has arrived."""
        return not self._is_first_run and self.batches.where(HAS_ARRIVED).isEmpty()

    def has_reopened(self) -> bool:
        return (
            not self._is_first_run and not self.batches.where("is_reopened").isEmpty()
        )

    def lines(self) -> DataFrame:
        return self._own(views.lines(self._warehouse, portions=self._own_portions))

    def stage(self) -> DataFrame:
        """Commit the batches' raw, staging and quarantine rows, and return their records as stored."""
        with self._warehouse.commit() as commit:
            commit.append(tables.LINE_PORTIONS, self._new_portions)
            take_in(commit, self.lines())
        return self._own(views.read_staged_records(self._warehouse, self._since))

    def backlog(
        self, columns: Sequence[str], records: DataFrame | None = None
    ) -> Backlog:
        """Build the backlog of pending batches from staged `records`, or by parsing their lines if omitted."""
        rules = views.rules(self._warehouse)
        are_staged = records is not None
        if not are_staged:
            records = views.parse_lines(self._warehouse, self.lines())
        return Backlog.gather(
            records,
            self.batches,
            rules,
            columns,
            self._overtaken(),
            are_staged=are_staged,
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return filter_by_batches(df, self.batches)

    def _overtaken(self) -> DataFrame | None:
        """Return the batches whose window is superseded by a later pull that a previous run applied."""
        if self._is_first_run:
            return None
        oldest_pending = aggregate(
            self.batches, FEED_KEY, oldest_pending="min(started_at)"
        )
        later_batches = (
            views.read_applied_batches(self._warehouse)
            .join(oldest_pending, list(FEED_KEY))
            .where("started_at > oldest_pending")
        )
        return superseded(
            union_all(
                self.batches.where(IS_APPLIED),
                without(later_batches, self.batches, ["batch_id"]),
            ),
            APPLY_ORDER,
        )


def preview_pending_batches(
    warehouse: Warehouse,
    ledger: DataFrame,
    columns: Sequence[str],
    kinds: Sequence[RecordKind] = KINDS,
) -> tuple[Backlog, DataFrame]:
    """Return the backlog of never-applied batches in `ledger` and the timeline of the rows they would affect."""
    backlog = (
        PendingBatches(warehouse, ledger).backlog(columns).where("NOT is_reopened")
    )
    return backlog, apply_backlog(
        select_candidate_rows(views.read_final_rows(warehouse, kinds), backlog), backlog
    )


def _find_unregistered_files(warehouse: Warehouse) -> DataFrame:
    """Build registry rows for unregistered files. Collects one name per file to the driver, as Spark's file listing does."""
    line_dfs = [warehouse.read(tables.LANDING_LINES, with_portion=True)]
    # Raw rows copied from delivered lines add no new data, but their files must still be registered.
    for table in filter(warehouse.has, tables.RAW_TABLES):
        line_dfs.append(
            with_columns(
                warehouse.read(table, with_portion=True),
                batch_id="IF(s3_key IS NULL, NULL, batch_id)",
            )
        )
    unregistered_lines = union_all(
        *(df.select("portion", "batch_id", "landed_at") for df in line_dfs)
    )
    if warehouse.has(tables.LINE_PORTIONS):
        registered_files = (
            warehouse.read(tables.LINE_PORTIONS).select("portion").distinct().collect()
        )
        unregistered_lines = unregistered_lines.where(
            f"NOT {is_in('portion', [row.portion for row in registered_files])}"
        )
    return aggregate(
        unregistered_lines, ["portion", "batch_id"], first_landed_at="min(landed_at)"
    )
