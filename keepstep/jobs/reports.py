"""Jobs that write report tables."""

from keepstep.jobs.pending import PendingBatches
from keepstep.model import tables
from keepstep.model.kinds import GAME
from keepstep.model.vocabulary import ROW_TIMESTAMP_COLUMNS
from keepstep.operators.constraints import check_tables
from keepstep.operators.merges import daily_restatement
from keepstep.operators.timeline import apply_backlog, get_final_rows
from keepstep.sources import views
from keepstep.sources.scratch import frees_scratch
from keepstep.sources.warehouse import Warehouse


def check_constraints(warehouse: Warehouse) -> None:
    """Write a report of the rows that violate a value, window, uniqueness or foreign-key constraint."""
    violations = check_tables(
        batches=views.read_ledger(warehouse),
        config=warehouse.read(tables.PULL_CONFIG),
        scopes=warehouse.read(tables.SCOPES),
        lines=views.lines(warehouse),
        objects=warehouse.read(tables.LANDING_OBJECTS),
        game_rows=warehouse.read(GAME.final),
    )
    with warehouse.commit() as commit:
        commit.replace(tables.VIOLATIONS, violations)


@frees_scratch
def restate_daily_totals(warehouse: Warehouse) -> None:
    """Write a report of how the pending batches would change each brand's daily bets and payouts."""
    backlog = PendingBatches(warehouse, views.read_ledger(warehouse, [GAME])).backlog(
        [*ROW_TIMESTAMP_COLUMNS, "bet_amount", "payout_amount"]
    )
    current_rows = views.read_final_rows(warehouse, [GAME])
    totals = daily_restatement(
        current_rows,
        get_final_rows(apply_backlog(current_rows, backlog.where("NOT is_reopened"))),
    )
    with warehouse.commit() as commit:
        commit.replace(tables.DAILY_TOTALS, totals)
