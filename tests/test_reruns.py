"""Tests that rerunning a job or processing its input incrementally gives the same result as a single run."""

import pytest

from keepstep import GAME, KINDS, Warehouse
from keepstep.jobs import arrivals, changes, control, landing, staging
from keepstep.model import tables
from keepstep.sources import views
from tests import naive
from tests.support import assert_same_rows, write_input_tables

STAGING_TABLES = [tables.QUARANTINE, *(kind.staging for kind in KINDS)]
MERGE_TABLES = [GAME.final, GAME.delete_history]
CDC_TABLES = [tables.RAW_CHANGES, tables.CHANGE_QUARANTINE, tables.INPUT_AUDIT]


@pytest.fixture
def branch(spark, odd_world):
    return Warehouse(spark, odd_world.folder).branch()


def test_incremental_watermark_updates_match_single_run(branch, odd_world):
    for predicate in ("batch_id >= 'b'", "batch_id < 'c'"):
        control.advance_watermarks(branch, views.read_ledger(branch).where(predicate))
    assert_same_rows(
        branch.read(tables.WATERMARKS), naive.control.advance_watermarks(odd_world)
    )


def test_incremental_ledger_updates_match_single_run(branch, odd_world):
    for predicate in ("succeeded IS NOT TRUE", "succeeded IS NOT FALSE"):
        arrivals.roll_ledger(
            branch, branch.read(tables.QUEUE_DELIVERIES).where(predicate)
        )
    ledger_df = views.read_ledger(branch).select(
        "batch_id", "status", "error_message", "completed_at"
    )
    assert_same_rows(ledger_df, naive.landing.roll_batch_ledger(odd_world))


def test_late_cdc_events_are_applied_in_order(spark, odd_world, tmp_path):
    warehouse = Warehouse(spark, odd_world.folder).branch(tmp_path)
    events = odd_world.arrow_table("cdc_game_tx").to_pylist()
    initial_brands = {}
    for chunk in (events[::2], events[1::2]):
        write_input_tables(tmp_path, cdc_game_tx=chunk)
        changes.apply_changes(warehouse)
        initial_brands = (
            dict(
                warehouse.read(GAME.final).select("business_key", "brand_key").collect()
            )
            | initial_brands
        )
    # A row keeps the exact brand_key it was inserted with, even if an older event arrives later.
    expected = [
        row.but(brand_key=initial_brands[row.business_key])
        for row in naive.final.apply_cdc_changes(odd_world)
    ]
    assert_same_rows(warehouse.read(GAME.final), expected, ignore=["id", "player_id"])
    audited_count = sum(
        row.row_count for row in warehouse.read(tables.INPUT_AUDIT).collect()
    )
    assert audited_count == len({event["log_seq"] for event in events})
