"""Tests for planning, opening and rescheduling pulls across scheduler cycles."""

from datetime import timedelta

import pytest
from keepstep.jobs import cycle, landing
from keepstep.model import tables
from keepstep.sources import views
from keepstep.sources.warehouse import Commit
from tests.source import WINDOW_END, WINDOW_START, FakeSource
from tests.support import write_input_tables, collect_rows

FEED = {"brand_key": "acme", "source_entity": "gameTx"}
NOW = WINDOW_END + timedelta(hours=9)
HOUR = timedelta(hours=1)


@pytest.fixture
def source(tmp_path):
    schedule = {
        "pull_frequency_minutes": 5,
        "overlap_minutes": 10,
        "safety_delay_minutes": 5,
    }
    config = {
        "config_id": 1,
        "adapter": "game_nested",
        "enabled": True,
        "default_run_type": "incremental",
    }
    write_input_tables(tmp_path, api_pull_config=[FEED | schedule | config])
    return FakeSource(tmp_path)


def make_scope(index, **overrides):
    window = {
        "scope_from": WINDOW_START + index * HOUR,
        "scope_to": WINDOW_END + index * HOUR,
        "next_run_at": WINDOW_START,
    }
    defaults = {"scope_type": "createddate_snapshot", "enabled": True}
    return FEED | window | defaults | {"scope_id": index, "priority": index} | overrides


def test_cycles_cover_every_scope_and_are_idempotent(warehouse, source, tmp_path):
    write_input_tables(
        tmp_path, reconciliation_scope=[make_scope(index) for index in range(5)]
    )
    for minutes in (0, 0, 5, 10):
        cycle.open_planned_batches(warehouse, NOW + timedelta(minutes=minutes))
        cycle.reschedule_scopes(warehouse, NOW + timedelta(minutes=minutes))
    opened_batches = (
        views.read_ledger(warehouse).orderBy("started_at", "scope_id").collect()
    )
    assert [row.scope_id for row in opened_batches] == [None, 0, 1, None, 2, 3, None, 4]


def test_open_batch_prefers_explicit_window_and_recovers_from_interruption(
    warehouse, source, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Commit, "upsert", raise_interrupted)
        cycle.open_batch(
            warehouse,
            ("acme", "gameTx"),
            "manual_replay",
            WINDOW_START,
            WINDOW_END,
            NOW,
        )
    cycle.open_batch(
        warehouse, ("acme", "gameTx"), "manual_replay", WINDOW_START, WINDOW_END, NOW
    )
    cycle.open_batch(warehouse, ("acme", "gameTx"), window_from=WINDOW_START, as_of=NOW)
    ledger_df = (
        views.read_ledger(warehouse)
        .select("run_type", "status", "requested_from", "requested_to")
        .orderBy("run_type")
    )
    assert [tuple(row.values()) for row in collect_rows(ledger_df)] == [
        (
            "incremental",
            "pulling",
            NOW - timedelta(minutes=10),
            NOW - timedelta(minutes=5),
        ),
        ("manual_replay", "pulling", WINDOW_START, WINDOW_END),
    ]
    assert not warehouse.has(tables.WATERMARKS)
    with pytest.raises(ValueError, match="no enabled config"):
        cycle.open_batch(warehouse, ("nobody", "gameTx"))
