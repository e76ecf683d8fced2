"""Tests that late-arriving lines, files and batches match on-time results and reprocess only affected data."""

import os
from datetime import timedelta

import pytest

from keepstep import GAME
from keepstep.jobs.changes import apply_changes, sync_with_changes
from keepstep.model import tables
from keepstep.streaming import reconcile
from tests.source import WINDOW_END, WINDOW_START, FakeSource, state
from tests.support import write_input_tables

RUN_METADATA_COLUMNS = ["applied_in", "completed_at"]


@pytest.fixture
def source(tmp_path):
    return FakeSource(tmp_path)


def make_cdc_event(log_seq, source_id, op="update"):
    timestamps = {
        "event_time": WINDOW_END,
        "captured_at": WINDOW_END,
        "source_created_at": WINDOW_START,
    }
    return {
        "log_seq": log_seq,
        "op": op,
        "brand_key": "acme",
        "external_id": source_id,
        "round_id": "by event",
    } | timestamps


@pytest.mark.parametrize("job", [sync_with_changes])
def test_late_lines_retract_false_delete(job, warehouse, source):
    source.pull("first", "ABC")
    file_id = source.pull("second", "AD", api_record_count=None)
    job(warehouse)
    assert state(warehouse, GAME) == "AbcD"
    source.land("second", "ADB", number=file_id)
    job(warehouse)

    assert state(warehouse, GAME) == "ABcD"
    assert [
        row.external_id for row in warehouse.read(GAME.delete_history).collect()
    ] == ["C"]
    assert (
        warehouse.read(GAME.final).where("source_reactivated_at IS NOT NULL").isEmpty()
    )
    if job is sync_with_changes:
        counts_df = (
            warehouse.read(tables.INPUT_AUDIT).groupBy("outcome").sum("row_count")
        )
        assert dict(counts_df.collect()) == {"insert": 4, "duplicate": 2, "delete": 1}


def test_stale_batch_with_cdc_events_does_not_reactivate_deleted_rows(
    warehouse, source, tmp_path
):
    source.pull("first", "ABCD")
    source.pull("newest", "AB")
    sync_with_changes(warehouse)
    source.pull("straggler", "ABCD", started_at=WINDOW_END)
    write_input_tables(tmp_path, cdc_game_tx=[make_cdc_event(1, "D")])
    sync_with_changes(warehouse)
    assert state(warehouse, GAME) == "ABcd"


def test_streaming_deletes_require_complete_batch_and_late_batch_replays_only_its_keys(
    warehouse, source
):
    source.pull("first", "ABC")
    file_id = source.pull("straggler", "", run_type="incremental", api_record_count=1)
    source.pull("later", "ABC")
    source.pull(
        "uncounted",
        "A",
        api_record_count=None,
        started_at=WINDOW_END + timedelta(days=9),
    )
    reconcile.reconcile(warehouse)
    assert state(warehouse, GAME) == "ABC"

    existing_files = set(warehouse.read(GAME.final).inputFiles())
    source.land("straggler", "D", number=file_id)
    reconcile.reconcile(warehouse)
    assert state(warehouse, GAME) == "ABCd"
    rewritten_df = warehouse.spark.read.parquet(
        *set(warehouse.read(GAME.final).inputFiles()) - existing_files
    )
    assert [row.external_id for row in rewritten_df.collect()] == ["D"]

    reconcile.reconcile(warehouse, input_ended=True)
    assert state(warehouse, GAME) == "Abcd"
