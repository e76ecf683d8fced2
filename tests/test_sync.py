"""Tests for incremental runs of the sync job as batches arrive."""

from datetime import timedelta

import pytest

from keepstep import GAME, Warehouse
from keepstep.jobs import recovery
from keepstep.jobs.changes import apply_changes
from keepstep.jobs.staging import reprocess_quarantine
from keepstep.model import tables
from tests.source import WINDOW_END, FakeSource, state


@pytest.fixture
def source(tmp_path):
    return FakeSource(tmp_path)


def read_delete_audit(warehouse):
    return {row.batch_id: row for row in warehouse.read(tables.DELETE_AUDIT).collect()}


def test_replay_rebuilds_into_new_warehouse(warehouse, source, tmp_path):
    source.pull("first", "ABC")
    source.pull("second", "AB")
    cutoff = WINDOW_END + timedelta(days=1)
    source.pull("too late", "A", started_at=cutoff)
    recovery.replay(warehouse, cutoff, tmp_path / "rebuilt")
    assert state(Warehouse(warehouse.spark, tmp_path / "rebuilt"), GAME) == "ABc"
    assert state(warehouse, GAME) == ""
    with pytest.raises(FileExistsError):
        recovery.replay(warehouse, cutoff, tmp_path / "rebuilt")
