"""Streaming results are independent of micro-batch boundaries, input order and restarts."""

from copy import copy

import pytest
from pyspark.errors import StreamingQueryException

from keepstep import GAME, Warehouse
from keepstep.model import tables
from keepstep.model.kinds import FIRST_SIGHTINGS
from keepstep.sources import views
from keepstep.streaming import changes, landing, reconcile, worker
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, await_queries, start
from tests import naive
from tests.source import FakeSource, state
from tests.support import assert_same_rows, write_input_tables

LINES, EVENTS = "landing_lines", "cdc_game_tx"
NUM_CHUNKS = 3


def check_staging(warehouse, world):
    assert_same_rows(
        views.read_staged_records(warehouse).select(
            "object_id", "line_number", "reason_code"
        ),
        world.records,
    )
    raw_df = warehouse.read(tables.RAW_EVENTS).drop("s3_key")
    assert_same_rows(raw_df, naive.records.fingerprint_payloads(world))


def check_worker(warehouse, world):
    outcomes = list(naive.landing.process_arrival_messages(world))
    assert_same_rows(warehouse.read(tables.MESSAGE_OUTCOMES), outcomes)
    dead_letter_df = warehouse.read(tables.DEAD_LETTER_MESSAGES).select(
        "message_id", "error_code"
    )
    assert_same_rows(
        dead_letter_df, [outcome for outcome in outcomes if outcome.error_code]
    )

    # Until its first delivery arrives, a message is processed using the body of a later delivery.
    delivery_ids = world.arrow_table("queue_deliveries")["delivery_id"].to_pylist()
    loaded_records = {}
    for chunk in range(NUM_CHUNKS):
        arrived_ids = {
            delivery_id
            for index, delivery_id in enumerate(delivery_ids)
            if index % NUM_CHUNKS <= chunk
        }
        partial_world = copy(world)
        partial_world.deliveries = [
            row for row in world.deliveries if row.delivery_id in arrived_ids
        ]
        for outcome in naive.landing.process_arrival_messages(partial_world):
            loaded_records.update(
                (naive.world.line_order(record), record) for record in outcome.loaded
            )
    for stored_df in (
        warehouse.read(tables.RAW_EVENTS),
        views.read_staged_records(warehouse),
    ):
        assert_same_rows(
            stored_df.select("object_id", "line_number"), loaded_records.values()
        )


def check_reconciliation(warehouse, world):
    reconcile.apply_arrived(warehouse, input_ended=True)
    expected = naive.final.apply_in_arrival_order(world)
    assert_same_rows(
        warehouse.read(GAME.final), expected.rows.values(), ignore=["id", "player_id"]
    )
    history_df = warehouse.read(GAME.delete_history).select("batch_id", "business_key")
    assert_same_rows(
        history_df,
        [change for change in expected.changes if change.outcome == "delete"],
    )


def check_first_sightings(warehouse, world):
    null_row = dict.fromkeys(FIRST_SIGHTINGS.columns)
    versions = {
        tuple((null_row | record)[name] for name in null_row) for record in world.valid
    }
    assert_same_rows(
        warehouse.read(FIRST_SIGHTINGS),
        [dict(zip(null_row, version)) for version in versions],
    )


def make_table_check(table, reference_impl):
    return lambda warehouse, world: assert_same_rows(
        warehouse.read(table), reference_impl(world)
    )


STREAMS = {
    "reconcile": (
        lambda warehouse: reconcile.reconcile_arrivals(warehouse, AVAILABLE_NOW),
        [LINES],
        check_reconciliation,
    ),
    "worker": (worker.process_messages, ["queue_deliveries"], check_worker),
    "stage": (landing.stage_arrivals, [LINES], check_staging),
    "drop_overlap": (landing.drop_overlap, [LINES], check_first_sightings),
    "feed_health": (
        landing.watch_feed_health,
        [LINES],
        make_table_check(tables.FEED_HEALTH, naive.records.stream_feed_health),
    ),
    "pair_manifests": (
        landing.pair_manifests,
        ["landing_objects"],
        make_table_check(tables.FILE_PAIRS, naive.landing.stream_pair_manifests),
    ),
    "change_state": (
        changes.track_state,
        [EVENTS],
        make_table_check(tables.CHANGE_STATE, naive.final.stream_cdc_state),
    ),
    "confirm": (
        changes.confirm_changes,
        [LINES, EVENTS],
        make_table_check(tables.CONFIRMATIONS, naive.final.stream_confirm_cdc),
    ),
}


def run_in_pieces(spark, world, folder, name):
    """Write the out-of-order input in chunks, restarting the stream for each chunk, then check the result."""
    start_stream, input_tables, check_result = STREAMS[name]
    for chunk in range(NUM_CHUNKS):
        write_input_tables(
            folder,
            **{
                table: world.arrow_table(table).to_pylist()[chunk::NUM_CHUNKS]
                for table in input_tables
            }
        )
        warehouse = Warehouse(spark, world.folder).branch(folder)
        await_queries(start_stream(warehouse))
    check_result(warehouse, world)


@pytest.mark.parametrize("stream", STREAMS)
def test_result_is_independent_of_chunking_and_restarts(
    stream, spark, odd_world, ahead, selected, tmp_path_factory
):
    folder = tmp_path_factory.getbasetemp() / "streams"
    futures = {
        name: ahead(run_in_pieces, spark, odd_world, folder / name, name)
        for name in selected("stream")
    }
    futures[stream].result()


def test_batch_is_applied_only_after_all_files_arrive(warehouse, tmp_path):
    source = FakeSource(tmp_path)
    source.pull("first", "ABC")
    source.pull("split", "AD", api_record_count=3)
    query = reconcile.reconcile_arrivals(warehouse, Pace("1 second"))
    try:
        query.processAllAvailable()
        assert state(warehouse, GAME) == "ABC"
        source.land("split", "B")
        query.processAllAvailable()
        assert state(warehouse, GAME) == "ABcD"
    finally:
        query.stop()
    assert warehouse.read(GAME.delete_history).count() == 1


def test_micro_batch_replay_is_idempotent(warehouse, tmp_path):
    FakeSource(tmp_path).pull("first", "ABC")

    def write_batch(commit, lines_df):
        commit.append(tables.RAW_EVENTS, lines_df)

    def start_copy_stream(post_commit_hook):
        lines_df = warehouse.read_stream(tables.LANDING_LINES)
        return start(
            warehouse,
            "copy",
            lines_df,
            write_batch,
            AVAILABLE_NOW,
            afterwards=post_commit_hook,
        )

    def simulate_crash():
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        await_queries(start_copy_stream(simulate_crash))
    await_queries(start_copy_stream(None))
    assert warehouse.read(tables.RAW_EVENTS).count() == 3


def test_invalid_events_are_quarantined_once(spark, odd_world, tmp_path):
    events = odd_world.arrow_table(EVENTS).to_pylist()
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        write_input_tables(tmp_path, cdc_game_tx=events)
    await_queries(changes.quarantine_events(warehouse, Pace(max_files=1)))
    invalid_log_seqs = {event["log_seq"] for event in events} - {
        event.log_seq for event in odd_world.events
    }
    assert sorted(
        row.log_seq for row in warehouse.read(tables.CHANGE_QUARANTINE).collect()
    ) == sorted(invalid_log_seqs)
