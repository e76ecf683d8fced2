"""Tests that compare the general-purpose operators with pure Python reference implementations."""

import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pytest

from keepstep import GAME, Warehouse
from keepstep.jobs.pending import PendingBatches
from keepstep.model import tables
from keepstep.operators import changes, feeds, interleave
from keepstep.operators.components import connected_components
from keepstep.operators.intervals import join_windows
from keepstep.operators.ordering import (
    after,
    before,
    running_inclusive,
    with_position,
    with_running_aggregates,
)
from keepstep.operators.timeline import (
    IS_ROW_CHANGE,
    apply_backlog,
    select_candidate_rows,
)
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from tests.naive import final
from tests.naive.world import feed, is_successful
from tests.support import assert_same_rows


def create_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def small_pieces(spark):
    """Return a session with small Arrow batches and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_running_aggregates_carry_across_slices(spark):
    rng = random.Random(1)
    rows = [
        {"key": rng.choice("aaab"), "turn": seq, "value": rng.randrange(99)}
        for seq in range(300)
    ]
    aggregates_df = with_running_aggregates(
        create_df(spark, rows),
        ["key"],
        ["turn"],
        "turn DIV 7",
        total=running_inclusive("sum", "value"),
        highest=before("max", "value"),
        lowest_ahead=after("min", "value"),
    )
    for index, row in enumerate(rows):
        preceding, following = (
            [other["value"] for other in frame if other["key"] == row["key"]]
            for frame in (rows[:index], rows[index + 1 :])
        )
        row.update(
            total=sum(preceding) + row["value"],
            highest=max(preceding, default=None),
            lowest_ahead=min(following, default=None),
        )
    assert_same_rows(aggregates_df, rows)


def test_positions_are_consecutive_across_partitions(small_pieces):
    df = small_pieces.range(1000).selectExpr("id", "id % 7 AS grade")
    sorted_ids = sorted(range(1000), key=lambda row_id: (-(row_id % 7), row_id))
    assert_same_rows(
        with_position(df, "grade DESC, id").drop("grade"),
        [
            {"id": row_id, "position": position}
            for position, row_id in enumerate(sorted_ids, start=1)
        ],
    )


def test_range_join_matches_points_to_windows_of_any_length(spark):
    rng = random.Random(2)

    def random_timestamp():
        return datetime(1970, 1, 1, tzinfo=UTC) + rng.choice([-1, 1]) * timedelta(
            microseconds=8 ** rng.randrange(18)
        )

    def make_row(**columns):
        return {"brand_key": rng.choice("ab"), "source_entity": "gameTx", **columns}

    points = [make_row(point=i, moment=random_timestamp()) for i in range(80)]
    windows = [
        make_row(
            window=i, requested_from=random_timestamp(), requested_to=random_timestamp()
        )
        for i in range(80)
    ]
    assert_same_rows(
        join_windows(create_df(spark, points), create_df(spark, windows), "moment"),
        [
            point | window
            for point in points
            for window in windows
            if point["brand_key"] == window["brand_key"]
            and window["requested_from"] <= point["moment"] < window["requested_to"]
        ],
    )


def test_connected_components_handles_long_chains_and_large_stars(small_pieces):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    edges_df = create_df(
        small_pieces, [{"node": src, "neighbour": dst} for src, dst in edges]
    )
    assert dict(connected_components(edges_df).collect()) == (
        dict.fromkeys(range(1, 200), 0) | dict.fromkeys(range(1001, 2000), 1000)
    )


def test_splitting_hot_keys_preserves_results(small_pieces, odd_world):
    warehouse = Warehouse(small_pieces, odd_world.folder)
    existing_df = views.read_final_rows(warehouse, [GAME])
    events_df = changes.filter_valid_events(
        changes.deduplicate_events(warehouse.read(tables.CHANGE_EVENTS))
    )
    backlog = PendingBatches(warehouse, views.read_ledger(warehouse, [GAME])).backlog(
        list(GAME.values)
    )
    applied_df = interleave.apply_batches_and_events(existing_df, backlog, events_df)
    final_df = applied_df.where("is_last").select(GAME.final.columns)
    assert_same_rows(
        final_df, final.sync_api_and_cdc(odd_world), ignore=["id", "player_id"]
    )


def test_pruning_final_table_for_small_backlog_preserves_all_changes(
    as_if_large, sample_world
):
    warehouse = Warehouse(as_if_large, sample_world.folder)
    backlog = PendingBatches(
        warehouse, views.read_ledger(warehouse, [GAME]).where("batch_id < '1'")
    ).backlog(list(GAME.values))
    candidates_df = materialize(
        select_candidate_rows(views.read_final_rows(warehouse, [GAME]), backlog)
    )
    assert candidates_df.count() < len(sample_world.games) / 2

    batches = [
        batch
        for batch in sample_world.batches
        if batch.source_entity == "gameTx" and batch.batch_id < "1"
    ]
    changes_df = (
        apply_backlog(candidates_df, backlog)
        .where(IS_ROW_CHANGE)
        .select("business_key", "batch_id", "outcome")
    )
    assert_same_rows(
        changes_df,
        final.apply_batches(sample_world, sample_world.games, batches).changes,
    )


def test_non_monotonic_watermark_tracks_last_successful_pull(spark, odd_world):
    watermarks_df = feeds.watermarks(
        views.read_ledger(Warehouse(spark, odd_world.folder)), monotonic=False
    )
    last_batch_ids = {
        feed(batch): batch.batch_id
        for batch in odd_world.batches
        if is_successful(batch)
    }
    assert {
        feed(row): row.last_batch_id for row in watermarks_df.collect()
    } == last_batch_ids
