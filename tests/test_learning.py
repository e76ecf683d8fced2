"""Tests that evaluate the models on held-out data."""

import json
from statistics import mean

from keepstep import Warehouse
from keepstep.jobs.pending import preview_pending_batches
from keepstep.learning import false_deletes
from keepstep.learning.volume import forecast_volume
from keepstep.plans import learning
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from tests.naive.final import synced
from tests.naive.world import LAYOUTS, Row, feed, row_key
from tests.support import collect_rows


def test_false_delete_model_meets_auc_threshold_on_held_out_batches(
    spark, sample_world
):
    warehouse = Warehouse(spark, sample_world.folder)
    backlog, timeline_df = preview_pending_batches(
        warehouse, views.read_ledger(warehouse), false_deletes.COLUMNS
    )
    examples_df = materialize(
        false_deletes.build_delete_examples(timeline_df, backlog.batches).where(
            "is_decided"
        )
    )
    train_df = examples_df.where("batch_id < '8'")
    test_df = examples_df.where("batch_id >= '8'")
    predictions = false_deletes.score(train_df, test_df).collect()
    positive_scores = [row.false_probability for row in predictions if row.came_back]
    negative_scores = [
        row.false_probability for row in predictions if not row.came_back
    ]
    assert (
        mean(
            positive > negative
            for positive in positive_scores
            for negative in negative_scores
        )
        > 0.7
    )


def test_ranks_every_currently_deleted_row(world, result):
    rows = sorted(
        map(Row, result("score_false_deletes").to_pylist()),
        key=lambda row: row.position,
    )
    deleted_rows = [
        row
        for row in synced(world).rows.values()
        if row.source_deleted_batch_id in world.batch
    ]
    assert sorted(map(row_key, rows)) == sorted(map(row_key, deleted_rows))
    assert [row.position for row in rows] == list(range(1, len(rows) + 1))
    assert rows == sorted(
        rows, key=lambda row: (row.is_confirmed, -row.false_probability)
    )
    assert all(0 <= row.false_probability <= 1 for row in rows)


def test_infers_unseen_layout_mapping_from_known_layouts(spark, sample_world):
    suggestions = list(
        map(Row, collect_rows(learning.suggest_feed_rules(spark, sample_world.folder)))
    )
    feeds_without_adapter = [
        row for row in suggestions if not sample_world.adapter(row)
    ]
    assert all(row.needs_setup for row in feeds_without_adapter)
    unseen_game_feeds = [
        row for row in feeds_without_adapter if row.source_entity == "gameTx"
    ]
    assert unseen_game_feeds
    for row in unseen_game_feeds:
        assert json.loads(row.field_mapping) == LAYOUTS["game_plain"]
        assert row.source_batch_date_field == "createdDate"
        assert row.business_key_fields == ["brand_key", "platform", "external_id"]

    rule_pairs = [
        (row, sample_world.rules[feed(row)])
        for row in suggestions
        if feed(row) in sample_world.rules
    ]
    assert (
        mean(
            row.source_batch_date_field == rule.source_batch_date_field
            for row, rule in rule_pairs
        )
        > 0.9
    )


def test_suggests_rules_for_every_feed_with_payloads(world, result):
    suggested_feeds = [
        feed(Row(row)) for row in result("suggest_feed_rules").to_pylist()
    ]
    assert sorted(suggested_feeds) == sorted(
        {feed(record) for record in world.records if record.document}
    )
