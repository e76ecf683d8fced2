"""Tests that wide rows are filtered exactly and without unnecessary shuffles."""

import pytest

from keepstep import GAME, Warehouse
from keepstep.jobs.pending import PendingBatches, preview_pending_batches
from keepstep.model import tables
from keepstep.operators.history import build_new_versions
from keepstep.operators.selection import exclude_batches, filter_by_batches
from keepstep.operators.sieve import build_key_bloom_filter, filter_by_keys
from keepstep.sources import views
from keepstep.sources.scratch import materialize
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def long_ledger(spark, tmp_path_factory):
    """Return a warehouse whose 20,000-batch ledger exceeds the session's broadcast join threshold."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("long")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    df = session.range(20_000, numPartitions=2).selectExpr(
        "id AS object_id",
        "md5(string(id)) AS batch_id",
        "IF(id % 2 = 0, 'gameTx', 'players') AS source_entity",
        "timestamp_seconds(id) AS landed_at",
        "'{}' AS line_text",
    )
    for table in (tables.LANDING_LINES, tables.LEDGER):
        df.write.parquet(f"{folder}/{table.name}.parquet")
    return Warehouse(session, folder)


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_filters_lines_by_many_batches_without_shuffle(long_ledger, capsys):
    batches_df = views.read_ledger(long_ledger, [GAME])
    for lines_df in (
        PendingBatches(long_ledger, batches_df).lines(),
        views.read_batch_lines(long_ledger, batches_df),
    ):
        assert count_shuffles(lines_df, capsys) == 0
        assert sorted(row.object_id for row in lines_df.collect()) == list(
            range(0, 20_000, 2)
        )


def test_batch_filters_are_exact_for_interleaved_lines(spark):
    lines_df = spark.range(600, numPartitions=2).selectExpr(
        "id",
        "string(nullif(id DIV 7 % 23, 0)) AS batch_id",
        "string(nullif(id % 3, 0)) AS source_entity",
        "IF(id % 11 = 0, NULL, timestamp_seconds(id * 100)) AS landed_at",
    )
    batches_df = spark.range(40, numPartitions=1).selectExpr(
        "string(nullif(id % 13, 0)) AS batch_id"
    )
    matching_ids = [row_id for row_id in range(600) if 0 < row_id // 7 % 23 < 13]
    assert (
        sorted(row.id for row in filter_by_batches(lines_df, batches_df).collect())
        == matching_ids
    )
    assert sorted(
        row.id for row in exclude_batches(lines_df, batches_df).collect()
    ) == sorted({*range(600)} - {*matching_ids})


def test_initial_versions_require_no_extra_shuffle(spark, odd_world, capsys):
    warehouse = Warehouse(spark, odd_world.folder)
    timeline_df = materialize(
        preview_pending_batches(
            warehouse, views.read_ledger(warehouse, [GAME]), list(GAME.values), [GAME]
        )[1]
    )
    versions_df = build_new_versions(timeline_df, GAME)
    assert count_shuffles(versions_df, capsys) == 0
    assert_same_rows(
        versions_df,
        collect_rows(
            build_new_versions(timeline_df, GAME, latest=warehouse.read(GAME.versions))
        ),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr(
        "id", "string(id) AS business_key", "'a' AS source_entity"
    )
    keys_df = df.where("id % 40 = 0")
    candidate_ids = {
        row.id for row in df.where(build_key_bloom_filter(keys_df)).collect()
    }
    assert candidate_ids >= {*range(0, 20_000, 40)} and len(candidate_ids) < 1000
    assert sorted(row.id for row in filter_by_keys(df, keys_df).collect()) == list(
        range(0, 20_000, 40)
    )
    assert df.where(build_key_bloom_filter(keys_df.limit(0))).isEmpty()


def test_latest_upsert_rows_are_read_without_join(warehouse, capsys):
    df = warehouse.spark.range(4, numPartitions=1).selectExpr("string(id) AS batch_id")
    for updates_df in (
        df.selectExpr("*", "true AS is_waiting"),
        df.limit(2).selectExpr("*", "false AS is_waiting"),
    ):
        with warehouse.commit() as commit:
            commit.upsert(tables.ARRIVED_BATCHES, updates_df)
    stored_df = warehouse.read(tables.ARRIVED_BATCHES)
    stored_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Union") < plan.index("LeftAnti")
    assert [row.is_waiting for row in sorted(stored_df.collect())] == [
        False,
        False,
        True,
        True,
    ]
