"""Applying batches shuffles wide rows only when they must be colocated by key."""

import re

import pytest

from keepstep import GAME, Warehouse
from keepstep.model import tables
from keepstep.model.vocabulary import ROW_TIMESTAMP_COLUMNS
from keepstep.operators import timeline
from keepstep.operators.intervals import join_windows
from keepstep.sources import views

FEED_EXPRS = ("'a' AS brand_key", "'gameTx' AS source_entity")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a warehouse with 5,000 batches and 20,000 stored rows, both above the session's broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    warehouse = Warehouse(session, tmp_path_factory.mktemp("large"))
    df = session.range(20_000, numPartitions=2).selectExpr(
        *FEED_EXPRS,
        "id",
        "md5(string(id)) AS batch_id",
        "timestamp_seconds(id) AS started_at",
        "md5(string(IF(id < 15000, id, id - 5000))) AS business_key",
        "false AS is_source_deleted",
    )
    with warehouse.commit() as commit:
        commit.append(tables.LEDGER, df.where("id < 5000"))
        commit.append(GAME.final, df)
    return warehouse


@pytest.fixture(scope="module")
def backlog(large):
    """Build a backlog where each batch has two records for one stored key. Ten extra batches are not in the ledger."""
    records_df = large.spark.range(2 * 5010, numPartitions=2).selectExpr(
        *FEED_EXPRS,
        *(f"md5(string(id DIV 2)) AS {name}" for name in ("batch_id", "business_key")),
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("version_time", *ROW_TIMESTAMP_COLUMNS)
        ),
        "id AS object_id",
        "1 AS line_number",
        "true AS is_valid",
    )
    return timeline.Backlog.gather(
        records_df, views.read_ledger(large), views.rules(large), ROW_TIMESTAMP_COLUMNS
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_backlog_records_are_not_reshuffled_by_batch_id(large, backlog, capsys):
    steps_df = timeline.apply_backlog(
        views.read_final_rows(large, [GAME]), backlog.where("started_at IS NOT NULL")
    )
    assert "hashpartitioning(batch_id" not in get_query_plan(steps_df, capsys)
    incoming_df = steps_df.where("batch_id IS NOT NULL").selectExpr(
        "unix_seconds(started_at)", "outcome", "valid_count"
    )
    assert sorted(map(tuple, incoming_df.collect())) == [
        (second, "update", 2) for second in range(5000)
    ]


def test_filtered_out_batches_are_not_applied(large, backlog):
    steps_df = timeline.apply_backlog(
        views.read_final_rows(large, [GAME]),
        backlog.where("unix_seconds(started_at) < 7"),
    )
    assert steps_df.where("batch_id IS NOT NULL").count() == 7


def test_joining_lines_to_wide_config_avoids_sort_merge_join(large, capsys):
    warehouse = large.branch()
    feeds_df = large.spark.range(2000, numPartitions=1).selectExpr(
        "string(id) AS brand_key",
        "'gameTx' AS source_entity",
        *(f"id AS {name}" for name in ("config_id", "object_id", "line_number")),
        "array_join(transform(sequence(1, 4), n -> sha2(concat(id, '/', n), 512)), '/') AS s3_prefix",
        "'{}' AS line_text",
    )
    with warehouse.commit() as commit:
        commit.append(tables.PULL_CONFIG, feeds_df)
        commit.append(tables.LANDING_LINES, feeds_df)
    records_df = views.records(warehouse, [GAME]).select("reason_code")
    assert "SortMergeJoin" not in get_query_plan(records_df, capsys)
    assert [row.reason_code for row in records_df.collect()] == ["unknown_feed"] * 2000


def test_candidate_selection_avoids_shuffle_and_excludes_duplicate_keys_not_in_backlog(
    large, backlog, capsys
):
    candidates_df = timeline.select_candidate_rows(
        views.read_final_rows(large, [GAME]), backlog
    )
    assert "hashpartitioning" not in get_query_plan(candidates_df, capsys)
    ids = sorted(int(row.id) for row in candidates_df.select("id").collect())
    assert ids[:5010] == list(range(5010))
    assert len(ids) < 5200 and ids[-1] < 10_000


def test_range_join_with_many_feeds_does_not_shuffle_points_by_feed(large, capsys):
    feed_exprs = ("string(id % 3000) AS brand_key", "string(id % 2) AS source_entity")
    points_df = large.spark.range(30_000, numPartitions=2).selectExpr(
        "id", *feed_exprs, "timestamp_seconds(id) AS moment"
    )
    windows_df = large.spark.range(3000, numPartitions=1).selectExpr(
        *feed_exprs,
        "timestamp_seconds(3000) AS requested_from",
        "timestamp_seconds(9000) AS requested_to",
    )
    matched_df = join_windows(points_df, windows_df, "moment").select("id")
    assert not re.search(
        r"hashpartitioning\(brand_key#\d+, source_entity#\d+, \d+\)",
        get_query_plan(matched_df, capsys),
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(3000, 9000))
