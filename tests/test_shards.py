"""A timeline keeps a small brand in one partition and splits a large brand, regardless of the partition count."""

from collections import Counter

import pytest

from keepstep import GAME, Warehouse
from keepstep.model import tables
from keepstep.model.vocabulary import ROW_KEY, ROW_TIMESTAMP_COLUMNS
from keepstep.operators import timeline
from keepstep.operators.frames import without
from keepstep.sources import views
from tests.support import assert_same_rows, collect_rows

BATCH_EXPRS = (
    "string(id DIV 50) AS batch_id",
    "IF(id < 5000, concat('small', id DIV 250), 'large') AS brand_key",
    "'gameTx' AS source_entity",
)


@pytest.fixture(scope="module")
def stored_and_backlog(spark, tmp_path_factory):
    """Build 50-record batches: five sharing the same keys for each of 20 small brands, and 2,000 for a large brand."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    warehouse = Warehouse(session, tmp_path_factory.mktemp("brands"))
    records_df = session.range(105_000, numPartitions=2).selectExpr(
        *BATCH_EXPRS,
        "concat(brand_key, '||', IF(id < 5000, id % 50, id)) AS business_key",
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("started_at", "version_time", *ROW_TIMESTAMP_COLUMNS)
        ),
        "id AS object_id",
        "1 AS line_number",
        "true AS is_valid",
    )
    with warehouse.commit() as commit:
        commit.append(tables.LEDGER, records_df.where("object_id % 50 = 0"))
    backlog = timeline.Backlog.gather(
        records_df,
        views.read_ledger(warehouse),
        views.rules(warehouse),
        ROW_TIMESTAMP_COLUMNS,
    )
    return views.read_final_rows(warehouse, [GAME]), backlog


def test_colocates_small_brands_and_splits_large_brand(stored_and_backlog):
    steps_df = timeline.apply_backlog(*stored_and_backlog).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    steps = collect_rows(steps_df.select("brand_key", "outcome", "task"))
    row_counts = Counter((step["brand_key"], step["task"]) for step in steps)
    assert [count for (brand, _), count in row_counts.items() if brand != "large"] == [
        250
    ] * 20
    assert max(row_counts.values()) < 45_000
    assert Counter(step["outcome"] for step in steps) == {
        "insert": 101_000,
        "update": 4000,
    }


def test_downstream_window_by_key_adds_no_shuffle(stored_and_backlog, capsys):
    steps_df = timeline.apply_backlog(*stored_and_backlog)
    steps_df.selectExpr(
        f"max(outcome) OVER ({timeline.PARTITION_BY_KEY} ORDER BY applied_at DESC)"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") == plan.index("Exchange hashpartitioning(shard")


def test_partitioning_by_key_preserves_steps_and_avoids_join_shuffle(
    stored_and_backlog, capsys
):
    steps_df = timeline.apply_backlog(*stored_and_backlog, by_key=True)
    without(steps_df, stored_and_backlog[1].sightings.hint("merge"), ROW_KEY).explain()
    assert "REPARTITION_BY_COL" in next(
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    )
    columns = (
        "business_key",
        "batch_id",
        "outcome",
        "state_number",
        "is_last",
        *ROW_TIMESTAMP_COLUMNS,
    )
    assert_same_rows(
        steps_df.select(*columns),
        collect_rows(timeline.apply_backlog(*stored_and_backlog).select(*columns)),
    )
