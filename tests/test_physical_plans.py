"""Tests that physical plans remain suitable for large inputs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from keepstep import GAME, Warehouse
from keepstep.cli import get_builtin_queries
from keepstep.operators.ordering import running_inclusive, with_running_aggregates
from keepstep.sources import views


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["find_reactivations"])
def test_uses_equi_joins_without_forced_broadcast(
    name, as_if_large, odd_world, plan_of
):
    plan = plan_of(get_builtin_queries()[name](as_if_large, odd_world.folder))
    assert "SortMergeJoin" in plan
    for forbidden in ("CartesianProduct", "Broadcast", "SinglePartition", "EvalPython"):
        assert forbidden not in plan


def test_running_aggregates_redistribute_hot_key_from_single_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = (
        session.range(8000)
        .selectExpr("id", "string(id DIV 8000) AS key")
        .repartition("key")
    )
    totals_df = with_running_aggregates(
        skewed_df, ["key"], ["id"], "id DIV 50", total=running_inclusive("sum", "1")
    )
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*").alias("size"), F.max("total"))
        .collect()
    )
    assert max(partition.size for partition in partition_stats) < 2000


def test_input_is_parsed_once_and_only_duplicate_files_are_shuffled(
    spark, odd_world, plan_of
):
    plan = plan_of(
        views.read_valid_records(Warehouse(spark, odd_world.folder), [GAME]).select(
            "business_key"
        )
    )
    nodes = plan.split("\n\n")[1:]
    scans = [node for node in nodes if "Scan parquet" in node and "line_text" in node]
    assert len(scans) == 2
    assert all(
        "EqualTo(source_entity,gameTx)" in scan and "landed_at" not in scan
        for scan in scans
    )
    (shuffle_index,) = (
        index
        for index, node in enumerate(nodes)
        if "hashpartitioning" in node and "line_text" in node
    )
    assert "LeftSemi" in next(
        node for node in nodes[shuffle_index::-1] if "Join type" in node
    )
    assert not any("Condition" in node and "from_json" in node for node in nodes)
