"""Commits are atomic and never modify existing files."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from keepstep import Warehouse
from keepstep.model.tables import Table
from keepstep.sources.scratch import materialize, scratch_scope

STOCK = Table("stock", ("item",), "item string, amount int, note string")
SALES = Table("sales", ("item",), "item string, amount int")


@pytest.fixture
def rows(spark):
    def build_df(**amounts):
        values_sql = ", ".join(
            f"('{item}', {amount})" for item, amount in amounts.items()
        )
        return spark.sql(
            f"SELECT *, 'kept' AS note FROM VALUES {values_sql} AS t(item, amount)"
        )

    return build_df


def read_sorted_rows(warehouse, table=STOCK):
    return sorted(map(tuple, warehouse.read(table).select("item", "amount").collect()))


def test_changes_are_merged_with_base_files_on_read(warehouse, rows, tmp_path):
    rows(a=1, b=1, c=1).write.parquet(warehouse.plain_path(STOCK))
    with warehouse.commit() as commit:
        commit.upsert(STOCK, rows(a=2, d=2))
    with warehouse.commit() as commit:
        commit.insert_new(STOCK, rows(a=3, e=3))
        commit.delete(STOCK, rows(b=0).select("item"))
    with warehouse.commit() as commit:
        commit.update(STOCK, rows(d=4, z=4).drop("note"))

    reopened = Warehouse(warehouse.spark, tmp_path)
    expected = [("a", 2), ("c", 1), ("d", 4), ("e", 3)]
    assert read_sorted_rows(reopened) == expected
    assert {row.note for row in reopened.read(STOCK).collect()} == {"kept"}

    rows(f=5).write.mode("append").parquet(warehouse.plain_path(STOCK))
    reopened.compact(STOCK)
    assert read_sorted_rows(warehouse) == [*expected, ("f", 5)]
    assert len(warehouse.read(STOCK).inputFiles()) == 1


def test_failed_write_aborts_entire_commit(warehouse, rows):
    with pytest.raises(Exception, match="out of order"), warehouse.commit() as commit:
        commit.append(STOCK, rows(a=1))
        commit.wait()
        commit.append(
            SALES, rows(a=1).selectExpr("item", "raise_error('out of order') AS amount")
        )
    assert not warehouse.has(STOCK)
    assert read_sorted_rows(warehouse) == []


def test_read_since_prunes_date_partitions(warehouse, spark, capsys):
    log_table = Table("log", ("id",), "id bigint, moment timestamp", dated_by="moment")
    for start_hour in (0, 36):
        hourly_df = spark.range(start_hour, start_hour + 36).selectExpr(
            "id", "timestamp_seconds(3600 * id) AS moment"
        )
        with warehouse.commit() as commit:
            commit.append(log_table, hourly_df)
    recent_df = warehouse.read(log_table, since="timestamp_seconds(3600 * 50)")
    assert sorted(row.id for row in recent_df.collect()) == list(range(50, 72))
    recent_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 1970-01-03", capsys.readouterr().out
    )


def test_opening_warehouse_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    Warehouse(session, tmp_path)
    assert session.conf.getAll == original_conf


def test_opening_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, tmp_path / "mistyped")


def test_branch_writes_do_not_modify_base(warehouse, rows):
    with warehouse.commit() as commit:
        commit.append(STOCK, rows(a=1, b=1))
    branch = warehouse.branch()
    with branch.commit() as commit:
        commit.upsert(STOCK, rows(a=2))
    assert (read_sorted_rows(warehouse), read_sorted_rows(branch)) == (
        [("a", 1), ("b", 1)],
        [("a", 2), ("b", 1)],
    )


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    outer_df = materialize(rows(a=1))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(rows(a=1)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert outer_df.count() == 1
