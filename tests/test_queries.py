"""Tests that compare each query with its brute-force reference implementation on sample and dirty data."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from keepstep import GAME
from keepstep.cli import get_builtin_queries
from tests.naive import control, final, landing, records
from tests.support import INPUT_TABLES, assert_same_rows

QUERIES = get_builtin_queries()
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (landing, records, final, control)
    for name in QUERIES
    if hasattr(module, name)
}
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := query.__globals__.get(f"{name.upper()}_SQL"))
}
# The exact values of these columns are implementation-defined. The tests below check their semantics.
IGNORED_COLUMNS = {
    "sync_game_tx": ["id"],
    "write_delete_history": ["old_row"],
    "open_planned_batches": ["batch_id", "external_batch_id"],
}
SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
)


@pytest.mark.parametrize("query", QUERIES)
def test_result_matches_published_schema(query, result):
    schema = from_arrow_schema(result(query).schema)
    assert (
        ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        == SCHEMAS[query]
    )


def test_opened_batches_have_unique_ids_and_descriptive_external_ids(world, result):
    batches = result("open_planned_batches").to_pylist()
    assert len({row["batch_id"] for row in batches} - set(world.batch)) == len(batches)
    assert all(
        row["external_batch_id"]
        == "api-{brand_key}-{source_entity}-{batch_id}".format(**row)
        for row in batches
    )


@pytest.mark.parametrize("query", SQL)
def test_result_matches_reference_sql(query, world, result):
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register(name, world.arrow_table(name))
    relation = connection.sql(SQL[query])
    assert relation.columns == result(query).column_names
    assert_same_rows(
        result(query), [dict(zip(relation.columns, row)) for row in relation.fetchall()]
    )


def test_sync_preserves_existing_ids_and_assigns_unique_new_ids(world, result):
    ids_by_key = {
        row["business_key"]: row["id"] for row in result("sync_game_tx").to_pylist()
    }
    assert all(ids_by_key[row.business_key] == row.id for row in world.games)
    assert len(set(ids_by_key.values()) - {None}) == len(ids_by_key)


def test_delete_history_stores_full_before_image(world, result):
    expected = {
        row.pick("batch_id", "business_key"): row
        for row in final.write_delete_history(world)
    }
    for row in result("write_delete_history").to_pylist():
        expected_row = expected[row["batch_id"], row["business_key"]]
        old_row = json.loads(row["old_row"], parse_float=Decimal)
        assert list(old_row) == GAME.final.columns
        for name, type_ in GAME.final.types.items():
            value = (
                datetime.fromisoformat(old_row[name])
                if old_row[name] and type_ == "timestamp"
                else old_row[name]
            )
            assert value == expected_row.get(name) or (
                name == "id" and expected_row.id is None
            )


def test_flattened_pages_match_pulled_records(world, result):
    rows = result("flatten_api_pages").to_pylist()
    actual = {
        (row["batch_id"], row["record_number"]): (
            row["page_number"],
            json.loads(row["payload"], parse_float=Decimal),
        )
        for row in rows
    }
    assert len(actual) == len(rows) > 0
    assert actual == landing.pulled_records(world)
    for row in rows:
        assert row["business_key"] == landing.pulled_key(
            world, row["batch_id"], row["payload"]
        )


def test_landed_pulls_match_their_manifests(world, result):
    files = result("verify_landed_pulls").to_pylist()
    assert {row["verdict"] for row in files} == {"ok"}
    assert {row["s3_key"].rpartition("/")[0]: row["actual_count"] for row in files} == {
        pull.folder: pull.api_record_count
        for pull in landing.land_api_pulls(world)
        if pull.folder
    }
