"""Tests for landing paginated responses as gzip files and loading them. The corrupt files are synthetic."""

import gzip
import hashlib
import json
import logging
import os
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from keepstep import GAME, Warehouse
from keepstep.jobs import landing
from keepstep.jobs.recovery import replay
from keepstep.jobs.retention import archive_raw
from keepstep.model import tables
from keepstep.plans.landing import load_raw_files
from keepstep.sources.landing import list_objects, write_files
from keepstep.streaming.runner import await_queries
from keepstep.streaming.worker import process_messages
from tests import naive
from tests.source import WINDOW_START, FakeSource, make_record
from tests.support import assert_same_rows, write_input_tables
from tests.test_queries import SCHEMAS

FOLDER = "raw/brand=acme/entity=gameTx/batch_id=001"


def put_object(root, key, content):
    path = root / "main" / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_landed_files_match_pulled_records(spark, odd_world, tmp_path):
    base_warehouse = Warehouse(spark, odd_world.folder)
    # Discard the first run's ledger changes to simulate a crash just before its commit.
    for warehouse in (base_warehouse.branch(), base_warehouse.branch()):
        landing.land_pulls(warehouse, tmp_path, records_per_file=2)

    records_by_batch = {}
    manifests = [
        (json.loads(path.read_text()), path.parent)
        for path in tmp_path.rglob("manifest*.json")
    ]
    for manifest, folder in sorted(manifests, key=lambda pair: pair[0]["file_name"]):
        compressed = (folder / manifest["file_name"]).read_bytes()
        lines = gzip.decompress(compressed).splitlines()
        assert manifest["checksum_sha256"] == hashlib.sha256(compressed).hexdigest()
        assert manifest["record_count"] == len(lines) <= 2
        records = [json.loads(line, parse_float=Decimal) for line in lines]
        records_by_batch.setdefault(manifest["internal_batch_id"], []).extend(records)
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 2 * len(manifests)

    pulls = list(naive.landing.land_api_pulls(odd_world))
    pulled_records = naive.landing.pulled_records(odd_world)
    assert records_by_batch == {
        pull.batch_id: [
            pulled_records[pull.batch_id, index + 1][1]
            for index in range(pull.api_record_count)
        ]
        for pull in pulls
        if pull.folder
    }
    failed_batch_ids = {
        pull.batch_id
        for pull in pulls
        if not pull.folder and naive.world.has_window(pull)
    }
    for table in (tables.GAPS, tables.BACKFILLS):
        assert sorted(
            row.related_batch_id for row in warehouse.read(table).collect()
        ) == sorted(failed_batch_ids)
    watermark_batch_ids = {
        row.last_batch_id for row in warehouse.read(tables.WATERMARKS).collect()
    } - {None}
    assert watermark_batch_ids and watermark_batch_ids <= records_by_batch.keys()
    assert warehouse.read(tables.LEDGER).where("status = 'pulling'").isEmpty()


def test_loader_ingests_complete_files_once_and_retries_failures(warehouse, tmp_path):
    FakeSource(tmp_path).pull("001", "")
    root = tmp_path / "landing area"
    compressed = gzip.compress(' {"a": "é "}\r\n\t\ncut\r{\n'.encode())
    put_object(root, f"{FOLDER}/good é+%41.jsonl.gz", compressed)
    put_object(root, f"{FOLDER}/empty.jsonl.gz", gzip.compress(b""))
    put_object(root, f"{FOLDER}/cut.jsonl.gz", compressed[:-6])
    put_object(root, f"{FOLDER}/ignored.jsonl.gz.tmp", compressed)
    put_object(root, f"{FOLDER}9/stray.jsonl.gz", compressed)
    put_object(root, "raw/nameless.jsonl.gz", compressed)

    def run_loader():
        landing.refresh_listing(warehouse, root)
        landing.load_raw_files(warehouse, root)
        files = warehouse.read(tables.FILE_REGISTRY).collect()
        return sorted(
            (row.s3_key.split("/")[-1].split(".")[0], row.line_count, row.error_code)
            for row in files
        )

    other_files = [
        ("empty", 0, None),
        ("good é+%41", 2, None),
        ("nameless", 0, "bad_path"),
        ("stray", 0, "unknown_batch"),
    ]
    assert run_loader() == [("cut", 0, "unreadable_file"), *other_files]
    put_object(root, f"{FOLDER}/cut.jsonl.gz", compressed)
    assert run_loader() == [("cut", 2, None), *other_files]
    expected_lines = [
        {"batch_id": "001", "line_number": 1, "payload": '{"a": "é "}'},
        {"batch_id": "001", "line_number": 3, "payload": "cut\r{"},
    ]
    assert_same_rows(
        warehouse.read(tables.RAW_EVENTS).select(*expected_lines[0]), expected_lines * 2
    )


def test_dead_letter_message_is_acknowledged_after_successful_redelivery(
    warehouse, tmp_path, caplog
):
    FakeSource(tmp_path).pull("001", "")
    root = tmp_path / "landing"
    key = f"{FOLDER}/part-0001.jsonl.gz"
    compressed = gzip.compress(make_record("private-id").encode())
    body = json.dumps(
        {"Records": [{"s3": {"bucket": {"name": "main"}, "object": {"key": key}}}]}
    )
    caplog.set_level(logging.INFO, "keepstep")

    def process_delivery(delivery_id, content):
        put_object(root, key, content)
        landing.refresh_listing(warehouse, root)
        delivery = {
            "delivery_id": delivery_id,
            "message_id": "m",
            "received_at": WINDOW_START,
            "body": body,
        }
        write_input_tables(tmp_path, queue_deliveries=[delivery])
        await_queries(process_messages(warehouse, landing_root=root))
        (outcome,) = warehouse.read(tables.MESSAGE_OUTCOMES).collect()
        counts = [
            warehouse.read(table).count()
            for table in (tables.DEAD_LETTER_MESSAGES, tables.RAW_EVENTS, GAME.staging)
        ]
        return outcome.error_code, counts

    assert process_delivery(1, compressed[:-6]) == ("unreadable_file", [1, 0, 0])
    assert process_delivery(2, compressed) == (None, [0, 1, 1])
    assert "unreadable_file" in caplog.text and "private-id" not in caplog.text


def test_file_writes_are_idempotent_on_task_retry(spark, tmp_path):
    def fail_first_attempt_after_write(batches):
        written_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")
        yield from written_batches

    lines_df = spark.range(100).selectExpr(
        "'main' AS s3_bucket",
        "concat(id % 2, '.gz') AS s3_key",
        "id AS line_number",
        "string(id) AS line_text",
    )
    written_df = write_files(lines_df, tmp_path)
    reported_files = written_df.mapInArrow(
        fail_first_attempt_after_write, written_df.schema
    ).collect()
    files_on_disk = {
        path.name: path.read_bytes() for path in (tmp_path / "main").iterdir()
    }
    assert {row.s3_key: row.checksum_sha256 for row in reported_files} == {
        name: hashlib.sha256(compressed).hexdigest()
        for name, compressed in files_on_disk.items()
    }
    assert list(map(int, gzip.decompress(files_on_disk["1.gz"]).split())) == list(
        range(1, 100, 2)
    )


def test_list_objects_filters_by_modification_time(spark, tmp_path):
    for name in ("old", "new"):
        put_object(tmp_path, name, b"content")
    os.utime(tmp_path / "main" / "old", (0, 0))
    objects_df = list_objects(spark, tmp_path, since=datetime(2000, 1, 1, tzinfo=UTC))
    assert [
        (row.s3_bucket, row.s3_key, row.size_bytes) for row in objects_df.collect()
    ] == [("main", "new", 7)]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    lines_df = spark.sql(
        "SELECT 'main' s3_bucket, '../../escaped' s3_key, 1 line_number, 'x' line_text"
    )
    with pytest.raises(Exception, match="leads out of the landing area"):
        write_files(lines_df, tmp_path / "landing").collect()


def test_load_raw_files_query_returns_records_with_lineage(spark, warehouse, tmp_path):
    FakeSource(tmp_path).pull("001", "")
    put_object(
        tmp_path / "landing",
        f"{FOLDER}/part.jsonl.gz",
        gzip.compress(b' {"a": 1}\n\n[]\n'),
    )
    landing.refresh_listing(warehouse, tmp_path / "landing")
    raw_df = load_raw_files(spark, tmp_path, tmp_path / "landing")
    assert ", ".join(map(" ".join, raw_df.dtypes)) == SCHEMAS["load_raw_files"]
    rows = raw_df.select(
        "batch_id", "line_number", "payload", "is_json_object"
    ).collect()
    assert sorted(rows) == [("001", 1, '{"a": 1}', True), ("001", 3, "[]", False)]
