"""Jobs that write pulled records to the landing area and load its files."""

from datetime import datetime

from pyspark.sql import DataFrame

from keepstep.functions.documents import LOSSLESS_JSON
from keepstep.functions.text import quote
from keepstep.functions.times import timestamp_literal
from keepstep.jobs.control import write_gaps, write_watermarks
from keepstep.jobs.staging import filter_new_lines
from keepstep.model import tables
from keepstep.model.vocabulary import OBJECT_KEY
from keepstep.operators import files, pages
from keepstep.operators.frames import with_columns, matching, union_all, without
from keepstep.operators.records import count_records, extract_payloads
from keepstep.sources import landing, views
from keepstep.sources.scratch import frees_scratch, materialize
from keepstep.sources.warehouse import Warehouse


@frees_scratch
def land_pulls(
    warehouse: Warehouse,
    landing_root: str,
    feed: tuple[str, str] | None = None,
    *,
    default_bucket: str = "landing",
    records_per_file: int = 250_000,
    now: datetime | None = None,
) -> None:
    """Write in-progress pulls for one or all feeds to the landing area, and record their success or failure.

    Data files are written first, then manifests, and finally the ledger and watermarks. An interrupted
    run leaves its batches in `pulling` status, and the next run rewrites the same files.
    """
    pulling_batches = views.read_ledger(warehouse).where("status = 'pulling'")
    if feed:
        brand, entity = map(quote, feed)
        pulling_batches = pulling_batches.where(
            f"brand_key = {brand} AND source_entity = {entity}"
        )
    now_sql = timestamp_literal(now)
    responses = matching(
        warehouse.read(tables.API_PAGES), pulling_batches, ["batch_id"]
    )
    complete_pages = pages.get_complete_pull_pages(responses)
    results = materialize(
        with_columns(
            pages.compute_pull_results(
                pulling_batches, complete_pages, views.config(warehouse), default_bucket
            ),
            completed_at=f"IF(status = 'failed', {now_sql}, NULL)",
            finished_at=now_sql,
        )
    )

    successful_pulls = results.where("status = 's3_written'")
    lines = pages.build_file_lines(
        successful_pulls,
        pages.extract_page_records(responses, complete_pages),
        records_per_file,
    )
    data_files = materialize(landing.write_files(lines, landing_root))
    manifest_lines = files.build_file_manifests(data_files, successful_pulls, now_sql)
    manifest_files = landing.write_files(manifest_lines, landing_root).join(
        manifest_lines.selectExpr(*OBJECT_KEY, "line_text AS manifest"),
        list(OBJECT_KEY),
    )
    written_files = materialize(
        with_columns(union_all(data_files, manifest_files), landed_at=now_sql)
    )
    objects_with_ids = files.assign_object_ids(
        written_files, warehouse.read(tables.LANDING_OBJECTS)
    )

    with warehouse.commit() as commit:
        commit.upsert(tables.LANDING_OBJECTS, objects_with_ids)
        commit.wait()
        commit.upsert(tables.LEDGER, results)
        commit.upsert(tables.PULL_LOG, results)
        write_watermarks(commit, results)
        write_gaps(commit, results)


@frees_scratch
def refresh_listing(
    warehouse: Warehouse, landing_root: str, since: datetime | None = None
) -> None:
    """Add externally written landing objects to the listing. Only new objects are read."""
    listing = warehouse.read(tables.LANDING_OBJECTS)
    new_objects = without(
        landing.list_objects(warehouse.spark, landing_root, since), listing, OBJECT_KEY
    )
    objects_with_ids = materialize(files.assign_object_ids(new_objects, listing))
    with warehouse.commit() as commit:
        commit.append(
            tables.LANDING_OBJECTS,
            landing.with_checksums(objects_with_ids, landing_root),
        )


@frees_scratch
def load_raw_files(warehouse: Warehouse, landing_root: str) -> None:
    """Incrementally load the listed data files into the raw table and register them.

    A file with an invalid path or an unknown batch, or one that cannot be read in full, loads
    no rows. It is registered as failed and retried on the next run.
    """
    registry = warehouse.read(tables.FILE_REGISTRY)
    validated_files = files.validate_files(
        warehouse.read(tables.LANDING_OBJECTS), views.read_ledger(warehouse)
    )
    pending_files = materialize(
        without(validated_files, registry.where("load_status = 'loaded'"), OBJECT_KEY)
    )
    lines, counts = landing.read_files(
        pending_files.where("error_code IS NULL"), landing_root
    )
    new_lines = filter_new_lines(
        warehouse, lines.join(pending_files, "object_id"), tables.RAW_TABLES
    )
    load_results = with_columns(
        pending_files.join(counts, "object_id", "left"),
        error_code="coalesce(error_code, IF(record_count IS NULL, 'unreadable_file', NULL))",
    )
    with warehouse.commit() as commit:
        commit.append(tables.RAW_EVENTS, extract_payloads(new_lines))
        commit.upsert(
            tables.FILE_REGISTRY, files.build_registry_rows(load_results, registry)
        )


def register_files(warehouse: Warehouse) -> None:
    """Update the file registry for lines that were delivered as a table."""
    validated_files = files.validate_files(
        warehouse.read(tables.LANDING_OBJECTS), views.read_ledger(warehouse)
    )
    files_with_counts = validated_files.join(
        count_records(views.lines(warehouse), "object_id"), "object_id", "left"
    )
    registry_rows = files.build_registry_rows(
        files_with_counts, warehouse.read(tables.FILE_REGISTRY)
    )
    with warehouse.commit() as commit:
        commit.upsert(tables.FILE_REGISTRY, registry_rows)


def rebuild_manifests(
    warehouse: Warehouse, target: str, now: datetime | None = None
) -> DataFrame:
    """Write one JSON manifest per landed batch to the new directory `target`, and return the manifests."""
    manifests = with_columns(
        files.build_batch_manifests(
            views.read_ledger(warehouse),
            warehouse.read(tables.LANDING_OBJECTS),
            views.lines(warehouse),
        ),
        generated_at=timestamp_literal(now),
    )
    manifests.write.options(**LOSSLESS_JSON).json(target)
    return (
        warehouse.spark.read.schema(manifests.schema)
        .options(**LOSSLESS_JSON)
        .json(target)
    )
