"""Queries on API pages, landing files and manifests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs import landing as jobs
from keepstep.jobs import retention
from keepstep.model import tables
from keepstep.model.vocabulary import FEED_KEY, LINE_KEY
from keepstep.operators import files, pages
from keepstep.operators.records import apply_layouts
from keepstep.plans.period import ARCHIVE_CUTOFF
from keepstep.sources import views
from keepstep.sources.landing import read_files
from keepstep.sources.scratch import materialize, scratch_path
from keepstep.sources.warehouse import Warehouse


def land_api_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Land in-progress pulls as gzip files with manifests. Return one row per pull, landed or not."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.land_pulls(warehouse, scratch_path(spark))
    return warehouse.read(tables.PULL_LOG).drop("error_message", "finished_at")


def archive_raw_batches(
    spark: SparkSession, folder: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old, finished batches from the raw table. Return each batch's size and any retention reason."""
    return retention.archive_raw(Warehouse(spark, folder).branch(), cutoff)


def verify_landed_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Land in-progress pulls, read the files back and validate each against its manifest."""
    source = Warehouse(spark, folder)
    warehouse = source.branch()
    landing_root = scratch_path(spark)
    jobs.land_pulls(warehouse, landing_root)
    new_objects = materialize(
        warehouse.read(tables.LANDING_OBJECTS).join(
            source.read(tables.LANDING_OBJECTS), "object_id", "left_anti"
        )
    )
    lines, _ = read_files(files.select_data_files(new_objects), landing_root)
    return files.verify_manifests(new_objects, lines)


def load_raw_files(spark: SparkSession, folder: str, landing_root: str) -> DataFrame:
    """Load the gzip files under `landing_root` into the raw table. Return one row per record."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.load_raw_files(warehouse, landing_root)
    return warehouse.read(tables.RAW_EVENTS).selectExpr(
        *LINE_KEY,
        "s3_key",
        "batch_id",
        *FEED_KEY,
        "payload",
        "payload_hash IS NOT NULL AS is_json_object",
    )


def flatten_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of each complete pull, numbered across pages, with their business keys."""
    warehouse = Warehouse(spark, folder)
    responses = warehouse.read(tables.API_PAGES)
    records = pages.extract_page_records(
        responses, pages.get_complete_pull_pages(responses)
    )
    feed_records = records.join(
        views.read_ledger(warehouse).select("batch_id", *FEED_KEY), "batch_id"
    )
    return apply_layouts(feed_records, views.config(warehouse)).selectExpr(
        "batch_id",
        "record_number",
        "page_number",
        "business_key",
        "line_text AS payload",
    )


def check_pagination(spark: SparkSession, folder: str) -> DataFrame:
    """Check each pull for missing pages and for records that shifted between pages."""
    warehouse = Warehouse(spark, folder)
    return pages.check_pagination(
        warehouse.read(tables.API_PAGES), views.read_ledger(warehouse)
    )


def parse_landing_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the feed, batch and window from each data file's object key."""
    return files.parse_paths(Warehouse(spark, folder).read(tables.LANDING_OBJECTS))


def build_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Write one manifest per landed batch from the files present in the object store."""
    manifests = jobs.rebuild_manifests(Warehouse(spark, folder), scratch_path(spark))
    return manifests.drop(
        "source_system", "date_field", "external_batch_id", "generated_at"
    )


def verify_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file exists and matches the record count and checksum in its manifest."""
    warehouse = Warehouse(spark, folder)
    return files.verify_manifests(
        warehouse.read(tables.LANDING_OBJECTS), views.lines(warehouse)
    )


def register_files(spark: SparkSession, folder: str) -> DataFrame:
    """Register data files and return the registry with load status and record counts."""
    warehouse = Warehouse(spark, folder).branch()
    jobs.register_files(warehouse)
    return warehouse.read(tables.FILE_REGISTRY)


def latest_files(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """Return the latest data files with their record counts."""
    warehouse = Warehouse(spark, folder)
    return files.get_latest_files(
        warehouse.read(tables.LANDING_OBJECTS), views.lines(warehouse), limit
    )


def landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up file counts and compressed bytes by entity, month and day, with subtotals, to estimate cost."""
    return files.summarize_landing_volume(
        Warehouse(spark, folder).read(tables.LANDING_OBJECTS)
    )


# Equivalent DuckDB queries over views named after the tables. Tests compare their results with Spark's.

_DATA_FILES_CTE = r"""
WITH files AS (
    SELECT *,
        regexp_extract(s3_key, '/brand=([^/]+)/entity=([^/]+)(?:/.*)?/batch_id=([^/]+)/',
            ['brand', 'entity', 'batch']) AS named,
        (SELECT count(DISTINCT line_number) FROM landing_lines l
            WHERE l.object_id = o.object_id AND regexp_matches(line_text, '[^ \t\r]')) AS records
    FROM landing_objects o WHERE s3_key LIKE 'raw/%.jsonl.gz'
)"""

REGISTER_FILES_SQL = f"""{_DATA_FILES_CTE}
SELECT object_id, f.s3_bucket, f.s3_key, nullif(named.batch, '') AS batch_id, nullif(named.brand, '') AS brand_key,
    nullif(named.entity, '') AS source_entity, size_bytes, checksum_sha256,
    if(b.batch_id IS NULL, 0, records) AS line_count,
    if(b.batch_id IS NULL, 'failed', 'loaded') AS load_status,
    CASE WHEN named.batch = '' THEN 'bad_path' WHEN b.batch_id IS NULL THEN 'unknown_batch' END AS error_code
FROM files f LEFT JOIN batch_run b ON b.batch_id = named.batch"""

LATEST_FILES_SQL = f"""{_DATA_FILES_CTE}
SELECT object_id, (row_number() OVER (ORDER BY landed_at DESC, object_id DESC))::INTEGER AS position,
    s3_bucket, s3_key, size_bytes, landed_at, records AS line_count
FROM files
ORDER BY position
LIMIT 5"""
