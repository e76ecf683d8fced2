"""Streaming jobs over landing files: staging, deduplication, feed health and manifest pairing."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from keepstep.functions.times import utc_hour
from keepstep.jobs.staging import take_in
from keepstep.model import tables
from keepstep.model.kinds import FIRST_SIGHTINGS
from keepstep.operators import files
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    matching,
    struct_of,
    without,
)
from keepstep.operators.records import (
    LINE_BIT,
    apply_layouts,
    build_line_bitmaps,
    extract_payloads,
)
from keepstep.sources import views
from keepstep.sources.warehouse import Commit, Warehouse
from keepstep.streaming.runner import AVAILABLE_NOW, Pace, start


def stage_arrivals(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Append incoming lines to the raw, staging and quarantine tables exactly once.

    Lines are deduplicated against the target tables, so a duplicate is detected no matter how late it
    arrives, even if a batch job wrote the original.
    """
    lines_df = warehouse.read_stream(tables.LANDING_LINES, pace.max_files)
    return start(warehouse, "stage_arrivals", lines_df, take_in, pace)


def drop_overlap(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Deduplicate overlapping pulls, appending each record version to `first_sightings` once.

    Never use that table for delete detection, where a dropped duplicate would look like a missing record.
    An aggregation is used instead of `dropDuplicates` because it combines duplicates before the shuffle.
    """
    versions_df = aggregate(
        _read_record_stream(warehouse, pace).selectExpr(
            f"IF(is_valid, {struct_of(*FIRST_SIGHTINGS.columns)}, NULL) AS version",
            "current_timestamp() AS batch_time",
        ),
        ["version"],
        is_first="min(batch_time) = max(batch_time)",
    )

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        new_versions_df = updates_df.where("is_first AND version IS NOT NULL")
        commit.append(FIRST_SIGHTINGS, new_versions_df.select("version.*"))

    return start(
        warehouse, "drop_overlap", versions_df, write_batch, pace, stateful=True
    )


def watch_feed_health(
    warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly counts of files, records and rejected records for each feed.

    The state stores one bit per line, which is enough to avoid counting duplicates.
    """
    file_health_df = build_line_bitmaps(
        with_columns(
            _read_record_stream(warehouse, pace), hour_start=utc_hour("landed_at")
        ),
        [*tables.FEED_HEALTH.key, "object_id"],
        rejected=f"bit_or(IF(is_valid, 0, {LINE_BIT}))",
        newest_version_time="max(IF(is_valid, version_time, NULL))",
    )

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        existing_df = matching(
            warehouse.read(tables.FILE_HEALTH), updates_df, tables.FEED_HEALTH.key
        )
        feed_health_df = aggregate(
            updates_df.unionByName(
                without(existing_df, updates_df, tables.FILE_HEALTH.key)
            ),
            tables.FEED_HEALTH.key,
            file_count="count(DISTINCT object_id)",
            record_count="sum(bit_count(seen))",
            rejected_count="sum(bit_count(rejected))",
            newest_version_time="max(newest_version_time)",
        )
        commit.upsert(tables.FILE_HEALTH, updates_df)
        commit.upsert(tables.FEED_HEALTH, feed_health_df)

    return start(
        warehouse, "feed_health", file_health_df, write_batch, pace, stateful=True
    )


def pair_manifests(warehouse: Warehouse, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Match files to their manifests as they are listed, and track whether each file is ready or waiting."""
    objects_df = warehouse.read_stream(tables.LANDING_OBJECTS, pace.max_files)

    def write_batch(commit: Commit, updates_df: DataFrame) -> None:
        commit.upsert(tables.FILE_PAIRS, updates_df)

    pairs_df = files.check_readiness(files.pair_with_manifests(objects_df))
    return start(
        warehouse, "pair_manifests", pairs_df, write_batch, pace, stateful=True
    )


def _read_record_stream(warehouse: Warehouse, pace: Pace) -> DataFrame:
    """Return the stream of parsed records with their validation results, including duplicates."""
    payloads_df = extract_payloads(
        warehouse.read_stream(tables.LANDING_LINES, pace.max_files)
    )
    return apply_layouts(payloads_df, views.config(warehouse), warehouse.layouts)
