"""Operators on the object store listing: data files, their partition values and their manifests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_json

from keepstep.functions import paths
from keepstep.functions.batches import DATE_FIELD, IS_LANDED
from keepstep.functions.documents import LOSSLESS_JSON, member
from keepstep.functions.times import utc_day
from keepstep.model.vocabulary import FEED_KEY, OBJECT_KEY
from keepstep.operators.frames import (
    aggregate,
    with_columns,
    flag_matches,
    matching,
    struct_of,
)
from keepstep.operators.ordering import top_n, with_position
from keepstep.operators.records import count_records
from keepstep.sources.scratch import materialize

# Batch-level manifest fields, selected from a ledger row.
_BATCH_MANIFEST_FIELDS = (
    "source_system",
    *FEED_KEY,
    "run_type",
    f"{DATE_FIELD} AS date_field",
    "requested_from AS window_from",
    "requested_to AS window_to",
    "pagination_complete",
    "is_complete_snapshot",
    "external_batch_id",
)


def select_data_files(objects: DataFrame) -> DataFrame:
    """Return the data files, with the brand, entity and batch parsed from their S3 keys."""
    return with_columns(
        objects.where(paths.is_data_file("s3_key")),
        **paths.parse_partition_columns("s3_key"),
    )


def parse_paths(objects: DataFrame) -> DataFrame:
    """Parse the partition values from each data file's S3 key. All are null if the key has no batch ID."""

    def partition_value(name: str) -> str:
        return f"IF(batch_id IS NULL, NULL, {paths.extract_partition_value('s3_key', name)})"

    partition_columns = (
        "run_type",
        "date_field",
        "window_from",
        "window_to",
        "creation_date",
    )
    return with_columns(
        select_data_files(objects),
        **{name: partition_value(name) for name in partition_columns},
    ).selectExpr(
        "object_id",
        "size_bytes",
        "batch_id IS NOT NULL AS is_parsed",
        *FEED_KEY,
        "batch_id",
        "run_type",
        "date_field",
        f"{paths.parse_partition_time('window_from')} AS window_from",
        f"{paths.parse_partition_time('window_to')} AS window_to",
        f"{paths.parse_partition_date('creation_date')} AS creation_date",
    )


def assign_object_ids(objects: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `object_id`, reusing the ID from `listing` or assigning a new one above all existing IDs.

    The higher ID breaks ties between records, so new IDs increase with landing time and part number.
    They are offset by the current timestamp to avoid collisions with other listers' sequential IDs.
    """
    id_offset = listing.selectExpr(
        "greatest(max(object_id), unix_micros(now()))"
    ).first()[0]
    with_sort_keys = with_columns(
        objects,
        _folder="regexp_extract(s3_key, '(?s)^.*/', 0)",
        _length="length(s3_key)",
    )
    ranked = with_position(
        with_sort_keys, "landed_at, s3_bucket, _folder, _length, s3_key"
    )
    return ranked.join(
        listing.select(*OBJECT_KEY, "object_id"), list(OBJECT_KEY), "left"
    ).selectExpr(
        *objects.columns, f"coalesce(object_id, {id_offset} + position) AS object_id"
    )


def filter_lines_read_before(
    lines: DataFrame, reads: DataFrame, cutoff: str, how: str = "left_semi"
) -> DataFrame:
    """Return the lines that the loader read before `cutoff`, or the remaining lines if `how` is `left_anti`."""
    read_ranges = (
        reads.where(f"read_at < {cutoff}")
        .selectExpr("object_id AS read_file", "first_line", "last_line")
        .distinct()
    )
    join_condition = "object_id = read_file AND line_number >= first_line AND (line_number > last_line) IS NOT TRUE"
    return lines.join(read_ranges, expr(join_condition), how)


def validate_files(objects: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the data files, with an `error_code` if the batch ID in the S3 key is missing or unknown."""
    return with_columns(
        flag_matches(select_data_files(objects), batches, ["batch_id"], "_is_known"),
        error_code="""CASE WHEN batch_id IS NULL THEN 'bad_path'
            WHEN NOT _is_known THEN 'unknown_batch' END""",
    ).drop("_is_known")


def build_registry_rows(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Build registry rows from validated files with record counts.

    A file that is already registered keeps its ID, size and checksum.
    """
    preserved_columns = ("object_id", "size_bytes", "checksum_sha256")
    registered_files = registry.selectExpr(
        *OBJECT_KEY, f"{struct_of(*preserved_columns)} AS known"
    )
    return with_columns(
        files.join(registered_files, list(OBJECT_KEY), "left"),
        line_count="IF(error_code IS NULL, coalesce(record_count, 0), 0)",
        load_status="IF(error_code IS NULL, 'loaded', 'failed')",
        **{
            name: f"IF(known IS NULL, {name}, known.{name})"
            for name in preserved_columns
        },
    )


def pair_with_manifests(objects: DataFrame) -> DataFrame:
    """Return nullable `file` and `manifest` structs for each data file or file referenced by a manifest.

    If a file has several manifests, the latest is used. The only aggregate is `max`, so this also works
    on a stream with out-of-order arrivals.
    """
    manifest_struct = f"""struct(object_id, landed_at,
        {member("document", "checksum_sha256")} AS checksum_sha256,
        {member("document", "record_count", "bigint")} AS record_count)"""
    referenced_key = f"concat({paths.get_parent_prefix('s3_key')}, nullif({member('document', 'file_name')}, ''))"
    file_references = with_columns(
        objects, document="try_parse_json(manifest)"
    ).selectExpr(
        "s3_bucket",
        f"""stack(2,
            IF({paths.is_data_file("s3_key")}, s3_key, NULL),
                struct(object_id, landed_at, checksum_sha256), NULL,
            {referenced_key}, NULL, {manifest_struct}) AS (s3_key, file, manifest)""",
    )
    return aggregate(
        file_references.where("s3_key IS NOT NULL"),
        OBJECT_KEY,
        file="max(file)",
        manifest="max(manifest)",
    )


def check_readiness(pairs: DataFrame) -> DataFrame:
    """Return the `state` of each file-manifest pair: ready once both have landed with no checksum mismatch."""
    return pairs.selectExpr(
        *OBJECT_KEY,
        "file.object_id AS file_object_id",
        "manifest.object_id AS manifest_object_id",
        """CASE WHEN manifest IS NULL THEN 'awaiting_manifest'
            WHEN file IS NULL THEN 'awaiting_file'
            WHEN file.checksum_sha256 <> manifest.checksum_sha256 THEN 'checksum_mismatch'
            ELSE 'ready' END AS state""",
        "IF(state = 'ready', greatest(file.landed_at, manifest.landed_at), NULL) AS ready_at",
        "manifest.record_count",
    )


def verify_manifests(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Verify each file's record count and checksum against its manifest.

    `verdict` is the result for the file, and `folder_ok` is true if every file in its folder passed.
    """
    pairs = with_columns(pair_with_manifests(objects), object_id="file.object_id")
    results = materialize(
        pairs.join(count_records(lines, "object_id"), "object_id", "left").selectExpr(
            *OBJECT_KEY,
            "manifest.record_count AS manifest_count",
            "IF(file IS NULL, NULL, coalesce(record_count, 0)) AS actual_count",
            """CASE WHEN file IS NULL THEN 'missing_file'
                WHEN manifest IS NULL THEN 'no_manifest'
                WHEN NOT (manifest_count <=> actual_count) THEN 'count_mismatch'
                WHEN file.checksum_sha256 = manifest.checksum_sha256 THEN 'ok'
                WHEN file.checksum_sha256 <> manifest.checksum_sha256 THEN 'checksum_mismatch'
                ELSE 'checksum_unknown' END AS verdict""",
            f"{paths.get_parent_prefix('s3_key')} AS folder",
        )
    )
    failed_files = results.where("verdict <> 'ok'")
    return flag_matches(
        results, failed_files, ["s3_bucket", "folder"], "is_spoilt"
    ).selectExpr(
        *OBJECT_KEY,
        "manifest_count",
        "actual_count",
        "verdict",
        "NOT is_spoilt AS folder_ok",
    )


def find_unverified_batches(verification_results: DataFrame) -> DataFrame:
    """Return the IDs of batches with a file that failed `verify_manifests`."""
    failed_files = verification_results.where("verdict <> 'ok'")
    return failed_files.selectExpr(
        f"{paths.named_batch('s3_key')} AS batch_id"
    ).distinct()


def build_batch_manifests(
    batches: DataFrame, objects: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build one manifest per landed batch from the files present in the object store."""
    entry_expr = f"concat({paths.file_name('s3_key')}, ':', coalesce(checksum_sha256, '')) AS entry"
    file_stats = aggregate(
        select_data_files(objects)
        .where("batch_id IS NOT NULL")
        .join(count_records(lines, "object_id"), "object_id", "left"),
        ["batch_id"],
        file_count="count(*)",
        size_bytes="sum(size_bytes)",
        record_count="sum(record_count)",
        files=f"sort_array(collect_list(struct(s3_key, object_id, {entry_expr}))).entry",
    )
    batch_metadata = batches.where(IS_LANDED).selectExpr(
        "batch_id", *_BATCH_MANIFEST_FIELDS
    )
    return with_columns(
        batch_metadata.join(file_stats, "batch_id", "left"),
        files="coalesce(files, array())",
    ).fillna(0, ["file_count", "size_bytes", "record_count"])


def build_file_manifests(
    written_files: DataFrame, batches: DataFrame, generated_at: str
) -> DataFrame:
    """Build the sidecar manifest for each written data file, as an S3 key and a single JSON line."""
    manifest_struct = struct_of(
        *_BATCH_MANIFEST_FIELDS,
        "batch_id AS internal_batch_id",
        "true AS api_success",
        f"{generated_at} AS generated_at",
        f"{paths.file_name('s3_key')} AS file_name",
        "line_count AS record_count",
        "checksum_sha256",
    )
    part_suffix = f"regexp_extract({paths.file_name('s3_key')}, '-[0-9]+', 0)"
    manifest_key = f"concat(folder, 'manifest', IF({part_suffix} = '-0001', '', {part_suffix}), '.json')"
    files_with_folder = with_columns(
        written_files, folder=paths.get_parent_prefix("s3_key")
    )
    batches_with_folder = with_columns(
        batches.drop("s3_key"), folder="concat(folder, '/')"
    )
    return files_with_folder.join(batches_with_folder, ["s3_bucket", "folder"]).select(
        "s3_bucket",
        expr(f"{manifest_key} AS s3_key"),
        expr("1 AS line_number"),
        to_json(expr(manifest_struct), LOSSLESS_JSON).alias("line_text"),
    )


def get_latest_files(objects: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` data files with line counts. Lines are counted only for those files."""
    latest_files = top_n(
        objects.where(paths.is_data_file("s3_key")),
        limit,
        "landed_at DESC, object_id DESC",
    )
    counts = count_records(matching(lines, latest_files, ["object_id"]), "object_id")
    return latest_files.join(counts, "object_id", "left").selectExpr(
        "object_id",
        "position",
        *OBJECT_KEY,
        "size_bytes",
        "landed_at",
        "coalesce(record_count, 0) AS line_count",
    )


def summarize_landing_volume(objects: DataFrame) -> DataFrame:
    """Return file counts and bytes per entity and day, with month and entity subtotals and a grand total."""
    files = select_data_files(objects).selectExpr(
        "coalesce(source_entity, 'unknown') AS source_entity",
        f"{utc_day('landed_at')} AS landed_day",
        "trunc(landed_day, 'month') AS landed_month",
        "size_bytes",
    )
    rollup_columns = ["source_entity", "landed_month", "landed_day"]
    totals = files.rollup(*rollup_columns).agg(
        expr("grouping_id() AS rolled_up"),
        expr("count(*) AS file_count"),
        expr("sum(size_bytes) AS size_bytes"),
    )
    return totals.selectExpr(
        "array('day', 'month', 'entity', 'total')[bit_count(rolled_up)] AS level",
        *rollup_columns,
        "file_count",
        "size_bytes",
        "size_bytes / file_count AS avg_file_bytes",
    )
