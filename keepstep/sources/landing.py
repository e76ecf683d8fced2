"""I/O for the landing area: gzip JSON Lines files and their manifests, under `<root>/<bucket>/<key>`.

Tasks stream the files through PyArrow filesystems, because Spark's text format cannot control output file
names, number lines, read only the files listed in a DataFrame, or report which file is corrupt.
"""

import gzip
import hashlib
import re
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import batched, groupby
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from keepstep.functions.payloads import make_payload_hasher
from keepstep.functions.text import quote
from keepstep.functions.times import timestamp_literal
from keepstep.model.vocabulary import OBJECT_KEY
from keepstep.sources.folders import Folder
from keepstep.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_CHUNK = 2_000
_GZIP_BYTES_PER_TASK = 16 * 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_FILES_SCHEMA = pa.schema(
    {
        "object_id": pa.int64(),
        "line_number": pa.int32(),
        "line_text": pa.string(),
        "payload_hash": pa.string(),
        "record_count": pa.int64(),
    }
)
_CHECKSUMS_SCHEMA = pa.schema(
    {"object_id": pa.int64(), "checksum_sha256": pa.string(), "manifest": pa.string()}
)
_MANIFEST_KEY_PATTERN = re.compile(r"(^|/)manifest[^/]*[.]json$")
_WRITTEN_FILES_SCHEMA = pa.schema(
    {
        "s3_bucket": pa.string(),
        "s3_key": pa.string(),
        "line_count": pa.int64(),
        "size_bytes": pa.int64(),
        "checksum_sha256": pa.string(),
    }
)


def list_objects(
    spark: SparkSession, root: str, since: datetime | None = None
) -> DataFrame:
    """List the bucket, key, size and landing time of objects modified after `since`, without opening them."""
    uri = Folder(spark, root).uri
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(uri)
    )
    if since:
        files_df = files_df.where(f"modificationTime > {timestamp_literal(since)}")
    path_parts_sql = f"split(substr(path, length({quote(uri)}) + 2), '/', 2)"
    return files_df.selectExpr(
        f"{path_parts_sql}[0] AS s3_bucket",
        f"get({path_parts_sql}, 1) AS s3_key",
        "length AS size_bytes",
        "modificationTime AS landed_at",
    ).where("s3_key IS NOT NULL")


def with_checksums(objects_df: DataFrame, root: str) -> DataFrame:
    """Stream each file to add `checksum_sha256` and any manifest text, for object stores that report neither."""

    def compute_checksum(store: _Store, bucket: str, key: str) -> Iterator[tuple]:
        checksum = hashlib.sha256()
        manifest = bytearray() if _MANIFEST_KEY_PATTERN.search(key) else None
        for chunk in store.chunks(bucket, key):
            checksum.update(chunk)
            if manifest is not None:
                manifest += chunk
        yield checksum.hexdigest(), (
            None if manifest is None else manifest.decode(errors="replace")
        )

    return objects_df.join(
        _map_files(objects_df, root, compute_checksum, _CHECKSUMS_SCHEMA), "object_id"
    )


def read_files(files_df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Stream each listed gzip file once and return the lines and per-file record counts, both by `object_id`.

    Each non-blank line has a `line_number`, `line_text` and `payload_hash`. A missing, truncated or
    non-UTF-8 file produces no lines and a null `record_count`. Other storage errors fail the task
    so that Spark retries it.
    """

    def read_file(store: _Store, bucket: str, key: str) -> Iterator[tuple]:
        hash_payload = make_payload_hasher()
        record_count = 0
        try:
            for line_number, line in enumerate(store.lines(bucket, key), start=1):
                if line.strip(" \t\r"):
                    record_count += 1
                    yield line_number, line, hash_payload(line), None
        except (FileNotFoundError, EOFError, gzip.BadGzipFile, zlib.error, ValueError):
            record_count = None
        yield None, None, None, record_count

    df = materialize(_map_files(files_df, root, read_file, _READ_FILES_SCHEMA))
    counts_df = df.where("line_number IS NULL").select("object_id", "record_count")
    lines_df = df.where("line_number IS NOT NULL").drop("record_count")
    return (
        lines_df.join(
            counts_df.where("record_count IS NULL"), "object_id", "left_anti"
        ),
        counts_df,
    )


def write_files(lines_df: DataFrame, root: str) -> DataFrame:
    """Write `line_text` to one file per `s3_bucket` and `s3_key`, ordered by `line_number`.

    Files whose keys end in `.gz` are compressed, and null lines are skipped. The write is lazy: it runs
    when the returned DataFrame of file sizes and checksums is evaluated. File names and contents
    depend only on the input, so task retries and reruns are idempotent.
    """
    uri = Folder(lines_df.sparkSession, root).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _Store(uri)
        file_stats = (
            (
                *object_key,
                *store.write(
                    *object_key, (text for _, _, text in rows if text is not None)
                ),
            )
            for object_key, rows in groupby(
                _iter_rows(batches), key=lambda row: row[:2]
            )
        )
        return _to_record_batches(file_stats, _WRITTEN_FILES_SCHEMA)

    sorted_df = lines_df.repartition(*OBJECT_KEY).sortWithinPartitions(
        *OBJECT_KEY, "line_number"
    )
    return sorted_df.select(*OBJECT_KEY, "line_text").mapInArrow(
        write_partition, from_arrow_schema(_WRITTEN_FILES_SCHEMA)
    )


def _map_files(
    files_df: DataFrame,
    root: str,
    process_file: Callable[["_Store", str, str], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply `process_file` to each file and prepend the file's `object_id` to each output row."""
    spark = files_df.sparkSession
    uri = Folder(spark, root).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _Store(uri)
        rows = (
            (object_id, *row)
            for object_id, bucket, key in _iter_rows(batches)
            for row in process_file(store, bucket, key)
        )
        return _to_record_batches(rows, schema)

    # The listing is tiny compared with the files it refers to, so derive the partition count from their total size.
    total_bytes = files_df.selectExpr("coalesce(sum(size_bytes), 0)").first()[0]
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _GZIP_BYTES_PER_TASK
    )
    listing_df = files_df.select("object_id", *OBJECT_KEY).repartition(
        num_partitions, "object_id"
    )
    return listing_df.mapInArrow(read_partition, from_arrow_schema(schema))


class _Store:
    """Executor-side filesystem client for the landing area."""

    def __init__(self, uri: str):
        if uri.startswith("file:"):
            self._files = fs.LocalFileSystem()
            self._root = uri.removeprefix("file:")
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                uri.replace("s3a://", "s3://", 1)
            )

    def chunks(self, bucket: str, key: str) -> Iterator[bytes]:
        with self._files.open_input_stream(
            self._path(bucket, key), compression=None
        ) as stream:
            while chunk := stream.read(2**20):
                yield chunk

    def lines(self, bucket: str, key: str) -> Iterator[str]:
        with self._files.open_input_stream(
            self._path(bucket, key), compression=None
        ) as stream:
            for line in gzip.open(stream):
                yield line.removesuffix(b"\n").decode()

    def write(
        self, bucket: str, key: str, lines: Iterable[str]
    ) -> tuple[int, int, str]:
        """Write one file atomically and return its line count, size in bytes and SHA-256 checksum."""
        path = self._path(bucket, key)
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
        compressor = (
            zlib.compressobj(wbits=_GZIP_WBITS) if key.endswith(".gz") else None
        )
        checksum, line_count = hashlib.sha256(), 0
        self._files.create_dir(parent_dir)
        with self._files.open_output_stream(temp_path, compression=None) as stream:

            def hash_and_write(data: bytes) -> None:
                checksum.update(data)
                stream.write(data)

            for chunk in batched(lines, _LINES_PER_CHUNK):
                line_count += len(chunk)
                data = "".join(f"{line}\n" for line in chunk).encode()
                hash_and_write(compressor.compress(data) if compressor else data)
            if compressor:
                hash_and_write(compressor.flush())
            size_bytes = stream.tell()
        self._files.move(temp_path, path)
        return line_count, size_bytes, checksum.hexdigest()

    def _path(self, bucket: str, key: str) -> str:
        if ".." in f"{bucket}/{key}".split("/"):
            raise ValueError(f"{bucket}/{key} leads out of the landing area")
        return f"{self._root}/{bucket}/{key}"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _LINES_PER_CHUNK):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)
