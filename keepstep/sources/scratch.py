"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They are written as Parquet. That survives lost executors, lets every reader prune columns, and
gives the optimizer true sizes when it decides what to broadcast. A session without that setting
uses its SQL warehouse folder or, on a single machine, the folder in `KEEPSTEP_LOCAL_SCRATCH`.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from keepstep.sources.folders import Folder

# Scratch files are read only a few times before deletion. The codec compresses repeats without dictionary encoding.
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class ScratchFolder(Folder):
    """A uniquely named temporary directory under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/keepstep-{uuid4().hex}")
        self.make()
        self._own_path = self._path(self.location)
        self._files.deleteOnExit(self._own_path)

    def move_out(self, name: str, destination: str) -> None:
        target_path = self._path(destination)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(self / name), target_path):
            raise OSError(f"could not move {self / name} to {destination}")

    def discard(self) -> None:
        self._files.delete(self._own_path, True)
        self._files.cancelDeleteOnExit(self._own_path)


_application_folders: dict[tuple[str, str], ScratchFolder] = {}
_scoped_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    is_local_mode = sc.master.partition("[")[0] == "local"
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or (is_local_mode and os.environ.get("KEEPSTEP_LOCAL_SCRATCH"))
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared scratch space."""
    folder = _scoped_folder.get()
    if folder is None:
        cache_key = (spark.sparkContext.applicationId, _get_scratch_root(spark))
        if cache_key not in _application_folders:
            _application_folders[cache_key] = ScratchFolder(
                spark, _get_scratch_root(spark)
            )
        folder = _application_folders[cache_key]
    return folder / uuid4().hex


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit. Long-running streams need this to avoid leaking storage."""
    folder = ScratchFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def frees_scratch[**P](job: Callable[P, None]) -> Callable[P, None]:
    """Decorate a job to run in a `scratch_scope`. The job must take a warehouse first and return nothing."""

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs) -> None:
        with scratch_scope(warehouse.spark):
            job(warehouse, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result is bound to the `spark` session, if given."""
    spark = spark or df.sparkSession
    path = scratch_path(spark)
    df.write.options(**_FAST_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
