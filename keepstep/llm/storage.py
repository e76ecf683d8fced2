"""Intermediate tables of corpus operators, kept in the shared folder that `spark.checkpoint.dir` names."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from keepstep.session import SKEW_JOIN_SETTINGS, set_defaults
from keepstep.sources.scratch import scratch_path, scratch_scope

# Defaults applied while a table is materialized. Values already set on the session take precedence.
_SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to a Python worker is buffered several times in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
}

# Rows can be megabytes each, so the writer must check its buffer size often and keep row groups small.
_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "2",
    "parquet.enable.dictionary": "false",
}


def materialize(
    df: DataFrame, path: str | None = None, mode: str = "error"
) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating lineage so executor loss recomputes at most one step."""
    spark = df.sparkSession
    path = path or scratch_path(spark)
    applied_keys = set_defaults(spark, _SETTINGS)
    try:
        df.write.options(**_WRITE_OPTIONS).parquet(path, mode)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(df.schema).parquet(path)


def stores_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = scratch_path(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return materialize(operator(df, *args, **kwargs), path)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
