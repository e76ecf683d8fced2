"""Spark performance settings for these jobs. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Joins on a feed or batch key are often followed by an aggregation that includes that key. By default,
# Spark then keeps a skewed partition in one task to avoid an extra shuffle.
SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SETTINGS = {
    **SKEW_JOIN_SETTINGS,
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One sync generates several hundred classes, which the next micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, compiling each generated class triggers network lookups for missing names.
    "spark.sql.artifact.isolation.enabled": "false",
    # Landed lines compress well and are expensive to parse, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": str(512 * 2**10),
    # Recording the Python call site costs several calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.Builder().appName("keepstep").config(map=SETTINGS)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults with `set_defaults`, unsetting them on exit."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
