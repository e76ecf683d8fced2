"""Run streaming queries that commit each micro-batch to a warehouse exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keepstep.session import set_defaults
from keepstep.sources.scratch import materialize, scratch_scope
from keepstep.sources.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class Pace:
    """Streaming query settings. A query runs until its input is drained or, given an `interval`, until stopped.

    `state_partitions` is the number of state store partitions for a stateful query. It cannot change after the
    first start, so choose it for the eventual state size. It defaults to the session's shuffle partitions if
    explicitly set, and otherwise to `DEFAULT_STATE_PARTITIONS`.
    """

    interval: str | None = None
    max_files: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = Pace()
DEFAULT_STATE_PARTITIONS = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Commit, DataFrame], None],
    stream_config: Pace,
    *,
    stateful: bool = False,
    afterwards: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch` and then calls `afterwards`.

    The commit marker includes the micro-batch ID, so a batch that Spark replays after a restart is not
    written again. A `stateful` query runs in update mode, emitting only the groups that the batch changed.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        label = f"{name}-{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{epoch_id}"
        with scratch_scope(spark):
            if stateful:
                # Materialize so that state is updated exactly once, even if the batch is read twice or not at all.
                batch_df = materialize(batch_df, spark)
            if not warehouse.has_completed(label):
                with warehouse.commit(label) as commit:
                    write_batch(commit, batch_df)
            if afterwards:
                afterwards()

    trigger = (
        {"processingTime": stream_config.interval}
        if stream_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", warehouse.folder / f"streams/{name}")
        .trigger(**trigger)
    )
    with _state_store_conf(spark, stream_config.state_partitions):
        return writer.start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _state_store_conf(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Configure the state store for queries started inside the block, and restore the session config on exit.

    Late data is never dropped, so state outgrows the heap and is stored in RocksDB by default.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        _SHUFFLE_PARTITIONS_KEY: str(DEFAULT_STATE_PARTITIONS),
    }
    defaulted_keys = set_defaults(spark, defaults)
    previous_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, partitions or previous_partitions)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_partitions)
        for key in defaulted_keys:
            spark.conf.unset(key)
