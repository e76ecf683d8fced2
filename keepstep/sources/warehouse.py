"""A directory of partitioned Parquet tables, where a job's output is visible once its commit marker exists.

A table's initial data is `<root>/<name>.parquet`, if it exists; jobs never modify those files. Each run
writes new and changed rows to partitions `<root>/<name>/run=...` and finishes by creating an empty marker
file, `<root>/_completed/<run>`. Readers skip the partitions of uncommitted runs and take the latest row
for each key (merge-on-read). Concurrent jobs must not modify the same rows.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from keepstep.functions.times import utc_day
from keepstep.model.layouts import BUILT_IN_LAYOUTS, Layout
from keepstep.model.tables import Table
from keepstep.operators.frames import union_all
from keepstep.sources.folders import Folder
from keepstep.sources.scratch import ScratchFolder, scratch_path

_MAX_PARALLEL_WRITES = 6
_COMMIT_MARKERS_DIR = "_completed"
_CODEC = "zstd"
# Identifies a row's Parquet file. Spark evaluates filters on this expression before opening any files.
_FILE_FINGERPRINT_SQL = "concat_ws(':', _metadata.file_name, _metadata.file_size, unix_millis(_metadata.file_modification_time))"


class Warehouse:
    """The tables under `root`, and the `layouts` used to parse their payloads.

    Tables missing from `root` are inherited from `base`, or otherwise start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layouts: Sequence[Layout] = BUILT_IN_LAYOUTS,
        base: "Warehouse | None" = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        if base is None and not self.folder.exists():
            raise FileNotFoundError(f"there is no warehouse at {root}")
        self.layouts = tuple(layouts)
        self._base = base

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Create an empty warehouse in a new directory."""
        Folder(spark, root).make()
        return cls(spark, root)

    def branch(self, root: str | None = None) -> "Warehouse":
        """Return a warehouse that inherits this one's tables but writes to `root` (scratch space by default)."""
        return Warehouse(
            self.spark, root or scratch_path(self.spark), self.layouts, base=self
        )

    def with_layouts(self, *extra_layouts: Layout) -> "Warehouse":
        """Return a warehouse over the same tables with additional layouts."""
        return Warehouse(
            self.spark,
            self.folder.location,
            (*self.layouts, *extra_layouts),
            self._base,
        )

    def plain_path(self, table: Table) -> str:
        """Return the path for table files written outside of `commit`."""
        return self.folder / f"{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written to, without running a Spark job."""
        has_own_data = self.folder.has(f"{table.name}.parquet") or self._partitions(
            table
        )
        return bool(has_own_data or self._base and self._base.has(table))

    def has_completed(self, label: str) -> bool:
        """Return whether a run with this label has been committed."""
        return any(
            marker.partition("-")[2] == label
            for marker in self.folder.names(_COMMIT_MARKERS_DIR)
        )

    def next_run(self) -> int:
        """Return a run number above all committed ones. It is time-based, so an aborted run's number is not reused."""
        return max([time.time_ns() // 1000, *(run + 1 for run in self._completed())])

    def read(
        self, table: Table, *, since: str | None = None, with_portion: bool = False
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later runs.

        For a date-partitioned table, `since` is a SQL timestamp used to filter out earlier rows and prune their
        partitions. `with_portion` adds a `portion` column that identifies each row's Parquet file.
        """
        partitions = self._partitions(table)
        columns = [
            *table.columns,
            *[f"{_FILE_FINGERPRINT_SQL} AS portion"] * with_portion,
        ]
        change_partitions = [
            name for name in partitions if name.endswith(("upsert", "delete"))
        ]
        data_partitions = [name for name in partitions if not name.endswith("delete")]
        # Rows from the last change or later appends cannot have been superseded, so they skip the anti join.
        latest_partitions = [
            name
            for name in data_partitions
            if change_partitions and name >= change_partitions[-1]
        ]
        day_filter = f"day >= {utc_day(since)}" if since else "true"
        merge_dfs, latest_dfs = (
            (
                [self._scan(table, names).where(day_filter).selectExpr(*columns, "run")]
                if names
                else []
            )
            for names in (
                [name for name in data_partitions if name not in latest_partitions],
                latest_partitions,
            )
        )
        if not (partitions and partitions[0].endswith("replace")):
            if self.folder.has(f"{table.name}.parquet"):
                initial_df = self.spark.read.schema(table.schema).parquet(
                    self.plain_path(table)
                )
                merge_dfs.append(initial_df.selectExpr(*columns, "'' AS run"))
            elif self._base and self._base.has(table):
                inherited_df = self._base.read(
                    table, since=since, with_portion=with_portion
                )
                merge_dfs.append(inherited_df.selectExpr("*", "'' AS run"))
        if not merge_dfs and not latest_dfs:
            return _conform_to_schema(
                self.spark.range(0),
                table.types | ({"portion": "string"} if with_portion else {}),
            ).limit(0)

        if merge_dfs and change_partitions:
            is_superseded = " AND ".join(
                [
                    *(f"old.{name} = new.{name}" for name in table.key),
                    "old.run < new.run",
                ]
            )
            old_df = union_all(*merge_dfs).alias("old")
            new_df = self._scan(table, change_partitions).alias("new")
            merge_dfs = [old_df.join(new_df, expr(is_superseded), "left_anti")]
        df = union_all(*merge_dfs, *latest_dfs)
        return (df.where(f"{table.dated_by} >= {since}") if since else df).drop("run")

    def read_stream(self, table: Table, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive under the table's `plain_path`."""
        name = f"{table.name}.parquet"
        if self._base and not self.folder.has(name):
            return self._base.read_stream(table, max_files)
        reader = self.spark.readStream.schema(table.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The file source accepts a directory or a glob pattern, but not the path of a single file.
        return reader.parquet(
            self.folder / (f"{{{name}}}" if self.folder.has_file(name) else name)
        )

    @contextmanager
    def commit(self, label: str = "job") -> Iterator["Commit"]:
        """Start a run and write its commit marker when the block exits, unless the block raises."""
        with ThreadPoolExecutor(_MAX_PARALLEL_WRITES) as pool:
            commit = Commit(self, self.next_run(), pool)
            yield commit
            commit.wait()
        self.folder.touch(f"{_COMMIT_MARKERS_DIR}/{commit.number}-{label}")

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single run partition. Files under its `plain_path` are ignored from then on."""
        if len(self._partitions(table)) > 1:
            df = self.read(table)
            with self.commit() as commit:
                commit.replace(
                    table, df.orderBy(*filter(None, (table.dated_by, *table.key)))
                )

    def _completed(self) -> set[int]:
        return {
            int(marker.partition("-")[0])
            for marker in self.folder.names(_COMMIT_MARKERS_DIR)
        }

    def _partitions(self, table: Table) -> list[str]:
        """List the table's committed partitions in order, starting from the latest `replace`, if any."""
        if not self.folder.has(table.name):
            return []
        committed_runs = {f"run={run}" for run in self._completed()}
        names = sorted(
            name
            for name in self.folder.names(table.name)
            if name.partition("-")[0] in committed_runs
        )
        return names[
            max(
                (index for index, name in enumerate(names) if name.endswith("replace")),
                default=0,
            ) :
        ]

    def _scan(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        table_path = self.folder / table.name
        reader = self.spark.read.schema(f"{table.schema}, run string, day date").option(
            "basePath", table_path
        )
        return reader.parquet(*(f"{table_path}/{name}" for name in partitions))


class Commit:
    """The writes of one run. They start immediately and run concurrently; on conflict, the later call wins.

    As in a SQL insert, missing columns are stored as null. Extra columns are ignored.
    """

    def __init__(self, warehouse: Warehouse, number: int, pool: ThreadPoolExecutor):
        self.warehouse = warehouse
        self.number = number
        self._steps = count()
        self._pool = pool
        self._running: list[Future] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append the rows without checking for existing keys."""
        self._write(table, df, "append")

    def insert_new(self, table: Table, df: DataFrame) -> None:
        """Append only the rows whose key is not already in the table."""
        if self.warehouse.has(table):
            df = df.join(self.warehouse.read(table), list(table.key), "left_anti")
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert the rows, replacing any existing rows with the same key."""
        self._write(table, df, "upsert" if self.warehouse.has(table) else "append")

    def update(self, table: Table, updates_df: DataFrame) -> None:
        """Update existing rows by key, overwriting only the columns in `updates_df`."""
        updated_columns = set(updates_df.columns) - set(table.key)
        self.upsert(
            table,
            self.warehouse.read(table)
            .drop(*updated_columns)
            .join(updates_df, list(table.key)),
        )

    def delete(self, table: Table, df: DataFrame) -> None:
        """Delete the existing rows whose key appears in `df`."""
        if self.warehouse.has(table):
            self._write(table, df.select(*table.key), "delete")

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(table, df, "replace")

    def route(
        self, tables: Sequence[Table], df: DataFrame, sort_by: Sequence[str]
    ) -> None:
        """Append each row to its `target` table in one pass. The tables must share the same date partitioning."""
        column_types = {
            name: type_ for table in tables for name, type_ in table.types.items()
        }
        routed_df, partition_columns = _add_day_partition(
            tables[0], _conform_to_schema(df, {**column_types, "target": "string"})
        )
        target_paths = {
            f"target={table.name}": self._partition(table, "append") for table in tables
        }

        def write_targets() -> None:
            temp_folder = ScratchFolder(
                self.warehouse.spark, self.warehouse.folder.location
            )
            sorted_df = routed_df.sortWithinPartitions(
                "target", *partition_columns, *sort_by
            )
            sorted_df.write.partitionBy("target", *partition_columns).mode(
                "append"
            ).parquet(temp_folder.location, compression=_CODEC)
            for name in filter(temp_folder.has, target_paths):
                temp_folder.move_out(name, target_paths[name])
            temp_folder.discard()

        self._submit(write_targets)

    def wait(self) -> None:
        """Block until all submitted writes are persisted, so that later writes are ordered after them."""
        while self._running:
            self._running.pop(0).result()

    def _write(self, table: Table, df: DataFrame, operation: str) -> None:
        df, partition_columns = _add_day_partition(
            table, _conform_to_schema(df, table.types)
        )
        path = self._partition(table, operation)
        self._submit(
            lambda: df.write.partitionBy(partition_columns).parquet(
                path, compression=_CODEC
            )
        )

    def _partition(self, table: Table, operation: str) -> str:
        return (
            self.warehouse.folder
            / f"{table.name}/run={self.number}-{next(self._steps):03d}-{operation}"
        )

    def _submit(self, write_fn: Callable[[], None]) -> None:
        write_in_job_group = inheritable_thread_target(self.warehouse.spark)(write_fn)
        self._running.append(self._pool.submit(write_in_job_group))


def _add_day_partition(table: Table, df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add `day` if the table is date-partitioned. Return the DataFrame and the added partition column names."""
    return (
        (df.selectExpr("*", f"{utc_day(table.dated_by)} AS day"), ["day"])
        if table.dated_by
        else (df, [])
    )


def _conform_to_schema(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    input_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {type_}) AS {name}"
            for name, type_ in column_types.items()
        )
    )
