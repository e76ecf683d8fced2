"""Test helpers for writing input tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from keepstep import KINDS
from keepstep.model import tables

INPUT_TABLES = {
    table.name: table
    for table in (
        tables.API_PAGES,
        tables.LANDING_OBJECTS,
        tables.LANDING_LINES,
        tables.FILE_READS,
        tables.QUEUE_DELIVERIES,
        tables.CHANGE_EVENTS,
        tables.PULL_CONFIG,
        tables.RULES,
        tables.LEDGER,
        tables.SCOPES,
        *(kind.final for kind in KINDS),
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}


def write_input_tables(folder: Path, **rows_by_table: Sequence[Mapping]) -> None:
    """Append one Parquet file to each named input table. Missing columns are written as null."""
    for table_name, rows in rows_by_table.items():
        arrow_types = {
            column: _ARROW_TYPES[type_]
            for column, type_ in INPUT_TABLES[table_name].types.items()
        }
        table_path = Path(folder) / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(list(rows), pa.schema(arrow_types)),
            table_path / uuid4().hex,
        )


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def to_multiset(rows: Iterable[Mapping], columns: Sequence[str]) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return round(value, 6)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(normalize(row[name]) for name in columns) for row in rows)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Mapping],
    ignore: Sequence[str] = (),
) -> None:
    """Assert that rows match on the non-ignored columns of `actual`, in any order and including duplicates."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    columns = [name for name in table.column_names if name not in ignore]
    actual_counts = to_multiset(table.to_pylist(), columns)
    expected_counts = to_multiset(expected, columns)
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
