"""Helpers for common DataFrame transformations. Columns are given as SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def aggregate(
    rows: DataFrame, keys: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by `keys` and compute the named aggregations."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def union_all(rows: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Spark 4.1 can plan a union of co-partitioned inputs as preserving their partitioning and then lose it
    at runtime, which breaks a downstream join or aggregation. The coalesce merges no partitions; it only
    hides the partitioning from the planner.
    """
    for other in others:
        rows = rows.unionByName(other.coalesce(2**31 - 1), allowMissingColumns=True)
    return rows


def struct_of(*columns: str) -> str:
    return f"struct({', '.join(columns)})"


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row according to `order_by`.

    Spark applies the rank limit before and after the shuffle, so even a skewed key with a third of all
    rows shuffles only one row per input partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    return (
        rows.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")
    )


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` occur in `others` (left semi join)."""
    return rows.join(others.select(*keys).distinct(), list(keys), "left_semi")


def without(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` do not occur in `others` (left anti join)."""
    return rows.join(others.select(*keys), list(keys), "left_anti")


def flag_matches(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true when the row's `keys` occur in `others`."""
    lookup_keys = (
        others.select(*keys).distinct().selectExpr("*", f"true AS {flag_column}")
    )
    return rows.join(lookup_keys, list(keys), "left").fillna({flag_column: False})


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Prevent predicate pushdown through the columns computed so far. Column pruning still applies.

    Spark would otherwise inline a column's whole expression into the filter, re-parsing the payload
    for every predicate. It never pushes a filter past a nondeterministic column.
    """
    return (
        with_columns(rows, _task="spark_partition_id()")
        .where("_task >= 0")
        .drop("_task")
    )
