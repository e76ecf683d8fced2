"""Running aggregates and row numbering that never shuffle a whole group or table to a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from keepstep.operators.frames import aggregate, with_columns
from keepstep.sources.scratch import materialize

_COMBINE_TEMPLATES = {
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
}


@dataclass(frozen=True)
class RunningAggregate:
    """A running `min`, `max` or `sum` of `value` over the preceding or following rows."""

    function: str
    value: str
    includes_row: bool = False
    looks_ahead: bool = False

    def over(
        self,
        value: str,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        include_current_row: bool,
    ) -> str:
        """Build the SQL window expression that aggregates `value`."""
        direction = "DESC" if self.looks_ahead else "ASC"
        return f"""{self.function}({value}) OVER (PARTITION BY {", ".join(partition_by)}
            ORDER BY {", ".join(f"{column} {direction}" for column in order_by)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND {"CURRENT ROW" if include_current_row else "1 PRECEDING"})"""


def before(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the preceding rows, excluding the current row."""
    return RunningAggregate(function, value)


def running_inclusive(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the preceding rows and the current row."""
    return RunningAggregate(function, value, includes_row=True)


def after(function: str, value: str) -> RunningAggregate:
    """Define an aggregate over the following rows, excluding the current row."""
    return RunningAggregate(function, value, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: str,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `keys`, like a window function but with hot keys split across tasks.

    Each key's rows are split into slices by `slice_by`, which must be non-decreasing in `order_by`.
    The window is evaluated within each slice, and one pre-aggregated row per slice propagates the
    aggregates across slices. Neither the keys nor the slice may be null.
    """
    slice_keys = [*keys, "_slice"]
    # The join below implies this filter on one side. Applying it to both lets them reuse the input's shuffles.
    sliced = with_columns(df, _slice=slice_by).where(
        " AND ".join(f"{key} IS NOT NULL" for key in slice_keys)
    )
    slice_totals = aggregate(
        sliced,
        slice_keys,
        **{
            f"_all_{name}": f"{agg.function}({agg.value})"
            for name, agg in aggregates.items()
        },
    )
    across_slices = slice_totals.selectExpr(
        *slice_keys,
        *(
            f"{agg.over(f'_all_{name}', keys, ['_slice'], False)} AS _carried_{name}"
            for name, agg in aggregates.items()
        ),
    ).where(" OR ".join(f"_carried_{name} IS NOT NULL" for name in aggregates))
    # Repartition explicitly: input already partitioned by the keys would satisfy the window and stay skewed.
    within_slices = sliced.repartition(*slice_keys).selectExpr(
        "*",
        *(
            f"{agg.over(agg.value, slice_keys, order_by, agg.includes_row)} AS _within_{name}"
            for name, agg in aggregates.items()
        ),
    )
    return within_slices.join(across_slices, slice_keys, "left").selectExpr(
        *df.columns,
        *(
            f"{_COMBINE_TEMPLATES[agg.function].format(f'_carried_{name}', f'_within_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def with_range_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `range_number`, a slice for `with_running_aggregates` that stays balanced under key or time skew."""
    return materialize(
        with_columns(
            df.repartitionByRange(*keys, *order_by), range_number="spark_partition_id()"
        )
    )


def with_position(df: DataFrame, order_by: str) -> DataFrame:
    """Add `position`, a global row number starting at 1. `order_by` must have no ties.

    Rows are range-partitioned and sorted in parallel. Only the per-partition counts go to a single task.
    """
    sorted_df = materialize(
        _sort_by(df, order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_sizes = aggregate(
        sorted_df, ["_range"], size="count(*)", last="max(_serial)"
    )
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last AS _shift"
    )
    return sorted_df.join(offsets, "_range").selectExpr(
        *df.columns, "_serial + _shift AS position"
    )


def top_n(df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first `n` rows with their `position`. Each task keeps at most `n` rows."""
    top_rows = _sort_by(df, order_by).limit(n)
    return with_columns(top_rows, position=f"row_number() OVER (ORDER BY {order_by})")


def _sort_by(df: DataFrame, order_by: str) -> DataFrame:
    """Sort by an ORDER BY list such as `started_at DESC, batch_id`."""
    terms = [term.split() for term in order_by.split(",")]
    return df.orderBy(
        [name for name, *_ in terms], ascending=["DESC" not in term for term in terms]
    )
