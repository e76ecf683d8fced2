"""Range joins and interval merging for half-open time windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepstep.functions.times import epoch_minute
from keepstep.model.vocabulary import FEED_KEY, WINDOW_COLUMNS
from keepstep.operators.frames import with_columns
from keepstep.operators.ordering import (
    before,
    running_inclusive,
    with_running_aggregates,
)
from keepstep.sources.scratch import materialize


def join_windows(
    points: DataFrame,
    windows: DataFrame,
    timestamp_expr: str,
    *,
    where: str = "true",
    feed_settings: Sequence[str] = (),
) -> DataFrame:
    """Join each point to the windows of its feed that contain `timestamp_expr`.

    A plain range join would compare a point with every window of its feed. Instead, each window is
    binned with a bin size scaled to its length, so it spans at most nine bins regardless of
    duration. A point looks up one bin for each bin size that its feed uses. The result is an
    equi-join on feed and bin, which also distributes a large feed across many tasks.

    `windows` must have `requested_from` and `requested_to`; invalid windows match nothing.
    `timestamp_expr` may reference the `windows` columns listed in `feed_settings`, and `where` may
    reference either side. Apart from the feed key, the two sides must not share a column name.
    """
    duration_micros = "unix_micros(requested_to) - unix_micros(requested_from)"
    sized_windows = with_columns(
        windows.where("requested_from < requested_to"),
        _bits=f"3 * int(log2({duration_micros}) / 3)",
    )
    bin_keys = [*FEED_KEY, *feed_settings, "_bits"]
    window_bins = sized_windows.selectExpr(
        f"* EXCEPT ({', '.join(bin_keys)})",
        *(f"{name} AS _window_{name}" for name in bin_keys),
        """explode(sequence(shiftright(unix_micros(requested_from), _bits),
            shiftright(unix_micros(requested_to) - 1, _bits))) AS _cell""",
    )
    # Materializing the bin sizes gives Spark size statistics, so it avoids shuffling each feed's points to one task.
    probes = points.join(
        materialize(sized_windows.select(*bin_keys).distinct()), list(FEED_KEY)
    )
    join_condition = f"""{" AND ".join(f"{name} = _window_{name}" for name in bin_keys)}
        AND shiftright(unix_micros({timestamp_expr}), _bits) = _cell
        AND requested_from <= {timestamp_expr} AND {timestamp_expr} < requested_to AND ({where})"""
    temp_columns = ["_bits", "_cell", *(f"_window_{name}" for name in bin_keys)]
    return probes.join(window_bins, expr(join_condition)).drop(*temp_columns)


def split_into_elementary_intervals(windows: DataFrame) -> DataFrame:
    """Return `span_from` and `span_to` for the intervals between a feed's consecutive window endpoints.

    Each interval lies entirely inside or entirely outside each window.
    """
    endpoints = windows.selectExpr(
        *FEED_KEY, f"explode(array({', '.join(WINDOW_COLUMNS)})) AS span_to"
    ).distinct()
    intervals = with_running_aggregates(
        endpoints,
        FEED_KEY,
        ["span_to"],
        epoch_minute("span_to"),
        span_from=before("max", "span_to"),
    )
    return intervals.where("span_from IS NOT NULL")


def with_merged_interval_start(
    windows: DataFrame, start_column: str, end_column: str, tiebreaker: str
) -> DataFrame:
    """Add `stretch_from`, the start of the merged interval of a feed's overlapping or adjacent windows."""
    order_by = [start_column, tiebreaker]
    start_minute = epoch_minute(start_column)
    with_max_end = with_running_aggregates(
        windows, FEED_KEY, order_by, start_minute, _reach=before("max", end_column)
    )
    new_interval_start = f"IF(_reach >= {start_column}, NULL, {start_column})"
    merged = with_running_aggregates(
        with_max_end,
        FEED_KEY,
        order_by,
        start_minute,
        stretch_from=running_inclusive("max", new_interval_start),
    )
    return merged.drop("_reach")
