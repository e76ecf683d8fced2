"""Filter wide rows by a batch list that may be too large to broadcast, without shuffling the rows."""

from pyspark.sql import DataFrame

from keepstep.operators.frames import aggregate, with_columns, flag_matches
from keepstep.sources.scratch import materialize

_ENTITY_HOUR_BUCKET = "xxhash64(source_entity, unix_seconds(landed_at) DIV 3600)"


def filter_by_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the landed lines or records whose `batch_id` is in `batches`."""
    return _flag_batches(rows, batches).where("_is_listed").select(rows.columns)


def exclude_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the landed lines or records whose `batch_id` is null or not in `batches`."""
    return _flag_batches(rows, batches).where("NOT _is_listed").select(rows.columns)


def _flag_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `_is_listed`, encoding the batch list as a default per entity and landing hour plus per-batch exceptions.

    Batches that land together tend to be selected together, so both lookup tables are usually small enough
    for Spark to broadcast. The result is exact either way.
    """
    bucketed_rows = with_columns(rows, _cell=_ENTITY_HOUR_BUCKET)
    batch_flags = materialize(
        flag_matches(
            bucketed_rows.select("_cell", "batch_id").distinct(),
            batches,
            ["batch_id"],
            "_is_listed",
        )
    )
    bucket_defaults = materialize(
        aggregate(batch_flags, ["_cell"], _is_usual="avg(int(_is_listed)) > 0.5")
    )
    exceptions = (
        batch_flags.join(bucket_defaults, "_cell")
        .where("_is_listed <> _is_usual")
        .select("batch_id", "_is_listed")
        .distinct()
    )
    flagged_rows = bucketed_rows.join(bucket_defaults, "_cell", "left").join(
        materialize(exceptions), "batch_id", "left"
    )
    return with_columns(
        flagged_rows,
        _is_listed="batch_id IS NOT NULL AND coalesce(_is_listed, _is_usual)",
    )
