"""Assign keys to shards, co-locating each brand's keys and splitting only large brands."""

from pyspark.sql import DataFrame

from keepstep.operators.frames import aggregate, with_columns
from keepstep.sources.scratch import materialize

_ROWS_PER_SHARD = 20_000
# Derive the brand from the business key, since rows with the same key may spell their brand differently.
_BRAND_ENTITY_HASH = "xxhash64(substring_index(business_key, '|', 1), source_entity)"


def compute_shard_counts(rows: DataFrame) -> DataFrame:
    """Return the shard count for each brand and entity that needs several. The result is small, so Spark broadcasts it."""
    shard_counts = aggregate(
        with_columns(rows, _family=_BRAND_ENTITY_HASH),
        ["_family"],
        _shards=f"ceil(count(*) / {_ROWS_PER_SHARD})",
    )
    return materialize(shard_counts.where("_shards > 1"))


def with_shard(rows: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Add a `shard` column that is the same for all rows of a key.

    Shuffling by key scatters each batch across all partitions. As the partition count grows, rows compress worse
    and partial aggregation by batch or brand saves less before the next shuffle. Shuffling by shard avoids both.
    """
    rows_with_counts = with_columns(rows, _family=_BRAND_ENTITY_HASH).join(
        shard_counts, "_family", "left"
    )
    shard_expr = "hash(_family, pmod(xxhash64(business_key), coalesce(_shards, 1)))"
    return with_columns(rows_with_counts, shard=shard_expr).select(
        *rows.columns, "shard"
    )
