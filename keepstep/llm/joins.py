"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def skew_join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on the same keys, allowing Spark to split hot keys across tasks.

    Spark optimizes a skewed join only if both sides come directly from a shuffle, but the aggregate is
    already partitioned by the join keys. The coalesce merges nothing; it hides that partitioning to force a shuffle.
    """
    return df.join(totals.coalesce(2**31 - 1), list(keys), how)
