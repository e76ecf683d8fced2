"""Mix sources to target sizes, where a document may belong to several sources.

Document sizes are aggregated by membership pattern (the set of sources a document belongs to). A
minimum-cost flow over those totals allocates words from each pattern to each source while minimising
repetition. Each pattern's documents are then arranged in a seeded random order, and each source is
assigned a consecutive range of word offsets, wrapping around at the end for additional epochs.
"""

from collections.abc import Mapping
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from keepstep.llm.flow import allocate_words
from keepstep.operators.frames import aggregate, with_columns

MAX_PATTERNS = 100_000

_ALLOCATION_SCHEMA = pa.schema(
    {
        "sources": pa.list_(pa.string()),
        "tape": pa.int32(),
        "length": pa.int64(),
        "n_sections": pa.int64(),
        "turns": pa.list_(
            pa.struct({"source": pa.string(), "start": pa.int64(), "stop": pa.int64()})
        ),
    }
)


def count_words_by_source(
    documents: DataFrame, max_sources: int = MAX_PATTERNS
) -> dict[str | None, int]:
    """Return the word count per source, ordered by source (code point order, null last).

    Shared documents count towards each of their sources.
    """
    exploded_df = _normalize_memberships(documents).selectExpr(
        "explode(sources) AS source", "size"
    )
    sizes = dict(
        _collect_bounded(
            aggregate(exploded_df, ["source"], size="sum(size)"), max_sources
        )
    )
    return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}


def mix_sources(
    documents: DataFrame,
    targets: Mapping[str | None, float],
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> DataFrame:
    """Compute how many times to sample each document, given (doc_id, size, sources) rows.

    Returns one row per input row with those columns, `copies`, and `uses` (the copies broken down by source).
    Documents are sampled whole, at most `max_epochs` times. A source deviates from a feasible target by at
    most one document per pattern. The result is deterministic for the same rows and seed, regardless of
    partitioning.

    A null entry in `sources` is treated as a regular source. Documents with no size or no sources are never
    sampled. Duplicate rows and rows with a null id are treated as separate documents. Empty input returns an
    empty result. Raises ValueError if there are more than `max_patterns` membership patterns, because the
    allocation is solved on the driver.
    """
    memberships = _normalize_memberships(documents)
    allocations = _plan_allocations(memberships, targets, max_epochs, max_patterns)
    offsets_df = _with_word_offsets(
        memberships.join(
            broadcast(allocations.select("sources", "tape", "n_sections")), "sources"
        ),
        seed,
    )
    epochs_template = "(turn.{} - (position + size DIV 2) + length - 1) DIV length"
    copies_sql = f"IF(size = 0, 0, {epochs_template.format('stop')} - {epochs_template.format('start')})"
    uses_sql = f"transform(turns, turn -> struct(turn.source AS source, {copies_sql} AS copies))"
    return (
        offsets_df.join(broadcast(allocations), "tape")
        .selectExpr(
            "doc_id",
            "size",
            "sources",
            f"filter({uses_sql}, share -> share.copies > 0) AS uses",
        )
        .selectExpr(
            "*", "aggregate(uses, 0L, (total, share) -> total + share.copies) AS copies"
        )
    )


def resample_documents(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row of `documents` according to its `copies` in `mix`.

    All columns are preserved. Rows with the same id (including null) all get the maximum copy count for that id.
    """
    copy_counts = aggregate(
        mix.selectExpr("doc_id AS taken_id", "copies"),
        ["taken_id"],
        copies="CAST(max(copies) AS int)",
    )
    joined_df = documents.selectExpr("doc_id", "struct(*) AS document").join(
        copy_counts, expr("doc_id <=> taken_id")
    )
    return joined_df.selectExpr("document", "explode(array_repeat(0, copies))").select(
        "document.*"
    )


def _normalize_memberships(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "doc_id",
        "greatest(CAST(size AS bigint), 0) AS size",
        "array_sort(array_distinct(coalesce(CAST(sources AS array<string>), array()))) AS sources",
    )


def _plan_allocations(
    memberships: DataFrame,
    targets: Mapping[str | None, float],
    max_epochs: int,
    max_patterns: int,
) -> DataFrame:
    """Return one row per pattern, with its id (`tape`) and the word range allocated to each source (`turns`)."""
    patterns = _collect_bounded(
        aggregate(memberships, ["sources"], length="sum(size)", n_documents="count(*)"),
        max_patterns,
    )
    patterns.sort(key=lambda row: [_source_sort_key(source) for source in row.sources])
    quotas = {source: round(target) for source, target in targets.items()}
    flows = allocate_words(
        {tuple(row.sources): row.length for row in patterns}, quotas, max_epochs
    )
    allocations = []
    for pattern_id, row in enumerate(patterns):
        allocated = flows[tuple(row.sources)]
        word_ranges = [
            (source, stop - allocated[source], stop)
            for source, stop in zip(allocated, accumulate(allocated.values()))
        ]
        allocations.append(
            row.asDict()
            | {
                "tape": pattern_id,
                "n_sections": isqrt(row.n_documents),
                "turns": word_ranges,
            }
        )
    return memberships.sparkSession.createDataFrame(
        pa.Table.from_pylist(allocations, _ALLOCATION_SCHEMA)
    )


def _with_word_offsets(memberships: DataFrame, seed: int) -> DataFrame:
    """Add `position`, the document's starting word offset within its pattern.

    The cumulative sum is computed in two stages, so each window partition holds only about sqrt(n) rows
    for a pattern with n documents.
    """
    bucketed_df = with_columns(
        memberships, draw=f"xxhash64({seed}, doc_id, size)"
    ).selectExpr("doc_id", "size", "tape", "draw", "pmod(draw, n_sections) AS section")
    offset_template = (
        "sum(size) OVER (PARTITION BY {} ORDER BY {} ROWS UNBOUNDED PRECEDING) - size"
    )
    bucket_offsets = aggregate(
        bucketed_df, ["tape", "section"], size="sum(size)"
    ).selectExpr(
        "tape",
        "section",
        f"{offset_template.format('tape', 'section')} AS section_start",
    )
    return bucketed_df.join(bucket_offsets, ["tape", "section"]).selectExpr(
        "doc_id",
        "size",
        "tape",
        f"section_start + {offset_template.format('tape, section', 'draw, doc_id, size')} AS position",
    )


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_bounded(df: DataFrame, max_rows: int) -> list[Row]:
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"more than {max_rows} sources or membership patterns; group them or raise the bound"
        )
    return rows
