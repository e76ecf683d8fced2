import re
from collections import Counter
from itertools import product
from random import Random

import pytest

from keepstep.llm import queries
from keepstep.llm.flow import compute_capped_targets, allocate_words
from keepstep.llm.mixing import mix_sources, resample_documents
from tests.llm.corpus import to_multiset, edge_case_rows, create_df

COLUMNS = "doc_id size sources"


def expected_capped_targets(sizes, weights):
    """Compute targets by repeatedly capping them and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: 3 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("seed", range(10))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = Random(seed)
    sizes = {source: int(10 ** rng.uniform(-1, 4)) for source in "abcdefg"}
    weights = {source: rng.randint(1, 3) for source in sizes}
    assert compute_capped_targets(
        sizes, weights, sum(sizes.values()), 3
    ) == pytest.approx(expected_capped_targets(sizes, weights))


@pytest.mark.parametrize("seed", range(15))
def test_allocation_is_min_cost_max_flow(seed):
    rng = Random(seed)
    sizes = {
        pattern: rng.randint(1, 2)
        for pattern in [("a",), ("a", "b"), ("b", "c"), ("c",)]
    }
    quotas = {source: rng.randrange(7) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_allocation(word_counts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), count in zip(arcs, word_counts):
            outflow[pattern] += count
            inflow[source] += count
        if any(outflow[p] > 2 * sizes[p] for p in sizes) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return outflow.total(), -sum(
            (i // sizes[p] + 1) ** 2 for p in sizes for i in range(outflow[p])
        )

    flows = allocate_words(sizes, quotas, max_epochs=2, steps_per_epoch=1)
    assert score_allocation([flows[p].get(s, 0) for p, s in arcs]) == max(
        map(score_allocation, product(range(5), repeat=len(arcs)))
    )


def test_multi_source_documents_are_allocated_to_minimise_repetition(spark):
    rng = Random(10)
    patterns = [["web"]] * 6 + [
        ["web", "science"],
        ["science", "web", "web"],
        ["science"],
        ["law"],
    ]
    rows = [(i, rng.randint(1, 50), patterns[i % 10]) for i in range(2000)]
    law_size = sum(size for _, size, sources in rows if sources == ["law"])
    targets = {"web": 20_000, "science": 14_000, "law": 2.5 * law_size, "absent": 100}

    mix = mix_sources(create_df(spark, COLUMNS, rows), targets).collect()
    sampled_words = Counter()
    for row in mix:
        sampled_words.update({use.source: use.copies * row.size for use in row.uses})
        assert {use.source for use in row.uses} <= set(row.sources)
        assert row.copies in ((2, 3) if row.sources == ["law"] else (0, 1))
    assert sampled_words == pytest.approx(
        {source: targets[source] for source in ("web", "science", "law")}, abs=100
    )

    def get_copy_counts(df, seed):
        return dict(
            mix_sources(df, targets, seed=seed).select("doc_id", "copies").collect()
        )

    reordered_df = create_df(spark, COLUMNS, rows[::-1], partitions=7)
    assert (
        {row.doc_id: row.copies for row in mix}
        == get_copy_counts(reordered_df, 0)
        != get_copy_counts(reordered_df, 1)
    )


def test_handles_edge_case_rows_and_unreachable_targets(spark):
    rows = [
        (1, None, ["a"]),
        (2, 5, None),
        (3, 5, []),
        (4, 5, [None]),
        (5, 5, ["a"]),
        (5, 5, ["a"]),
        (None, 5, ["a"]),
    ]
    mix = mix_sources(
        create_df(spark, COLUMNS, rows + [(6, 0, ["b"])]),
        {"a": 1000, "b": 10, None: 10},
    )
    expected = [(1, 0), (2, 0), (3, 0), (4, 2), (5, 3), (5, 3), (None, 3), (6, 0)]
    assert to_multiset(mix.select("doc_id", "copies").collect()) == to_multiset(
        expected
    )


def test_rejects_too_many_source_patterns(spark):
    with pytest.raises(ValueError, match="more than 2"):
        mix_sources(
            create_df(spark, COLUMNS, [(1, 1, [name]) for name in "abc"]),
            {},
            max_patterns=2,
        )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (doc_id, text, None if doc_id == 9005 else "a")
            for doc_id, text in edge_case_rows()
        ],
    ],
)
def test_resampling_repeats_rows_and_preserves_columns(spark, rows):
    input_df = create_df(spark, "doc_id text source", rows)
    mix = queries.build_weighted_mix(input_df)
    max_copies = {row.doc_id: row.copies for row in mix.orderBy("copies").collect()}
    resampled_df = resample_documents(input_df, mix)
    assert resampled_df.columns == input_df.columns and mix.count() == len(rows)
    assert to_multiset(row[:3] for row in resampled_df.collect()) == to_multiset(
        row for row in rows for _ in range(max_copies[row[0]])
    )


def test_query_meets_source_targets(spark, sample_folder, sample_texts):
    result = queries.source_mix(spark, sample_folder)
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    rows = result.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text in sample_texts
    )
    by_source = {
        source: [row for row in rows if row.source == source]
        for source in sorted({r.source for r in rows})
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = expected_capped_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sizes)}
    )
    for source, source_rows in by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1
        )
