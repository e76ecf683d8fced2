import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from keepstep.llm import queries
from keepstep.llm.components import connected_components
from keepstep.llm.jaccard import JaccardSettings, group_similar, pair_tiles
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    reference_components,
)


def brute_force(rows, settings=JaccardSettings()):
    shingle_sets, width = [], settings.shingle_words
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    edges = [
        (left, right)
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if (n_common := len(left_set & right_set))
        and n_common >= settings.threshold * (len(left_set) + len(right_set) - n_common)
    ]
    labels = reference_components(len(rows), edges)
    min_doc_ids = {}
    for label, (doc_id, _) in zip(labels, rows):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return to_multiset(
        (doc_id, len(shingles), min_doc_ids.get(label))
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def make_corpus():
    """Build a corpus with a large cluster near the threshold, a chain of edits, texts sharing a passage, and short texts."""
    rng = Random(3)
    base = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    numbered_words = [f"w{i}" for i in range(20)]
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(7)) for _ in range(150)),
        *chain,
        *(f"{passage} {random_text(rng, rng.randrange(40))}" for _ in range(60)),
        *(random_text(rng, rng.randrange(1, 9)) for _ in range(60)),
        *(" ".join(numbered_words[:count]) for count in (7, 8, 12, 16, 20)),
        *("One two", "one\tTWO ", "one two three", "É", "é", "a\u00a0b", "a b"),
    ]
    return list(enumerate(rng.sample(texts, len(texts)))) + edge_case_rows()


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(tile_shingles=1500, block_bytes=9000),
        JaccardSettings(Fraction(1, 2), shingle_words=3, orders=8, tile_shingles=4000),
        JaccardSettings(Fraction(1), orders=1),
    ],
)
def test_groups_match_brute_force(spark, settings):
    assert to_multiset(
        group_similar(documents(spark, make_corpus()), settings).collect()
    ) == brute_force(make_corpus(), settings)


def test_tiles_within_large_component_are_not_paired_with_each_other(spark):
    n_inside = 200_000
    tiles = spark.range(n_inside + 2).selectExpr(
        "id DIV 1000000 AS anchor",
        "struct(id < 2 AS is_outside, id > 0 AS is_short, id AS tile) AS tile",
    )
    cell_size_counts = (
        pair_tiles(tiles)
        .groupBy("cell")
        .count()
        .selectExpr("count AS n_tiles")
        .groupBy("n_tiles")
        .count()
    )
    assert dict(cell_size_counts.collect()) == {1: 1, 2: 2 * n_inside + 1}


def test_empty_input_returns_no_rows(spark):
    assert group_similar(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder, sample_texts):
    result = queries.near_copies(spark, sample_folder)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert to_multiset(result.collect()) == brute_force(sample_texts)


def test_finds_connected_components_spanning_multiple_tasks(spark):
    rng = Random(5)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((599, leaf) for leaf in range(300, 500))]
    edges += [(rng.randrange(500, 599), rng.randrange(500, 599)) for _ in range(60)]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, other long"), links_per_task=150
    )
    expected = {
        node: label
        for node, label in enumerate(reference_components(600, edges))
        if node != label
    }
    assert to_multiset(actual.collect()) == to_multiset(expected.items())
