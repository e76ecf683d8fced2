import numpy as np
import pyarrow.parquet as pq
import pytest

from keepstep.llm import queries
from keepstep.llm.embeddings import EmbeddingSettings, link_similar
from keepstep.llm.proximity_graph import (
    GraphSettings,
    build_graph,
    greedy_search,
    find_medoid,
)
from tests.llm.corpus import to_multiset, reference_components, create_df

COLUMNS = "vec_id embedding label"


def brute_force(vectors, labels):
    """Compute each vector's link count and connected component by comparing all pairs."""
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    is_link = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (np.array(labels)[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    return is_link.sum(axis=1), np.array(
        reference_components(len(unit_vectors), zip(*np.nonzero(is_link)))
    )


def assert_sound_with_recall(result, vectors, labels, min_recall):
    n_links, components = brute_force(vectors, labels)
    actual = result.orderBy("vec_id").toPandas()
    assert list(actual.vec_id) == list(range(len(vectors)))
    assert (actual.n_links <= n_links).all() and (
        components[actual.component_id] == components
    ).all()
    assert actual.n_links.sum() >= min_recall * n_links.sum()
    assert (actual.component_id == components)[n_links > 0].mean() >= min_recall
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def make_synthetic_vectors():
    """Generate labeled random vectors, neighbours on both sides of the threshold, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(8)
    base = rng.normal(size=(900, 32))
    neighbours = base[:400] + rng.normal(size=(400, 32)) * rng.uniform(
        0.1, 0.5, (400, 1)
    )
    dense_cluster = base[400] + rng.normal(size=(300, 32)) * 0.1
    vectors = np.vstack(
        [
            base,
            neighbours,
            dense_cluster,
            np.tile(base[401], (50, 1)),
            3 * base[401:402],
        ]
    )
    return vectors.tolist(), (rng.random(len(vectors)) < 0.1).astype(int).tolist()


@pytest.mark.parametrize(
    "settings",
    [
        EmbeddingSettings(),
        EmbeddingSettings(shard_size=60),
        EmbeddingSettings(shard_size=100, fan_out=10),
    ],
)
def test_links_have_no_false_positives_and_high_recall(spark, settings):
    vectors, labels = make_synthetic_vectors()
    result = link_similar(
        create_df(spark, COLUMNS, zip(range(len(vectors)), vectors, labels)), settings
    )
    assert_sound_with_recall(result, vectors, labels, 0.95)


def test_failed_recall_audit_increases_overlap(spark):
    vectors, labels = (column[:1300] for column in make_synthetic_vectors())
    input_df = create_df(spark, COLUMNS, zip(range(1300), vectors, labels))
    low_overlap_df = link_similar(
        input_df,
        EmbeddingSettings(shard_size=60, overlap=1, max_overlap=1, audit_queries=1300),
    )
    true_recall = (
        low_overlap_df.groupBy().sum("n_links").first()[0]
        / brute_force(vectors, labels)[0].sum()
    )
    assert (
        low_overlap_df.first().audited_recall == pytest.approx(true_recall, abs=0.01)
        and true_recall < 0.95
    )
    assert_sound_with_recall(
        link_similar(input_df, EmbeddingSettings(shard_size=60, overlap=1)),
        vectors,
        labels,
        0.95,
    )


def make_skewed_vectors(spark):
    """Return a DataFrame of synthetic vectors with a single label, and their expected link counts.

    It contains 500 pairs just above the similarity threshold, followed by 400 near-duplicates.
    """
    rng = np.random.default_rng(5)
    base, orthogonal = np.linalg.qr(rng.normal(size=(500, 32, 2))).Q.transpose(2, 0, 1)
    dense_cluster = rng.normal(size=32) + rng.normal(size=(400, 32)) * 0.02
    vectors = np.vstack([base, 0.94 * base + 0.34 * orthogonal, dense_cluster]).tolist()
    labels = [0] * 1400
    return (
        create_df(spark, COLUMNS, zip(range(0, 14_000, 10), vectors, labels)),
        brute_force(vectors, labels)[0],
    )


@pytest.mark.parametrize(
    "settings",
    [EmbeddingSettings(shard_size=60), EmbeddingSettings(shard_size=60, overlap=1)],
)
def test_large_cluster_does_not_mask_missed_pairs(spark, settings):
    input_df, n_links = make_skewed_vectors(spark)
    actual = link_similar(input_df, settings).orderBy("vec_id").toPandas()
    assert (actual.n_links == n_links)[:1000].mean() >= 0.99


def test_audited_recall_is_mean_recall_of_vectors_sampled_by_id_modulo(spark):
    input_df, n_links = make_skewed_vectors(spark)
    settings = EmbeddingSettings(
        shard_size=60, overlap=1, max_overlap=1, audit_queries=0
    )
    actual = link_similar(input_df, settings).orderBy("vec_id").toPandas()
    assert actual.audited_recall[0] == pytest.approx(
        (actual.n_links / n_links)[actual.vec_id % 100 == 0].mean()
    )
    assert actual.audited_recall[0] < 0.95


def test_repeated_audit_failures_fall_back_to_all_pairs_comparison(spark):
    input_df, n_links = make_skewed_vectors(spark)
    settings = EmbeddingSettings(
        shard_size=100, overlap=2, fan_out=10, graph=GraphSettings(degree=2, beam=1)
    )
    actual = link_similar(input_df, settings).orderBy("vec_id").toPandas()
    assert (actual.n_links == n_links).all() and actual.audited_recall[0] == 1


def test_audited_recall_is_null_without_links(spark):
    actual = link_similar(
        create_df(spark, COLUMNS, [(0, [1, 0], 1), (1, [0, 1], 1)])
    ).collect()
    assert [row.audited_recall for row in actual] == [None, None]


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [-float("inf"), 1],
    ]
    rows = [
        (2 * i + copy_index, vector, 1)
        for i, vector in enumerate(invalid_vectors)
        for copy_index in (0, 1)
    ]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 2),
        (23, [1, 1, 0], 1),
        (24, [-1, -1], 1),
    ]
    linked_rows = [
        (31, [1, 1], 1),
        (31, [1, 1], 1),
        (30, [3e38, 3e38], 1),
        (None, [1, 1.1], 1),
    ]
    actual = (
        link_similar(create_df(spark, COLUMNS, rows + linked_rows))
        .drop("audited_recall")
        .collect()
    )
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in linked_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert link_similar(create_df(spark, COLUMNS, [])).collect() == []


def test_query_finds_near_duplicates_injected_into_sample_vectors(
    spark, sample_folder, tmp_path
):
    sample = pq.read_table(f"{sample_folder}/embeddings.parquet").to_pydict()
    base = np.array(sample["embedding"])
    near_duplicates = base + np.random.default_rng(8).normal(
        scale=0.3 * base.std(), size=base.shape
    )
    vectors = [*base.tolist(), *near_duplicates.tolist()]
    labels = sample["label"] * 2
    create_df(spark, COLUMNS, zip(range(len(vectors)), vectors, labels)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.similar_embeddings(spark, str(tmp_path))
    assert result.schema.simpleString().startswith(
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean"
    )
    assert_sound_with_recall(result, vectors, labels, 0.99)


def test_greedy_search_finds_nearest_neighbours_in_bounded_degree_graph():
    points = np.random.default_rng(9).normal(size=(2200, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    indexed_points = points[:2000]
    query_points = points[2000:]
    graph = build_graph(indexed_points, GraphSettings())
    assert (
        graph.shape == (2000, GraphSettings().degree)
        and (graph != np.arange(2000)[:, None]).all()
    )
    nearest = greedy_search(
        indexed_points,
        graph,
        find_medoid(indexed_points),
        query_points,
        GraphSettings().beam,
    )[:, 0]
    assert (nearest == (query_points @ indexed_points.T).argmax(axis=1)).mean() > 0.95
