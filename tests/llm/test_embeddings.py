"""Tests for near-duplicate vector search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm import embeddings, vector_graph
from firmatlas.llm.clusters import Clusters
from firmatlas.llm.embeddings import GraphSettings, find_near_duplicate_vectors
from tests.llm.corpus import reference_components
from tests.support import assert_same_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors(num_pairs: int, dense_cluster_size: int) -> np.ndarray:
    """Generate unrelated vectors, pairs around the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.standard_normal((2 * num_pairs, 32)))
    copies = np.vstack(
        [base_vectors[:num_pairs], base_vectors[[-1] * dense_cluster_size]]
    )
    noise = l2_normalize(rng.standard_normal(copies.shape)) * rng.uniform(
        0.1, 0.38, (len(copies), 1)
    )
    return rng.permutation(
        np.vstack([base_vectors, 3 * (copies + noise), base_vectors[[0] * 20]])
    )


def create_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    vectors = pa.array(vectors, pa.list_(pa.float32()))
    columns = {"vec_id": pa.array(ids, pa.int64()), "embedding": vectors}
    conflicting_columns = dict.fromkeys(
        ["node", "copies", "cluster", "n_links"], ["clash"] * len(ids)
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).coalesce(2)


def get_actual_and_expected_links(spark, vectors: np.ndarray, settings: GraphSettings):
    vectors = vectors.astype(np.float32)
    vectors_df = create_vectors_df(spark, enumerate(vectors.tolist()))
    unit_vectors = l2_normalize(vectors.astype(np.float64))
    is_linked = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    return (
        sorted(find_near_duplicate_vectors(vectors_df, settings).collect()),
        is_linked,
    )


def test_centroid_pairs_form_balanced_clusters_shared_by_neighbors():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((20_000, 64)))
    neighbors = l2_normalize(
        vectors + 0.32 * l2_normalize(rng.standard_normal(vectors.shape))
    )
    clusters = Clusters.fit(vectors[:4000], wanted=400)
    overlap = GraphSettings().overlap
    assignments = clusters.nearest(vectors, overlap)
    neighbor_assignments = clusters.nearest(neighbors, overlap)
    assert (
        len(clusters.front) == 20
        and np.bincount(assignments.ravel()).max() < 2 * assignments.size / 400
    )
    assert (assignments[:, :, None] == neighbor_assignments[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.95
    single_vector = np.ones((1, 1))
    assert Clusters.fit(single_vector, wanted=9).nearest(single_vector, 3).tolist() == [
        [0]
    ]


def test_search_finds_neighbors_without_full_graph_traversal():
    vectors = l2_normalize(generate_test_vectors(700, 0)).astype(np.float32)
    graph = vector_graph.build_graph(vectors, degree=16, beam=12, alpha=1.2)
    queries = np.arange(300)
    entry_point = vector_graph.find_medoid(vectors)
    scores = vector_graph.search(
        vectors, graph.both_ways(), queries, entry_point, beam=12, reach=0.95
    )
    assert graph.degrees.max() <= 16 and np.isfinite(scores).mean() < 0.25
    assert (scores >= 0.95).sum() >= 0.99 * (
        (vectors[queries] @ vectors.T >= 0.95).sum() - 300
    )


def test_robust_prune_drops_candidate_dominated_by_closer_neighbor():
    angles = np.radians([0, 20, 25, -40])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    scores = np.array([[-np.inf, *np.cos(angles[1:])]])
    assert sorted(
        vector_graph.robust_prune(vectors, scores, degree=3, alpha=1.2)[1]
    ) == [1, 3]


def test_edge_is_emitted_for_every_cluster_containing_both_endpoints():
    angles = np.radians([0, 120, 240])
    shard = {
        "node": [30, 10, 20],
        "embedding": np.column_stack([np.cos(angles), np.sin(angles)]).tolist(),
        "clusters": [[7, 9], [7, 8], [8, 7]],
        "first": [0] * 3,
    }
    adjacency_lists = embeddings._build_shard(
        pa.table(shard | {"second": [0] * 3}), GraphSettings()
    )
    shard_edges = [(7, 10, [20, 30]), (7, 20, [10, 30]), (7, 30, [10, 20])]
    propagated_edges = [(8, 10, [20]), (8, 20, [10])]
    assert (
        sorted(zip(*adjacency_lists.to_pydict().values()))
        == shard_edges + propagated_edges
    )
    assert not len(
        embeddings._build_shard(pa.table(shard | {"second": [1] * 3}), GraphSettings())
    )


def test_vector_in_singleton_shard_is_kept(spark):
    result_df = find_near_duplicate_vectors(
        create_vectors_df(spark, [(1, [1, 2]), (2, [1, 2, 3])])
    )
    assert_same_rows(result_df, [(1, 0, 1, True, 1.0), (2, 0, 2, True, 1.0)])


def test_split_dense_cluster_has_high_recall_and_no_false_positives(spark):
    rows, is_linked = get_actual_and_expected_links(
        spark, generate_test_vectors(200, 300), GraphSettings(shard_size=80)
    )
    link_counts = np.array([row.n_links for row in rows])
    assert (link_counts <= is_linked.sum(axis=1)).all()
    assert (link_counts == is_linked.sum(axis=1)).mean() >= 0.95
    assert rows[0].audited_recall == pytest.approx(
        link_counts.sum() / is_linked.sum(), abs=0.01
    )
    components = reference_components(range(len(rows)), zip(*np.nonzero(is_linked)))
    assert all(components[row.component_id] == components[row.vec_id] for row in rows)
    assert np.mean([row.component_id == components[row.vec_id] for row in rows]) >= 0.98
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_low_audited_recall_retries_with_wider_search(spark, caplog):
    settings = GraphSettings(shard_size=30, overlap=1, least_recall=0.99)
    rows, is_linked = get_actual_and_expected_links(
        spark, generate_test_vectors(200, 0)[:600], settings
    )
    assert "Attempt 1 found only" in caplog.text
    assert sum(row.n_links for row in rows) >= 0.99 * is_linked.sum()


def test_invalid_vectors_have_no_links_and_all_rows_are_returned(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    rows_2d = [
        *((vec_id, [1, 0]) for vec_id in (1, 1, 3, None)),
        (2, [3e38, 1e30]),
        (4, [-1, 0]),
    ]
    rows_3d = [(5, [1, 0, 0]), (6, [1, 0.1, 0])]
    vectors_df = create_vectors_df(
        spark, [*rows_2d, *rows_3d, *enumerate(invalid_vectors, start=10)]
    )
    expected = [(1, 2, 1, True)] * 2 + [
        (2, 2, 1, False),
        (3, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((n, 0, n, True) for n in [4, *range(10, 22)]),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df).drop("audited_recall"), expected
    )


def test_pairs_at_threshold_share_a_cluster_in_large_table(spark):
    rng = np.random.default_rng(2)
    sample, vectors, orthogonal = (
        l2_normalize(rng.standard_normal((n, 64))) for n in (16_000, 2000, 2000)
    )
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    pairs = np.vstack([vectors, 0.95 * vectors + math.sqrt(1 - 0.95**2) * orthogonal])
    clusters_col = embeddings._assign_clusters(
        sample.astype(np.float32), 3_000_000, GraphSettings()
    )
    vectors_df = create_vectors_df(spark, enumerate(pairs.tolist()))
    clusters = [
        set(row[1])
        for row in sorted(vectors_df.select("vec_id", clusters_col).collect())
    ]
    assert np.mean([bool(a & b) for a, b in zip(clusters, clusters[2000:])]) >= 0.96


@pytest.mark.parametrize("audited", [1, 1000])
def test_audit_detects_missed_pairs_despite_dense_cluster_or_small_initial_sample(
    spark, monkeypatch, audited
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((500, 32)))
    neighbors = base_vectors[[0] * 99 + [1, 2, 3]] + 0.01 * rng.standard_normal(
        (102, 32)
    )
    # Stub the search so that it finds the whole dense cluster but misses all three pairs.
    dense_cluster_df = spark.range(599).filter("id = 0 OR id >= 500")
    search_results_df = dense_cluster_df.selectExpr(
        "id AS node", "99L AS links", "0L AS root"
    )
    monkeypatch.setattr(embeddings, "_search_shards", lambda *_: search_results_df)
    rows, _ = get_actual_and_expected_links(
        spark, np.vstack([base_vectors, neighbors]), GraphSettings(audited=audited)
    )
    assert rows[0].audited_recall == 0


def test_partial_audit_without_links_reports_null_recall(spark):
    rows, _ = get_actual_and_expected_links(
        spark, np.eye(8), GraphSettings(sampled_values=16)
    )
    assert rows[0].audited_recall is None
