"""Find near-duplicate vectors by range search in a sharded proximity graph (as in DiskANN).

1. Identical vectors are deduplicated. Each distinct vector is assigned to enough of its nearest
   clusters for pairs at the threshold to share a shard. This overlap grows with the cluster count.
2. Each shard builds a robust-pruned graph and sends every edge to all shards that contain both
   endpoints. This merges the adjacency lists without moving the vectors.
3. Each vector searches the merged graphs of its shards, starting from their medoids and expanding
   to every node in range. Matches are verified in double precision.
4. Sampled vectors are audited by brute force until enough of them have links. If their mean recall
   is too low in either small or large groups, the search is retried with more overlap and a wider
   beam.

Tasks return a link count and one link per vector, never all pairs in a group. A pair that shares
several clusters is counted only in the first. An oversized cluster is split into parts, each with
its own graph that all the other parts search, so task size stays bounded for large groups of
near-duplicates.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.llm.batches import (
    to_list_array,
    lists_to_matrix,
    flatten_lists,
    matrix_to_lists,
    parent_indices,
)
from firmatlas.llm.clusters import Clusters
from firmatlas.llm.frames import sample_by_hash
from firmatlas.llm.vector_graph import (
    Graph,
    build_graph,
    find_component_roots,
    cosine_similarities,
    find_medoid,
    split_query_blocks,
    search,
)
from firmatlas.operators.graphs import connected_components
from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import ScratchSpace, materialize

# The search runs in single precision, so its threshold is relaxed by this margin.
ROUNDING_MARGIN = 1e-4
MOST_ATTEMPTS = 3
# Number of synthetic pairs used to estimate how often a pair at the threshold shares a cluster.
PROBES = 4000
# A vector with more distinct neighbours is in a large group, where links are easier to find.
MOST_SMALL_GROUP_NEIGHBOURS = 8
# Number of cosine similarities per block when comparing all vectors with the audited ones.
COSINES_AT_ONCE = 1 << 21
# Adjacency list schema: a node's neighbours in one shard that also share the given cluster with it.
LISTS = pa.schema(
    {"cluster": pa.int64(), "node": pa.int64(), "neighbours": pa.list_(pa.int64())}
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GraphSettings:
    """Similarity threshold and tuning parameters for the graph search and recall audit.

    Attributes:
        least_cosine: minimum cosine similarity for two vectors to be linked.
        shard_size: target number of vectors per shard. Shards over twice this size are split.
        overlap: minimum number of shards that each vector is assigned to.
        degree, alpha: maximum neighbours per node after pruning a shard, and the pruning slack.
        beam: number of nearest nodes that a search expands in addition to those in range.
        sampled_values: size limit of the centroid training sample, in vector components.
        audited, least_recall: initial number of vectors to audit, and the minimum mean recall of
            their links.
        least_linked: the audit is extended until this many audited vectors are in small groups.
    """

    least_cosine: float = 0.95
    shard_size: int = 1024
    overlap: int = 4
    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    sampled_values: int = 1 << 22
    audited: int = 1000
    least_recall: float = 0.95
    least_linked: int = 200


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Return the link count, component and audited recall for each ``vec_id``/``embedding`` row.

    The output columns are ``vec_id``, ``n_links``, ``component_id`` (the smallest reachable id),
    ``kept`` and ``audited_recall``. Vectors that are null, empty or zero, or contain a null or
    non-finite value, have no links. Vectors of different dimensions are never linked. Rows with the
    same id are treated as one, using the maximum of their valid vectors. A row with a null id has
    no links or component and is kept.

    The recall is the lower of the mean recalls for vectors in small groups and in large groups.
    It is null if no audited vector has a link, unless all vectors were audited.
    """
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    with ScratchSpace(vectors.sparkSession) as scratch:
        valid = df.where(F.isnotnull("vec_id") & _is_usable(F.col("embedding")))
        valid = scratch.table(
            valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        )
        nodes = scratch.table(
            valid.groupBy("embedding").agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        matches, recall = _find_links_with_audit(nodes, settings, scratch)

        duplicates = join_skewed(
            valid, nodes.where("copies > 1"), "embedding", salt_by="vec_id"
        )
        id_to_node = join_skewed(
            df.select("vec_id"), duplicates.drop("embedding"), "vec_id", "left"
        )
        id_to_node = scratch.table(
            id_to_node.withColumn("node", F.coalesce("node", "vec_id"))
        )
        components = connected_components(matches.select("node", "root"))
        linked = (
            matches.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        component = F.coalesce("component", "node")
        return materialize(
            join_skewed(id_to_node, linked, "node", "left", salt_by="vec_id").select(
                "vec_id",
                (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias(
                    "n_links"
                ),
                component.alias("component_id"),
                component.eqNullSafe(F.col("vec_id")).alias("kept"),
                F.lit(recall).alias("audited_recall"),
            )
        )


def _is_usable(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _find_links_with_audit(
    nodes: DataFrame, settings: GraphSettings, scratch: ScratchSpace
) -> tuple[DataFrame, float | None]:
    """Search for links, retrying on low recall, and return the matches and the audited recall.

    Each match row has a ``node``, a partial count of its ``links`` and a connected ``root``.
    """
    dim_counts = nodes.groupBy(F.size("embedding").alias("width")).count()
    dim, size = dim_counts.orderBy(F.desc("count"), "width").first() or (1, 0)
    common_dim_nodes = nodes.where(F.size("embedding") == dim)
    sample = sample_by_hash(
        common_dim_nodes, "node", 1 + settings.sampled_values // dim
    ).toArrow()
    ground_truth = _compute_ground_truth(common_dim_nodes, sample, settings)
    for attempt in range(1, MOST_ATTEMPTS + 1):
        # Vectors outside the most common dimension form one cluster per dimension.
        clustered = nodes.where(F.size("embedding") != dim)
        clustered = clustered.withColumn(
            "clusters", F.array(-F.size("embedding").cast("bigint"))
        )
        if size:
            cluster_ids = _assign_clusters(
                _l2_normalize(sample["embedding"], np.float32), size, settings
            )
            clustered = clustered.unionByName(
                common_dim_nodes.withColumn("clusters", cluster_ids)
            )
        matches = _search_shards(clustered, settings, scratch)
        if not len(ground_truth):
            return matches, 1.0 if len(sample) == size else None
        recall = _compute_recall(matches, ground_truth)
        if recall >= settings.least_recall:
            break
        log.warning(
            "Attempt %d found only %.1f%% of the audited links.", attempt, 100 * recall
        )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    return matches, recall


def _assign_clusters(sample: np.ndarray, size: int, settings: GraphSettings) -> Column:
    clusters, overlap = _fit_clusters(sample, size, settings)

    def find_nearest_clusters(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            clusters.nearest(_l2_normalize(vectors, np.float32), overlap)
        )

    return F.arrow_udf(find_nearest_clusters, "array<bigint>")("embedding")


def _fit_clusters(
    sample: np.ndarray, size: int, settings: GraphSettings
) -> tuple[Clusters, int]:
    """Fit clusters for the target shard size and choose an overlap that co-locates linked pairs.

    Half of the allowed recall loss goes to pairs that share no cluster, and half to the search.
    """

    def fit(vectors: np.ndarray, overlap: int) -> Clusters:
        return Clusters.fit(vectors, math.ceil(size * overlap / settings.shard_size))

    overlap, n_holdout = settings.overlap, min(PROBES, len(sample) // 4)
    # No estimate is needed when the whole table is audited.
    if size <= settings.audited or not n_holdout or sample.shape[1] < 2:
        return fit(sample, overlap), overlap
    probes = sample[np.arange(PROBES) % n_holdout]
    perturbed = _perturb_vectors(probes, settings.least_cosine)
    while True:
        clusters = fit(sample[n_holdout:], overlap)
        left = clusters.nearest(probes, overlap)
        right = clusters.nearest(perturbed, overlap)
        shares_cluster = (left[:, :, None] == right[:, None, :]).any(axis=(1, 2))
        if shares_cluster.mean() >= min((1 + settings.least_recall) / 2, 1):
            return clusters, overlap
        overlap += 1 + overlap // 8


def _perturb_vectors(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    noise = np.random.default_rng(0).standard_normal(vectors.shape, vectors.dtype)
    noise -= vectors * (noise * vectors).sum(axis=1, keepdims=True)
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-9)
    return cosine * vectors + math.sqrt(max(1 - cosine**2, 0)) * noise


def _search_shards(
    clustered: DataFrame, settings: GraphSettings, scratch: ScratchSpace
) -> DataFrame:
    clustered = scratch.table(clustered)
    assignments = clustered.select(F.explode("clusters").alias("cluster"))
    n_parts = F.ceil(F.count("*") / (2 * settings.shard_size)).alias("parts")
    oversized = scratch.table(
        assignments.groupBy("cluster").agg(n_parts).where("parts > 1")
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        """Replicate and group ``cluster``/``node`` rows into tiles (pairs of a cluster's parts)."""
        df = join_skewed(df, oversized, "cluster", "left", assignments, salt_by="node")
        df = df.fillna({"parts": 1}).withColumn(
            "part", F.pmod(F.xxhash64("node"), "parts")
        )
        part_pairs = df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        tiles = part_pairs.withColumns(
            {"first": F.least("part", "other"), "second": F.greatest("part", "other")}
        )
        return tiles.drop("parts", "other").groupBy("cluster", "first", "second")

    # The build and search steps use the same grouping, so Spark shuffles the vectors only once.
    tiles = group_by_tile(clustered.withColumn("cluster", F.explode("clusters")))
    adjacency = tiles.applyInArrow(
        lambda tile: _build_shard(tile, settings), from_arrow_schema(LISTS)
    )
    matches = tiles.cogroup(group_by_tile(adjacency)).applyInArrow(
        lambda tile, tile_adjacency: _search_tile(tile, tile_adjacency, settings),
        "node bigint, links bigint, root bigint",
    )
    return scratch.replace(clustered, matches)


def _build_shard(tile: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one part's graph as adjacency ``LISTS``. A tile spanning two parts returns no rows."""
    if tile["first"][0] != tile["second"][0]:
        return LISTS.empty_table()
    shard = tile.sort_by("node")
    vectors = _l2_normalize(shard["embedding"], np.float32)
    graph = build_graph(vectors, settings.degree, settings.beam, settings.alpha)
    nodes = shard["node"].to_numpy()
    clusters = lists_to_matrix(shard["clusters"])
    tables = []
    for cluster in clusters.T:
        in_cluster = (clusters[graph.heads] == cluster[graph.tails, None]).any(axis=1)
        tails, starts = np.unique(graph.tails[in_cluster], return_index=True)
        neighbours = to_list_array(
            nodes[graph.heads[in_cluster]], np.append(starts, in_cluster.sum())
        )
        tables.append(
            pa.table([cluster[tails], nodes[tails], neighbours], schema=LISTS)
        )
    return pa.concat_tables(tables)


def _search_tile(tile: pa.Table, lists: pa.Table, settings: GraphSettings) -> pa.Table:
    """Find the links within one part of a cluster, or between two parts."""
    tile = tile.sort_by("node")
    graph = _merge_graphs(tile["node"].combine_chunks(), lists)
    vectors = _l2_normalize(tile["embedding"], np.float64)
    clusters = lists_to_matrix(tile["clusters"])
    is_earlier = clusters < tile["cluster"][0].as_py()
    is_linked = np.zeros((len(tile), len(tile)), bool)
    for a, b in _find_pairs_in_range(tile, vectors.astype(np.float32), graph, settings):
        is_shared = (clusters[a][:, :, None] == clusters[b][:, None, :]).any(axis=2)
        is_first_shared_cluster = ~(is_shared & is_earlier[a]).any(axis=1)
        a = a[is_first_shared_cluster]
        b = b[is_first_shared_cluster]
        is_linked[a, b] = is_linked[b, a] = (
            cosine_similarities(vectors, a, b) >= settings.least_cosine
        )

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    linked = np.flatnonzero(is_linked.any(axis=1))
    link_counts = np.array([copies[is_linked[node]].sum() for node in linked], np.int64)
    roots = find_component_roots(is_linked)[linked]
    return pa.table({"node": nodes[linked], "links": link_counts, "root": nodes[roots]})


def _merge_graphs(nodes: pa.Array, lists: pa.Table) -> Graph:
    """Merge adjacency ``LISTS`` into an undirected graph restricted to ``nodes``."""
    neighbours, offsets = flatten_lists(lists["neighbours"])
    tails = (
        pc.index_in(lists["node"], nodes)
        .to_numpy()
        .astype(np.int64)[parent_indices(offsets)]
    )
    heads = pc.index_in(neighbours, nodes).fill_null(-1).to_numpy()
    return Graph(len(nodes), tails[heads >= 0], heads[heads >= 0]).both_ways()


def _find_pairs_in_range(
    tile: pa.Table, vectors: np.ndarray, graph: Graph, settings: GraphSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range search from each part of the tile into the other, or within its only part."""
    part = tile["part"].to_numpy()
    threshold = settings.least_cosine - ROUNDING_MARGIN
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    for query_part, target_part in {(first, second), (second, first)}:
        targets = np.flatnonzero(part == target_part)
        if not len(targets):
            continue
        subgraph = graph.leading_into(part == target_part)
        start = targets[find_medoid(vectors[targets])]
        for queries in split_query_blocks(np.flatnonzero(part == query_part)):
            scores = search(vectors, subgraph, queries, start, settings.beam, threshold)
            rows, matches = np.nonzero(scores >= threshold)
            yield queries[rows], matches


def _compute_ground_truth(
    nodes: DataFrame, sample: pa.Table, settings: GraphSettings
) -> pa.Table:
    """Compute exact link counts by brute force for the audited nodes that have links.

    The ``due`` column is the expected link count, and ``in_crowd`` flags nodes in large groups.
    """
    in_large_group = F.sum("neighbours") > MOST_SMALL_GROUP_NEIGHBOURS
    results = []
    n_in_small_groups = 0
    start = 0
    end = max(settings.audited, 1)
    while start < len(sample) and (
        not results or n_in_small_groups < settings.least_linked
    ):
        audited = sample[start:end]
        ids = audited["node"].to_numpy()
        vectors = _l2_normalize(audited["embedding"], np.float64)
        count_links = partial(_count_links, ids, vectors, settings.least_cosine)
        counts = nodes.mapInArrow(
            count_links, "node bigint, due bigint, neighbours bigint"
        )
        expected = counts.groupBy("node").agg(
            F.sum("due").alias("due"), in_large_group.alias("in_crowd")
        )
        results.append(expected.toArrow())
        n_in_small_groups += results[-1]["in_crowd"].to_pylist().count(False)
        start, end = end, 4 * end
    return pa.concat_tables(results) if results else pa.table({})


def _compute_recall(matches: DataFrame, due: pa.Table) -> float:
    """Return the lower of the small- and large-group mean recalls against ground truth ``due``."""
    audited = matches.sparkSession.createDataFrame(due)
    grouped = matches.join(F.broadcast(audited), "node").groupBy("in_crowd")
    recall_sums = dict(grouped.agg(F.sum(F.col("links") / F.col("due"))).collect())
    sizes = Counter(due["in_crowd"].to_pylist())
    return round(
        min(recall_sums.get(stratum, 0.0) / size for stratum, size in sizes.items()), 9
    )


def _count_links(
    ids: np.ndarray,
    vectors: np.ndarray,
    least_cosine: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block_size = 1 + COSINES_AT_ONCE // len(ids)
    n_links, n_neighbours = np.zeros((2, len(ids)), np.int64)
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            is_similar = (
                _l2_normalize(block["embedding"], np.float64) @ vectors.T
                >= least_cosine
            )
            rows, audited = np.divmod(np.flatnonzero(is_similar), len(ids))
            is_link = block["node"].to_numpy()[rows] != ids[audited]
            np.add.at(
                n_links, audited[is_link], block["copies"].to_numpy()[rows[is_link]]
            )
            np.add.at(n_neighbours, audited[is_link], 1)
    yield pa.record_batch(
        {"node": ids, "due": n_links, "neighbours": n_neighbours}
    ).filter(n_links > 0)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    matrix = lists_to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(dtype)
