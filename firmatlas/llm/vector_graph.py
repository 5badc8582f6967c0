"""A flat proximity graph over the unit vectors of one shard (Vamana; Subramanya et al., 2019)."""

from typing import Self

import numpy as np

from firmatlas.llm.batches import sizes_to_offsets, slice_by_budget, concat_ranges

# Number of queries searched in one vectorized batch.
QUERIES_PER_BLOCK = 64
# Limit on the number of array elements gathered per step.
VALUES_PER_BLOCK = 1 << 18
# Number of nearest visited nodes that pruning considers per neighbour slot.
CANDIDATES_PER_NEIGHBOUR = 3


class Graph:
    """Adjacency lists over the nodes 0 to ``size - 1``."""

    def __init__(self, size: int, tails: np.ndarray, heads: np.ndarray):
        self.tails, self.heads = np.divmod(np.unique(tails * size + heads), size)
        self.degrees = np.bincount(self.tails, minlength=size)
        self.starts = sizes_to_offsets(self.degrees)[:-1]

    def both_ways(self) -> Self:
        tails = np.append(self.tails, self.heads)
        heads = np.append(self.heads, self.tails)
        return Graph(len(self.degrees), tails, heads)

    def leading_into(self, is_target: np.ndarray) -> Self:
        edge_mask = is_target[self.heads]
        return Graph(len(self.degrees), self.tails[edge_mask], self.heads[edge_mask])

    def neighbours(self, node_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the out-neighbours of the nodes selected in each row."""
        size = node_mask.shape[1]
        rows, nodes = np.divmod(np.flatnonzero(node_mask), size)
        neighbour_mask = np.zeros(node_mask.size, bool)
        degrees = self.degrees[nodes]
        for batch in slice_by_budget(degrees, VALUES_PER_BLOCK):
            heads = self.heads[concat_ranges(self.starts[nodes[batch]], degrees[batch])]
            neighbour_mask[np.repeat(rows[batch] * size, degrees[batch]) + heads] = True
        return neighbour_mask.reshape(node_mask.shape)


def find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def split_query_blocks(nodes: np.ndarray) -> list[np.ndarray]:
    return np.split(nodes, range(QUERIES_PER_BLOCK, len(nodes), QUERIES_PER_BLOCK))


def cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed pair of unit vectors, in the input dtype."""
    result = np.empty(len(left), vectors.dtype)
    step = 1 + VALUES_PER_BLOCK // vectors.shape[1]
    for start in range(0, len(left), step):
        batch = slice(start, start + step)
        lhs = vectors.take(left[batch], axis=0)
        rhs = vectors.take(right[batch], axis=0)
        result[batch] = np.einsum("ij,ij->i", lhs, rhs)
    return result


def search(
    vectors: np.ndarray,
    graph: Graph,
    queries: np.ndarray,
    start: int,
    beam: int,
    reach: float,
) -> np.ndarray:
    """Run a greedy beam search and return cosine similarities per query, -inf for unvisited nodes.

    The search begins at ``start`` and at the query node's neighbours. It expands the ``beam``
    nearest nodes visited so far, plus every node with a similarity of at least ``reach``, so the
    beam widens to include all visited nodes that meet that threshold.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf, vectors.dtype)
    expanded = queries[:, None] == np.arange(len(vectors))
    visited = expanded.copy()
    candidates = graph.neighbours(expanded)
    candidates[:, start] = True
    while len(unvisited := np.flatnonzero(candidates & ~visited)):
        visited |= candidates
        rows, nodes = np.divmod(unvisited, len(vectors))
        scores[rows, nodes] = cosine_similarities(vectors, queries[rows], nodes)
        active = np.unique(rows)
        kth = -min(beam, len(vectors))
        cutoffs = np.full((len(queries), 1), np.inf, vectors.dtype)
        cutoffs[active, 0] = np.clip(
            np.partition(scores[active], kth, axis=1)[:, kth], -2, reach
        )
        frontier = (scores >= cutoffs) & ~expanded
        expanded |= frontier
        candidates = graph.neighbours(frontier)
    return scores


def build_graph(vectors: np.ndarray, degree: int, beam: int, alpha: float) -> Graph:
    """Refine a random graph in two passes, searching for each node and pruning its visited set."""
    size, start = len(vectors), find_medoid(vectors)
    offsets = np.append(np.random.default_rng(0).integers(size, size=degree // 2), 1)
    tails = np.repeat(np.arange(size), len(offsets))
    graph = Graph(size, tails, (tails + np.tile(offsets, size)) % size)
    for pass_alpha in (1.0, alpha):
        undirected_graph, edges = graph.both_ways(), []
        for nodes in split_query_blocks(np.arange(size)):
            scores = search(vectors, undirected_graph, nodes, start, beam, reach=np.inf)
            rows, heads = robust_prune(vectors, scores, degree, pass_alpha)
            edges.append((nodes[rows], heads))
        graph = Graph(size, *np.concatenate(edges, axis=1))
    return graph


def robust_prune(
    vectors: np.ndarray, scores: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select neighbours for each row of ``scores``, returning row indices and neighbour IDs.

    Each step selects the nearest candidate and prunes those that are ``alpha`` times closer to it
    than to the query node. The resulting edges point in different directions, which keeps the
    graph navigable.
    """
    num_candidates = min(CANDIDATES_PER_NEIGHBOUR * degree, len(vectors))
    candidates = np.argpartition(scores, -num_candidates, axis=1)[:, -num_candidates:]
    # Between unit vectors, 1 - cosine is half the squared distance.
    distances = 1 - np.take_along_axis(scores, candidates, axis=1)
    candidate_vectors = vectors[candidates]
    pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    rows = np.arange(len(scores))
    is_selected = np.zeros(distances.shape, bool)
    for _ in range(degree):
        nearest = distances.argmin(axis=1)
        is_selected[rows, nearest] |= np.isfinite(distances[rows, nearest])
        distances[alpha**2 * pairwise_distances[rows, nearest] <= distances] = np.inf
        distances[rows, nearest] = np.inf
    return is_selected.nonzero()[0], candidates[is_selected]


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node ID in each node's connected component, given a symmetric matrix."""
    roots = np.arange(len(adjacency))
    is_unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(is_unvisited):
        frontier = np.array([root] if is_unvisited[root] else [], int)
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots
