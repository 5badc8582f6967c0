"""Connected components and shortest paths, in a number of iterations logarithmic in path length.

Each iteration is materialized to a table to truncate lineage and survive executor loss.
"""

import itertools
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_both_skewed, join_skewed
from firmatlas.session import run_concurrently
from firmatlas.workspace import ScratchSpace, materialize

# Path doubling stops if it would produce more than this many shortcuts per original edge.
MAX_SHORTCUTS_PER_LINK = 4
# Each search iteration adds a table. Beyond this many, they are compacted into one.
MAX_PARTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its component's minimum node (``component``) and ``size``.

    ``edges`` has two columns of node ids. Each iteration merges every node into the lowest-ranked
    of itself and its neighbours, until no edges remain. Random ranks shrink paths by a constant
    factor (randomised contraction; Bögeholz, Brand and Todor, 2020), and reusing them for two
    iterations collapses a star of any size. The merge mappings are then resolved in reverse order.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(_to_undirected(edges.toDF("a", "b")))
        mappings = []
        for iteration in itertools.count():
            mappings.append(
                scratch.table(_find_min_neighbours(edges, seed=iteration // 2))
            )
            edges = scratch.replace(edges, _contract(edges, mappings[-1]))
            if edges.isEmpty():
                break

        roots = mappings.pop()
        for mapping in reversed(mappings):
            joined = join_skewed(
                mapping, roots.toDF("into", "root"), "into", "left", salt_by="node"
            )
            resolved = joined.select("node", F.coalesce("root", "into").alias("into"))
            roots = scratch.replace(roots, resolved)
            scratch.release(mapping)
        components = roots.groupBy("into").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        labelled = join_skewed(roots, components, "into", salt_by="node")
        return materialize(labelled.select("node", "component", "size"))


def distances_from_roots(edges: DataFrame) -> DataFrame:
    """Return the shortest path length (``depth``) from each ``root`` to each reachable ``node``.

    ``edges`` has two columns, parent and child. A root is a node with no incoming edges.

    The search maintains shortcuts spanning ``stride`` edges and advances that many levels per
    iteration. Self-joining the shortcuts doubles the stride. The join's size is checked first, and
    if hubs or dense cycles would make it too large, the search continues at the current stride.
    """
    spark = edges.sparkSession
    with ScratchSpace(spark) as scratch:
        shortcuts = scratch.table(edges.toDF("node", "below").distinct())
        max_shortcuts = shortcuts.count() * MAX_SHORTCUTS_PER_LINK
        child_nodes = shortcuts.select(F.col("below").alias("node")).distinct()
        root_edges = join_skewed(
            shortcuts, child_nodes, "node", "left_anti", salt_by="below"
        )
        visited = [
            scratch.table(root_edges.toDF("root", "node").withColumn("depth", F.lit(1)))
        ]

        stride = current_depth = 1
        can_double = True
        while not visited[-1].filter(F.col("depth") == current_depth).isEmpty():
            if len(visited) > MAX_PARTS:
                old_parts, visited = visited, [scratch.table(union_all(visited))]
                scratch.release(*old_parts)
            expanded = _expand_by_stride(
                union_all(visited), shortcuts, stride, current_depth
            )
            current_depth += stride
            can_double = can_double and _count_two_hop_paths(shortcuts) <= max_shortcuts
            if can_double:
                writes = (
                    partial(scratch.table, df)
                    for df in (expanded, _double_shortcuts(shortcuts))
                )
                new_pairs, doubled_shortcuts = run_concurrently(spark, *writes)
                scratch.release(shortcuts)
                shortcuts, stride = doubled_shortcuts, stride * 2
            else:
                new_pairs = scratch.table(expanded)
            visited.append(new_pairs)
        return materialize(union_all(visited))


def _to_undirected(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("a") != F.col("b"))
    return non_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def with_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("node")
        )

    min_endpoint = F.least(with_rank("a"), with_rank("b")).alias("lower_end")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("into"))


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        renamed = mapping.toDF(endpoint, f"new_{endpoint}")
        remapped = join_skewed(
            remapped, renamed, endpoint, keys_like=edges, salt_by=other_endpoint
        )
    return _to_undirected(
        remapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )


def _expand_by_stride(
    visited: DataFrame, shortcuts: DataFrame, stride: int, current_depth: int
) -> DataFrame:
    """Return the pairs in the next ``stride`` levels, given all pairs up to ``current_depth``."""
    frontier = visited.filter(F.col("depth") > current_depth - stride)
    paths = join_both_skewed(shortcuts, frontier, "node", salt_by=("below", "root"))
    by_pair = paths.groupBy("root", F.col("below").alias("node"))
    shortest = by_pair.agg((F.min("depth") + stride).alias("depth"))
    return shortest.join(visited, ["root", "node"], "left_anti")


def _count_two_hop_paths(shortcuts: DataFrame) -> float:
    """Return the number of rows a self-join of the shortcuts would produce."""
    endpoints = shortcuts.unpivot([], ["node", "below"], "end", "middle")
    in_degree, out_degree = (
        F.count_if(F.col("end") == endpoint) for endpoint in ("below", "node")
    )
    counts = endpoints.groupBy("middle").agg(
        (in_degree.cast("double") * out_degree).alias("ways")
    )
    return counts.agg(F.sum("ways")).first()[0] or 0


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    incoming = shortcuts.toDF("above", "node")
    two_hop_paths = join_both_skewed(
        shortcuts, incoming, "node", salt_by=("below", "above")
    )
    return two_hop_paths.select(F.col("above").alias("node"), "below").distinct()
