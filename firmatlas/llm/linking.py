"""Cluster near duplicates from hash buckets without materializing every pair in a bucket.

No link between two documents that share a bucket is lost:

1. Documents with equal digests are exact duplicates and are collapsed to one representative.
2. Each bucket has a hub document, and each document is verified against the hubs it co-occurs with
   most often. This takes linear time and connects most of a near-duplicate group of any size.
3. Pairs within a group are now redundant, so buckets with the same largest group are merged into
   one comparison block (a ``site``). Its documents outside that group are compared with all its
   documents, in tiles of bounded size. Cheap bounds prune most of those pairs with no false
   negatives. The rest are verified in the tile, which returns only links that merge two groups.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    CHUNK_BYTES,
    slice_by_budget,
    make_text_udf,
    whole_text,
)
from firmatlas.llm.frames import (
    broadcast_if_small,
    row_hash,
    temp_column_name,
    with_struct_fields,
)
from firmatlas.llm.parity import ParityBitmaps
from firmatlas.operators.graphs import connected_components
from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import ScratchSpace, materialize

SKETCH = "size bigint, digest binary, keys array<bigint>"
# A second hub keeps a group connected when individual comparisons fail.
HUBS_TRIED = 2
# Approximate limits for each side of a tile (targets and probes), in documents and bytes of text.
TILE_SIDE, TILE_SIDE_BYTES = 1024, 4 << 20
# Number of bitmap words read per comparison batch within a tile.
WORDS_AT_ONCE = 1 << 20


class Similarity(Protocol):
    """Similarity measure for near-duplicate detection."""

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH`` struct for each text.

        Texts with the same ``digest`` match each other and have the same matches; a text with a
        null digest matches nothing. Likely matches share ``keys``. ``size`` is informational only.
        """

    def plausible_pairs(
        self,
        texts: pa.Array,
        probes: np.ndarray,
        targets: np.ndarray,
        group: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield candidate (probe, target) index pairs, including every true match.

        Pairs within a group may be skipped. The caller updates ``group`` in place during iteration
        as groups are merged.
        """

    def bucket_keys(self, shared_keys: Column) -> Column | None:
        """Derive bucket keys from the keys a text shares with others, or None to use them as is."""

    def are_linked(self, first: pa.Array, second: pa.Array) -> np.ndarray:
        """Return whether each pair of texts passes the exact similarity check."""


class SetSimilarity(ABC):
    """Base class for set similarity measures that prune most pairs with parity bitmaps."""

    @abstractmethod
    def items(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item hashes, their offsets by text, and each text's slack.

        The symmetric difference of two matching texts is no larger than the sum of their slacks.
        """

    def plausible_pairs(
        self,
        texts: pa.Array,
        probes: np.ndarray,
        targets: np.ndarray,
        group: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        return _find_candidate_pairs(probes, targets, *self.items(texts))


def group_documents(
    docs: DataFrame, likeness: Similarity, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, sketch ``size``, ``component_id`` and ``kept`` for each row.

    Each connected component is labeled with its smallest id, and that document is kept. Rows that
    share an id are versions of one document, and their links are combined. A row with a null id has
    no links or component and is kept. Text is sketched in chunks of about ``chunk_bytes``.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).select(
        row_hash().alias("node"), "*"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sketch = make_text_udf(likeness.sketches, SKETCH, chunk_bytes)("text")
        sketches = scratch.table(with_struct_fields(texts, sketch).drop("text"))
        representatives, exact_links = _collapse_exact_duplicates(sketches, scratch)
        members = _assign_buckets(representatives, likeness, scratch)

        candidate_nodes = broadcast_if_small(
            scratch.table(members.select("node").distinct())
        )
        texts = scratch.table(
            texts.join(candidate_nodes, "node", "left_semi").distinct()
        )
        hub_pairs = scratch.table(_select_top_hubs(members))
        groups = connected_components(
            exact_links.union(_verify_pairs(hub_pairs, texts, likeness))
        )

        tiles = _split_into_tiles(
            scratch.table(_get_site_documents(_with_group(members, groups), texts))
        )
        cross_group_links = scratch.table(
            tiles.applyInArrow(
                lambda tile: _find_cross_group_links(tile, likeness), exact_links.schema
            )
        )
        if not cross_group_links.isEmpty():
            groups = connected_components(
                groups.select("node", "component").union(cross_group_links)
            )

        labeled = _with_group(sketches.select("doc_id", "size"), groups)
        is_kept = F.col("doc_id").eqNullSafe(F.col("group"))
        return materialize(
            labeled.select("*", is_kept).toDF("doc_id", "size", "component_id", "kept")
        )


def keep_group_representatives(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the rows that ``group_documents`` marked as kept, deduplicated by non-null id."""
    key_col = temp_column_name()
    row_col = temp_column_name()
    by_id = assignments.groupBy(F.col("doc_id").alias(key_col)).agg(
        F.bool_and("kept").alias("kept"), F.count("doc_id").alias("rows")
    )
    affected_ids = materialize(by_id.filter(~F.col("kept") | (F.col("rows") > 1)))
    join_condition = F.col("doc_id") == F.col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(affected_ids.select(key_col)), join_condition, "left_anti"
    )
    duplicate_ids = affected_ids.filter("kept").select(key_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicates = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "left_semi"
    )
    longest = F.max_by(F.struct("*"), F.struct(F.length("text"), row_hash()))
    return unique_docs.union(
        duplicates.groupBy("doc_id").agg(longest.alias(row_col)).select(f"{row_col}.*")
    )


def _collapse_exact_duplicates(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return one representative sketch per digest, and the links from its duplicates to it."""
    linkable = sketches.dropna(subset=["doc_id", "digest"])
    first = F.min(F.struct("doc_id", "node", "keys"))
    by_digest = linkable.groupBy("digest").agg(
        first.alias("first"), F.count("*").alias("copies")
    )
    representatives = scratch.table(by_digest.select("digest", "copies", "first.*"))
    shared_digests = representatives.filter("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    duplicates = join_skewed(
        linkable.select("digest", "doc_id"), shared_digests, "digest", salt_by="doc_id"
    )
    return representatives, duplicates.select("doc_id", "original").toDF("a_id", "b_id")


def _assign_buckets(
    representatives: DataFrame, likeness: Similarity, scratch: ScratchSpace
) -> DataFrame:
    members = _find_shared_buckets(representatives)
    bucket_keys = likeness.bucket_keys(F.col("shared"))
    if bucket_keys is None:
        return scratch.table(members)
    shared = members.groupBy("node", "doc_id").agg(
        F.collect_list("bucket").alias("shared")
    )
    shared = scratch.table(shared)
    return scratch.replace(
        shared, _find_shared_buckets(shared.withColumn("keys", bucket_keys))
    )


def _find_shared_buckets(keyed_docs: DataFrame) -> DataFrame:
    """Return the members and ``hub`` of each ``bucket`` that has more than one ``node``."""
    entries = keyed_docs.select(F.explode("keys").alias("bucket"), "node", "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return join_skewed(
        entries, buckets.filter("size > 1").drop("size"), "bucket", salt_by="node"
    )


def _select_top_hubs(members: DataFrame) -> DataFrame:
    pairs = members.select(F.col("hub").alias("a"), F.col("node").alias("b")).filter(
        "a != b"
    )
    pair_counts = pairs.repartition("b").groupBy("a", "b").count()
    rank = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))
    return (
        pair_counts.withColumn("rank", rank)
        .filter(F.col("rank") <= HUBS_TRIED)
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: Similarity
) -> DataFrame:
    """Return the document ids of the node pairs that pass the exact similarity check."""
    joined = pairs
    for side, other_side in ("ab", "ba"):
        side_texts = texts.toDF(side, f"{side}_id", f"{side}_text")
        joined = join_skewed(
            joined, side_texts, side, keys_like=pairs, salt_by=other_side
        )
    ids = joined.select("a_id", "b_id")
    return joined.mapInArrow(
        partial(_verify_pair_batches, likeness=likeness), ids.schema
    )


def _verify_pair_batches(
    batches: Iterable[pa.RecordBatch], likeness: Similarity
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in ("a_text", "b_text")
        )
        for chunk in slice_by_budget(sizes, CHUNK_BYTES):
            pairs = batch[chunk]
            is_linked = likeness.are_linked(pairs["a_text"], pairs["b_text"])
            yield pairs.select(["a_id", "b_id"]).filter(is_linked)


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    labels = groups.select(
        F.col("node").alias("doc_id"), F.col("component").alias("group")
    )
    labeled = join_skewed(rows, labels, "doc_id", "left")
    return labeled.withColumn("group", F.coalesce("group", "doc_id"))


def _get_site_documents(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the documents in multi-group buckets, with the bucket's largest group as ``site``."""
    group_counts = members.groupBy("bucket", "group").count().groupBy("bucket")
    largest = F.max_by("group", F.struct("count", "group"))
    mixed_buckets = group_counts.agg(
        largest.alias("site"), F.count("*").alias("groups")
    ).filter("groups > 1")
    site_docs = join_skewed(members, mixed_buckets, "bucket", salt_by="node")
    site_docs = site_docs.select("site", "node", "doc_id", "group").distinct()
    return site_docs.join(texts, ["node", "doc_id"])


def _split_into_tiles(site_docs: DataFrame) -> GroupedData:
    """Partition each site into a grid of tiles.

    Rows cover all of the site's documents, and columns cover those outside its largest group.
    """
    is_other_group = F.col("group") != F.col("site")
    tile_fraction = F.greatest(
        F.lit(1 / TILE_SIDE), F.octet_length("text") / TILE_SIDE_BYTES
    )
    grids = site_docs.groupBy("site").agg(
        F.ceil(F.sum(tile_fraction)).alias("rows"),
        F.ceil(F.sum(F.when(is_other_group, tile_fraction))).alias("columns"),
    )

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    def index_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    row_idx = F.pmod("node", "rows")
    column_idx = F.pmod("node", "columns")
    row_tiles = F.transform(
        index_range("columns"), lambda column: make_tile(row_idx, column)
    )
    column_tiles = F.transform(
        index_range("rows"), lambda row: make_tile(row, column_idx)
    )
    doc_tiles = F.when(
        is_other_group, F.array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    tiled = join_skewed(site_docs, grids, "site", salt_by="node").select(
        "*", F.inline(doc_tiles)
    )
    return tiled.select(
        *("site", "row", "column", "doc_id", "group", "text"),
        (F.col("row") == row_idx).alias("is_target"),
        (is_other_group & (F.col("column") == column_idx)).alias("is_probe"),
    ).groupBy("site", "row", "column")


def _find_cross_group_links(tile: pa.Table, likeness: Similarity) -> pa.Table:
    """Verify a tile's candidate pairs, skipping those whose groups are already merged."""
    texts = tile["text"].combine_chunks()
    group = tile["group"].to_numpy().copy()
    probes = np.flatnonzero(tile["is_probe"])
    targets = np.flatnonzero(tile["is_target"])
    links = []
    for a, b in likeness.plausible_pairs(texts, probes, targets, group):
        if (
            group[a] != group[b]
            and likeness.are_linked(texts[a : a + 1], texts[b : b + 1])[0]
        ):
            group[group == group[a]] = group[b]
            links.append((a, b))
    endpoints = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile["doc_id"].take(indices) for indices in endpoints], ["a_id", "b_id"]
    )


def _find_candidate_pairs(
    probes: np.ndarray,
    targets: np.ndarray,
    hashes: np.ndarray,
    bounds: np.ndarray,
    slack: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield (probe, target) pairs that pass the size and bitmap filters, best first per batch."""
    bitmaps = ParityBitmaps(hashes, bounds)
    sizes = np.diff(bounds)
    for chunk in slice_by_budget(
        len(targets) * (bitmaps.widths[probes] + 4), WORDS_AT_ONCE
    ):
        a = np.repeat(probes[chunk], len(targets))
        b = np.tile(targets, len(probes[chunk]))
        is_eligible = (a != b) & (abs(sizes[a] - sizes[b]) <= slack[a] + slack[b])
        a, b = a[is_eligible], b[is_eligible]
        excess = bitmaps.least_differences(a, b) - slack[a] - slack[b]
        candidates = np.flatnonzero(excess <= 0)
        candidates = candidates[np.argsort(excess[candidates])]
        yield from zip(a[candidates].tolist(), b[candidates].tolist())
