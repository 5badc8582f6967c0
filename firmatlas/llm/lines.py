"""Line-level deduplication across documents, using an index that supports inserts and deletes.

A line's key is its 128-bit hash after stripping surrounding ASCII whitespace and lowercasing A-Z.
Blank lines have no key and are always kept. A ``LineIndex`` tracks the exact document frequency of
each key, and also stores the keys of repeated lines in sharded cuckoo filters. Deleting documents
decrements the counts and removes keys from the filters, so a line is no longer dropped once it
falls below the threshold.

The filters are sent to the executors. Only filter hits are joined to the exact table, and only the
few false positives are joined back to the documents, which avoids shuffling the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    to_struct_array,
    sizes_to_offsets,
    split_batches,
    parent_indices,
    sums,
    make_text_udf,
    whole_text,
)
from firmatlas.llm.cuckoo import CuckooFilter
from firmatlas.llm.frames import (
    broadcast_if_small,
    row_hash,
    temp_column_name,
    with_struct_fields,
)
from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import ScratchSpace, materialize

# The two 64-bit halves of a key: "high" selects the shard, and "low" is stored in its filter.
KEY = ["high", "low"]
FIRST_SHARDS = 8
# The shard count doubles above this limit, which bounds the filter size per task.
KEYS_PER_SHARD = 1 << 20
# Maximum total size of the filters sent to tasks. Other shards' keys go directly to the exact table.
MOST_SHIPPED_BYTES = 64 << 20
# Each update appends a table of count deltas. The tables are compacted once they exceed this limit.
MOST_COUNT_TABLES = 16

_BLANK = xxhash.xxh3_128_digest(b"")


@dataclass(frozen=True)
class LineIndex:
    """Index of the lines that occur in at least ``least_docs`` documents.

    Updates return a new index. Each row counts as one document regardless of its id, and null text
    is treated as empty.

    Attributes:
        counts: tables of ``n_docs`` deltas by key, which sum to each key's reference count.
        repeated: the keys whose count meets the threshold.
        filters: the serialized (``packed``) cuckoo filter of those keys per non-empty ``shard``.
    """

    least_docs: int
    shards: int
    counts: tuple[DataFrame, ...]
    repeated: DataFrame
    filters: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession, least_docs: int = 10) -> Self:
        counts = spark.sql("SELECT 0L AS high, 0L AS low, 0L AS n_docs LIMIT 0")
        filters = spark.sql("SELECT 0L AS shard, X'' AS packed LIMIT 0")
        return cls(least_docs, FIRST_SHARDS, (counts,), counts.select(*KEY), filters)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        settings, counts, repeated, filters = (
            spark.read.parquet(f"{folder}/{name}.parquet")
            for name in ("settings", "counts", "repeated", "filters")
        )
        return cls(*settings.first(), (counts,), repeated, filters)

    def save(self, folder: str) -> None:
        """Write the index to a new folder as Parquet so that another application can load it."""
        one_row = self.filters.sparkSession.range(1)
        tables = {
            "counts": _sum_counts(self.counts),
            "repeated": self.repeated,
            "filters": self.filters,
            "settings": one_row.select(
                F.lit(self.least_docs).alias("least_docs"),
                F.lit(self.shards).alias("shards"),
            ),
        }
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}.parquet")

    def insert(self, docs: DataFrame) -> Self:
        return self._changed(docs, sign=1)

    def delete(self, docs: DataFrame) -> Self:
        """Remove documents from the index. Their text must match the text that was inserted.

        Raises:
            ValueError: if a line's document count would become negative.
        """
        return self._changed(docs, sign=-1)

    def _changed(self, docs: DataFrame, sign: int) -> Self:
        """Apply an insert or delete. Existing counts of the affected keys are read, not rewritten."""
        keys = _texts_with_row_hash(docs).mapInArrow(
            _extract_line_keys, "row bigint, high bigint, low bigint"
        )
        deltas = materialize(
            keys.groupBy(*KEY).agg((sign * F.count("*")).alias("n_docs"))
        )
        existing = union_all(self.counts)
        if not existing.isEmpty():
            existing = existing.join(
                broadcast_if_small(deltas.select(*KEY)), KEY, "left_semi"
            )
        combined = union_all(
            [existing, deltas, self.repeated.withColumn("was_in", F.lit(True))]
        )
        totals = combined.groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), (F.count("was_in") > 0).alias("was_in")
        )
        is_repeated = F.coalesce(F.col("n_docs") >= self.least_docs, "was_in")
        totals = totals.withColumn("is_in", is_repeated)
        updates = materialize(totals.filter("was_in OR is_in OR n_docs < 0"))
        n_repeated, n_negative = updates.agg(
            F.count_if("is_in"), F.count_if(F.col("n_docs") < 0)
        ).first()
        if n_negative:
            raise ValueError(
                f"{n_negative} lines are deleted more often than they were inserted."
            )

        n_shards = max(self.shards, 1 << (n_repeated // KEYS_PER_SHARD).bit_length())
        filters = self.filters if n_shards == self.shards else self.filters.limit(0)
        by_shard = updates.withColumn("shard", F.pmod("high", F.lit(n_shards))).groupBy(
            "shard"
        )
        filters = by_shard.cogroup(filters.groupBy("shard")).applyInArrow(
            _update_filter, "shard bigint, packed binary"
        )
        counts = (*self.counts, deltas)
        if len(counts) > MOST_COUNT_TABLES:
            counts = (materialize(_sum_counts(counts)),)
        repeated = updates.filter("is_in").select(*KEY)
        return replace(
            self,
            shards=n_shards,
            counts=counts,
            repeated=repeated,
            filters=materialize(filters),
        )


@dataclass(frozen=True)
class _ShardFilters:
    """The cuckoo filters sent to tasks, and the shards excluded by the size limit (``left_out``)."""

    shards: int
    filters: dict[int, CuckooFilter]
    left_out: list[int]

    def reports(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = keys[:, 0] % self.shards
        is_hit = np.zeros(len(keys), bool)
        for shard_id, cuckoo in self.filters.items():
            is_hit[shard_ids == shard_id] = cuckoo.contains(
                keys[shard_ids == shard_id, 1]
            )
        # Blank lines are never checked against the exact table, so a false positive would persist.
        return is_hit & (keys != _digests_to_keys([[_BLANK]])).any(axis=1)

    def doubts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each row's possibly repeated keys, with filter hits flagged as ``reported``."""
        for lines in _extract_line_keys(batches):
            keys = np.column_stack([lines[name] for name in KEY])
            is_hit = self.reports(keys)
            is_candidate = is_hit | np.isin(keys[:, 0] % self.shards, self.left_out)
            yield lines.append_column("reported", pa.array(is_hit)).filter(is_candidate)


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Remove repeated lines from each row's ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split and rejoined on line feeds. Null text counts as one empty line and is returned as
    an empty string, as is text whose lines are all dropped. If no index is given, one is built from
    ``docs``.
    """
    index = index or LineIndex.empty(docs.sparkSession).insert(docs)
    filters = _collect_filters(index)
    hash_col = temp_column_name()
    corrections_col = temp_column_name()
    with ScratchSpace(docs.sparkSession) as scratch:
        schema = "row bigint, high bigint, low bigint, reported boolean"
        candidates = scratch.table(
            _texts_with_row_hash(docs).mapInArrow(filters.doubts, schema)
        )
        repeated = index.repeated.withColumn("is_in", F.lit(True))
        checked = join_skewed(candidates, repeated, KEY, "left", salt_by="row")
        mismatches = checked.filter(F.col("reported") == F.isnull("is_in"))
        corrections = materialize(
            mismatches.groupBy("row")
            .agg(F.collect_set("low"))
            .toDF(hash_col, corrections_col)
        )

    with_corrections = docs.join(corrections, row_hash() == F.col(hash_col), "left")
    result_schema = "text string, n_lines bigint, n_dropped bigint"
    filtered = make_text_udf(partial(_filter_lines, filters), result_schema)(
        "text", corrections_col
    )
    return with_struct_fields(with_corrections, filtered).drop(
        hash_col, corrections_col
    )


def _sum_counts(counts: Iterable[DataFrame]) -> DataFrame:
    totals = union_all(counts).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))
    return totals.filter("n_docs != 0")


def _texts_with_row_hash(docs: DataFrame) -> DataFrame:
    return docs.select(row_hash().alias("row"), whole_text().alias("text"))


def _collect_filters(index: LineIndex) -> _ShardFilters:
    sizes = index.filters.select("shard", F.length("packed")).toArrow().sort_by("shard")
    shard_ids, lengths = (column.to_numpy() for column in sizes.columns)
    excluded = shard_ids[np.cumsum(lengths) > MOST_SHIPPED_BYTES].tolist()
    included = index.filters.filter(
        F.col("shard") < min(excluded, default=index.shards)
    ).collect()
    return _ShardFilters(
        index.shards,
        {shard_id: CuckooFilter(packed) for shard_id, packed in included},
        excluded,
    )


def _hash_lines(text: bytes) -> list[bytes]:
    return [xxhash.xxh3_128_digest(line.strip()) for line in text.lower().split(b"\n")]


def _digests_to_keys(digests_by_text: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.frombuffer(b"".join(map(b"".join, digests_by_text)), "<i8").reshape(-1, 2)


def _extract_line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        digests = [set(_hash_lines(text)) - {_BLANK} for text in texts]
        row_hashes = chunk["row"].take(
            parent_indices(sizes_to_offsets(list(map(len, digests))))
        )
        high, low = _digests_to_keys(digests).T
        yield pa.record_batch({"row": row_hashes, "high": high, "low": low})


def _update_filter(
    shard: tuple[pa.Scalar], moves: pa.Table, stored: pa.Table
) -> pa.Table:
    """Insert or delete keys that crossed the threshold, rebuilding the filter larger if it is full."""
    keys, was_repeated, is_repeated = (
        moves[name].to_numpy() for name in ("low", "was_in", "is_in")
    )
    cuckoo = CuckooFilter(stored["packed"][0].as_py()) if len(stored) else None
    if cuckoo is not None:
        cuckoo.remove(keys[was_repeated & ~is_repeated])
    if cuckoo is None or not cuckoo.add(keys[is_repeated & ~was_repeated]):
        cuckoo = CuckooFilter.of(keys[is_repeated])
    return pa.table({"shard": list(shard), "packed": [cuckoo.packed()]})


def _filter_lines(
    screen: _ShardFilters, texts: pa.Array, mistakes: pa.Array
) -> pa.StructArray:
    texts = texts.cast(pa.large_binary()).to_pylist()
    digests = list(map(_hash_lines, texts))
    keys = _digests_to_keys(digests)
    offsets = sizes_to_offsets(list(map(len, digests)))
    drop_mask = screen.reports(keys)
    for i in np.flatnonzero(mistakes.is_valid()):
        doc_slice = slice(offsets[i], offsets[i + 1])
        drop_mask[doc_slice] ^= np.isin(keys[doc_slice, 1], mistakes[i].as_py())
    n_dropped = sums(drop_mask, offsets)
    for i in np.flatnonzero(n_dropped):
        lines = zip(
            texts[i].split(b"\n"), drop_mask[offsets[i] : offsets[i + 1]].tolist()
        )
        texts[i] = b"\n".join(line for line, is_dropped in lines if not is_dropped)
    return to_struct_array(
        text=pa.array(texts, pa.string()), n_lines=np.diff(offsets), n_dropped=n_dropped
    )
