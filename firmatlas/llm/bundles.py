"""Pack many narrow rows into a few binary rows to reduce shuffle overhead.

For rows of two or three numbers, per-row overhead dominates shuffle size and time. A bundle holds
a batch's rows for one ``shard``, and Spark groups bundles by shard. Each column is stored as one
binary value, which Spark copies in bulk, whereas it would convert an array element by element.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from firmatlas.llm.batches import to_binary_array, sizes_to_offsets, flatten_bytes

# A task holds one shard in memory at a time. Smaller shards are only used to keep all cores busy.
MOST_SHARD_ROWS = 1 << 19
LEAST_SHARD_ROWS = 1 << 15

# Maps each column name to its NumPy dtype.
Layout = Mapping[str, str]
Columns = Sequence[np.ndarray]


def choose_shard_count(spark: SparkSession, rows: int) -> int:
    """Return the number of shards to use for the given row count."""
    shards_for_parallelism = min(
        rows // LEAST_SHARD_ROWS, 4 * spark.sparkContext.defaultParallelism
    )
    return 1 + max(rows // MOST_SHARD_ROWS, shards_for_parallelism)


def bundle_schema(layout: Layout) -> str:
    return ", ".join(["shard bigint", *(f"{name} binary" for name in layout)])


def pack_bundles(
    layout: Layout, columns: Columns, hashes: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition rows by ``hashes`` into one bundle per non-empty shard, preserving row order."""
    shard_ids = ((hashes.view(np.uint64) >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )
    sizes = np.bincount(shard_ids)
    order = np.argsort(shard_ids, kind="stable")
    nonempty_shards = np.flatnonzero(sizes)
    offsets = sizes_to_offsets(sizes[nonempty_shards])
    values = [
        packed(col[order], dtype, offsets)
        for col, dtype in zip(columns, layout.values())
    ]
    return pa.record_batch([pa.array(nonempty_shards), *values], ["shard", *layout])


def unpack_bundles(layout: Layout, bundles: pa.Table) -> Columns:
    """Unpack the rows of all bundles into one array per column."""
    return [
        unpack_values(bundles[name].combine_chunks(), dtype)
        for name, dtype in layout.items()
    ]


def packed(values: np.ndarray, kind: str, offsets: np.ndarray) -> pa.BinaryArray:
    """Cast ``values`` to dtype ``kind`` and pack each slice between offsets as a binary value."""
    values = np.ascontiguousarray(values, kind)
    return to_binary_array(values, offsets * values.itemsize)


def unpack_values(values: pa.Array, kind: str) -> np.ndarray:
    """Unpack binary values into one flat array of dtype ``kind``."""
    return np.require(flatten_bytes(values)[0].view(kind), requirements="A")
