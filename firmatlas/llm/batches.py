"""Utilities for transferring text between Spark and NumPy in bounded-size chunks.

Per-text values are concatenated into one flat array. ``offsets`` holds the start index of each
text plus a final end index, so the values of text i are at ``offsets[i]:offsets[i + 1]``.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 512 << 10
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already configures one.

    Spark's default suits short rows. With documents, each task would hold several copies of a
    large batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow and NumPy memory that a reused worker would retain between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def whole_text(column: Column | str = "text") -> Column:
    """Sanitize operator input by converting null to an empty string and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap an array function as a chunked Arrow UDF. Its first argument receives non-null text."""

    def apply(*arrays: pa.Array) -> pa.Array:
        release_memory()
        chunks = iter_text_slices(arrays[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(array[chunk] for array in arrays)) for chunk in chunks]
        )

    return lambda text, *cols: F.arrow_udf(apply, return_type)(whole_text(text), *cols)


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``chunk_bytes`` excluding its last text."""
    return slice_by_budget(pc.binary_length(texts).to_numpy() + 64, chunk_bytes)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices whose total cost, excluding the last item, is within the budget."""
    chunk_ids = sizes_to_offsets(costs)[:-1] // budget
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(costs)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their ``text`` column."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum each text's values independently of the other texts in the batch."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def count_values_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, with their counts and offsets."""
    values = values.copy()
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, with their offsets."""
    values, _, offsets = count_values_per_text(values, offsets)
    return values, offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric lists to the rows of a matrix. Requires at least one list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
