"""Helpers for reading file sources as streams and processing them in micro-batches."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firmatlas.sources.archives import (
    BINARY_FILE_SCHEMA,
    to_landed_files,
    list_skipped_files,
)
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import table_schema

BYTES_PER_BATCH = 256 << 30
# By default, Spark ignores files over a week older than the newest. Effectively disable that limit.
MAX_FILE_AGE = "36500d"

log = logging.getLogger(__name__)


def read_table_stream(
    registry: Registry, name: str, files_per_batch: int | None
) -> DataFrame:
    """Read a table as a stream, from either a single file or a folder that receives new files."""
    reader = _create_stream_reader(registry.spark, files_per_batch).schema(
        table_schema(name)
    )
    # Streaming sources reject a single file path, but accept a glob that matches one file.
    return reader.parquet(f"{registry.folder}/{{{name}.parquet}}")


def read_landed_stream(registry: Registry, files_per_batch: int | None) -> DataFrame:
    """Stream downloads from the ``landed_files`` table if it exists, otherwise from raw files."""
    if registry.has("landed_files"):
        return read_table_stream(registry, "landed_files", files_per_batch)
    for path, *_ in list_skipped_files(registry.spark, registry.folder):
        log.warning(
            "Skipped %s: a stream sees no empty file, and none named with a first _",
            path,
        )
    reader = _create_stream_reader(registry.spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    return to_landed_files(
        reader.load(str(registry.folder), "binaryFile", BINARY_FILE_SCHEMA)
    )


def read_batch_output_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the output of an upstream query, stored as one subfolder per batch."""
    return (
        _create_stream_reader(spark, None)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def catch_up(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    target_dir: str,
    job: str,
    output_mode: str = "update",
) -> None:
    """Call ``handle`` with each available micro-batch and its ID, blocking until all are processed.

    After a restart, an uncommitted batch is replayed with the same ID and rows.
    """
    writer = stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
    checkpoint_dir = f"{target_dir}/_checkpoints/{job}"
    query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
