"""Read landed files, list their archive members and split the members into blocks.

Archive sizes vary by orders of magnitude, and a member can only be decompressed sequentially. To
limit skew, the task that reads an archive only splits its text into record-aligned blocks, which
are redistributed before parsing. Even an archive that holds a third of a release is then parsed
and written by all executors.

A checksum can only be verified at the end of a member, so blocks are staged first and those from
corrupt archives are filtered out afterwards. Each archive is loaded completely or not at all.
"""

from collections.abc import Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from firmatlas.sizing import ensure_parallelism
from firmatlas.sources import unzip
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import KINDS, UNKNOWN_KIND
from firmatlas.workspace import (
    exists,
    list_files,
    materialize_for_join,
    qualify_path,
    scratch_folder,
)

# Larger files are streamed from storage by the task instead of being inlined in a row.
LARGEST_INLINE_FILE = 64 << 20
# Small row groups let many tasks read the staged blocks of one archive in parallel.
STAGED_ROW_GROUP_BYTES = 4 << 20

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ALL_MEMBERS = (*KINDS, UNKNOWN_KIND)
ORIGIN = ("file_id", "folder", "file_name", "member", "kind")


def read_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the landed_files table under ``source_dir``, falling back to the raw downloads."""
    registry = Registry(spark, source_dir)
    if registry.has("landed_files"):
        return registry.table("landed_files")
    files = spark.read.load(str(source_dir), "binaryFile", recursiveFileLookup=True)
    if skipped_files := list(list_skipped_files(spark, source_dir)):
        files = files.union(spark.createDataFrame(skipped_files, BINARY_FILE_SCHEMA))
    return to_landed_files(files)


def to_landed_files(files: DataFrame) -> DataFrame:
    """Convert rows from Spark's binaryFile source to the landed_files schema.

    A file's parent folder identifies its release.
    """
    inline = files.where(F.col("length") <= LARGEST_INLINE_FILE)
    streamed = files.where(F.col("length") > LARGEST_INLINE_FILE).drop("content")
    path_parts = F.split("path", "/")
    return inline.unionByName(streamed, allowMissingColumns=True).select(
        F.xxhash64("path").alias("file_id"),
        F.element_at(path_parts, -2).alias("folder"),
        F.element_at(path_parts, -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        "content",
        F.col("path").alias("location"),
        F.col("length").alias("packed_bytes"),
    )


def has_zip_extension() -> Column:
    """Check whether a landed file's name ends in .zip. The load ignores all other files."""
    return F.col("file_name").endswith(".zip")


def read_archive_directories(landed: DataFrame, verify: bool = True) -> DataFrame:
    """Return each landed file with its size and ``entries`` (null unless it is a valid ZIP).

    Without ``verify``, only the central directory is read, so checksum errors go undetected.
    """
    schema = from_arrow_schema(unzip.DIRECTORY_SCHEMA)
    return _partition_landed_files(landed).mapInArrow(
        partial(unzip.list_members, verify=verify), schema
    )


def read_archive_blocks(
    landed: DataFrame, kinds: Collection[str], block_bytes: int = unzip.BLOCK_BYTES
) -> DataFrame:
    """Read members of the given kinds as record-aligned blocks, rebalanced across partitions.

    Each row has the origin columns, ``member_no``, ``block_no`` and the bytes in ``block``. Every
    member has a block 0, which is null if its kind is unknown. A corrupt archive also ends with
    such a row, with a null member and kind. In both cases, ``fault`` describes the error.
    """
    blocks = _decompress_archives(landed, kinds, block_bytes)
    return blocks.hint("rebalance", "file_id", "member_no", "block_no")


def staged_blocks(
    landed: DataFrame, kinds: Collection[str]
) -> AbstractContextManager[DataFrame]:
    """Like ``read_archive_blocks``, but redistribute through a staging table instead of a shuffle.

    Only the error row of a corrupt archive is kept.
    """
    return without_damaged(_decompress_archives(landed, kinds, unzip.BLOCK_BYTES))


@contextmanager
def without_damaged(blocks: DataFrame) -> Iterator[DataFrame]:
    """Stage blocks in a temporary table and yield them, keeping only a corrupt archive's error row.

    Any number of readers can share the table, and filtering on ``kind`` prunes its partitions.
    """
    spark = blocks.sparkSession
    write_options = {
        "parquet.block.size": STAGED_ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    with scratch_folder(spark) as folder:
        blocks.write.options(**write_options).parquet(folder, partitionBy="kind")
        staged = spark.read.schema(blocks.schema).parquet(folder)
        # Read the error partition directly so Spark knows it is small and shuffles no blocks.
        if exists(spark, errors_path := f"{folder}/kind=__HIVE_DEFAULT_PARTITION__"):
            corrupt_ids = (
                spark.read.schema("file_id bigint").parquet(errors_path).toDF("damaged")
            )
            is_excluded = (F.col("file_id") == F.col("damaged")) & F.isnotnull("kind")
            staged = staged.join(
                materialize_for_join(corrupt_ids), is_excluded, "left_anti"
            )
        yield staged


def members(blocks: DataFrame) -> DataFrame:
    """Return one row per member, plus one with a null member and kind per unreadable archive."""
    return blocks.where(F.col("block_no") == 0).select(*ORIGIN, "fault")


def list_skipped_files(spark: SparkSession, folder: str) -> Iterator[tuple]:
    """Yield the files that Spark's scan skips: empty files and underscore-prefixed archives.

    Dot-prefixed names belong to temporary and checksum files, and remain excluded.
    """
    root = qualify_path(spark, folder)
    for path, size, modified_ms in list_files(spark, folder):
        rel_path = path.removeprefix(root)
        if "/." not in rel_path and (
            rel_path.endswith(".zip") if "/_" in rel_path else size == 0
        ):
            yield path, datetime.fromtimestamp(modified_ms / 1000, UTC), size, (
                None if size else b""
            )


def _decompress_archives(
    landed: DataFrame, kinds: Collection[str], block_bytes: int
) -> DataFrame:
    split_into_blocks = partial(
        unzip.cut_into_blocks, kinds=frozenset(kinds), block_bytes=block_bytes
    )
    archives = _partition_landed_files(landed.where(has_zip_extension()))
    return archives.mapInArrow(split_into_blocks, from_arrow_schema(unzip.BLOCK_SCHEMA))


def _partition_landed_files(landed: DataFrame) -> DataFrame:
    """Repartition table-backed input if needed. Spark already bin-packs raw files by size."""
    files = landed.drop("landed_at")
    if "location" in files.columns:
        return files
    return ensure_parallelism(files).withColumn(
        "packed_bytes", F.length("content").cast("bigint")
    )
