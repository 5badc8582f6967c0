"""Manage output folders and intermediate tables under the cluster's shared checkpoint folder.

Intermediate results are written as Parquet rather than cached on executors. This tolerates
executor loss, truncates lineage in iterative jobs, and gives downstream joins size statistics.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from firmatlas.sizing import fits_broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

log = logging.getLogger(__name__)


class StoredFile(NamedTuple):
    path: str
    size: int
    modified_ms: int


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firmatlas-"))
    return sc.getCheckpointDir()


def get_persistent_folder(spark: SparkSession, name: str) -> str:
    """Return an output path in the shared folder that persists after the application exits."""
    return f"{get_shared_folder(spark)}/firmatlas-output/{name}"


def resolve_output_folder(spark: SparkSession, job: str, target_dir: str | None) -> str:
    """Return ``target_dir`` if given, otherwise a new persistent output path for the job."""
    if target_dir is not None:
        return str(target_dir).rstrip("/")
    folder = get_persistent_folder(spark, f"{job}-{uuid.uuid4().hex}")
    log.info("No target folder was given, so the results go to %s", folder)
    return folder


def resolve_separate_output_folder(
    spark: SparkSession, job: str, target_dir: str | None, source_dir: str
) -> str:
    """Resolve the output folder, rejecting ``source_dir`` to avoid overwriting input tables."""
    folder = resolve_output_folder(spark, job, target_dir)
    if qualify_path(spark, source_dir) == qualify_path(spark, folder):
        raise ValueError(
            "target_dir must differ from source_dir, whose tables stay as they are"
        )
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Supports any file system that Spark can access."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system that Spark resolves it to."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_files(spark: SparkSession, path: str) -> Iterator[StoredFile]:
    """Recursively list files at a path, including empty and hidden files that Spark scans skip."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stack = [hadoop_path] if file_system.exists(hadoop_path) else []
    while stack:
        for status in file_system.listStatus(stack.pop()):
            entry_path = status.getPath()
            if status.isDirectory():
                stack.append(entry_path)
            else:
                yield StoredFile(
                    entry_path.toString(), status.getLen(), status.getModificationTime()
                )


def write_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to signal completion."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder path and delete it on exit, even if the block raises."""
    path = _new_scratch_path(spark)
    try:
        yield path
    finally:
        _delete_scratch_path(spark, path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly disabled.

    Without it, shuffle files accumulate until garbage collection runs on the driver.
    """
    is_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if is_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


class ScratchSpace:
    """Context manager that tracks intermediate tables and deletes any that remain on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.release(*self._paths)

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table, like ``materialize``, and track it for cleanup."""
        path = _new_scratch_path(self._spark)
        table = _materialize_to_parquet(rows, path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by ``table``. Call only after all dependent results are written."""
        for table in tables:
            _delete_scratch_path(self._spark, self._paths.pop(table))

    def replace(self, old_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next version of a table, then delete the version it was derived from."""
        new_table = self.table(rows)
        self.release(old_table)
        return new_table


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that is deleted when the application exits.

    Dictionary encoding is disabled. It slows the write and can compress repeated values so much
    that Spark would underestimate the table's size and broadcast it.
    """
    return _materialize_to_parquet(rows, _new_scratch_path(rows.sparkSession))


def materialize_for_join(filtered_df: DataFrame) -> DataFrame:
    """Materialize a subset of a large table so that join planning can use its actual size.

    Spark cannot estimate filter selectivity and would otherwise shuffle the other side in full.
    """
    return filtered_df if fits_broadcast(filtered_df) else materialize(filtered_df)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression="snappy"
    )
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/firmatlas-scratch-{uuid.uuid4().hex}"


def _get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
