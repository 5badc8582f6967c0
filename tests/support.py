"""Test helpers for building small registries and comparing results as multisets of rows."""

import csv
import io
import re
import threading
import zipfile
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmatlas.operators import joins, matching
from firmatlas.sources.schemas import KINDS, table_schema
from firmatlas.workspace import get_shared_folder

TABLES = (*KINDS, "landed_files", "listing_pages", "saved_filters")
FIXED_TIMESTAMP = datetime(2025, 11, 1, tzinfo=UTC)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: no broadcast joins, salted keys, low IDs matched first."""
    with (
        patch.object(joins, "SAMPLE_FRACTION", 1.0),
        patch.object(matching, "HEADROOM", 4),
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of the only worker, once per job that reads a shuffle.

    Spark discards all shuffle output, as it does on executor loss, and has to rerun tasks.
    Shuffles use more tasks than there are cores, so that some start only after the loss.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            for job in map(
                tracker.getJobInfo, set(tracker.getActiveJobsIds()) - affected_job_ids
            ):
                if job and len(job.stageIds) > 1:
                    affected_job_ids.add(job.jobId)
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost for a test"
                    )

    shuffle_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 2 * spark.sparkContext.defaultParallelism + 1,
    }
    with temporary_settings(spark, shuffle_settings), ThreadPoolExecutor(
        max_workers=1
    ) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        stage
        for job_id in affected_job_ids
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    attempt_ids = [
        info.currentAttemptId for info in map(tracker.getStageInfo, stages) if info
    ]
    assert any(attempt_ids), "no stage had to run again"


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Columns missing from a row are null."""
    schema = table_schema(name)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def write_registry(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all registry tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def append_part_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table directory."""
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), path / f"part-{len(list(path.iterdir()))}.parquet"
    )


def read_parquet_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of an export folder with a CSV parser independent of Spark."""
    texts = (
        file.read_bytes().decode("utf-8") for file in sorted(folder.glob("part-*.csv"))
    )
    readers = (
        csv.DictReader(io.StringIO(text, newline=""), delimiter=";") for text in texts
    )
    return [row for reader in readers for row in reader]


def read_sheet_rows(workbook: Path) -> list[list[str | None]]:
    def parse_cell(cell: ElementTree.Element) -> str | None:
        text = cell.findtext(".//{*}t")
        return text and re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text
        )

    with zipfile.ZipFile(workbook) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    sheet = parts["xl/" + parts["xl/_rels/workbook.xml.rels"][0].get("Target")]
    return [list(map(parse_cell, row)) for row in sheet.iterfind(".//{*}row")]


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("firmatlas-scratch-*"))


def get_file_mtimes(folder: Path, pattern: str = "part-*") -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in folder.rglob(pattern)}


def make_zip(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def landed(files: Mapping[str, bytes]) -> list[dict]:
    """Build landed_files rows from file contents keyed by ``folder/file_name``."""
    return [
        {
            "file_id": file_id,
            "folder": path.partition("/")[0],
            "file_name": path.partition("/")[2],
            "landed_at": FIXED_TIMESTAMP,
            "content": content,
        }
        for file_id, (path, content) in enumerate(files.items())
    ]


def connect_duckdb(folder: str | Path, *extra_tables: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in (*TABLES, *extra_tables):
        if Path(folder, f"{name}.parquet").exists():
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison.

    Doubles are rounded to 11 significant digits because floating-point sums depend on order.
    """
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.11g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} lacking rows, such as {missing[:3]}"
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the schema and rows match the result of a DuckDB query over the folder."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in map(str.lower, map(str, expected.types))
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual_df, expected.fetchall())
