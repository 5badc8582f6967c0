"""Read and write Parquet tables for jobs and ``;``-delimited CSV exports for end users."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from firmatlas.session import run_concurrently, clone_session
from firmatlas.sources.csv_lines import join_into_records
from firmatlas.sources.workbooks import write_workbooks
from firmatlas.workspace import exists

# UTF-8 without a byte order mark. Only values with a ';', a quote or a line break are quoted.
CSV_FORMAT = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The writer quotes the first field if it starts with the comment character ('#' by default).
    "comment": '"',
}

# Keeps each exported file small enough to open in a spreadsheet.
RECORDS_PER_CSV_FILE = 100_000
# Disable file splitting and bin-packing, so each task reads exactly one whole file.
_NO_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

log = logging.getLogger(__name__)


def export_table(
    stored: DataFrame, folder: str, name: str, excel: bool = False
) -> None:
    """Export a stored table to ``name.csv`` and optionally ``name.xlsx``, and log its row count."""
    actions = [stored.count, partial(write_csv, stored, f"{folder}/{name}.csv")]
    if excel:
        actions.append(partial(write_workbooks, stored, f"{folder}/{name}.xlsx"))
    row_count, *_ = run_concurrently(stored.sparkSession, *actions)
    log.info("Found %d rows and exported them as %s to %s", row_count, name, folder)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with a Snappy-compressed Parquet table and read it back."""
    _get_overwrite_writer(rows).parquet(
        path, compression="snappy", partitionBy=list(partition_by)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet table, or return an empty DataFrame if it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_csv(
    rows: DataFrame, path: str, records_per_file: int | None = RECORDS_PER_CSV_FILE
) -> None:
    """Overwrite ``path`` with a folder of CSV files, each with a header.

    If ``records_per_file`` is None, each task writes one file, whose size depends on its input.
    """
    writer = _get_overwrite_writer(rows).option(
        "maxRecordsPerFile", records_per_file or 0
    )
    writer.options(**CSV_FORMAT).csv(path, header=True, lineSep="\n")


def write_csv_per_group(rows: DataFrame, groups: DataFrame, path: str) -> None:
    """Write one CSV file per row of the single-column ``groups``, under ``path/<column>=<value>``.

    Each group is sorted by ``position`` in one task, so its size must be bounded. The header is
    written as a regular row, so empty groups also get a file.
    """
    (group_col,) = groups.columns
    data_cols = [column for column in rows.columns if column != group_col]
    headers = groups.select(
        group_col, F.lit(0).alias("_line"), *(F.lit(c).alias(c) for c in data_cols)
    )
    records = rows.select(
        group_col, "position", *(F.col(c).cast("string") for c in data_cols)
    )
    lines = (
        headers.union(records)
        .repartition(group_col)
        .sortWithinPartitions(group_col, "_line")
    )
    writer = _get_overwrite_writer(lines.drop("_line")).partitionBy(group_col)
    writer.options(**CSV_FORMAT).csv(path, lineSep="\n")


def write_csv_folder_per_group(rows: DataFrame, groups: DataFrame, path: str) -> None:
    """Like ``write_csv_per_group``, but for materialized, unordered rows in groups of any size.

    The rows are not shuffled, so a group may span several files, each with a header.
    """
    (group_col,) = groups.columns
    empty_groups = groups.join(
        rows.select(group_col).distinct(), group_col, "left_anti"
    )
    headers = empty_groups.select(
        group_col, *(F.lit(c).alias(c) for c in rows.columns if c != group_col)
    )
    _get_overwrite_writer(headers).partitionBy(group_col).options(**CSV_FORMAT).csv(
        path, lineSep="\n"
    )
    writer = rows.write.mode("append").partitionBy(group_col).options(**CSV_FORMAT)
    writer.csv(path, header=True, lineSep="\n")


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each ``record`` in a folder written by ``write_csv``, skipping headers.

    The files are streamed line by line, so they may be of any size.
    """
    lines = clone_session(spark, _NO_FILE_SPLIT_SETTINGS).read.text(path, lineSep="\n")
    return lines.mapInArrow(join_into_records, "record string")


def _get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
