"""Ingestion reports on corrupt archives, unrecognized files, rejected records and null values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.lookups import decode
from firmatlas.operators.frames import with_computed_columns
from firmatlas.sources.archives import (
    read_archive_blocks,
    read_archive_directories,
    has_zip_extension,
    read_landed,
    staged_blocks,
    without_damaged,
)
from firmatlas.sources.exports import write_table
from firmatlas.sources.records import (
    explode_records,
    expected_field_count,
    split_raw_fields,
    get_rejected_records,
    split_blocks,
)
from firmatlas.sources.registry import table_path
from firmatlas.sources.schemas import COLUMNS, KINDS, NULL_MARKERS
from firmatlas.workspace import materialize, resolve_output_folder


def archive_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the status of each landed file, so that corrupt downloads can be retried.

    Files not named *.zip are ``ignored``. An archive is ``ok`` if it opens and all its checksums
    match, and ``unreadable`` otherwise. Only valid archives have a member count and unpacked size.
    """
    status = (
        F.when(~has_zip_extension(), "ignored")
        .when(F.isnull("entries"), "unreadable")
        .otherwise("ok")
    )
    unpacked_bytes = F.aggregate(
        "entries.unpacked_bytes", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return read_archive_directories(read_landed(spark, source_dir)).select(
        "file_id",
        "folder",
        "file_name",
        status.alias("status"),
        "packed_bytes",
        F.array_size("entries").cast("bigint").alias("members"),
        unpacked_bytes.alias("unpacked_bytes"),
    )


def archive_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """List every member of the complete archives with its size and target table.

    Members that match no table are listed as ``desconhecido``, so that renamed files are noticed.
    Only the ZIP central directories are read; ``archive_check`` verifies the checksums.
    """
    archives = read_landed(spark, source_dir).filter(has_zip_extension())
    return read_archive_directories(archives, verify=False).select(
        "file_id", F.inline("entries")
    )


def ingest_quarantine(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write records with more fields than their schema defines to a quarantine table.

    Each record keeps its raw text and its position in the source file, so that it can be repaired.
    """
    blocks = split_blocks(read_archive_blocks(read_landed(spark, source_dir), KINDS))
    path = table_path(
        resolve_output_folder(spark, "quarantine", target_dir), "quarantine"
    )
    with without_damaged(blocks) as valid_blocks:
        return write_table(get_rejected_records(valid_blocks), path).drop(
            "folder", "file_name"
        )


def ingest_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing (truncated record), empty, null-marker and populated values per loaded column.

    The first three all load as null. Counting them separately shows whether the publisher omitted
    a value, or whether a real value such as the name ``NA`` is being lost.
    """
    with staged_blocks(read_landed(spark, source_dir), KINDS) as blocks:
        return materialize(_count_null_causes(explode_records(blocks)))


def _count_null_causes(records: DataFrame) -> DataFrame:
    split_records = with_computed_columns(records, fields=split_raw_fields())
    missing_count = expected_field_count() - F.array_size("fields")
    padded = F.concat("fields", F.array_repeat(F.lit(None), missing_count))
    fields = split_records.filter(missing_count >= 0).select(
        "kind", F.posexplode(padded).alias("index", "field")
    )

    def field_matches(*values: str) -> Column:
        return F.col("field").isin(*values, *(f'"{value}"' for value in values))

    report = fields.groupBy("kind", "index").agg(
        F.count_if(F.isnull("field")).alias("padded"),
        F.count_if(field_matches("")).alias("empty"),
        F.count_if(field_matches(*NULL_MARKERS)).alias("marker"),
        F.count("field").alias("present"),
    )
    column_names = decode(
        "kind", {kind: list(columns) for kind, columns in COLUMNS.items()}
    )
    column_name = F.get(column_names, F.col("index")).alias("column_name")
    filled_count = (F.col("present") - F.col("empty") - F.col("marker")).alias("filled")
    return report.select("kind", column_name, "padded", "empty", "marker", filled_count)
