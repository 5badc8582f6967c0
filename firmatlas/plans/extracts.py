"""Full-table file exports for use outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from firmatlas.sizing import ensure_parallelism
from firmatlas.sources.exports import read_csv_records, write_csv
from firmatlas.sources.registry import Registry
from firmatlas.workspace import resolve_output_folder


def csv_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    table: str = "estabelecimentos",
) -> DataFrame:
    """Export a table as ``;``-delimited UTF-8 CSV files and return the raw records written.

    Padding, accents, quotes and line breaks are preserved. Nulls and empty strings both become
    empty fields. Writes one file per ``spark.sql.files.maxPartitionBytes`` of the stored table.
    """
    path = f"{resolve_output_folder(spark, 'export', target_dir)}/{table}.csv"
    write_csv(
        ensure_parallelism(Registry(spark, source_dir).table(table)),
        path,
        records_per_file=None,
    )
    return read_csv_records(spark, path)
