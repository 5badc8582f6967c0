"""Ingest landed ZIP archives into one Parquet table per file kind.

``source_dir`` holds either a landed_files table or the downloaded files, one folder per release.
All columns remain strings, and each row keeps its release ``folder``. Corrupt archives and unknown
members are logged by the task that reads them and skipped. Tables are fully overwritten, so an
interrupted load is safe to rerun.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.operators.frames import union_all
from firmatlas.session import run_concurrently
from firmatlas.sources.archives import (
    ALL_MEMBERS,
    read_archive_blocks,
    members,
    read_landed,
    staged_blocks,
    without_damaged,
)
from firmatlas.sources.exports import write_table
from firmatlas.sources.records import (
    get_rejected_records,
    split_blocks,
    staged_rows,
    parse_table_rows,
)
from firmatlas.sources.registry import Registry, UnreadableTableError, table_path
from firmatlas.sources.schemas import LOOKUP_TABLES, KINDS, NULL_MARKERS, UNKNOWN_KIND
from firmatlas.workspace import resolve_output_folder

TABLE_REPORT_SCHEMA = (
    "kind string, files bigint, records bigint, size_mb double, fault string"
)

log = logging.getLogger(__name__)


def registry_ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Load all archives and report the file, record and reject counts and the size per kind.

    Besides the registry tables, ``target_dir`` gets a ``quarantine`` table of rejected records and
    a ``members`` table of everything found, with a ``fault`` for skipped entries. Tables with no
    matching archive member are left unchanged. Fields equal to one of ``markers`` become null.
    """
    target = Registry(spark, resolve_output_folder(spark, "registry", target_dir))
    kinds = load_archives(read_landed(spark, source_dir), target, markers)
    metrics = union_all(
        [
            target.table("members").select("kind", F.lit(1).alias("files")),
            target.table("quarantine").select("kind", F.lit(1).alias("rejected")),
            target.stored_files(kinds),
        ]
    )
    return (
        metrics.filter(F.col("kind").isin(*KINDS))
        .groupBy("kind")
        .agg(
            F.count("files").alias("files"),
            F.sum("records").alias("records"),
            F.count("rejected").alias("rejected"),
            F.sum("size_mb").alias("size_mb"),
        )
        .fillna(0)
    )


def table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the file count, row count and size in MiB of every stored registry table.

    An unreadable table gets a ``fault`` instead of a row count and does not fail the report.
    """
    registry = Registry(spark, source_dir)

    def get_table_stats(kind: str) -> tuple | None:
        if not registry.has(kind):
            return None
        file_sizes = [file.size for file in registry.data_files(kind)]
        try:
            row_count, error_message = registry.row_count(kind), None
        except UnreadableTableError as error:
            log.warning("%s", error)
            row_count, error_message = None, str(error)
        return (
            kind,
            len(file_sizes),
            row_count,
            sum(file_sizes) / (1 << 20),
            error_message,
        )

    table_stats = run_concurrently(
        spark, *(partial(get_table_stats, kind) for kind in KINDS)
    )
    return spark.createDataFrame(list(filter(None, table_stats)), TABLE_REPORT_SCHEMA)


def ingest_companies(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load only the companies (empresas), and return the written table."""
    return _ingest_kind(spark, source_dir, target_dir, "empresas")


def ingest_establishments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load only the establishments (estabelecimentos), and return the written table."""
    return _ingest_kind(spark, source_dir, target_dir, "estabelecimentos")


def ingest_partners(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load only the partners (socios), and return the written table."""
    return _ingest_kind(spark, source_dir, target_dir, "socios")


def ingest_tax_regimes(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load only the simplified tax regimes (simples), and return the written table."""
    return _ingest_kind(spark, source_dir, target_dir, "simples")


def ingest_code_lists(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the six lookup tables and return the union of their rows."""
    target = Registry(spark, resolve_output_folder(spark, "code-lists", target_dir))
    tables = load_tables(read_landed(spark, source_dir), target, LOOKUP_TABLES)
    return union_all(
        table.select("folder", F.lit(kind).alias("kind"), "codigo", "descricao")
        for kind, table in zip(LOOKUP_TABLES, tables)
    )


def load_archives(
    landed: DataFrame,
    target: Registry,
    markers: Collection[str] = NULL_MARKERS,
    partition: str = "",
) -> list[str]:
    """Write a table per kind found, plus ``quarantine`` and ``members``. Return the loaded kinds.

    Each member is decompressed once and each record split once, shared across all output tables.
    With a ``partition`` such as ``batch=7``, only that partition of each table is overwritten.
    """

    def write_output(table_name: str, df: DataFrame) -> None:
        write_table(df, f"{target.path(table_name)}/{partition}")

    with without_damaged(
        split_blocks(read_archive_blocks(landed, ALL_MEMBERS))
    ) as blocks:
        member_counts = dict(members(blocks).groupBy("kind").count().collect())
        kinds = [kind for kind in KINDS if kind in member_counts]
        run_concurrently(
            target.spark,
            *(
                lambda kind=kind: write_output(
                    kind, parse_table_rows(blocks, kind, markers)
                )
                for kind in kinds
            ),
            partial(write_output, "quarantine", get_rejected_records(blocks)),
            partial(write_output, "members", members(blocks).hint("rebalance")),
        )
    if member_counts.keys() - set(kinds):
        log.warning(
            "Skipped %d unreadable archives and %d unknown members; %s has each with its fault",
            member_counts.get(None, 0),
            member_counts.get(UNKNOWN_KIND, 0),
            target.path("members"),
        )
    log.info(
        "Loaded into %s: %s",
        target.folder,
        {kind: member_counts[kind] for kind in kinds},
    )
    return kinds


def load_tables(
    landed: DataFrame, target: Registry, kinds: Sequence[str]
) -> list[DataFrame]:
    """Write and return only the tables for ``kinds``, even if they are empty."""
    with staged_blocks(landed, kinds) as blocks:

        def load_table(kind: str) -> DataFrame:
            return write_table(
                parse_table_rows(split_blocks(blocks), kind), target.path(kind)
            )

        return run_concurrently(
            target.spark, *(partial(load_table, kind) for kind in kinds)
        )


def _ingest_kind(
    spark: SparkSession, source_dir: str, target_dir: str | None, kind: str
) -> DataFrame:
    with staged_rows(read_landed(spark, source_dir), kind) as df:
        return write_table(
            df, table_path(resolve_output_folder(spark, kind, target_dir), kind)
        )
