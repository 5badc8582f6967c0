"""Build master tables with zero-padded ids and one row per key, so joins do not fan out."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import zero_pad
from firmatlas.operators.frames import union_all
from firmatlas.operators.joins import join_skewed, join_company
from firmatlas.session import run_concurrently
from firmatlas.sources.exports import write_csv, write_table
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import COLUMNS, ESTABLISHMENT_KEY
from firmatlas.workspace import (
    materialize,
    materialize_for_join,
    resolve_separate_output_folder,
)

ID_WIDTHS = {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}
KEYS = {
    "empresas": ("cnpj_basico",),
    "estabelecimentos": ESTABLISHMENT_KEY,
    "socios": COLUMNS["socios"],
    "simples": ("cnpj_basico",),
}


def registry_consolidation(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the four large tables deduplicated by key, and return denormalized establishments.

    Keeps each key's row with the most non-null values, breaking ties by the greatest row.
    ``target_dir`` must differ from ``source_dir``. It also receives ``not_kept``, with each dropped
    row and the reason, and ``report.csv``, with kept and dropped counts per table. In the result,
    ``source_rows`` is the establishment's row count before deduplication, and ``partner_rows`` is
    its company's partner count after deduplication.
    """
    source = Registry(spark, source_dir)
    target = Registry(
        spark, resolve_separate_output_folder(spark, "master", target_dir, source_dir)
    )
    deduped = run_concurrently(
        spark, *(partial(_deduplicate_table, source, name) for name in KEYS)
    )
    deduped = dict(zip(KEYS, deduped))
    dropped_rows = union_all(
        _find_dropped_rows(source, name, df) for name, df in deduped.items()
    )
    dropped_table, *_ = run_concurrently(
        spark,
        partial(write_table, dropped_rows, target.path("not_kept")),
        *(
            partial(write_table, deduped[n].select(*COLUMNS[n]), target.path(n))
            for n in KEYS
        ),
    )
    write_csv(_build_report(target, dropped_table), f"{target.folder}/report.csv")

    partner_counts = target.partners.groupBy("cnpj_basico").agg(
        F.count("*").alias("partner_rows")
    )
    companies = target.companies.join(target.tax_regimes, "cnpj_basico", "full")
    enriched = join_company(
        deduped["estabelecimentos"],
        companies.join(partner_counts, "cnpj_basico", "full"),
        "left",
    )
    columns = (
        *COLUMNS["estabelecimentos"],
        *companies.columns[1:],
        "source_rows",
        "partner_rows",
    )
    return enriched.select(*columns).fillna(0, "partner_rows")


def _read_with_padded_ids(source: Registry, name: str) -> DataFrame:
    """Read a table, zero-pad its ids, and add ``origin`` (file and row index) and ``has_key``."""
    rows = source.table(name)
    origin = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index"
    )
    has_key = F.isnotnull("cnpj_ordem") if "cnpj_ordem" in rows.columns else F.lit(True)
    ids = {
        column: zero_pad(column, ID_WIDTHS[column])
        for column in ID_WIDTHS.keys() & rows.columns
    }
    return rows.withColumns({"origin": origin, "has_key": has_key, **ids})


def _deduplicate_table(source: Registry, name: str) -> DataFrame:
    """Return the most complete row per key, with its ``origin`` and the ``source_rows`` count."""
    completeness = sum(
        F.isnotnull(column).cast("int") for column in COLUMNS[name]
    ).alias("filled")
    value_cols = (column for column in COLUMNS[name] if column not in KEYS[name])
    by_key = _read_with_padded_ids(source, name).filter("has_key").groupBy(*KEYS[name])
    deduped = by_key.agg(
        F.max(F.struct(completeness, *value_cols, "origin")).alias("best"),
        F.count("*").alias("source_rows"),
    )
    return materialize(deduped.select(*KEYS[name], "best.*", "source_rows"))


def _find_dropped_rows(source: Registry, name: str, deduped: DataFrame) -> DataFrame:
    """Return the rows dropped during deduplication, each with its reason.

    Only the few duplicated keys are joined back, which usually avoids another shuffle.
    """
    key = F.struct(*KEYS[name]).alias("key")
    row = F.struct(*COLUMNS[name])
    duplicate_keys = deduped.filter("source_rows > 1").select(key, row, "origin")
    duplicate_keys = materialize_for_join(
        duplicate_keys.toDF("key", "winner", "winners_origin")
    )
    rows = _read_with_padded_ids(source, name).select("*", key)
    reason = (
        F.when(~F.col("has_key"), "no cnpj_ordem")
        .when(row == F.col("winner"), "repeats the kept row")
        .otherwise("outranked by the kept row")
    )
    joined = join_skewed(rows, duplicate_keys, "key", "left", salt_by="origin")
    return joined.filter(
        ~F.col("has_key") | (F.col("origin") != F.col("winners_origin"))
    ).select(
        F.lit(name).alias("table_name"),
        reason.alias("reason"),
        F.to_json(row).alias("row"),
    )


def _build_report(target: Registry, dropped_rows: DataFrame) -> DataFrame:
    kept_counts = union_all(
        target.table(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("kept")
        )
        for name in KEYS
    )
    dropped_counts = dropped_rows.groupBy("table_name").agg(
        F.count("*").alias("not_kept")
    )
    return (
        kept_counts.join(dropped_counts, "table_name", "left").fillna(0).repartition(1)
    )
