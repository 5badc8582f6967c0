"""Build and export prospect lists: the establishments in a target segment, for sales outreach."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import (
    normalize_city_code,
    full_id,
    padded_company_id,
    format_full_id,
)
from firmatlas.functions.contacts import phone, shows_email, shows_phone
from firmatlas.functions.text import has_text
from firmatlas.operators.filters import Filters
from firmatlas.operators.joins import company_versions, join_company, with_description
from firmatlas.operators.matching import get_first_pairs, join_matching_pairs
from firmatlas.operators.ranking import ascending, with_position
from firmatlas.plans import presets
from firmatlas.plans.ingest import load_tables
from firmatlas.session import run_concurrently
from firmatlas.sources.archives import read_landed
from firmatlas.sources.exports import export_table, write_csv, write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.workbooks import write_workbooks
from firmatlas.workspace import resolve_output_folder

LIST_COLUMNS = (
    "cnpj_completo",
    "cnpj",
    "razao_social",
    "nome_fantasia",
    "situacao_cadastral",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "uf",
    "municipio_codigo",
    "bairro",
    "logradouro",
    "numero",
    "cep",
    "email",
    "telefone",
    "capital_social",
    "porte_empresa",
    "municipio_nome",
)

# IDs are not unique, so every non-derived column is used as a tiebreaker, with status last.
LIST_ORDER = (
    *(
        c
        for c in LIST_COLUMNS
        if c not in ("cnpj", "municipio_nome", "situacao_cadastral")
    ),
    "situacao_cadastral",
)


def prospect_list(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.SMALL_IN_SOUTHEAST,
    target_dir: str | None = None,
    excel: bool = False,
) -> DataFrame:
    """Build a prospect list, export it with summary reports and a preview, and return its rows.

    The filters must specify an activity. ``target_dir`` receives ``list`` as a table, as CSV and,
    with ``excel``, as workbooks, plus ``metrics``, ``breakdown`` and ``preview`` as CSV. All exports
    read from the written table, so companies and establishments are joined only once.
    """
    folder = resolve_output_folder(spark, "prospects", target_dir)
    prospects = _write_prospect_list(Registry(spark, source_dir), filters, folder)
    segment_counts = _rows_to_segment_counts(prospects)
    reports = {
        "metrics": _aggregate_metrics(segment_counts),
        "breakdown": _build_breakdown(segment_counts),
        "preview": prospects.orderBy(*ascending(LIST_ORDER)).limit(
            presets.PREVIEW_ROWS
        ),
    }
    run_concurrently(
        spark,
        partial(export_table, prospects, folder, "list", excel),
        *(
            partial(write_csv, report, f"{folder}/{name}.csv")
            for name, report in reports.items()
        ),
    )
    return prospects


def prospect_list_contactable(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.CONTACTABLE_IN_KEY_CITIES,
    target_dir: str | None = None,
) -> DataFrame:
    """Export a CSV prospect list of establishments that have both an email and a phone number."""
    contactable_filters = replace(filters, with_email=True, with_phone=True)
    folder = resolve_output_folder(spark, "prospects", target_dir)
    prospects = _write_prospect_list(
        Registry(spark, source_dir), contactable_filters, folder
    )
    export_table(prospects, folder, "list")
    return prospects


def prospect_list_workbooks(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.CAMPAIGN,
    target_dir: str | None = None,
) -> DataFrame:
    """Export a prospect list as Excel workbooks and return each file's name and row count."""
    folder = resolve_output_folder(spark, "prospects", target_dir)
    prospects = _write_prospect_list(Registry(spark, source_dir), filters, folder)
    return write_workbooks(prospects, f"{folder}/list.xlsx")


def prospect_list_capped(
    spark: SparkSession, source_dir: str, filters: Filters = presets.CAMPAIGN
) -> DataFrame:
    """Return the first rows of a prospect list, with a row number and a preview flag.

    The result is deterministic for the same filters, regardless of the tables' physical layout.
    """
    capped_filters = replace(filters, limit=filters.limit or presets.LIST_ROWS)
    in_preview = F.col("position") <= presets.PREVIEW_ROWS
    return build_prospect_list(Registry(spark, source_dir), capped_filters).select(
        "position", *LIST_COLUMNS, in_preview.alias("in_preview")
    )


def prospect_list_metrics(
    spark: SparkSession, source_dir: str, filters: Filters = presets.CAMPAIGN
) -> DataFrame:
    """Count a list's total rows, rows with an email, rows with a phone, and distinct states."""
    return _aggregate_metrics(_count_by_segment(Registry(spark, source_dir), filters))


def prospect_list_breakdown(
    spark: SparkSession, source_dir: str, filters: Filters = presets.CAMPAIGN
) -> DataFrame:
    """Rank a list's states (``uf``) and company sizes (``porte``) by row count."""
    return _build_breakdown(_count_by_segment(Registry(spark, source_dir), filters))


def filter_impact(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.CONTACTABLE_IN_KEY_CITIES,
) -> DataFrame:
    """Measure the selectivity of each filter, to show which one to relax if a list is too short.

    ``passing`` counts rows that pass a filter; ``gained_without`` counts rows that fail only that one.
    """
    filters.require_activity()
    registry = Registry(spark, source_dir)
    establishment_conditions = filters.establishment_conditions()
    company_conditions = filters.company_conditions()
    filter_names = [*establishment_conditions, *company_conditions]

    def build_pass_flags(conditions: dict[str, Column]) -> list[Column]:
        return [
            condition.eqNullSafe(True).alias(name)
            for name, condition in conditions.items()
        ]

    establishments = registry.establishments.select(
        "*", *build_pass_flags(establishment_conditions)
    )
    companies = company_versions(
        registry.companies, *build_pass_flags(company_conditions)
    )
    flag_counts = (
        join_company(establishments, companies)
        .groupBy(*filter_names)
        .agg(F.sum("copies").alias("rows"))
    )
    failure_count = sum((~F.col(name)).cast("int") for name in filter_names)
    per_filter = flag_counts.unpivot(
        ["rows", failure_count.alias("failures")], filter_names, "filter", "passes"
    )
    passes, row_count = F.col("passes"), F.col("rows")
    impact = per_filter.groupBy("filter").agg(
        F.sum(F.when(passes, row_count)).alias("passing"),
        F.sum(F.when(~passes & (F.col("failures") == 1), row_count)).alias(
            "gained_without"
        ),
    )
    return impact.fillna(0)


def archives_to_prospect_list(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.CAMPAIGN,
    target_dir: str | None = None,
) -> DataFrame:
    """Load the latest release from its archives and export a prospect list from it.

    The three required tables are written to ``target_dir``, alongside the exported list.
    """
    filters.require_activity()
    landed_files = read_landed(spark, source_dir)
    (latest_folder,) = landed_files.agg(F.max("folder")).first()
    target_registry = Registry(
        spark, resolve_output_folder(spark, "release-prospects", target_dir)
    )
    release_files = landed_files.filter(F.col("folder") == latest_folder)
    load_tables(
        release_files, target_registry, ["empresas", "estabelecimentos", "municipios"]
    )
    return prospect_list(spark, target_registry.folder, filters, target_registry.folder)


def build_prospect_list(registry: Registry, filters: Filters) -> DataFrame:
    """Build a prospect list. If a limit is set, return only the first rows and their ``position``."""
    filters.require_activity()
    display_columns = {
        "cnpj_completo": full_id(),
        "municipio_codigo": F.col("municipio"),
        "email": F.col("correio_eletronico"),
        "telefone": phone(),
    }
    tables = registry.companies, registry.establishments.withColumns(display_columns)
    if filters.limit:
        prospects = get_first_pairs(*tables, filters, LIST_ORDER, padded_company_id())
    else:
        prospects = join_matching_pairs(*tables, filters)
    prospects = prospects.withColumn("cnpj", format_full_id("cnpj_completo"))
    city_code = normalize_city_code("municipio_codigo")
    return with_description(prospects, city_code, registry.city_names, "municipio_nome")


def _write_prospect_list(
    registry: Registry, filters: Filters, folder: str
) -> DataFrame:
    prospects = build_prospect_list(registry, filters).select(*LIST_COLUMNS)
    return write_table(prospects, table_path(folder, "list"))


def _count_by_segment(registry: Registry, filters: Filters) -> DataFrame:
    """Return partial counts, each for one state and company size, that sum to the list's totals.

    Without a limit the list itself is never built: establishments are pre-aggregated by company
    and state, so even the largest company contributes only a few dozen rows to the join.
    """
    filters.require_activity()
    if filters.limit:
        return _rows_to_segment_counts(build_prospect_list(registry, filters))
    establishment_counts = (
        registry.establishments.filter(filters.on_establishments())
        .groupBy("cnpj_basico", "uf")
        .agg(
            F.count("*").alias("total"),
            F.count_if(shows_email()).alias("com_email"),
            F.count_if(shows_phone()).alias("com_telefone"),
        )
    )
    return join_company(
        registry.companies.filter(filters.on_companies()), establishment_counts
    )


def _rows_to_segment_counts(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "total": F.lit(1),
            "com_email": has_text("email").cast("int"),
            "com_telefone": has_text("telefone").cast("int"),
        }
    )


def _aggregate_metrics(segment_counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("total", "com_email", "com_telefone")]
    return segment_counts.agg(*sums, F.count_distinct("uf").alias("estados")).fillna(0)


def _build_breakdown(segment_counts: DataFrame) -> DataFrame:
    unpivoted = segment_counts.select(
        "total", "uf", F.col("porte_empresa").alias("porte")
    ).unpivot("total", ["uf", "porte"], "dimension", "value")
    counts = (
        unpivoted.dropna()
        .groupBy("dimension", "value")
        .agg(F.sum("total").alias("quantidade"))
    )
    return with_position(
        counts, [F.desc("quantidade"), F.asc("value")], per=["dimension"]
    )
