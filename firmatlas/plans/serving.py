"""Typed, denormalized views of the registry that consumers can query without joins or parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import (
    activity_sort_key,
    normalize_city_code,
    full_id,
    is_active,
    format_full_id,
    city_code_or_null,
)
from firmatlas.functions.contacts import phone
from firmatlas.functions.lookups import decode
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.functions.text import empty_to_null
from firmatlas.operators.joins import join_company, with_description
from firmatlas.sources.exports import write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.schemas import FULL_CNPJ_COLUMNS, OPTED_IN, STATES, STATUS_NAMES
from firmatlas.workspace import resolve_output_folder


def format_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each establishment's 14-character CNPJ, formatted CNPJ and full phone number."""
    establishments = Registry(spark, source_dir).establishments.withColumn(
        "cnpj_completo", full_id()
    )
    return establishments.select(
        *FULL_CNPJ_COLUMNS,
        "cnpj_completo",
        format_full_id("cnpj_completo").alias("cnpj"),
        phone().alias("telefone"),
    )


def curated_establishments(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write one typed row per establishment, enriched with descriptions and company attributes.

    Companies are deduplicated by keeping the row with the highest capital. Each file is sorted by
    activity, which every list filters on, so readers can skip most Parquet pages. Partitioning by
    state would cost another shuffle and could not distinguish an empty state from a null one.
    """
    registry = Registry(spark, source_dir)
    capital = parse_amount("capital_social").alias("capital")
    company_struct = F.struct(capital, "razao_social", "porte_empresa")
    companies = registry.companies.groupBy("cnpj_basico").agg(
        F.max(company_struct).alias("company")
    )
    establishments = registry.establishments.withColumns(
        {"cnpj_completo": full_id(), "dt_inicio": parse_date("data_inicio_atividade")}
    )
    enriched = join_company(establishments, companies, "left")
    enriched = with_description(
        enriched, "cnae_fiscal_principal", registry.activities, "cnae_descricao"
    )
    enriched = with_description(
        enriched, normalize_city_code(), registry.city_names, "municipio_nome"
    )
    curated = enriched.select(
        "cnpj_completo",
        "uf",
        "cnae_fiscal_principal",
        decode("situacao_cadastral", STATUS_NAMES).alias("situacao"),
        "dt_inicio",
        "company.razao_social",
        "company.porte_empresa",
        "company.capital",
        "cnae_descricao",
        "municipio_nome",
    )
    path = table_path(
        resolve_output_folder(spark, "curated", target_dir), "curated_establishments"
    )
    return write_table(curated.sortWithinPartitions(activity_sort_key()), path)


def company_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each company: name, capital, branches, states, age, partners and tax regime.

    Every table is first aggregated to one row per company, so the joins need no extra shuffle
    and duplicate rows do not affect the result.
    """
    registry = Registry(spark, source_dir)
    companies = registry.companies.groupBy("cnpj_basico").agg(
        F.min("razao_social").alias("razao_social"),
        F.max(parse_amount("capital_social")).alias("capital"),
    )
    return (
        companies.join(
            _count_branches_and_states(registry.establishments), "cnpj_basico", "left"
        )
        .join(count_partners(registry.partners), "cnpj_basico", "left")
        .join(get_tax_regime_flags(registry.tax_regimes), "cnpj_basico", "left")
        .fillna(0, ["establishments", "active", "states", "partners"])
        .fillna(False)
    )


def cities_with_states(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the city lookup table with the most frequent state among each city's establishments.

    The published table has no state column. Replacing it with this one lets ``filter_options``
    filter cities by the selected states. ``agreement`` is the most frequent state's share of the
    rows with a valid state.
    """
    registry = Registry(spark, source_dir)
    with_valid_state = registry.establishments.filter(F.col("uf").isin(*STATES))
    state_counts = with_valid_state.groupBy(
        city_code_or_null().alias("codigo"), "uf"
    ).count()
    top_states = state_counts.groupBy("codigo").agg(
        F.min_by("uf", F.struct(-F.col("count"), "uf")).alias("uf"),
        (F.max("count") / F.sum("count")).alias("agreement"),
    )
    cities = registry.cities.select("codigo", "descricao").join(
        top_states, "codigo", "left"
    )
    folder = resolve_output_folder(spark, "cities", target_dir)
    return write_table(cities, table_path(folder, "cities_with_states"))


def count_partners(partners: DataFrame) -> DataFrame:
    """Count distinct ``partners`` per company, identified by name and CPF/CNPJ."""
    partner_key = F.struct("nome_socio", "cnpj_cpf_socio")
    return partners.groupBy("cnpj_basico").agg(
        F.count_distinct(partner_key).alias("partners")
    )


def get_tax_regime_flags(tax_regimes: DataFrame) -> DataFrame:
    """Flag whether each listed company is in the small-business tax regime (``in_simples``)."""
    opted_in = F.col("opcao_simples").eqNullSafe(OPTED_IN)
    return tax_regimes.groupBy("cnpj_basico").agg(
        F.bool_or(opted_in).alias("in_simples")
    )


def _count_branches_and_states(establishments: DataFrame) -> DataFrame:
    """Count distinct branches and states per company, deduplicating both in one shuffle."""
    branches = establishments.select(
        "cnpj_basico",
        "cnpj_ordem",
        empty_to_null("uf").alias("state"),
        is_active().alias("is_active"),
        parse_date("data_inicio_atividade").alias("opening"),
    )
    grouping_sets = [["cnpj_basico", "cnpj_ordem"], ["cnpj_basico", "state"]]
    grouped = branches.groupingSets(
        grouping_sets, "cnpj_basico", "cnpj_ordem", "state"
    ).agg(F.bool_or("is_active").alias("is_active"), F.min("opening").alias("opening"))
    return grouped.groupBy("cnpj_basico").agg(
        F.count("cnpj_ordem").alias("establishments"),
        F.count_if(F.isnotnull("cnpj_ordem") & F.col("is_active")).alias("active"),
        F.count("state").alias("states"),
        F.min("opening").alias("first_opening"),
    )
