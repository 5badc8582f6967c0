"""Jobs that expand, filter, enrich and rank campaign leads."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import (
    all_activities,
    is_active,
    is_head_office,
    city_code_or_null,
)
from firmatlas.functions.contacts import clean_phone
from firmatlas.functions.keys import nulls_last
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.functions.text import empty_to_null, strip
from firmatlas.operators.filters import Filters, extract_codes
from firmatlas.operators.frames import with_computed_columns
from firmatlas.operators.joins import prefilter_by_keys, join_company, with_description
from firmatlas.operators.matching import filter_establishments
from firmatlas.operators.ranking import top_n_per_group
from firmatlas.operators.sampling import sample_stratified
from firmatlas.plans import presets
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import FULL_CNPJ_COLUMNS, OPTED_IN, PERSON_PARTNER
from firmatlas.workspace import materialize_for_join


def secondary_activity_prospects(
    spark: SparkSession, source_dir: str, filters: Filters = presets.SOUTHEAST
) -> DataFrame:
    """Find establishments whose main or secondary activities include a target activity.

    ``by_main`` flags matches on the main activity, which a standard prospect list also includes.
    ``matched_codes`` lists the target codes that matched.
    """
    filters.require_activity()
    registry = Registry(spark, source_dir)
    target_codes = extract_codes(filters.activities)
    candidates = filter_establishments(
        registry.companies, registry.establishments, replace(filters, activities=())
    )
    matched = with_computed_columns(
        candidates, codes=F.array_intersect(all_activities(), F.lit(target_codes))
    )
    return matched.filter(F.size("codes") > 0).select(
        *FULL_CNPJ_COLUMNS,
        "uf",
        "correio_eletronico",
        F.col("cnae_fiscal_principal")
        .isin(target_codes)
        .eqNullSafe(True)
        .alias("by_main"),
        F.array_join("codes", ",").alias("matched_codes"),
    )


def best_contact_per_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the active establishment with the best contact details for each company.

    Prefer establishments with an email, then those with a complete phone number, then head offices.
    """
    active = Registry(spark, source_dir).establishments.filter(is_active())
    contacts = active.withColumns(
        {"email": empty_to_null(strip("correio_eletronico")), "telefone": clean_phone()}
    )
    sort_key = F.struct(
        F.isnull("email").alias("no_email"),
        F.isnull("telefone").alias("no_phone"),
        (~is_head_office().eqNullSafe(True)).alias("is_branch"),
        *nulls_last("cnpj_ordem"),
        "email",
        "telefone",
    )
    companies = contacts.groupBy("cnpj_basico").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("candidates")
    )
    return companies.select(
        "cnpj_basico", "best.cnpj_ordem", "best.email", "best.telefone", "candidates"
    )


def prospects_with_partners(
    spark: SparkSession, source_dir: str, filters: Filters = presets.CAMPAIGN
) -> DataFrame:
    """Enrich each prospect company with a contact: the individual partner who joined first."""
    registry = Registry(spark, source_dir)
    matches = filter_establishments(
        registry.companies, registry.establishments, filters
    )
    prospects = materialize_for_join(matches.select("cnpj_basico").distinct())
    individual_partners = (
        prefilter_by_keys(registry.partners, prospects, "cnpj_basico")
        .filter(
            (F.col("identificador_socio") == PERSON_PARTNER) & F.isnotnull("nome_socio")
        )
        .withColumn("since", parse_date("data_entrada_sociedade"))
    )
    sort_key = F.struct(
        *nulls_last("since"), "nome_socio", *nulls_last("qualificacao_socio")
    )
    contacts = individual_partners.groupBy("cnpj_basico").agg(
        F.count_distinct("nome_socio").alias("people"), F.min(sort_key).alias("senior")
    )
    enriched = prospects.join(contacts, "cnpj_basico", "left")
    roles = registry.table("qualificacoes")
    return (
        with_description(enriched, "senior.qualificacao_socio", roles, "role")
        .select("cnpj_basico", "people", "senior.nome_socio", "role", "senior.since")
        .fillna(0)
    )


def prospects_by_tax_regime(
    spark: SparkSession, source_dir: str, filters: Filters = presets.CAMPAIGN
) -> DataFrame:
    """Enrich prospects with their tax regime, excluding sole traders (MEI).

    ``regime`` is ``simples`` for companies enrolled in the small-business regime (``since`` is the
    opt-in date), ``former`` for other companies in the tax regime table, and ``none`` for the rest.
    """
    registry = Registry(spark, source_dir)
    prospects = filter_establishments(
        registry.companies, registry.establishments, filters
    )
    opted_in = F.col("opcao_simples").eqNullSafe(OPTED_IN)
    regimes = registry.tax_regimes.groupBy("cnpj_basico").agg(
        F.bool_or(F.col("opcao_mei") == OPTED_IN).alias("sole_trader"),
        F.bool_or(opted_in).alias("in_regime"),
        F.min(F.when(opted_in, parse_date("data_opcao_simples"))).alias("since"),
    )
    enriched = join_company(
        prospects, regimes, "left", keys_like=registry.establishments
    )
    regime = F.when(F.col("in_regime"), "simples").when(~F.col("in_regime"), "former")
    return enriched.filter(~F.col("sole_trader").eqNullSafe(True)).select(
        *FULL_CNPJ_COLUMNS,
        "uf",
        "correio_eletronico",
        regime.otherwise("none").alias("regime"),
        "since",
    )


def new_openings_leads(
    spark: SparkSession,
    source_dir: str,
    as_of: date = presets.SNAPSHOT_DATE,
    days: int = 90,
) -> DataFrame:
    """List the active establishments that opened in the last ``days`` days up to ``as_of``."""
    registry = Registry(spark, source_dir)
    active = registry.establishments.filter(is_active())
    detail_columns = [
        "cnae_fiscal_principal",
        "uf",
        "correio_eletronico",
        "dt_inicio",
        "age_days",
    ]
    new_openings = materialize_for_join(
        with_computed_columns(active, dt_inicio=parse_date("data_inicio_atividade"))
        .withColumn("age_days", F.date_diff(F.lit(as_of), "dt_inicio"))
        .filter(F.col("age_days").between(0, days - 1))
        .select(*FULL_CNPJ_COLUMNS, *detail_columns)
    )
    companies = prefilter_by_keys(registry.companies, new_openings, "cnpj_basico")
    names = companies.groupBy("cnpj_basico").agg(
        F.min("razao_social").alias("razao_social")
    )
    return join_company(new_openings, names, "left").select(
        *FULL_CNPJ_COLUMNS, "razao_social", *detail_columns
    )


def top_prospects_per_city(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return the top companies by share capital among those active in each city."""
    registry = Registry(spark, source_dir)
    establishment_counts = (
        registry.establishments.filter(is_active() & city_code_or_null().isNotNull())
        .groupBy("cnpj_basico", city_code_or_null().alias("municipio_codigo"))
        .agg(F.count("*").alias("establishments"))
    )
    company_capital = registry.companies.groupBy("cnpj_basico").agg(
        F.max(parse_amount("capital_social")).alias("capital")
    )
    ranked = top_n_per_group(
        establishment_counts.join(company_capital.dropna(), "cnpj_basico"),
        groups=["municipio_codigo"],
        order=[F.desc("capital"), F.asc("cnpj_basico")],
        limit=top,
    )
    return ranked.select(
        "municipio_codigo", "position", "cnpj_basico", "capital", "establishments"
    )


def stratified_prospect_sample(
    spark: SparkSession, source_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` active establishments per state for a trial campaign.

    The sample is deterministic for a given ``seed`` and has at least one row per state.
    """
    candidates = Registry(spark, source_dir).establishments.filter(
        is_active() & (F.col("uf") != "") & F.isnotnull("cnpj_ordem")
    )
    return sample_stratified(
        candidates.select("uf", "cnpj_basico", "cnpj_ordem"), "uf", one_in, seed
    )
