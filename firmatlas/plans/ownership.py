"""Ownership analysis: business groups, ultimate owners and partners in multiple companies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import is_active, zero_pad
from firmatlas.functions.text import empty_to_null, strip
from firmatlas.operators.graphs import connected_components, distances_from_roots
from firmatlas.operators.joins import join_company
from firmatlas.sources.registry import Registry
from firmatlas.sources.schemas import COMPANY_PARTNER, PERSON_PARTNER


def ownership_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the connected components of the undirected ownership graph, to target each as a group."""
    edges = get_ownership_edges(Registry(spark, source_dir).partners)
    return connected_components(edges).toDF("cnpj_basico", "group_id", "group_size")


def ultimate_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each owned company to its ultimate owners: ancestors that no other company owns.

    ``depth`` is the number of edges in the shortest ownership path. Companies in a cycle with no
    outside owner have no root and produce no rows.
    """
    distances = distances_from_roots(
        get_ownership_edges(Registry(spark, source_dir).partners)
    )
    return distances.select(
        F.col("node").alias("cnpj_basico"), F.col("root").alias("holder"), "depth"
    )


def partner_portfolios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count companies, active companies and states for people who are partners in several companies.

    Neither names nor masked tax IDs are unique, so a person is identified by both as a composite key.
    """
    registry = Registry(spark, source_dir)
    person_key = ["nome", "cnpj_cpf_socio"]
    individual_partners = (
        registry.partners.filter(F.col("identificador_socio") == PERSON_PARTNER)
        .dropna(subset=["nome_socio", "cnpj_cpf_socio"])
        .select(
            "cnpj_basico", F.lower(strip("nome_socio")).alias("nome"), "cnpj_cpf_socio"
        )
    )
    active_states = (
        registry.establishments.filter(is_active())
        .groupBy("cnpj_basico")
        .agg(F.collect_set(empty_to_null("uf")).alias("states"))
        .withColumn("states", F.sort_array("states"))
    )
    holdings = join_company(
        individual_partners, active_states, "left", keys_like=registry.partners
    ).distinct()
    per_state = holdings.select("*", F.posexplode_outer("states").alias("index", "uf"))
    is_first_company_row = F.coalesce("index", F.lit(0)) == 0
    portfolios = per_state.groupBy(*person_key).agg(
        F.count_if(is_first_company_row).alias("companies"),
        F.count_if(is_first_company_row & F.isnotnull("states")).alias(
            "active_companies"
        ),
        F.size(F.collect_set("uf")).cast("bigint").alias("states"),
    )
    return portfolios.filter(F.col("companies") >= 2)


def get_ownership_edges(partners: DataFrame) -> DataFrame:
    """Return company-to-company ownership edges (``owner``, ``owned``), excluding self-loops."""
    corporate_partners = partners.filter(
        (F.col("identificador_socio") == COMPANY_PARTNER)
        & (F.length("cnpj_cpf_socio") == 14)
    )
    edges = corporate_partners.select(
        F.substring("cnpj_cpf_socio", 1, 8).alias("owner"),
        zero_pad("cnpj_basico", 8).alias("owned"),
    )
    return edges.filter(F.col("owner") != F.col("owned"))
