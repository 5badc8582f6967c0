"""Lookalike scoring: find companies outside a prospect list that resemble its customers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmatlas.functions.codes import is_active
from firmatlas.functions.lookups import value_at
from firmatlas.models.traits import (
    log2_bucket,
    build_company_features,
    build_establishment_features,
)
from firmatlas.operators.forms import match_audiences, prepare_prospect_forms
from firmatlas.operators.joins import join_skewed
from firmatlas.plans import presets
from firmatlas.plans.serving import count_partners, get_tax_regime_flags
from firmatlas.sources.registry import Registry
from firmatlas.workspace import materialize

TRAITS = (
    "division",
    "state",
    "size",
    "legal_form",
    "capital_band",
    "age_band",
    "branches_band",
    "partners_band",
    "in_simples",
)
UNKNOWN = -1

# Pseudo-count of companies at the list's average win rate, added to each feature value so that
# small samples do not produce extreme weights.
SMOOTHING = 10


def lookalike_prospects(
    spark: SparkSession,
    source_dir: str,
    customers_path: str,
    traits: Sequence[str] = TRAITS,
) -> DataFrame:
    """Score lookalikes for every saved prospect list, given a Parquet table of customer IDs."""
    return score_lookalikes(
        Registry(spark, source_dir), spark.read.parquet(customers_path), traits
    )


def score_lookalikes(
    registry: Registry,
    customers: DataFrame,
    traits: Sequence[str] = TRAITS,
    as_of: date = presets.SNAPSHOT_DATE,
) -> DataFrame:
    """For each saved list with customers, score every company outside it by similarity to them.

    ``customers`` identifies converted companies by ``cnpj_basico``. Within a list, each feature
    value is weighted by its log lift (its win rate relative to the list's), so features held
    constant by the list's filters have zero weight. ``score`` sums a company's weights for ranking,
    and ``reason`` names the feature with the largest weight. ``is_active`` and ``is_customer``
    help select companies to contact. To avoid target leakage, exclude from ``traits`` any feature
    used to define the customers.
    """
    if not traits or not set(traits) <= set(TRAITS):
        raise ValueError(f"Choose traits among {', '.join(TRAITS)}")
    companies = materialize(_build_company_features(registry, customers, as_of))
    # Replicate each model per division to turn the cross join into an equi-join that can be salted.
    divisions = companies.agg(F.collect_set("division")).scalar()
    models_df = _fit_list_models(companies, traits).withColumn("division", divisions)
    models_df = materialize(models_df.withColumn("division", F.explode("division")))
    candidates_df = join_skewed(companies, models_df, "division", salt_by="cnpj_basico")

    weights = [
        F.coalesce(F.col(f"{name}_weights")[F.col(name)], F.lit(0.0)) for name in traits
    ]
    top_feature_index = (
        F.array_position(F.array(*weights), F.array_max(F.array(*weights))) - 1
    )
    return candidates_df.filter(
        ~F.array_contains("listed_in", F.col("filter_id"))
    ).select(
        "filter_id",
        "cnpj_basico",
        sum(weights).alias("score"),
        value_at(traits, top_feature_index).alias("reason"),
        "is_active",
        "is_customer",
    )


def _build_company_features(
    registry: Registry, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return each company's features, list memberships, and active and customer flags."""
    forms = prepare_prospect_forms(registry.saved_forms)
    matches_df = match_audiences(forms, registry.companies, registry.establishments)
    lists_df = matches_df.groupBy("cnpj_basico").agg(
        F.collect_set("filter_id").alias("listed_in")
    )
    customer_flags_df = (
        customers.select("cnpj_basico").distinct().withColumn("won", F.lit(True))
    )

    any_active = F.bool_or(is_active()).alias("any_active")
    branches = build_establishment_features(registry.establishments, as_of, any_active)
    companies = (
        build_company_features(registry.companies)
        .join(branches, "cnpj_basico", "left")
        .join(count_partners(registry.partners), "cnpj_basico", "left")
        .join(get_tax_regime_flags(registry.tax_regimes), "cnpj_basico", "left")
        .join(lists_df, "cnpj_basico", "left")
        .join(customer_flags_df, "cnpj_basico", "left")
        .withColumn("partners_band", log2_bucket("partners"))
    )
    return companies.select(
        "cnpj_basico",
        *(F.col(name).cast("int") for name in TRAITS),
        F.coalesce("listed_in", F.array()).alias("listed_in"),
        F.col("any_active").eqNullSafe(True).alias("is_active"),
        F.isnotnull("won").alias("is_customer"),
    ).fillna(UNKNOWN, list(TRAITS))


def _fit_list_models(companies: DataFrame, traits: Sequence[str]) -> DataFrame:
    """Return one row per list with at least one customer, holding a weight map for each feature.

    Feature values are small integers, which bounds the size of the maps.
    """
    counts_df = (
        companies.withColumn("filter_id", F.explode("listed_in"))
        .select(
            "filter_id",
            "is_customer",
            F.posexplode(F.array(*traits)).alias("trait", "value"),
        )
        .groupBy("filter_id", "trait", "value")
        .agg(F.count("*").alias("listed"), F.count_if("is_customer").alias("won"))
    )
    list_window = Window.partitionBy("filter_id")
    win_rate = F.sum("won").over(list_window) / F.sum("listed").over(list_window)
    lift = (F.try_divide("won", win_rate) + SMOOTHING) / (F.col("listed") + SMOOTHING)
    weights_df = counts_df.withColumn("weight", F.log(lift)).dropna(subset="weight")

    entries = (
        F.when(F.col("trait") == i, F.struct("value", "weight"))
        for i in range(len(traits))
    )
    weight_maps = (F.map_from_entries(F.collect_list(entry)) for entry in entries)
    models_df = weights_df.groupBy("filter_id").agg(*weight_maps)
    return models_df.toDF("filter_id", *(f"{name}_weights" for name in traits))
