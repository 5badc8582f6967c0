"""Categorical features for model training, one row per company.

Numeric values are bucketed, so many companies share the same features and can be aggregated into
one weighted training row. Codes are converted to integers, which Spark aggregates without sorting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.codes import division
from firmatlas.functions.contacts import shows_email, shows_phone
from firmatlas.functions.lookups import index_of
from firmatlas.functions.parsing import parse_amount, parse_date
from firmatlas.functions.text import Text
from firmatlas.sources.schemas import REPORTED_SIZES, STATES

DAYS_PER_QUARTER = 365.25 / 4


def log2_bucket(column: Text) -> Column:
    """Bucket a numeric column on a log2 scale. Zero and negative values map to bucket 0."""
    bucket = F.rint(F.log2(F.greatest(column, F.lit(0)) + 1))
    return F.when(F.isnotnull(column), bucket.try_cast("int"))


def held_out() -> Column:
    """Flag the 20% of companies held out from training for model evaluation."""
    return F.right("cnpj_basico", F.lit(1)).isin("0", "1")


def build_company_features(companies: DataFrame) -> DataFrame:
    """Return each company's ``legal_form``, ``manager_role``, ``capital_band`` and ``size``.

    ``size`` is an index into ``REPORTED_SIZES``, or null if the company reports no size.
    """
    parsed_df = companies.select(
        "cnpj_basico",
        index_of(REPORTED_SIZES, "porte_empresa").alias("size"),
        F.col("natureza_juridica").try_cast("smallint").alias("legal_form"),
        F.col("qualificacao_responsavel").try_cast("smallint").alias("manager_role"),
        parse_amount("capital_social").alias("capital"),
    )
    return parsed_df.groupBy("cnpj_basico").agg(
        *(F.min(name).alias(name) for name in ("size", "legal_form", "manager_role")),
        log2_bucket(F.max("capital")).alias("capital_band"),
    )


def build_establishment_features(
    establishments: DataFrame, as_of: date, *extra_aggs: Column
) -> DataFrame:
    """Aggregate establishments into per-company features, including any ``extra_aggs``."""
    enriched_df = establishments.select(
        "*",
        F.date_diff(F.lit(as_of), parse_date("data_inicio_atividade")).alias(
            "age_in_days"
        ),
        shows_email().alias("has_email"),
        shows_phone().alias("has_phone"),
    )
    return enriched_df.groupBy("cnpj_basico").agg(
        F.min(division().try_cast("int")).alias("division"),
        F.min(index_of(STATES, "uf")).alias("state"),
        log2_bucket(F.max("age_in_days") / DAYS_PER_QUARTER).alias("age_band"),
        log2_bucket(F.count("*")).alias("branches_band"),
        F.bool_or("has_email").alias("has_email"),
        F.bool_or("has_phone").alias("has_phone"),
        *extra_aggs,
    )
