"""Approximate metrics that merge fixed-size sketches instead of shuffling rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import division, is_active
from firmatlas.functions.parsing import parse_amount
from firmatlas.sources.registry import Registry

# 2 ** 13 registers give distinct counts a standard error of 1.2%.
DISTINCT_SKETCH_BITS = 13
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)


def approx_companies_per_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct active companies per state and division, per state, and overall.

    Rollups merge the segments' HyperLogLog sketches, so a company in several segments counts once.
    """
    active = Registry(spark, source_dir).establishments.filter(
        is_active() & (F.col("uf") != "") & F.isnotnull("cnae_fiscal_principal")
    )
    segments = active.groupBy("uf", division().alias("division")).agg(
        F.count("*").alias("total"),
        F.hll_sketch_agg(F.xxhash64("cnpj_basico"), DISTINCT_SKETCH_BITS).alias(
            "sketch"
        ),
    )
    return segments.rollup("uf", "division").agg(
        F.sum("total").alias("total"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("companies"),
    )


def approx_capital_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate five percentiles of share capital per company size, without interpolation."""
    companies = Registry(spark, source_dir).companies
    amounts = companies.select(
        "porte_empresa", parse_amount("capital_social").alias("capital")
    )
    fractions = [percentile / 100 for percentile in PERCENTILES]
    by_size = amounts.groupBy("porte_empresa").agg(
        F.count("capital").alias("known"),
        F.lit(list(PERCENTILES)).alias("percentile"),
        F.percentile_approx("capital", fractions, QUANTILE_ACCURACY).alias("capital"),
    )
    exploded = by_size.select(
        "porte_empresa", "known", F.inline(F.arrays_zip("percentile", "capital"))
    )
    return exploded.select("porte_empresa", "percentile", "known", "capital")
