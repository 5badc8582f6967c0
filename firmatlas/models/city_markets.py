"""Market segmentation of cities by the activity distribution of their active establishments."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import division, is_active, city_code_or_null
from firmatlas.operators.joins import filter_known_codes
from firmatlas.session import run_concurrently
from firmatlas.sources.registry import Registry
from firmatlas.workspace import materialize

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
STARTS = 3
MOST_ITERATIONS = 50


def city_market_clusters(
    spark: SparkSession,
    source_dir: str,
    clusters: int = 6,
    least_establishments: int = 10,
) -> DataFrame:
    """Cluster cities by activity distribution to find similar markets for a campaign.

    The features are a city's share of active establishments in each division, so large and small
    cities are weighted equally. Cities with fewer than ``least_establishments`` are excluded
    because their shares are unreliable.
    """
    shares_df = _compute_activity_shares(Registry(spark, source_dir))
    cities = materialize(shares_df.filter(F.col("total") >= least_establishments))
    if cities.isEmpty():
        return cities.select("municipio_codigo", "total", F.lit(0).alias("cluster"))
    cities = cities.withColumn("features", array_to_vector("mix"))
    estimators = [
        KMeans(k=clusters, seed=seed, maxIter=MOST_ITERATIONS, predictionCol="cluster")
        for seed in range(STARTS)
    ]
    models = run_concurrently(
        spark, *(partial(estimator.fit, cities) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(cities).select("municipio_codigo", "total", "cluster")


def _compute_activity_shares(registry: Registry) -> DataFrame:
    """Return each city's ``total`` and ``mix``, with one share per division in the lookup table."""
    division_rows = registry.activities.select(division("codigo")).distinct().collect()
    divisions = F.lit(sorted(code for (code,) in division_rows)).cast("array<string>")
    active_df = registry.establishments.filter(
        is_active() & city_code_or_null().isNotNull()
    )
    counts_df = (
        filter_known_codes(active_df, "cnae_fiscal_principal", registry.activities)
        .groupBy(
            city_code_or_null().alias("municipio_codigo"), division().alias("division")
        )
        .count()
    )
    cities = counts_df.groupBy("municipio_codigo").agg(
        F.sum("count").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("division", "count"))).alias(
            "counts"
        ),
    )
    shares = F.transform(
        divisions,
        lambda code: F.zeroifnull(F.try_element_at("counts", code)) / F.col("total"),
    )
    return cities.select("municipio_codigo", "total", shares.alias("mix"))
