"""Reproducible, exact-size random sampling of groups that are too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.operators.ranking import with_position
from firmatlas.workspace import materialize

# Sampling sorts only one of a group's 2 ** SAMPLE_HASH_BITS equal-width hash buckets.
SAMPLE_HASH_BITS = 12


def sample_stratified(
    rows: DataFrame, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's ``n`` distinct rows.

    The rows with the lowest seeded hashes are selected, so the sample does not depend on row order.
    Counts per hash bucket determine which buckets are included in full; only the boundary bucket
    that reaches the sample size is sorted. The result includes the stratum's distinct row count
    as ``candidates``.
    """
    row_hash = F.xxhash64(F.lit(seed), *rows.columns)
    distinct = rows.distinct().withColumn(
        "_slice", F.shiftright(row_hash, 64 - SAMPLE_HASH_BITS)
    )
    population = materialize(distinct)

    window = Window.partitionBy(stratum)
    stratum_size = F.sum("count").over(window)
    sample_size = F.call_function("div", stratum_size + (one_in - 1), F.lit(one_in))
    offset = F.sum("count").over(window.orderBy("_slice")) - F.col("count")
    buckets = population.groupBy(stratum, "_slice").count()
    buckets = buckets.withColumns(
        {"candidates": stratum_size, "_places": sample_size - offset}
    )

    eligible = population.join(
        buckets.filter(F.col("_places") > 0), [stratum, "_slice"]
    )
    full_bucket_rows = eligible.filter(F.col("_places") >= F.col("count"))
    boundary_rows = eligible.filter(F.col("_places") < F.col("count"))
    ranked = with_position(
        boundary_rows, [row_hash, *rows.columns], per=[stratum, "_slice"]
    )
    boundary_sample = ranked.filter(F.col("position") <= F.col("_places")).drop(
        "position"
    )
    return full_bucket_rows.union(boundary_sample).select(*rows.columns, "candidates")
