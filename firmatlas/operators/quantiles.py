"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import materialize

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def aggregate_with_median(
    rows: DataFrame, groups: Sequence[str], value: str, *extra_aggs: Column
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` and any ``extra_aggs`` for each group.

    Spark's built-in median collects a whole group in one task. Here a first pass uses approximate
    percentiles to find bounds guaranteed to contain the median. A second pass clamps values to
    those bounds, which preserves the median and leaves only a few distinct values to sort.
    """
    margin = 2 / SKETCH_ACCURACY
    bounds = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY)
    # Wrap the grouping columns in a struct to make the join null-safe.
    group_key = F.struct(*groups).alias("_group")
    summary = materialize(
        rows.groupBy(*groups).agg(group_key, bounds.alias("_bounds"), *extra_aggs)
    )

    group_bounds = summary.select("_group", "_bounds")
    with_bounds = join_skewed(
        rows.select(group_key, value), group_bounds, "_group", salt_by=value
    )
    clamped = F.greatest(F.col("_bounds")[0], F.least(F.col("_bounds")[1], value))
    counts = with_bounds.groupBy("_group", clamped.alias("_value")).agg(
        F.count(value).alias("_rows")
    )

    window = Window.partitionBy("_group")
    cumulative = counts.select(
        "*",
        F.sum("_rows").over(window.orderBy("_value")).alias("_up_to"),
        F.sum("_rows").over(window).alias("_all"),
    )
    lower = F.min(F.when(F.col("_up_to") * 2 >= F.col("_all"), F.col("_value")))
    upper = F.min(F.when(F.col("_up_to") * 2 > F.col("_all"), F.col("_value")))
    medians = cumulative.groupBy("_group").agg(((lower + upper) / 2).alias("median"))
    return summary.join(medians, "_group").drop("_group", "_bounds")
