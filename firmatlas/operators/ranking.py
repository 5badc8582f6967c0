"""Top-N rows, globally or per group, without sorting a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmatlas.session import get_shuffle_partitions
from firmatlas.sizing import fits_broadcast, sample_for_planning, estimate_task_count

# Per-task top-N results are merged in a single task only if their total cannot exceed this.
MOST_MERGED_ROWS = 5_000_000
# Number of shards per group whose top rows are merged into one shard of the next stage.
FAN_IN = 16
# A cutoff is estimated from this many sampled keys and keeps at most about 1 / LEAST_PARTS of rows.
SAMPLED_KEYS = 64
LEAST_PARTS = 4

# The largest per-group limit that Spark pushes down to each task before the shuffle.
_EARLY_CUT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Session config that enables this pushdown for any limit.
EARLY_CUTS = {_EARLY_CUT_SETTING: str(2**31 - 1)}


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort keys that order raw strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def with_position(
    rows: DataFrame, order: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position``. Use only on rows already bounded by a limit or aggregation."""
    window = Window.partitionBy(*per).orderBy(*order)
    return rows.withColumn("position", F.row_number().over(window))


def top_n_rows(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with ``position``. Each task emits only its local top N."""
    if limit * estimate_task_count(rows) > MOST_MERGED_ROWS:
        return top_n_in_stages(rows, [], order, F.lit(limit))
    return with_position(rows.orderBy(*order).limit(limit), order)


def estimate_key_cutoff(rows: DataFrame, key: Column, wanted: int) -> str | None:
    """Estimate the value of ``key`` at row number ``wanted`` in ascending order.

    The cutoff comes from a sample, so the caller needs a fallback in case it selects too few rows.
    Returns None if the input is too small to justify a second pass.
    """
    if fits_broadcast(rows) or wanted < 1:
        return None
    sample = sample_for_planning(rows.select(key.alias("key")), SAMPLED_KEYS / wanted)
    lowest_keys = sample.orderBy("key").take(SAMPLED_KEYS * LEAST_PARTS)
    return (
        lowest_keys[SAMPLED_KEYS].key
        if len(lowest_keys) == SAMPLED_KEYS * LEAST_PARTS
        else None
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    For small limits, each task emits only its local top N per group. Large limits would still
    overload the group's final task, so those results are merged in stages.
    """
    if limit > int(rows.sparkSession.conf.get(_EARLY_CUT_SETTING)):
        return top_n_in_stages(rows, groups, order, F.lit(limit))
    return with_position(rows, order, groups).filter(F.col("position") <= limit)


def top_n_in_stages(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    limit: Column,
    max_limit: int | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with ``position``; limits may vary by group.

    Each group starts with as many shards as there are shuffle partitions. Every shard keeps its top
    rows and shards are merged until one remains, so after the first stage no task sees more than
    ``FAN_IN`` times the limit per group. Spark can only push a constant limit below the first
    shuffle, so pass ``max_limit`` when the limits vary.
    """
    within_limit = F.col("position") <= limit
    if max_limit is not None:
        within_limit &= F.col("position") <= max_limit
    num_shards = (
        1 if fits_broadcast(rows) else get_shuffle_partitions(rows.sparkSession)
    )
    rows = rows.withColumn("_shard", F.spark_partition_id())
    while num_shards > 1:
        rows = rows.withColumn("_shard", F.col("_shard") % num_shards)
        rows = (
            with_position(rows, order, [*groups, "_shard"])
            .filter(within_limit)
            .drop("position")
        )
        num_shards = math.ceil(num_shards / FAN_IN)
    return with_position(rows.drop("_shard"), order, groups).filter(within_limit)
