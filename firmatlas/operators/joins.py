"""Skew-aware joins for data where one company, city or activity can hold a third of the rows.

Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a shuffle.
Most joins here have an aggregated side, so hot keys are salted explicitly. No broadcast hints are
used: Spark broadcasts a side only if it is within the size threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.functions.text import as_column
from firmatlas.session import get_shuffle_partitions
from firmatlas.sizing import (
    fits_broadcast,
    estimate_input_bytes,
    sample_for_planning,
    scan_position,
)

# Sampling only determines the number of salts per key. The join still processes every row.
SAMPLE_FRACTION = 0.01
# Keys with fewer sampled rows are treated as noise.
LEAST_SAMPLED_ROWS = 10
# Any remaining key holds under 1/256 of the rows and is left to AQE.
MOST_HOT_KEYS = 256
# Salted keys hash to arbitrary partitions, so each must be much smaller than a partition.
SALTS_PER_PARTITION = 32

_SALT = "_salt"


@dataclass(frozen=True)
class _KeySample:
    """Cache key for a sample of join keys, compared by plan hash and input size."""

    keys: DataFrame = field(compare=False)
    plan_hash: int
    size: int


def join_skewed(
    facts: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    salt_by: Column | str | None = None,
) -> DataFrame:
    """Join on shared column names, handling key skew in ``facts``.

    Unless a side can be broadcast, each hot key gets salts in proportion to its share, and its rows
    in ``other`` are replicated once per salt. Salts are derived deterministically from the input
    partition and ``salt_by``, so a retried task sends every row to the same shuffle partition.

    Args:
        facts, other: the two sides of the join. Apply filters before calling.
        how: inner, left, left_semi or left_anti.
        keys_like: DataFrame to sample for hot keys if ``facts`` is expensive to compute.
        salt_by: column of ``facts`` that varies within a key, to also split an input partition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = facts if keys_like is None else keys_like
    can_broadcast = fits_broadcast(other) or fits_broadcast(sample_source)
    num_salts = None if can_broadcast else _salts_per_key(sample_source, keys)
    if num_salts is None:
        return facts.join(other, keys, how)
    salt_hash = F.hash(F.spark_partition_id(), F.lit(0) if salt_by is None else salt_by)
    salted = facts.withColumn(_SALT, F.pmod(salt_hash, num_salts))
    replicated = other.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def join_both_skewed(
    left: DataFrame, right: DataFrame, key: str, salt_by: tuple[str, str]
) -> DataFrame:
    """Inner join on a key that may be skewed on either side. ``salt_by`` names a column of each.

    A key that is hot on both sides is spread over the cross product of their salts.
    """
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, key)
    sides, salt_columns = [left, right], []
    for i, num_salts in enumerate([_salts_per_key(side, [key]) for side in sides]):
        if num_salts is not None:
            name = f"{_SALT}_{i}"
            all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
            sides[i] = sides[i].withColumn(name, F.pmod(F.hash(salt_by[i]), num_salts))
            sides[1 - i] = sides[1 - i].withColumn(name, all_salts)
            salt_columns.append(name)
    return sides[0].join(sides[1], [key, *salt_columns]).drop(*salt_columns)


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``wanted`` ahead of a join, if it is cheap to do so.

    If ``wanted`` can be broadcast, a semi-join filters a large table during its scan, before any
    aggregation or shuffle. Otherwise ``rows`` is returned unchanged.
    """
    if fits_broadcast(wanted) and not fits_broadcast(rows):
        return rows.join(wanted.select(key), key, "left_semi")
    return rows


def join_company(
    scan_df: DataFrame,
    companies: DataFrame,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to facts about their company. The rows must come straight from a file scan."""
    return join_skewed(
        scan_df, companies, "cnpj_basico", how, keys_like, scan_position()
    )


def company_versions(companies: DataFrame, *attributes: Column | str) -> DataFrame:
    """Return each company's ``attributes``, with ``copies`` counting the source rows represented.

    Collapsing duplicates costs an extra shuffle, so it is skipped for a large table unless a
    company has enough duplicates to skew the join.
    """
    if fits_broadcast(companies) or estimate_hot_key_shares(companies, ["cnpj_basico"]):
        return companies.groupBy("cnpj_basico", *attributes).agg(
            F.count("*").alias("copies")
        )
    return companies.select(
        "cnpj_basico", *attributes, F.lit(1).cast("bigint").alias("copies")
    )


def with_description(
    facts: DataFrame, code: Column | str, lookup: DataFrame, name: str
) -> DataFrame:
    """Add the code's description as column ``name``, preserving the row count.

    Lookup tables contain duplicate codes, so the minimum description is used.
    """
    labels = lookup.groupBy(F.col("codigo").alias("_code")).agg(
        F.min("descricao").alias(name)
    )
    with_code = facts.withColumn("_code", as_column(code))
    return join_skewed(with_code, labels, "_code", "left").drop("_code")


def filter_known_codes(facts: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Return the rows whose code exists in the lookup table."""
    return join_skewed(
        facts, lookup.select(F.col("codigo").alias(column)), column, "left_semi"
    )


def estimate_hot_key_shares(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Estimate the row share of the most frequent keys, indexed by their ``xxhash64``.

    Results are cached, so a table is sampled only once across joins.
    """
    sample = sample_for_planning(rows.select(*keys), SAMPLE_FRACTION)
    return _compute_key_shares(
        _KeySample(sample, sample.semanticHash(), estimate_input_bytes(sample))
    )


@lru_cache(maxsize=64)
def _compute_key_shares(sample: _KeySample) -> dict[int, float]:
    hashed = sample.keys.select(F.xxhash64(*sample.keys.columns).alias("key"))
    counts = hashed.rollup("key").count()
    frequent = counts.filter(F.col("count") >= LEAST_SAMPLED_ROWS)
    top_counts = dict(frequent.orderBy(F.desc("count"), "key").take(MOST_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    return {key: count / total for key, count in top_counts.items()}


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count for each row's key, or None if no key needs salting."""
    total_salts = get_shuffle_partitions(rows.sparkSession) * SALTS_PER_PARTITION
    entries = []
    for key, share in estimate_hot_key_shares(rows, keys).items():
        if share * total_salts > 1:
            entries += [
                F.lit(key).cast("bigint"),
                F.lit(math.ceil(share * total_salts)),
            ]
    if not entries:
        return None
    return F.coalesce(
        F.try_element_at(F.create_map(*entries), F.xxhash64(*keys)), F.lit(1)
    )
