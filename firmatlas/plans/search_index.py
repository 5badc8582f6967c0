"""A materialized join of establishments and companies, for repeated searches between loads.

A regular search reads and joins both large tables; the index does this once, at build time. It is
partitioned by activity division and sorted by activity, so a query for a few activities scans only
a small fraction of it, and no query needs a join.

A marker file records a hash of the source files' names, sizes and modification times. Each search
lists those files again and rebuilds the index if they have changed.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.codes import activity_sort_key, division
from firmatlas.functions.text import Text
from firmatlas.operators.filters import Filters, extract_codes
from firmatlas.operators.matching import join_matching_pairs
from firmatlas.operators.ranking import ascending, top_n_rows
from firmatlas.plans import presets
from firmatlas.plans.search import RESULT_COLUMNS, RESULT_ORDER
from firmatlas.sources.exports import write_table
from firmatlas.sources.registry import Registry, table_path
from firmatlas.sources.schemas import string_schema
from firmatlas.workspace import (
    exists,
    get_persistent_folder,
    write_marker_file,
    qualify_path,
)

INDEX_NAME = "search_index"
INDEX_SCHEMA = string_schema(*RESULT_ORDER).add("division", "integer")
# Partition value for rows whose activity code is missing or non-numeric.
NO_DIVISION = -1


def build_search_index(
    spark: SparkSession, source_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Build the search index ahead of the next search, overwriting any existing index."""
    registry = Registry(spark, source_dir)
    path = _index_path(registry, index_dir)
    marker_name = _get_source_marker_name(registry)
    joined = join_matching_pairs(registry.companies, registry.establishments, Filters())
    rows = joined.select(
        *RESULT_ORDER,
        _activity_partition_key("cnae_fiscal_principal").alias("division"),
    )
    # Unlike repartition, rebalance splits a division that is too large for one task.
    sorted_rows = rows.hint("rebalance", "division").sortWithinPartitions(
        "division", activity_sort_key()
    )
    index = write_table(sorted_rows, path, partition_by=["division"])
    write_marker_file(spark, f"{path}/{marker_name}")
    return index


def indexed_search(
    spark: SparkSession,
    source_dir: str,
    filters: Filters = presets.SMALL_IN_SOUTHEAST,
    index_dir: str | None = None,
) -> DataFrame:
    """Return ``company_search`` results from the index, building it first if missing or stale."""
    registry = Registry(spark, source_dir)
    path = _index_path(registry, index_dir)
    if not exists(spark, f"{path}/{_get_source_marker_name(registry)}"):
        build_search_index(spark, source_dir, index_dir)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    rows = index.filter(filters.on_establishments() & filters.on_companies())
    if filters.activities:
        partitions = [
            _activity_partition_key(F.lit(code))
            for code in extract_codes(filters.activities)
        ]
        rows = rows.filter(F.col("division").isin(partitions))
    if filters.limit:
        rows = top_n_rows(rows, ascending(RESULT_ORDER), filters.limit)
    return rows.select(*RESULT_COLUMNS)


def _index_path(registry: Registry, index_dir: str | None) -> str:
    """Return the index path, defaulting to a persistent per-registry folder in shared storage."""
    if index_dir is None:
        source_path = qualify_path(registry.spark, registry.folder)
        index_dir = get_persistent_folder(
            registry.spark, f"search-index-{_digest(source_path)}"
        )
    return table_path(index_dir, INDEX_NAME)


def _get_source_marker_name(registry: Registry) -> str:
    files = registry.data_files("empresas") + registry.data_files("estabelecimentos")
    return f"_built_from_{_digest([tuple(file) for file in files])}"


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:32]


def _activity_partition_key(activity: Text) -> Column:
    return F.coalesce(division(activity).try_cast("int"), F.lit(NO_DIVISION))
