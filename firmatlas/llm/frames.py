"""DataFrame helpers shared by the operators in this package."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcasting this many ids takes a few tens of megabytes.
MOST_BROADCAST_IDS = 1_000_000


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name.

    The struct is wrapped in ``explode`` so that a downstream filter does not recompute it.
    """
    temp_col = temp_column_name()
    exploded_df = rows.withColumn(temp_col, F.explode(F.array(struct)))
    field_names = exploded_df.schema[temp_col].dataType.names
    return exploded_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialized table if it is small enough, to avoid shuffling text."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def sample_by_hash(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of the unique ``key``, in hash order.

    A prefilter drops nearly all other rows within their partitions, keeping the final merge small.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / float(1 << 53)
    candidates_df = rows.filter(normalized_hash * rows.count() < 2 * max_rows + 100)
    return candidates_df.orderBy(normalized_hash, key).limit(max_rows)


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    binary_df = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
    )
    return binary_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def row_hash() -> Column:
    """Hash the id and text to distinguish rows with null or duplicate ids."""
    return F.xxhash64("doc_id", "text")
