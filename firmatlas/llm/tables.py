"""Readers for the corpus tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.batches import limit_arrow_batch_size


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; cap the Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the embeddings table (``vec_id``, ``embedding``)."""
    return spark.read.parquet(f"{source_dir}/embeddings.parquet")


def read_labels(spark: SparkSession, source_dir: str, label_col: str) -> DataFrame:
    """Read each labelled ``doc_id``, with the ``quality`` or ``toxic`` column as its ``label``."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_col).alias("label"))
