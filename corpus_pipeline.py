"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage consumes the full output of the previous one. All but the last return the document
schema. Null text is treated as an empty string, and empty input produces an empty result.
Near-duplicate removal also deduplicates rows by id. Extra columns are dropped.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.functions.text import has_text
from firmatlas.llm.batches import limit_arrow_batch_size
from firmatlas.llm.bpe import Vocabulary, encode
from firmatlas.llm.jobs import TOXIC_FROM
from firmatlas.llm.lines import drop_repeated_lines
from firmatlas.llm.minhash import drop_near_duplicates
from firmatlas.llm.mixing import mix_documents, with_tokens_and_topic
from firmatlas.llm.tables import read_documents, read_labels
from firmatlas.llm.toxicity import drop_toxic, fit_toxicity
from firmatlas.workspace import ScratchSpace, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_batch_size_limit(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        limit_arrow_batch_size(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_batch_size_limit
def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model, TOXIC_FROM).select(*DOCUMENT_COLUMNS)


@_with_batch_size_limit
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents this leaves blank."""
    cleaned = drop_repeated_lines(docs).filter(
        (F.col("n_dropped") == 0) | has_text("text")
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


@_with_batch_size_limit
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


@_with_batch_size_limit
def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to approximate the target source, language and topic proportions."""
    return (
        mix_documents(with_tokens_and_topic(docs))
        .filter("sampled")
        .select(*DOCUMENT_COLUMNS)
    )


@_with_batch_size_limit
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded bytes."""
    encoded = encode(docs, Vocabulary.load(), round_trip=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", draw_mixture),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        docs = scratch.table(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
        for stage in middle_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
