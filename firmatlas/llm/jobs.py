"""Jobs that run each operator on the full tables in a directory, with production settings.

Jobs that train a model hold out one fold of the documents, assigned by the CRC-32 of their ids, to
measure performance on unseen text. Rows with a null id belong to no fold: they are excluded from
training, and ``held_out`` is null. An empty input table produces an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.bpe import Vocabulary, encode
from firmatlas.llm.embeddings import find_near_duplicate_vectors
from firmatlas.llm.fingerprints import find_edited_copies
from firmatlas.llm.licenses import scan_licenses
from firmatlas.llm.lines import drop_repeated_lines
from firmatlas.llm.minhash import find_near_duplicates
from firmatlas.llm.mixing import mix_documents, with_tokens_and_topic
from firmatlas.llm.quality import fit_quality, score_quality, with_statistics
from firmatlas.llm.suffix_tree import fit_language_model, score_texts
from firmatlas.llm.tables import read_documents, read_embeddings, read_labels
from firmatlas.llm.toxicity import fit_toxicity, score_toxicity
from firmatlas.workspace import materialize

TOXIC_FROM = 0.5
GOOD_FROM = 0.7

# DuckDB SQL equivalent of ``line_digests``.
LINE_DIGESTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc) OVER (PARTITION BY key) >= 10 AS goes FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc, doc_id
"""


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    annotated_df = with_tokens_and_topic(read_documents(spark, source_dir))
    return mix_documents(
        materialize(
            annotated_df.select("doc_id", "source", "lang", "topic", "n_tokens")
        )
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxicity model on the labels from four of five folds and score every document."""
    docs = read_documents(spark, source_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        docs, read_labels(spark, source_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, TOXIC_FROM)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their five-word shingles."""
    return find_near_duplicates(read_documents(spark, source_dir))


def license_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licenses detected in each document, with their match offsets."""
    return scan_licenses(read_documents(spark, source_dir)).select(
        "doc_id", "licenses", "matches"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on the labels from three of four folds and score every document."""
    docs = read_documents(spark, source_dir)
    held_out = _in_fold(2, of=4)
    features_df = materialize(with_statistics(docs).select("doc_id", "statistics"))
    model = fit_quality(
        features_df, read_labels(spark, source_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(features_df, model), held_out, GOOD_FROM)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on four of five folds."""
    docs = read_documents(spark, source_dir)
    held_out = _in_fold(1, of=5)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(read_embeddings(spark, source_dir))


def edited_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents whose edit distance is at most 20% of the shorter one's length."""
    return find_edited_copies(read_documents(spark, source_dir))


def token_digests(
    spark: SparkSession, source_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and bytes."""
    docs = read_documents(spark, source_dir)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode(docs, Vocabulary.load(ranks_file), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return the SHA-256 of the remaining text."""
    cleaned_df = drop_repeated_lines(read_documents(spark, source_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out, "score", predicted)
