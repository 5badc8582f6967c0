"""Quality scores from kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007). Each partition
computes partial sums of the normal equations, so training uses all labelled rows but solves only
one fixed-size system. Isotonic regression then maps ridge scores to the fraction of good documents
(Zadrozny and Elkan, 2002). It is fitted on leave-one-out scores to avoid in-sample bias.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    lists_to_matrix,
    distinct,
    matrix_to_lists,
    sums,
    make_text_udf,
)
from firmatlas.llm.frames import deduplicate_labels
from firmatlas.llm.words import shingles, tokenize_whitespace, count_remaining_words
from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import ScratchSpace

# Each byte class yields one statistic, based on its fraction of a text's bytes.
BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}
# Bin width and clipping range of the ridge score histogram.
SCORE_BIN, SCORE_RANGE = 0.002, (-1.0, 2.0)
ROWS_PER_BLOCK = 2048


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    Attributes:
        features: the number of random Fourier features.
        bandwidth: the kernel's standard deviation, in standard deviations of each statistic.
        ridge: the L2 penalty on the weights.
    """

    features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Random Fourier feature parameters, ridge ``weights`` and calibration breakpoints."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return random Fourier features, with a trailing column of ones for the intercept."""
        fourier = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([fourier, np.ones(len(fourier))])

    def scores(self, statistics: pa.Array) -> pa.Array:
        blocks = np.array_split(
            lists_to_matrix(statistics), 1 + len(statistics) // ROWS_PER_BLOCK
        )
        raw_scores = np.concatenate(
            [self.features(block) @ self.weights for block in blocks]
        )
        return pa.array(np.interp(raw_scores, self.ridge_scores, self.probabilities))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column computed from the full text, treating null text as empty."""
    return docs.withColumn(
        "statistics", make_text_udf(_compute_statistic_vectors, "array<float>")("text")
    )


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on the ``statistics`` of all rows that ``labels`` (doc_id, label) marks 0 or 1.

    Null ids and labels are dropped, conflicting labels resolve to 1, and duplicate rows count as
    separate examples. Without training examples, every text scores 0.5.
    """
    rows = stats_df.select("doc_id", "statistics")
    with ScratchSpace(stats_df.sparkSession) as scratch:
        examples = scratch.table(
            join_skewed(rows, deduplicate_labels(labels), "doc_id").drop("doc_id")
        )
        model = _init_model(examples, settings)
        gram, moments = _build_normal_equations(examples, model)
        inverse = np.linalg.inv(gram + settings.ridge * np.eye(len(gram)))
        model = replace(model, weights=inverse @ moments)
        scored = examples.mapInArrow(
            partial(_bin_leave_one_out_scores, model, inverse), "bin bigint, label int"
        )
        bins = scored.groupBy("bin").agg(F.sum("label"), F.count("*")).collect()
    if not bins:
        return model
    breakpoints, probabilities = fit_isotonic(sorted(bins))
    return replace(
        model, ridge_scores=breakpoints * SCORE_BIN, probabilities=probabilities
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the probability that a text is good, given its ``statistics``."""

    def score_batch(statistics: pa.Array) -> pa.Array:
        return model.scores(statistics)

    return stats_df.withColumn(
        "score", F.arrow_udf(score_batch, "double")("statistics")
    )


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute language-independent length, character class and repetition statistics."""
    words = tokenize_whitespace(texts)
    n_words = np.diff(words.bounds)
    n_bytes = np.diff(words.data_bounds)
    data = np.frombuffer(words.data, np.uint8)
    sizes = words.ends - words.starts

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return sums(values, words.bounds, np.float64) / np.maximum(n_words, 1)

    def compute_duplicate_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(bounds - distinct(hashes, bounds)[1]) / np.maximum(
            np.diff(bounds), 1
        )

    n_lines = sums(data == ord("\n"), words.data_bounds)
    mean_log_size = average_over_words(np.log(sizes))
    equals_next = (words.hashes == np.roll(words.hashes, -1)) & (
        count_remaining_words(words) > 1
    )
    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
            for text in texts
        ]
    )
    return {
        "words": np.log1p(n_words),
        "words_per_line": np.log1p(n_words / n_lines),
        "word_size": mean_log_size,
        "word_size_spread": np.sqrt(
            np.maximum(average_over_words(np.log(sizes) ** 2) - mean_log_size**2, 0)
        ),
        "short_words": average_over_words(sizes <= 3),
        "sentence_ends": np.sqrt(average_over_words(data[words.ends - 1] == ord("."))),
        "echoed_words": np.sqrt(average_over_words(equals_next)),
        "repeated_words": compute_duplicate_ratio(words.hashes, words.bounds),
        "repeated_phrases": compute_duplicate_ratio(*shingles(words, 4)),
    } | {
        name: np.sqrt(byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes)
        for name, byte_class in BYTE_CLASSES.items()
    }


def fit_isotonic(bins: Iterable[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators in sorted (bin, positives, total) rows.

    Returns the first and last bin of each pool, and the pool's positive rate at both.
    """
    pools = []
    for last, positives, total in bins:
        first = last
        while pools and pools[-1][2] * total >= positives * pools[-1][3]:
            first, _, prev_positives, prev_total = pools.pop()
            positives, total = positives + prev_positives, total + prev_total
        pools.append((first, last, positives, total))
    rates = {
        edge: positives / total for *edges, positives, total in pools for edge in edges
    }
    return np.array(list(rates), float), np.array(list(rates.values()))


def _compute_statistic_vectors(texts: pa.Array) -> pa.ListArray:
    return matrix_to_lists(
        np.column_stack(list(compute_text_statistics(texts).values())).astype(
            np.float32
        )
    )


def _init_model(examples: DataFrame, settings: QualitySettings) -> QualityModel:
    """Sample Fourier features scaled to each statistic's stddev, ignoring constant statistics."""
    values = examples.select(F.posexplode("statistics").alias("place", "value"))
    scales = np.zeros(len(compute_text_statistics(pa.array([""]))))
    for index, stddev in values.groupBy("place").agg(F.stddev_pop("value")).collect():
        scales[index] = 1 / (stddev * settings.bandwidth) if stddev > 1e-6 else 0
    rng = np.random.default_rng(settings.seed)
    return QualityModel(
        frequencies=rng.standard_normal((len(scales), settings.features))
        * scales[:, None],
        phases=rng.uniform(0, 2 * np.pi, settings.features),
        weights=np.zeros(settings.features + 1),
        ridge_scores=np.zeros(1),
        probabilities=np.full(1, 0.5),
    )


def _build_normal_equations(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y by aggregating per-partition sums in Spark, grouped by matrix row."""
    schema = "row bigint, sums array<double>"
    n_partitions = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(n_partitions).mapInArrow(
        partial(_compute_partition_sums, model), schema
    )
    rows = (
        partial_sums.groupBy("row")
        .applyInArrow(_merge_partition_sums, schema)
        .toArrow()
    )
    equations = np.zeros((len(model.weights), len(model.weights) + 1))
    if len(rows):
        equations[rows["row"].to_numpy()] = lists_to_matrix(rows["sums"])
    return equations[:, :-1], equations[:, -1]


def _iter_feature_blocks(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            block = batch.slice(start, ROWS_PER_BLOCK)
            yield model.features(lists_to_matrix(block["statistics"])), block[
                "label"
            ].to_numpy()


def _compute_partition_sums(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    equations = np.zeros((len(model.weights), len(model.weights) + 1))
    for features, labels in _iter_feature_blocks(model, batches):
        equations += features.T @ np.column_stack([features, labels])
    yield pa.record_batch(
        {"row": np.arange(len(equations)), "sums": matrix_to_lists(equations)}
    )


def _merge_partition_sums(parts: pa.Table) -> pa.Table:
    total = lists_to_matrix(parts["sums"]).sum(axis=0, keepdims=True)
    return pa.table({"row": parts["row"][:1], "sums": matrix_to_lists(total)})


def _bin_leave_one_out_scores(
    model: QualityModel, inverse: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each example's binned leave-one-out score and its label."""
    for features, labels in _iter_feature_blocks(model, batches):
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        scores = (features @ model.weights - leverage * labels) / (1 - leverage)
        bins = np.rint(np.clip(scores, *SCORE_RANGE) / SCORE_BIN).astype(np.int64)
        yield pa.record_batch({"bin": bins, "label": labels})
