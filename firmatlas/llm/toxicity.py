"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Training runs FTRL-proximal (McMahan et al., 2013) in parallel on shards of the labelled texts.
Spark averages their weights, and each shard then continues training from the average (iterative
parameter mixing; McDonald, Hall and Mann, 2010). The L1 penalty keeps the weights sparse, and they
are serialized with the scoring UDF, so scoring is one pass over the texts without a shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    distinct,
    split_batches,
    sums,
    make_text_udf,
    whole_text,
)
from firmatlas.llm.frames import sample_by_hash, deduplicate_labels
from firmatlas.llm.words import (
    chained,
    tokenize_alphanumeric,
    mix64,
    count_remaining_words,
)
from firmatlas.workspace import ScratchSpace

# Target text size per shard. Its features stay in memory between epochs, at about twice this size.
SHARD_TEXT_BYTES = 24 << 20
# Every text has this feature, whose weight is the intercept.
INTERCEPT = 0


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature hashing and training hyperparameters.

    Attributes:
        grams: for each feature type, the offsets of the words after the first. The default gives
            unigrams, bigrams, and bigrams that skip one word.
        hash_bits: features hash to ``2 ** hash_bits`` coordinates, which bounds the model's size.
        most_examples: the maximum number of labelled rows to train on, sampled by hash.
        mixings: the number of rounds of weight averaging across shards.
        passes: the number of epochs over each shard per averaging round.
        alpha, beta: a coordinate's learning rate is ``alpha / (beta + sqrt(n))``, where n is the
            sum of its squared gradients.
        l1, l1_growth: a coordinate's L1 penalty is ``l1 + l1_growth * sqrt(n)``. Pure-noise
            gradients sum to about ``sqrt(n)``, so common words keep a zero weight like rare ones,
            and a long text does not accumulate a score from thousands of harmless features.
        l2: the L2 penalty.
    """

    grams: tuple[tuple[int, ...], ...] = ((), (1,), (2,))
    hash_bits: int = 22
    most_examples: int = 50_000
    mixings: int = 2
    passes: int = 3
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.5
    l1_growth: float = 2.0
    l2: float = 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model, stored as non-zero weights and their coordinates."""

    settings: ToxicitySettings
    coordinates: np.ndarray
    weights: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """The dense weight vector, indexed by coordinate."""
        dense_weights = np.zeros(1 << self.settings.hash_bits, np.float32)
        dense_weights[self.coordinates] = self.weights
        return dense_weights

    def scores(self, texts: pa.Array) -> pa.Array:
        features, bounds = hash_features(texts, self.settings)
        return pa.array(_logistic(sums(self.table[features], bounds, np.float64)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the full text of the documents that ``labels`` (doc_id, label) marks 0 or 1.

    Null ids and labels are dropped, and null text is treated as empty. Identical texts are
    deduplicated into one example, which is toxic if any of their labels is 1. Without training
    examples, every text scores 0.5.
    """
    sampled_labels = sample_by_hash(
        deduplicate_labels(labels), "doc_id", settings.most_examples
    )
    labelled = docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    model = ToxicityModel(settings, np.zeros(0, np.int64), np.zeros(0))
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.table(
            labelled.groupBy("text").agg(F.max("label").alias("label"))
        )
        (text_bytes,) = examples.agg(F.sum(F.octet_length("text"))).first()
        for _ in range(settings.mixings):
            model = _run_averaging_round(
                examples, 1 + (text_bytes or 0) // SHARD_TEXT_BYTES, model
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Null or empty text is scored by the intercept alone."""
    return docs.withColumn("score", make_text_udf(model.scores, "double")("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold. A model with no weights keeps all rows."""
    if not len(model.weights):
        return docs
    return docs.filter(make_text_udf(model.scores, "double")("text") < threshold)


def hash_features(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature coordinates, intercept first, and the per-text bounds."""
    words = tokenize_alphanumeric(texts)
    n_remaining = count_remaining_words(words)
    features = np.empty((len(n_remaining), len(settings.grams)), np.int32)
    for gram_index, offsets in enumerate(settings.grams):
        hashes = words.hashes + np.uint64(gram_index)
        for offset in offsets:
            hashes = chained(hashes, np.roll(words.hashes, -offset))
        features[:, gram_index] = mix64(hashes) >> np.uint64(64 - settings.hash_bits)
        features[n_remaining <= max(offsets, default=0), gram_index] = INTERCEPT
    bounds = words.bounds * len(settings.grams)
    with_intercept = np.insert(features.ravel(), bounds[:-1], INTERCEPT)
    return distinct(with_intercept, bounds + np.arange(len(bounds)))


def _run_averaging_round(
    examples: DataFrame, shards: int, model: ToxicityModel
) -> ToxicityModel:
    """Train on each shard starting from ``model``, and average the resulting weights."""
    sharded = examples.withColumn("order", F.xxhash64("text"))
    sharded = sharded.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int"))
    shard_weights = (
        sharded.repartitionById(shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard(shard, model), "coordinate bigint, weight float"
        )
    )
    totals = (
        shard_weights.groupBy("coordinate").agg(F.sum("weight"), F.count("*")).toArrow()
    )
    coordinates, weights, shard_counts = (
        column.to_numpy() for column in totals.columns
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        model.settings,
        coordinates[is_nonzero],
        weights[is_nonzero] / shard_counts.max(initial=1),
    )


def _train_shard(shard: pa.Table, model: ToxicityModel) -> pa.Table:
    """Run FTRL-proximal on one shard. Return the non-zero weights, plus the intercept even if 0."""
    settings, by_order = model.settings, {}
    for batch in split_batches(shard.to_batches()):
        features, bounds = hash_features(batch["text"], settings)
        margins = sums(model.table[features], bounds, np.float64).tolist()
        examples = zip(
            np.split(features, bounds[1:-1]), margins, batch["label"].to_pylist()
        )
        by_order.update(zip(batch["order"].to_pylist(), examples))
    examples = [by_order[order] for order in sorted(by_order)]

    z, sqrt_n = np.zeros((2, 1 << settings.hash_bits), np.float32)
    for features, margin, label in examples * settings.passes:
        prev_z = z.take(features)
        prev_sqrt_n = sqrt_n.take(features)
        weight_deltas = _compute_ftrl_weights(prev_z, prev_sqrt_n, settings)
        gradient = _logistic(margin + weight_deltas.sum()) - label
        new_sqrt_n = np.sqrt(prev_sqrt_n**2 + gradient**2)
        z[features] = (
            prev_z
            + gradient
            - (new_sqrt_n - prev_sqrt_n) / settings.alpha * weight_deltas
        )
        sqrt_n[features] = new_sqrt_n

    updated = np.union1d(np.flatnonzero(np.abs(z) > settings.l1), [INTERCEPT])
    weights = model.table.copy()
    weights[updated] += _compute_ftrl_weights(z[updated], sqrt_n[updated], settings)
    coordinates = np.union1d(np.flatnonzero(weights), [INTERCEPT])
    return pa.table({"coordinate": coordinates, "weight": weights[coordinates]})


def _compute_ftrl_weights(
    z: np.ndarray, sqrt_n: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Compute weights from the FTRL accumulators. The first (the intercept) has no L1 penalty."""
    penalty = settings.l1 + settings.l1_growth * sqrt_n
    penalty[0] = 0
    soft_thresholded = z - np.minimum(np.maximum(z, -penalty), penalty)
    return -soft_thresholded / ((settings.beta + sqrt_n) / settings.alpha + settings.l2)


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margin, -50)))
