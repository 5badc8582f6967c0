"""Sample documents to match target token proportions by source, language and topic.

Spark sums the tokens for each combination of categories (a cell). Iterative proportional fitting,
or raking (Deming and Stephan, 1940), then fits that table to each marginal in turn until it
converges. This yields one factor per category; a document's sampling probability is the product of
its factors, capped at 1. Every category has its own target, however small. A small table is raked
on the driver and broadcast to avoid shuffling the text. A large one is raked in Spark and joined.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import to_struct_array, parent_indices, make_text_udf
from firmatlas.llm.frames import temp_column_name, with_struct_fields
from firmatlas.llm.words import tokenize_whitespace
from firmatlas.operators.joins import join_skewed
from firmatlas.workspace import ScratchSpace, materialize

MOST_SWEEPS = 1000
# Raking converges once every category is within this fraction of the sample size from its target.
TOLERANCE = 1e-9
# Driver and distributed raking run the same steps, so this limit does not affect the probabilities.
MOST_DRIVER_CELLS = 200_000
TINY = float(np.finfo(float).tiny)
# Shorter words are mostly stop words and carry little topic information.
LEAST_TOPIC_WORD_BYTES = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target composition of a sample.

    Attributes:
        targets: maps each column to category weights or to an exponent. Weights are normalized
            over the categories present, and categories without a weight are excluded. With an
            exponent, each category is weighted by its token count raised to that power, and its
            allocation is capped at its available tokens: 1 preserves the proportions, and 0 makes
            them uniform. In that case null counts as a category.
        token_share: the fraction of all tokens to sample. Sampling is without replacement, so the
            sample shrinks if a category could not otherwise reach its weight.
    """

    targets: Mapping[str, Mapping[str, float] | float] = field(
        default_factory=lambda: {"source": 0.5, "lang": 0.7, "topic": 0.7}
    )
    token_share: float = 0.5
    seed: int = 0


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a heuristic ``topic`` for corpora without topic labels.

    Long words are hashed into buckets, and the topic is the text's most frequent bucket, with ties
    going to the lowest. Texts with similar vocabulary get the same topic. The topic is null for
    texts without long words.
    """
    compute_features = partial(_compute_tokens_and_topic, topics=topics)
    return with_struct_fields(
        docs, make_text_udf(compute_features, "n_tokens bigint, topic bigint")("text")
    )


def mix_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add the calibrated sampling ``probability`` and a ``sampled`` flag to each row.

    Requires ``doc_id``, ``n_tokens`` and the target columns. Sampling hashes the id and the seed,
    so it is deterministic, and rows with the same id (including null) get the same random value.
    A row without tokens has zero weight and is sampled at the same rate as the rest of its cell. If
    no row has tokens, all rows are kept. If targets conflict, a warning is logged and the last
    column's target is met.
    """
    cell_col = temp_column_name()
    probability_col = temp_column_name()
    probabilities = calibrate(docs, mixture).toDF(cell_col, probability_col)
    df = docs.withColumn(cell_col, _cell_key(mixture))
    if probabilities.count() <= MOST_DRIVER_CELLS:
        df = df.join(F.broadcast(probabilities), cell_col, "left")
    else:
        df = join_skewed(df, probabilities, cell_col, "left", salt_by="doc_id")
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "doc_id"), 11
    ) / float(1 << 53)
    calibrated = df.withColumn("probability", F.col(probability_col)).drop(
        cell_col, probability_col
    )
    return calibrated.withColumn("sampled", random_value < F.col("probability"))


def calibrate(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the sampling ``probability`` of each ``cell``, an array of one category per target."""
    tokens = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens")
    with ScratchSpace(docs.sparkSession) as scratch:
        cells = scratch.table(
            docs.groupBy(_cell_key(mixture).alias("cell")).agg(tokens)
        )
        n_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        if not total_tokens or not mixture.targets:
            return materialize(cells.select("cell", F.lit(1.0).alias("probability")))
        if n_cells <= MOST_DRIVER_CELLS:
            raked, error = _rake_on_driver(cells, mixture)
        else:
            raked, error = _rake_in_spark(cells, total_tokens, mixture, scratch)
        if error > TOLERANCE:
            log.warning(
                "Not all targets can hold at once: one is off by %.2g of the sample.",
                error,
            )
        probability = F.exp(F.least("exponent", F.lit(0.0))).alias("probability")
        return materialize(raked.select("cell", probability))


def _rake_on_driver(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    """Return each ``cell`` with the sum of its log factors (``exponent``), and the residual error."""
    table = cells.orderBy("cell").toArrow()
    tokens = table["tokens"].to_numpy()
    keys = table["cell"].combine_chunks()
    encoded = {
        name: pc.list_element(keys, idx).dictionary_encode(null_encoding="encode")
        for idx, name in enumerate(mixture.targets)
    }
    categories = {
        name: column.dictionary.to_pylist() for name, column in encoded.items()
    }
    codes = {name: column.indices.to_numpy() for name, column in encoded.items()}
    available = {name: np.bincount(code, tokens) for name, code in codes.items()}
    exponents, error = _rake(
        tokens, codes, _compute_target_tokens(categories, available, mixture)
    )
    raked = pa.table({"cell": keys, "exponent": exponents})
    return cells.sparkSession.createDataFrame(raked), error


def _compute_target_tokens(
    categories: dict[str, list], available: dict[str, np.ndarray], mixture: Mixture
) -> dict[str, np.ndarray]:
    shares, budget = {}, math.inf
    for name, target in mixture.targets.items():
        budget = min(budget, mixture.token_share * available[name].sum())
        if isinstance(target, Mapping):
            weights = np.array(
                [target.get(category, 0.0) for category in categories[name]]
            )
            weights = weights * (available[name] > 0)
            shares[name] = weights / (weights.sum() or 1)
            budget_limits = available[name][weights > 0] / shares[name][weights > 0]
            budget = min(budget, min(budget_limits, default=0))
    return {
        name: (
            budget * shares[name]
            if name in shares
            else _allocate_by_exponent(available[name], spec, budget)
        )
        for name, spec in mixture.targets.items()
    }


def _allocate_by_exponent(
    available: np.ndarray, exponent: float, budget: float
) -> np.ndarray:
    """Allocate a budget by ``available ** exponent``, redistributing any excess over ``available``."""
    weights = np.power(
        available, exponent, out=np.zeros(len(available)), where=available > 0
    )
    scale = 0.0
    while (has_capacity := available > scale * weights).any():
        next_scale = (budget - available[~has_capacity].sum()) / weights[
            has_capacity
        ].sum()
        if next_scale <= scale:
            break
        scale = next_scale
    return np.minimum(available, scale * weights)


def _rake(
    tokens: np.ndarray, codes: dict[str, np.ndarray], wanted: dict[str, np.ndarray]
) -> tuple[np.ndarray, float]:
    exponents = np.zeros(len(tokens))
    for _ in range(MOST_SWEEPS):
        error = 0.0
        for name, target in wanted.items():
            fitted = np.bincount(codes[name], tokens * np.exp(np.minimum(exponents, 0)))
            steps = np.log(np.maximum(target, TINY)) - np.log(np.maximum(fitted, TINY))
            exponents += steps[codes[name]]
            error = max(error, np.abs(fitted - target).max() / max(target.sum(), 1))
        if error <= TOLERANCE:
            break
    return exponents, error


def _rake_in_spark(
    cells: DataFrame, total: float, mixture: Mixture, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Distributed version of ``_rake_on_driver``, with cells, targets and factors as DataFrames."""
    target_tables = _build_target_tables(cells, total, mixture, scratch)
    raked = scratch.table(cells.withColumn("exponent", F.lit(0.0)))
    fitted = F.sum(F.col("tokens") * F.exp(F.least("exponent", F.lit(0.0)))).alias(
        "reached"
    )
    step = F.log(F.greatest("wanted", F.lit(TINY))) - F.log(
        F.greatest("reached", F.lit(TINY))
    )
    relative_error = F.expr("max(abs(reached - wanted)) / greatest(sum(wanted), 1)")
    for _ in range(MOST_SWEEPS):
        error = 0.0
        for idx, target in enumerate(target_tables):
            df = raked.withColumn("category", _category_at(idx))
            marginals = scratch.table(
                df.groupBy("category").agg(fitted).join(target, "category")
            )
            error = max(error, marginals.agg(relative_error).first()[0])
            df = join_skewed(df, marginals, "category", salt_by="cell")
            df = df.withColumn("exponent", F.col("exponent") + step)
            raked = scratch.replace(raked, df.select(raked.columns))
            scratch.release(marginals)
        if error <= TOLERANCE:
            break
    return raked, error


def _build_target_tables(
    cells: DataFrame, total: float, mixture: Mixture, scratch: ScratchSpace
) -> list[DataFrame]:
    """Build one table per target with each ``category`` and its target token count (``wanted``)."""
    available = F.col("available")
    weight = F.col("weight")
    tables, budget = [], mixture.token_share * total
    for idx, target in enumerate(mixture.targets.values()):
        by_category = cells.groupBy(_category_at(idx).alias("category"))
        by_category = by_category.agg(F.sum("tokens").alias("available"))
        category_weight = F.when(available > 0, _category_weight(target))
        tables.append(
            scratch.table(
                by_category.withColumn("weight", F.zeroifnull(category_weight))
            )
        )
        if isinstance(target, Mapping):
            budget_limit = F.min(F.try_divide(available, weight)) * F.sum(weight)
            budget = min(budget, tables[-1].agg(budget_limit).first()[0] or 0.0)
    return [_allocate_by_weight(table, budget) for table in tables]


def _category_weight(target: Mapping[str, float] | float) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("available", float(target))
    names = F.array(*(F.array(F.lit(name).cast("string")) for name in target))
    weights = F.map_from_arrays(
        names, F.array(*(F.lit(float(weight)) for weight in target.values()))
    )
    return F.try_element_at(
        weights.cast("map<array<string>,double>"), F.col("category")
    )


def _allocate_by_weight(categories: DataFrame, budget: float) -> DataFrame:
    """Allocate a budget by ``weight``, redistributing any excess over ``available``."""
    available = F.col("available")
    weight = F.col("weight")
    scale = 0.0
    while True:
        has_capacity = available > scale * weight
        remaining = budget - F.zeroifnull(F.sum(F.when(~has_capacity, available)))
        (next_scale,) = categories.agg(
            F.try_divide(remaining, F.sum(F.when(has_capacity, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return categories.select(
                "category", F.least(available, scale * weight).alias("wanted")
            )
        scale = next_scale


def _cell_key(mixture: Mixture) -> Column:
    return F.array(*(F.col(name).cast("string") for name in mixture.targets)).cast(
        "array<string>"
    )


def _category_at(idx: int) -> Column:
    """Return one category of a ``cell``, wrapped in an array so that joins on it are null-safe."""
    return F.slice("cell", idx + 1, 1)


def _compute_tokens_and_topic(texts: pa.Array, topics: int) -> pa.StructArray:
    words = tokenize_whitespace(texts)
    is_long = words.ends - words.starts >= LEAST_TOPIC_WORD_BYTES
    buckets = (words.hashes[is_long] % np.uint64(topics)).astype(np.int64)
    flat_indices = parent_indices(words.bounds)[is_long] * topics + buckets
    counts = np.bincount(flat_indices, minlength=len(texts) * topics).reshape(
        len(texts), topics
    )
    topic = pa.array(counts.argmax(axis=1), mask=~counts.any(axis=1))
    return to_struct_array(n_tokens=np.diff(words.bounds), topic=topic)
