"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A text is tokenized into words, with A to Z lower-cased, followed by an end-of-text token. The root
of the tree is the smoothed unigram distribution over the full vocabulary, which stays in a table.
Every other node is a context one word longer than its parent, and is retained only if it changes
the next-token distribution. A token is scored using the longest suffix of its history in the tree.

Counting, divergence testing and storage use tables, so the tree scales with the corpus. Only its
frequent part is sent to the executors. Gains (log10 probability ratios) are additive along a path,
so the rest is a table of score adjustments for rare n-grams. It is applied with a join, as are the
rare words of the vocabulary.

A text's n-grams are several times larger than the text itself. They are therefore shuffled in
packed bundles, and counted and looked up in passes that each free their disk space before the next.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.llm.batches import (
    to_struct_array,
    sizes_to_offsets,
    split_batches,
    local_positions,
    release_memory,
    concat_ranges,
    sums,
    count_values_per_text,
    make_text_udf,
    whole_text,
)
from firmatlas.llm.bloom import BloomFilter
from firmatlas.llm.bundles import (
    Columns,
    bundle_schema,
    pack_bundles,
    packed,
    choose_shard_count,
    unpack_bundles,
    unpack_values,
)
from firmatlas.llm.frames import row_hash, with_struct_fields
from firmatlas.llm.words import mix64, tokenize_whitespace
from firmatlas.operators.joins import join_skewed
from firmatlas.sizing import estimate_input_bytes
from firmatlas.workspace import ScratchSpace, materialize, short_lived_shuffles

# The end-of-text token. It also serves as the context of the first word.
END = 1
# The key of the empty context.
ROOT = 0
# Pseudocount added to every token at the root. All unknown tokens share a single pseudocount.
ROOT_SMOOTHING = 0.5
# Number of keys a task pre-aggregates before emitting the counts to Spark.
KEYS_AT_ONCE = 1 << 20
# A pass counts a subset of one level's n-grams, or looks up all levels for a subset of the texts.
COUNTING_PASSES, SCORING_PASSES = 2, 4
# Small inputs use fewer passes, of roughly this many bytes each.
LEAST_PASS_BYTES = 8 << 20
# Estimate used to size shards until the actual token count is known.
BYTES_PER_TOKEN = 6

_RUN_COUNTS = {"key": "<i8", "context": "<i8", "count": "<i4"}
_LOOKUPS = {"key": "<i8", "times": "<i4", "row": "<i8"}
_ENTRIES = {"key": "<i8", "count": "<i8", "gain": "<f8"}
_SUMS = {"row": "<i8", "known": "<f8", "gain": "<f8", "rare_gain": "<f8"}


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the suffix tree. All counts are over the full training corpus.

    Attributes:
        depth: the maximum context length, in words.
        least_count: the minimum count of a (context, token) pair for the token to get an explicit
            probability. Other tokens split the remaining mass in the same proportions as in the
            parent. Every context with such a token is tested for divergence.
        divergence: a context is retained if its likelihood ratio statistic against its parent
            exceeds this times ``ln(tokens)`` per explicit probability, or a descendant is retained.
        smoothing: the weight of the parent's distribution, as a pseudocount.
        shipped_share: the minimum frequency, as a fraction of all tokens, for an n-gram to be sent
            to the executors. Rarer n-grams are joined instead. Does not affect scores.
    """

    depth: int = 3
    least_count: int = 5
    divergence: float = 1.0
    smoothing: float = 50.0
    shipped_share: float = 1e-6


@dataclass(frozen=True)
class SuffixTree:
    """The frequent, in-memory part of a model. Nodes and tokens have ids; the root is node 0.

    Attributes:
        tokens, counts: the hashes and counts of the frequent tokens.
        edges: at index n, the parent of node n + 1 packed with the word that the node prepends.
        predictions, gains: the (node, token) pairs with an explicit probability, and the log10
            ratio of that probability to the parent's.
        other_gains: the same log10 ratio for all other tokens (the backoff weight), by node.
    """

    tokens: pd.Index
    counts: np.ndarray
    edges: pd.Index
    predictions: pd.Index
    gains: np.ndarray
    other_gains: np.ndarray

    @cached_property
    def root_gains(self) -> np.ndarray:
        """Each frequent token's log10 probability ratio to an unknown token, plus a trailing 0."""
        return np.append(np.log10(1 + self.counts / ROOT_SMOOTHING), 0)

    @cached_property
    def first_nodes(self) -> np.ndarray:
        """The root's child per frequent token (0 if none), plus a trailing 0 for other tokens."""
        return np.append(
            self.edges.get_indexer(_pack_node_token(0, np.arange(len(self.tokens))))
            + 1,
            0,
        )

    def descend(
        self, token_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each level, the positions whose history matches a node, and those nodes."""
        history_len = local_positions(bounds) + 1
        positions = np.arange(len(token_ids))
        nodes = np.roll(self.first_nodes[token_ids], 1)
        depth = 1
        while len(matched := np.flatnonzero(nodes > 0)):
            positions = positions[matched]
            nodes = nodes[matched]
            yield positions, nodes
            depth += 1
            preceding_ids = token_ids.take(positions - depth, mode="wrap")
            nodes = (
                self.edges.get_indexer(_pack_node_token(nodes, preceding_ids)) + 1
            ) * (history_len[positions] >= depth)

    def partial_scores(
        self, texts: pa.Array, joined: BloomFilter, depth: int
    ) -> pa.StructArray:
        """Return each text's partial scores, and the rare words and n-grams left to look up."""
        tokens, bounds = _tokenize(texts)
        token_ids = self.tokens.get_indexer(tokens)
        # The gains along a path sum to the gain of the longest suffix relative to the root.
        gains = np.zeros(len(tokens))
        for positions, nodes in self.descend(token_ids, bounds):
            indices = self.predictions.get_indexer(
                _pack_node_token(nodes, token_ids[positions])
            )
            level_gains = self.other_gains[nodes]
            matched = np.flatnonzero(indices >= 0)
            level_gains[matched] = self.gains[indices[matched]]
            gains[positions] += level_gains
        is_rare = token_ids < 0
        n_rare = sums(is_rare, bounds)
        keys, needs_lookup = [tokens], [is_rare]
        for _, ngrams, in_bounds in itertools.islice(_runs(tokens, bounds), depth):
            keys.append(ngrams)
            needs_lookup.append(in_bounds & joined.may_hold(ngrams))
        lookup_indices = np.flatnonzero(np.column_stack(needs_lookup))
        lookup_bounds = np.searchsorted(lookup_indices, bounds * len(keys))
        rare_keys, counts, lookup_bounds = count_values_per_text(
            np.column_stack(keys).take(lookup_indices), lookup_bounds
        )
        return to_struct_array(
            n_tokens=np.diff(bounds),
            n_known=np.diff(bounds) - n_rare,
            root_gain=sums(self.root_gains[token_ids], bounds, np.float64),
            tree_gain=sums(gains, bounds, np.float64),
            lookups=np.diff(lookup_bounds),
            rare=packed(rare_keys, _LOOKUPS["key"], lookup_bounds),
            times=packed(counts, _LOOKUPS["times"], lookup_bounds),
        )


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory ``tree`` of frequent n-grams, plus lookup tables for the rest of the model.

    Attributes:
        vocabulary: each token's hash (``key``) and ``count``.
        rare_gains: the adjustment (``gain``) to the in-memory tree's score for each occurrence of
            a rare n-gram (``key``), summed over its roles as a context and as a prediction.
    """

    tree: SuffixTree
    vocabulary: DataFrame
    rare_gains: DataFrame
    depth: int
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row, level by level from the root.

    Null text is treated as empty, and duplicate rows are counted separately. If the input is empty,
    all tokens are unknown.
    """
    texts = docs.select(whole_text().alias("text"))
    passes = _choose_pass_count(docs, COUNTING_PASSES)
    n_bytes, n_texts = docs.agg(
        F.zeroifnull(F.sum(F.octet_length("text"))), F.count("*")
    ).first()
    with short_lived_shuffles(docs.sparkSession), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        count_level = partial(
            _count_frequent_pairs, texts, settings.least_count, scratch
        )
        count_tables = count_level(
            1, None, n_texts + n_bytes // BYTES_PER_TOKEN, passes
        )
        root = F.lit(ROOT).cast("bigint")
        unigrams = reduce(DataFrame.union, count_tables).where(F.col("context") == root)
        vocabulary = materialize(unigrams.selectExpr("token AS key", "count"))
        total, vocab_size = vocabulary.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        meets_min_count = F.col("count") >= settings.least_count
        in_memory_threshold = max(
            settings.least_count, math.ceil(settings.shipped_share * total)
        )
        is_in_memory = F.col("count") >= in_memory_threshold

        unigram_prob = (F.col("count") + ROOT_SMOOTHING) / _root_mass(total, vocab_size)
        ngrams = vocabulary.where(meets_min_count).withColumn(
            "probability", unigram_prob
        )
        ngrams = ngrams.withColumns({"suffix": root, "oldest": F.col("key")})
        levels = []
        for depth in range(1, settings.depth + 1):
            if depth > 1:
                # Only n-grams at or above least_count are extended, so fewer passes are needed.
                (max_ngrams,) = ngrams.agg(F.zeroifnull(F.sum("count"))).first()
                level_passes = max(round(passes * max_ngrams / max(total, 1)), 1)
                count_tables = count_level(
                    depth, BloomFilter.of(ngrams), max_ngrams, level_passes
                )
            pairs = reduce(DataFrame.union, count_tables).where(
                F.col("context") != root
            )
            ngrams = scratch.table(_smooth_counts(pairs, ngrams, settings))
            scratch.release(*count_tables)
            levels.append(
                (scratch.table(_evaluate_divergence(ngrams, total, settings)), ngrams)
            )
        nodes, predictions = _prune_contexts(docs.sparkSession, levels, scratch)

        context_gains = nodes.where(~is_in_memory).selectExpr(
            "context AS key", "other_gain AS gain"
        )
        prediction_gains = predictions.where(~is_in_memory).selectExpr(
            "key", "gain - other_gain"
        )
        rare_gains = (
            context_gains.union(prediction_gains)
            .groupBy("key")
            .agg(F.sum("gain").alias("gain"))
        )
        tree = _build_tree(
            *(df.where(is_in_memory) for df in (vocabulary, nodes, predictions))
        )
        return LanguageModel(
            tree, vocabulary, materialize(rare_gains), settings.depth, total, vocab_size
        )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    The scores are the log10 probability of the full text under the unigram model and the tree,
    respectively. A null or empty text has only the end-of-text token. Ids may be null or duplicated.
    """
    result_schema = (
        "n_tokens bigint, n_known bigint, root_gain double, tree_gain double,"
        " lookups bigint, rare binary, times binary"
    )
    rare_filter = BloomFilter.of(model.rare_gains)
    score_batch = partial(
        model.tree.partial_scores, joined=rare_filter, depth=model.depth
    )
    fields = make_text_udf(score_batch, result_schema)("text")
    passes = _choose_pass_count(docs, SCORING_PASSES)
    unigrams = model.vocabulary.selectExpr("key", "count", "0D AS gain")
    entries = unigrams.union(model.rare_gains.selectExpr("key", "0L", "gain"))
    n_entries = entries.count()
    unknown_log_prob = math.log10(
        ROOT_SMOOTHING / _root_mass(model.train_tokens, model.distinct_tokens)
    )
    base_score = (
        F.col("n_tokens") * unknown_log_prob + F.col("root_gain") + F.zeroifnull("gain")
    )
    with short_lived_shuffles(docs.sparkSession), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        pass_results, shards = [], 0
        for pass_index in range(passes):
            pass_df = docs.select("doc_id", "text").where(
                F.pmod(row_hash(), F.lit(passes)) == pass_index
            )
            pass_df = with_struct_fields(pass_df, fields).drop("text")
            rows = scratch.table(
                pass_df.withColumn("row", F.monotonically_increasing_id())
            )
            (n_lookups,) = rows.agg(F.zeroifnull(F.sum("lookups"))).first()
            required_shards = choose_shard_count(
                docs.sparkSession, n_lookups + n_entries
            )
            # Passes are similar in size, so the first pass's bundles can usually be reused.
            if required_shards > 2 * shards:
                shards, entry_bundles = required_shards, scratch.table(
                    _pack_entries(entries, required_shards)
                )
            scored = rows.join(
                _sum_rare_gains(rows, entry_bundles, shards), "row", "left"
            ).select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("known")).alias("n_known"),
                base_score.alias("base_score"),
                (base_score + F.col("tree_gain") + F.zeroifnull("rare_gain")).alias(
                    "score"
                ),
            )
            pass_results.append(scratch.replace(rows, scored))
        return materialize(reduce(DataFrame.union, pass_results))


def _choose_pass_count(docs: DataFrame, max_passes: int) -> int:
    return min(1 + estimate_input_bytes(docs) // LEAST_PASS_BYTES, max_passes)


def _sum_rare_gains(
    rows: DataFrame, entry_bundles: DataFrame, shards: int
) -> DataFrame:
    """Sum the ``known`` rare word count, rare word ``gain`` and n-gram ``rare_gain`` by ``row``."""

    def join_shard(lookups: pa.Table, entries: pa.Table) -> pa.Table:
        partial_sums = _look_up_shard(
            unpack_bundles(_LOOKUPS, lookups), unpack_bundles(_ENTRIES, entries)
        )
        return pa.table(
            pack_bundles(
                _SUMS, partial_sums, mix64(partial_sums[0].view(np.uint64)), shards
            )
        )

    def sum_by_row(shard: pa.Table) -> pa.Table:
        row_ids, n_known, *gains = _sum_by_key(*unpack_bundles(_SUMS, shard))
        return pa.table([row_ids, n_known.astype(np.int64), *gains], list(_SUMS))

    lookups = _pack_lookups(rows, shards)
    by_shard = lookups.groupBy("shard").cogroup(entry_bundles.groupBy("shard"))
    matches = by_shard.applyInArrow(join_shard, bundle_schema(_SUMS)).groupBy("shard")
    return matches.applyInArrow(
        sum_by_row, "row long, known long, gain double, rare_gain double"
    )


def _pack_lookups(rows: DataFrame, shards: int) -> DataFrame:
    def unpack_batch(batch: pa.RecordBatch) -> Columns:
        keys = unpack_values(batch["rare"], _LOOKUPS["key"])
        counts = unpack_values(batch["times"], _LOOKUPS["times"])
        return (
            keys,
            counts,
            np.repeat(batch["row"].to_numpy(), batch["lookups"].to_numpy()),
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lookups in _coalesce_chunks(map(unpack_batch, batches)):
            yield pack_bundles(_LOOKUPS, lookups, lookups[0], shards)

    lookups_df = rows.select("row", "lookups", "rare", "times")
    return lookups_df.mapInArrow(pack_partition, bundle_schema(_LOOKUPS))


def _pack_entries(entries: DataFrame, shards: int) -> DataFrame:
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _coalesce_chunks(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            yield pack_bundles(_ENTRIES, columns, columns[0], shards)

    return entries.mapInArrow(pack_partition, bundle_schema(_ENTRIES))


def _look_up_shard(lookups: Columns, entries: Columns) -> Columns:
    """Join one shard's lookups to its entries by key, and sum the contributions per row."""
    # A rare word has two entries if it is also a context.
    (lookup_keys, occurrences, row_ids), (keys, counts, gains) = lookups, _sum_by_key(
        *entries
    )
    indices = pd.Index(keys).get_indexer(lookup_keys)
    matched = np.flatnonzero(indices >= 0)
    indices, occurrences = indices[matched], occurrences[matched]
    contributions = counts > 0, np.log10(1 + counts / ROOT_SMOOTHING), gains
    return _sum_by_key(
        row_ids[matched], *(occurrences * column[indices] for column in contributions)
    )


def _root_mass(total: int, size: int) -> float:
    return total + ROOT_SMOOTHING * (size + 1)


def _smooth_counts(
    pairs: DataFrame, shorter: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Smooth each (``context``, ``token``) count towards the lower-order distribution.

    Each pair forms an n-gram identified by ``key``. Dropping the first (``oldest``) word gives the
    n-gram's ``suffix`` and the context's ``parent``.
    """
    contexts = shorter.selectExpr(
        "key AS context", "suffix AS parent", "oldest", "count AS occurrences"
    )
    parent_probs = shorter.selectExpr("key AS suffix", "probability AS inherited")
    ngrams = join_skewed(pairs, contexts, "context", salt_by="token")
    ngrams = ngrams.withColumn("suffix", _ngram_key("parent"))
    smoothed_count = F.col("count") + settings.smoothing * F.col("inherited")
    return ngrams.join(parent_probs, "suffix").select(
        "*",
        _ngram_key("context").alias("key"),
        (smoothed_count / (F.col("occurrences") + settings.smoothing)).alias(
            "probability"
        ),
    )


def _ngram_key(context: str) -> Column:
    """Return the hash key of the n-gram formed by appending ``token`` to a context."""
    rotated = F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63))
    return rotated.bitwiseXOR(F.col("token"))


def _evaluate_divergence(
    ngrams: DataFrame, total: int, settings: TreeSettings
) -> DataFrame:
    """Compute each context's backoff weight and test whether it diverges from its parent."""
    count = F.col("count")
    occurrences = F.col("occurrences")
    # Tokens without an explicit probability are pooled into a single category.
    other_count = occurrences - F.sum(count)
    parent_mass = F.greatest(1 - F.sum("inherited"), F.lit(math.ulp(1)))
    smoothed_mass = (other_count + settings.smoothing * parent_mass) / (
        occurrences + settings.smoothing
    )
    explicit_term = F.sum(count * F.log(count / (occurrences * F.col("inherited"))))
    statistic = 2 * (
        explicit_term
        + other_count
        * F.log(F.greatest(other_count, F.lit(1)) / (occurrences * parent_mass))
    )
    threshold = settings.divergence * F.count("*") * math.log(max(total, 1))
    contexts = ngrams.groupBy("context", "parent", "oldest", "occurrences").agg(
        F.log10(smoothed_mass / parent_mass).alias("other_gain"),
        (statistic > threshold).alias("diverges"),
    )
    return contexts.withColumnRenamed("occurrences", "count")


def _prune_contexts(
    spark: SparkSession,
    levels: list[tuple[DataFrame, DataFrame]],
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the divergent contexts and their ancestors, along with their predictions."""
    common_fields = "context bigint, count bigint, other_gain double"
    nodes = [_create_empty_df(spark, f"{common_fields}, parent bigint, oldest bigint")]
    predictions = [
        _create_empty_df(
            spark, f"{common_fields}, key bigint, token bigint, gain double"
        )
    ]
    for contexts, ngrams in reversed(levels):
        parents = (
            nodes[-1].selectExpr("parent AS context", "true AS leads_on").distinct()
        )
        retained = contexts.join(parents, "context", "left").where(
            "diverges OR leads_on"
        )
        nodes.append(scratch.table(retained.select(nodes[0].columns)))
        backoff_weights = nodes[-1].select("context", "other_gain")
        ngram_gains = ngrams.withColumn(
            "gain", F.log10(F.col("probability") / F.col("inherited"))
        )
        ngram_gains = join_skewed(
            ngram_gains, backoff_weights, "context", salt_by="token"
        )
        predictions.append(ngram_gains.select(predictions[0].columns))
    return reduce(DataFrame.union, nodes), scratch.table(
        reduce(DataFrame.union, predictions)
    )


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def _build_tree(
    vocabulary: DataFrame, nodes: DataFrame, predictions: DataFrame
) -> SuffixTree:
    """Collect the frequent rows into arrays, at most 1 / ``shipped_share`` per input and level."""
    unigrams = vocabulary.toArrow().sort_by("key")
    contexts = nodes.toArrow().sort_by("context")
    ngram_gains = predictions.select("context", "token", "gain").toArrow()
    token_index = pd.Index(unigrams["key"].to_numpy())
    node_index = pd.Index(np.append(ROOT, contexts["context"].to_numpy()))

    def build_pair_index(context: pa.ChunkedArray, token: pa.ChunkedArray) -> pd.Index:
        node_ids = node_index.get_indexer(context.to_numpy())
        return pd.Index(
            _pack_node_token(node_ids, token_index.get_indexer(token.to_numpy()))
        )

    return SuffixTree(
        tokens=token_index,
        counts=unigrams["count"].to_numpy(),
        edges=build_pair_index(contexts["parent"], contexts["oldest"]),
        predictions=build_pair_index(ngram_gains["context"], ngram_gains["token"]),
        gains=ngram_gains["gain"].to_numpy(),
        other_gains=np.append(0.0, contexts["other_gain"].to_numpy()),
    )


def _pack_node_token(
    node: np.ndarray | int, token: np.ndarray | int
) -> np.ndarray | int:
    """Pack a node id and a token id into one integer, which is negative if the token has no id."""
    return node << 32 | token


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_whitespace(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], END)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _runs(tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per level, each token's context key, n-gram key, and whether it has enough history."""
    history_len = local_positions(bounds) + 1
    keys = tokens
    for depth in itertools.count(1):
        contexts = np.roll(keys, 1)
        keys = _rotate_left(contexts) ^ tokens
        yield contexts, keys, history_len >= depth


def _rotate_left(keys: np.ndarray) -> np.ndarray:
    return keys << 1 | (keys < 0)


def _next_token_keys(
    shorter: BloomFilter | None, depth: int, part: int, parts: int, texts: pa.Array
) -> Columns:
    """Return one pass's n-gram and context keys, skipping n-grams containing a rare shorter one."""
    tokens, bounds = _tokenize(texts)
    *_, (contexts, keys, is_candidate) = itertools.islice(_runs(tokens, bounds), depth)
    if parts > 1:
        is_candidate &= (tokens & 0xFFFF) * parts >> 16 == part
    if shorter is not None:
        may_be_frequent = shorter.may_hold(contexts)
        is_candidate &= may_be_frequent & np.roll(may_be_frequent, -1)
    candidates = np.flatnonzero(is_candidate)
    return keys[candidates], contexts[candidates]


def _count_frequent_pairs(
    texts: DataFrame,
    least: int,
    scratch: ScratchSpace,
    depth: int,
    shorter: BloomFilter | None,
    n_runs: int,
    passes: int,
) -> list[DataFrame]:
    """Return a table per pass of (``context``, ``token``) pairs with total ``count`` >= ``least``.

    The first level also counts every token under the empty context, which avoids a separate scan of
    the texts to build the vocabulary.
    """
    shards = choose_shard_count(texts.sparkSession, n_runs // passes)

    def merge_and_filter_counts(shard: pa.Table) -> pa.Table:
        keys, contexts, counts = _count_pairs(*unpack_bundles(_RUN_COUNTS, shard))
        pairs = {
            "context": contexts,
            "token": _rotate_left(contexts) ^ keys,
            "count": counts,
        }
        return pa.table(pairs).take(
            np.flatnonzero((counts >= least) | (contexts == ROOT))
        )

    def count_pass(pass_index: int) -> DataFrame:
        extract_keys = partial(_next_token_keys, shorter, depth, pass_index, passes)
        count_partition = partial(_count_keys, extract_keys, depth == 1, shards)
        by_shard = texts.mapInArrow(
            count_partition, bundle_schema(_RUN_COUNTS)
        ).groupBy("shard")
        return by_shard.applyInArrow(
            merge_and_filter_counts, "context bigint, token bigint, count bigint"
        )

    return [scratch.table(count_pass(pass_index)) for pass_index in range(passes)]


def _count_keys(
    keys_of: Callable[[pa.Array], Columns],
    with_words: bool,
    shards: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of n-grams with their partial ``count``, one chunk of texts at a time."""
    for keys, contexts in _coalesce_chunks(
        keys_of(batch["text"]) for batch in split_batches(batches)
    ):
        ngram_counts = _count_pairs(keys, contexts)
        yield pack_bundles(_RUN_COUNTS, ngram_counts, ngram_counts[0], shards)
        if with_words:
            unigrams, counts = np.unique(
                _rotate_left(contexts) ^ keys, return_counts=True
            )
            yield pack_bundles(
                _RUN_COUNTS,
                [unigrams, np.full_like(unigrams, ROOT), counts],
                unigrams,
                shards,
            )


def _count_pairs(
    keys: np.ndarray, contexts: np.ndarray, times: np.ndarray | None = None
) -> Columns:
    """Return the distinct (key, context) pairs and their counts, weighted by ``times`` if given."""
    index_mask = (1 << len(keys).bit_length()) - 1
    # Sorting keys with their index packed into the low bits is much faster than an argsort.
    indexed_keys = np.sort(keys & ~index_mask | np.arange(len(keys)))
    order = indexed_keys & index_mask
    prefixes = indexed_keys | index_mask
    is_first = _differs_from_previous(keys[order]) | _differs_from_previous(
        contexts[order]
    )
    # The few distinct pairs whose high bits collide may be interleaved, so they need a full sort.
    colliding_prefixes = np.unique(
        prefixes[is_first & ~_differs_from_previous(prefixes)]
    )
    starts, ends = (
        np.searchsorted(prefixes, colliding_prefixes, side)
        for side in ("left", "right")
    )
    collisions = concat_ranges(starts, ends - starts)
    order[collisions] = order[collisions][
        np.lexsort((contexts[order[collisions]], keys[order[collisions]]))
    ]
    is_first[collisions] = _differs_from_previous(
        keys[order[collisions]]
    ) | _differs_from_previous(contexts[order[collisions]])

    bounds = np.flatnonzero(np.append(is_first, True))
    totals = np.diff(
        bounds if times is None else sizes_to_offsets(times[order])[bounds]
    )
    first_indices = order[bounds[:-1]]
    return keys[first_indices], contexts[first_indices], totals


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return whether each value differs from the previous one. The first is always True."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return is_new


def _coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[Columns]:
    buffer, size = [], 0
    for columns in chunks:
        buffer.append(columns)
        size += len(columns[0])
        if size >= KEYS_AT_ONCE:
            merged = [*map(np.concatenate, zip(*buffer))]
            buffer = []
            size = 0
            yield merged
    if size:
        yield [*map(np.concatenate, zip(*buffer))]
    release_memory()


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Return the distinct keys and the per-key sums of each value column, as floats."""
    group_ids, keys = pd.factorize(keys)
    return keys, *(np.bincount(group_ids, column) for column in values)
