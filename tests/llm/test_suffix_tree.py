"""Tests that the suffix tree retains informative contexts and yields normalized probabilities."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm import bloom, bundles, suffix_tree
from firmatlas.llm.suffix_tree import TreeSettings, fit_language_model, score_texts
from firmatlas.workspace import SHUFFLE_CLEANUP_SETTING, ScratchSpace
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words_of

END = b""
PHRASES = ["red big cat", "blue big dog", "sun", "moon"]


def story(number: int) -> str:
    """Generate a text in which predicting the word after "big" needs two words of context."""
    rng = random.Random(number)
    return " ".join([*rng.choices(PHRASES, k=20), f"rare{number % 150}"])


TRAINING_ROWS = [
    *((100 + number, story(number)) for number in range(300)),
    *EDGE_CASE_ROWS[:6],
]
TOKEN_COUNTS = Counter(
    token for _, text in TRAINING_ROWS for token in [*words_of(text), END]
)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_tree, "KEYS_AT_ONCE", 100)
        return fit_language_model(
            documents(spark, TRAINING_ROWS), TreeSettings(smoothing=5)
        )


def next_token_distribution(model, context: list[int]) -> np.ndarray:
    """Return each frequent token's probability given the context, then the remaining mass."""
    tree = model.tree
    normalizer = TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1)
    probs = np.append(
        (tree.counts + 0.5) / normalizer, 1 - (tree.counts + 0.5).sum() / normalizer
    )
    edges = list(tree.edges)
    gains = dict(zip(tree.predictions, tree.gains))
    node = 0
    for token_id in reversed(context):
        if token_id < 0 or (node << 32 | token_id) not in edges:
            break
        node = edges.index(node << 32 | token_id) + 1
        node_gains = [
            gains.get(node << 32 | i, tree.other_gains[node]) for i in range(len(probs))
        ]
        probs = probs * 10 ** np.array(node_gains)
    return probs


def test_base_score_is_smoothed_unigram_log_probability(spark, model):
    rows = [(1000, "RED rare7 rare7 unseen big"), *EDGE_CASE_ROWS]
    normalizer = TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1)
    expected = []
    for doc_id, text in rows:
        counts = [TOKEN_COUNTS[token] for token in [*words_of(text), END]]
        base_score = math.fsum(
            math.log10((count + 0.5) / normalizer) for count in counts
        )
        expected.append(
            (doc_id, len(counts), sum(map(bool, counts)), pytest.approx(base_score))
        )
    actual = score_texts(documents(spark, rows), model).drop("score").collect()
    assert (model.train_tokens, model.distinct_tokens) == (
        TOKEN_COUNTS.total(),
        len(TOKEN_COUNTS),
    )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_scores_use_longest_suffix_and_distributions_sum_to_one(spark, model):
    texts = [story(999), "red big cat", "blue big cat", "unseen big cat sun", ""]
    rows = sorted(score_texts(documents(spark, enumerate(texts)), model).collect())
    for text, row in zip(texts, rows):
        tokens, _ = suffix_tree._tokenize(pa.array([text]))
        token_ids = model.tree.tokens.get_indexer(tokens).tolist()
        contexts = ([token_ids[-1], *token_ids[:i]] for i in range(len(token_ids)))
        probs = [next_token_distribution(model, context) for context in contexts]
        assert np.sum(probs, axis=1) == pytest.approx(1)
        gains = [
            np.log10(p[i] / next_token_distribution(model, [])[i])
            for p, i in zip(probs, token_ids)
        ]
        assert row.score == pytest.approx(row.base_score + sum(gains))
    assert rows[0].score > rows[0].base_score + 10
    assert rows[1].score > rows[2].score + 2


def test_only_contexts_that_diverge_from_their_parent_are_retained(model):
    parents = np.array(model.tree.edges) >> 32
    assert np.count_nonzero(parents) == 2


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []))
    (row,) = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert tuple(row) == (1, 3, 0, 0, 0)


def reference_scores(texts: list[str | None], settings: TreeSettings) -> list[float]:
    """Score texts with a reference tree fit on TRAINING_ROWS, storing full node distributions."""

    def iter_contexts_and_tokens(text):
        tokens = [END, *words_of(text), END]
        for i in range(1, len(tokens)):
            depths = range(min(i, settings.depth) + 1)
            yield [tuple(tokens[i - depth : i]) for depth in depths], tokens[i]

    next_counts = defaultdict(Counter)
    for contexts, token in (
        pair for _, text in TRAINING_ROWS for pair in iter_contexts_and_tokens(text)
    ):
        for context in contexts[1:]:
            next_counts[context][token] += 1
    normalizer = TOKEN_COUNTS.total() + 0.5 * (len(TOKEN_COUNTS) + 1)
    nodes, retained = {
        (): {t: (TOKEN_COUNTS[t] + 0.5) / normalizer for t in [*TOKEN_COUNTS, None]}
    }, {()}
    for context in sorted(next_counts, key=len):
        parent, count = nodes[context[1:]], next_counts[context].total()
        frequent = {
            t: n for t, n in next_counts[context].items() if n >= settings.least_count
        }
        backoff = (count - sum(frequent.values())) / sum(
            p for t, p in parent.items() if t not in frequent
        )
        counts = {t: frequent.get(t, backoff * p) for t, p in parent.items()}
        weight = settings.smoothing
        nodes[context] = {
            t: (counts[t] + weight * p) / (count + weight) for t, p in parent.items()
        }
        g_statistic = 2 * sum(
            n * math.log(n / count / parent[t]) for t, n in counts.items() if n
        )
        if frequent and g_statistic > settings.divergence * len(frequent) * math.log(
            TOKEN_COUNTS.total()
        ):
            retained |= {context[start:] for start in range(len(context))}

    def score_token(contexts, token):
        node = nodes[max(retained.intersection(contexts), key=len)]
        return math.log10(node.get(token, node[None]))

    return [
        math.fsum(score_token(*pair) for pair in iter_contexts_and_tokens(text))
        for text in texts
    ]


@pytest.mark.parametrize(("shipped_share", "filter_words"), [(0.03, 1000), (1, 1)])
def test_scores_are_independent_of_broadcast_size(
    spark, monkeypatch, shipped_share, filter_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", filter_words)
    settings = TreeSettings(divergence=0.1, shipped_share=shipped_share)
    texts = [
        story(999),
        story(1),
        "blue big cat",
        "unseen big cat sun",
        "sun",
        "",
        None,
    ]
    model = fit_language_model(documents(spark, TRAINING_ROWS), settings)
    rows = sorted(score_texts(documents(spark, enumerate(texts)), model).collect())
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(texts, settings)
    )


def test_rare_context_is_retained_in_large_corpus(spark):
    training_texts = [*["hong kong"] * 5, *["a " * 100_000] * 52]
    model = fit_language_model(documents(spark, enumerate(training_texts)))
    docs_df = documents(spark, enumerate(["x hong kong x", "x kong hong x"]))
    seen, swapped = sorted(score_texts(docs_df, model).collect())
    assert seen.score > swapped.score + 4


def test_multi_pass_scoring_limits_materialized_lookups_and_preserves_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(bundles, "MOST_SHARD_ROWS", 300)
    original_table = ScratchSpace.table
    lookup_row_counts = []
    cleanup_settings = set()

    def spy_table(scratch, df):
        table = original_table(scratch, df)
        lookup_row_counts.append(
            sum(t.count() for t in scratch._paths if "rare" in t.columns)
        )
        cleanup_settings.add(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return table

    monkeypatch.setattr(ScratchSpace, "table", spy_table)
    settings = TreeSettings(divergence=0.1, shipped_share=0.03)
    texts = [*map(story, range(250, 350)), "unseen big cat sun", "", None]
    model = fit_language_model(documents(spark, TRAINING_ROWS), settings)
    rows = sorted(score_texts(documents(spark, enumerate(texts)), model).collect())
    assert [row.score for row in rows] == pytest.approx(
        reference_scores(texts, settings)
    )
    assert 0 < max(lookup_row_counts) < len(texts) / 2
    assert (
        cleanup_settings == {"true"}
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_multiple_passes_avoid_redundant_scans_and_model_bundling(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "LEAST_PASS_BYTES", 1)
    texts = [
        " ".join(["red big cat", *(f"w{n}x{k}" for k in range(9))]) for n in range(40)
    ]
    docs_df = documents(spark, enumerate(texts))
    original_map_in_arrow = type(docs_df).mapInArrow
    scan_counts = Counter()

    def spy_map_in_arrow(df, *args):
        scan_counts.update(df.columns)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert score_texts(docs_df, fit_language_model(docs_df)).count() == len(texts)
    # Two scans count the words and the first tree level; the two deeper levels take one scan each.
    assert (scan_counts["text"], scan_counts["rare"], scan_counts["gain"]) == (4, 4, 1)


def test_lookup_skew_across_passes_preserves_scores(spark, monkeypatch):
    settings = TreeSettings(divergence=0.1, shipped_share=1)
    model = fit_language_model(documents(spark, TRAINING_ROWS), settings)
    monkeypatch.setattr(suffix_tree, "LEAST_PASS_BYTES", 1)
    monkeypatch.setattr(suffix_tree, "row_hash", lambda: "doc_id")
    monkeypatch.setattr(bundles, "MOST_SHARD_ROWS", 300)
    skewed_rows = [(0, story(0)), *[(2, story(2))] * 100, (3, story(3))]
    rows = sorted(score_texts(documents(spark, skewed_rows), model).collect())
    expected = reference_scores([text for _, text in skewed_rows], settings)
    assert [row.score for row in rows] == pytest.approx(expected)


def test_count_pairs_distinguishes_pairs_with_close_or_equal_keys():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(1 << 63), -4, 0, 1 << 62], 500) + rng.integers(0, 4, 500)
    contexts = rng.integers(0, 3, 500)
    counts = rng.integers(1, 1 << 31, 500, np.int32)
    expected = Counter()
    for key, context, count in zip(keys, contexts, counts.tolist()):
        expected[key, context] += count
    actual = zip(*suffix_tree._count_pairs(keys, contexts, counts))
    assert sorted(actual) == sorted((*pair, count) for pair, count in expected.items())
