"""Tests for the toxicity model, trained on synthetic insults and evaluated on held-out texts."""

import random

import pytest

from firmatlas.llm import toxicity
from firmatlas.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_same_rows

# Synthetic phrases. Toxic and benign word pairs differ only in word order and distance.
TOXIC_PHRASES = ["Zorbish!", "rotten turnip", "eat {} gravel"]
BENIGN_PHRASES = ["zorbs", "turnip rotten", "eat gravel {}", "", "", ""]


def example(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    label = int(number % 3 == 0)
    phrase = rng.choice(TOXIC_PHRASES if label else BENIGN_PHRASES).format(f"w{number}")
    return (
        f"{generate_text(rng.randrange(60), number)} {phrase} {generate_text(20, -number)}",
        label,
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts, y_true = zip(*map(example, range(1500)))
    return documents(spark, enumerate(texts)), dict(enumerate(y_true))


@pytest.fixture(scope="module")
def model(spark, examples):
    docs_df, y_true = examples
    edge_case_labels = [(None, 1), (1, None), (3, 1), (3, 0), (99_999, 1)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "SHARD_TEXT_BYTES", 120_000)
        return fit_toxicity(
            docs_df, labels(spark, [*list(y_true.items())[:1200], *edge_case_labels])
        )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(examples, model):
    docs_df, y_true = examples
    rows = score_toxicity(docs_df.filter("doc_id >= 1200"), model).collect()
    assert sum((row.score >= 0.5) == y_true[row.doc_id] for row in rows) >= 0.98 * 300
    assert 3 < len(model.weights) < 1000


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = " ".join(f"plain{number}" for number in range(100_000))
    docs_df = documents(spark, [(1, long_text), (2, long_text + " ZORBISH")])
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [1]


def test_edge_case_rows_get_valid_scores(spark, model):
    rows = score_toxicity(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    scores = {row.doc_id: row.score for row in rows}
    assert all(0 <= row.score <= 1 and row.node == "clash" for row in rows)
    assert scores[1] == scores[2] == scores[3] < 0.5


@pytest.mark.parametrize("reason", ["no labels", "no documents", "no room"])
def test_empty_training_set_yields_neutral_scores_and_drops_nothing(
    spark, examples, reason
):
    docs_df, y_true = examples
    model = fit_toxicity(
        docs_df.limit(0) if reason == "no documents" else docs_df,
        labels(spark, [] if reason == "no labels" else y_true.items()),
        ToxicitySettings(most_examples=0 if reason == "no room" else 10, mixings=1),
    )
    assert {row.score for row in score_toxicity(docs_df.limit(3), model).collect()} == {
        0.5
    }
    assert drop_toxic(docs_df, model) is docs_df
