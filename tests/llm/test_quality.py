"""Tests for the quality model's components against in-memory NumPy reference computations."""

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm.quality import (
    QualitySettings,
    fit_quality,
    fit_isotonic,
    score_quality,
    compute_text_statistics,
    with_statistics,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, generate_text
from tests.support import assert_same_rows

SETTINGS = QualitySettings()


def example(number: int) -> tuple[str, int]:
    """Generate a synthetic text and its quality label.

    Low-quality texts have either very short or very long words, so the classes are not
    linearly separable.
    """
    words = generate_text(30 + number % 50, number).split()
    variants = [words, words, [word[0] for word in words], [word * 4 for word in words]]
    return " ".join(variants[number % 4]), int(number % 4 < 2)


@pytest.fixture(scope="module")
def fitted(spark):
    texts, y_true = zip(*map(example, range(600)))
    stats_df = with_statistics(documents(spark, enumerate(texts)))
    labels_df = labels(
        spark, [*enumerate(y_true[:400]), (None, 1), (401, None), (0, 0)]
    )
    return stats_df, np.array(y_true), fit_quality(stats_df, labels_df, SETTINGS)


def test_classifies_held_out_texts_accurately(fitted):
    stats_df, y_true, model = fitted
    rows = score_quality(stats_df.filter("doc_id >= 400"), model).collect()
    assert np.mean([(row.score >= 0.7) == y_true[row.doc_id] for row in rows]) >= 0.97


def test_features_approximate_rbf_kernel_and_weights_match_ridge_solution(fitted):
    stats_df, y_true, model = fitted
    rows = stats_df.filter("doc_id < 400").select("doc_id", "statistics").collect()
    statistics = np.array([row.statistics for row in sorted(rows)])
    features = model.features(statistics)
    gram = features.T @ features + SETTINGS.ridge * np.eye(features.shape[1])
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ y_true[:400]), abs=1e-6
    )

    scaled = statistics / np.maximum(statistics.std(axis=0), 1e-6) / SETTINGS.bandwidth
    kernel = np.exp(-((scaled[:, None] - scaled) ** 2).sum(axis=2) / 2)
    assert np.abs(features[:, :-1] @ features[:, :-1].T - kernel).mean() < 0.08


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(
        [(0, 0, 2), (1, 3, 4), (2, 1, 4), (5, 2, 4), (7, 1, 1)]
    )
    assert knots.tolist() == [0, 1, 5, 7] and probabilities.tolist() == [0, 0.5, 0.5, 1]


def test_text_statistics_match_hand_computed_values():
    statistics = compute_text_statistics(pa.array(["go", "Go go\n42 now."]))
    actual = {name: values[1] for name, values in statistics.items()}
    assert actual["words_per_line"] == pytest.approx(np.log(3))
    assert (actual["repeated_words"], actual["short_words"]) == (0.25, 0.75)
    assert (actual["echoed_words"], actual["sentence_ends"], actual["symbols"]) == (
        0.5,
        0.5,
        0,
    )


def test_edge_case_rows_get_valid_scores(spark, fitted):
    rows = score_quality(
        with_statistics(documents(spark, EDGE_CASE_ROWS)), fitted[2]
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(9, 1)], 1.0)])
def test_too_few_examples_yield_constant_score(spark, known, score):
    stats_df = with_statistics(documents(spark, EDGE_CASE_ROWS))
    scored_df = score_quality(stats_df, fit_quality(stats_df, labels(spark, known)))
    assert {row.score for row in scored_df.select("score").collect()} == {score}
