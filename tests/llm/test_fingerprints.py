"""Tests for edit-distance fingerprints and grouping against pure-Python, all-pairs references."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm import edit_bounds, fingerprints, linking
from firmatlas.llm.fingerprints import (
    SAMPLES,
    WALKS,
    EditSimilarity,
    compare_texts,
    find_edited_copies,
    compute_fingerprints,
    fingerprint_similarity,
    with_fingerprint,
    within_edits,
)
from firmatlas.llm.words import permutation_multipliers
from tests.brute_force import edit_distance
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    documents,
    generate_text,
    replace_words,
)
from tests.support import assert_same_rows


def add_typos(text: str, num_edits: int, seed: int) -> str:
    """Simulate typos with random character insertions, deletions and substitutions."""
    rng = random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("§", 0), ("", 1), (" ", 1)])
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def reference_samples(text: str, level: int) -> list[int]:
    dwell_steps = fingerprints._compute_dwell_steps().tolist()
    samples = [level]
    for multiplier in permutation_multipliers(2, WALKS).tolist():
        walk = []
        for symbol in (ord(char) % 2**16 for char in text):
            walk += [symbol % 255 + 1] * dwell_steps[
                (len(walk) + (symbol + 1) * multiplier) % 2**16
            ]
        samples += (walk[:: 2**level] + [0] * SAMPLES)[:SAMPLES]
    return samples


def test_chunked_walk_matches_reference_samples(monkeypatch):
    monkeypatch.setattr(fingerprints, "SLAB_CHARACTERS", 3000)
    texts = [
        "",
        "a",
        "🙂漢\0",
        "z" * 999,
        *(generate_text(num_words, num_words) for num_words in (3, 50, 700, 8000)),
    ]
    for text, row in zip(texts, compute_fingerprints(pa.array(texts)).tolist()):
        assert row == reference_samples(text, row[0])


def test_similarity_tolerates_shifts_and_detects_suffix_changes():
    texts = [generate_text(600, seed) for seed in range(40)]

    def compute_similarity(other_texts) -> np.ndarray:
        return fingerprint_similarity(
            *(compute_fingerprints(pa.array(batch)) for batch in (texts, other_texts))
        )

    assert (compute_similarity(texts) == 1).all() and (
        compute_similarity([""] * 40) == 0
    ).all()
    assert compute_similarity(["§" + text for text in texts]).min() > 0.9
    changed_suffix_scores = compute_similarity(
        [text[: len(text) * 2 // 3].ljust(len(text), "§") for text in texts]
    )
    assert 0.6 < changed_suffix_scores.min() and changed_suffix_scores.max() < 0.75
    assert compute_similarity(texts[::-1]).max() < 0.4


def test_most_pairs_at_max_distance_share_an_lsh_band():
    texts = [generate_text(num_words, num_words) for num_words in range(30, 1500, 5)]
    edited_texts = [
        add_typos(text, int(0.2 * math.sqrt(len(text))), n)
        for n, text in enumerate(texts)
    ]
    band_keys = (
        EditSimilarity().sketches(pa.array(batch)).field("keys")
        for batch in (texts, edited_texts)
    )
    shares_band = [bool(set(a.as_py()) & set(b.as_py())) for a, b in zip(*band_keys)]
    assert np.mean(shares_band) >= 0.95


@settings(max_examples=500, database=None, deadline=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance_matches_brute_force(left, right, max_edits):
    assert within_edits(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_components_match_all_pairs_edit_distance_including_edge_cases(spark):
    boundary_texts = [
        generate_text(200, "at the bound"),
        generate_text(200, "beyond it"),
    ]
    texts = [
        add_typos(generate_text(200, n // 4), [0, 1, 2, 30][n % 4], n)
        for n in range(40)
    ]
    texts += [
        text + "§" * (len(text) // 5 + n) for n, text in enumerate(boundary_texts)
    ] + boundary_texts
    rows = [
        *enumerate(texts, start=100),
        *EDGE_CASE_ROWS,
        (11, add_typos(EDGE_CASE_ROWS[6][1], 5, 0)),
    ]
    valid_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is not None and text
    ]
    links = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(valid_rows, 2)
        if within_edits(left, right, min(len(left), len(right)) // 5)
    ]
    components = reference_components((doc_id for doc_id, _ in rows), links)
    assert (components[102], components[103], components[11]) == (100, 100, 7)
    assert (components[142], components[143]) == (140, 143)
    expected = [
        (doc_id, components[doc_id], components[doc_id] == doc_id) for doc_id, _ in rows
    ]
    assert_same_rows(find_edited_copies(documents(spark, rows)), expected)


def test_edge_case_fingerprints_are_independent_of_other_rows(spark):
    result_df = with_fingerprint(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "fingerprint"
    )
    expected = [
        (doc_id, compute_fingerprints(pa.array([text or ""])).tobytes())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(result_df, expected)


def test_compare_texts_verifies_pairs_within_a_row(spark):
    text = generate_text(200, 0)
    other_texts = [
        add_typos(text, 3, 0),
        text + "§" * (len(text) // 5 + 1),
        generate_text(200, 1),
        None,
        "",
    ]
    docs_df = documents(spark, enumerate([text] * 4 + [None]), other=other_texts)
    results = [
        row[1]
        for row in sorted(
            docs_df.select("doc_id", compare_texts("text", "other")).collect()
        )
    ]
    assert [result.is_copy for result in results] == [[True], *[[False]] * 4]
    assert [round(result.likeness[0]) for result in results] == [1, 1, 0, 0, 1]


def test_bounded_edit_distance_is_exact_across_column_blocks(monkeypatch):
    monkeypatch.setattr(fingerprints, "COLUMNS_AT_ONCE", 5)
    for seed in range(100):
        original = generate_text(15, seed)
        edited = add_typos(original, 1 + seed % 20, seed)[seed % 7 :] + "ba" * (
            seed % 5
        )
        distance = edit_distance(original, edited)
        assert within_edits(original, edited, distance) and not within_edits(
            original, edited, distance - 1
        )


def test_links_copies_with_replaced_words_or_added_passage(spark):
    texts = [generate_text(num_words, num_words) for num_words in range(100, 3000, 100)]
    edited_texts = [
        replace_words(text, range(7, text.count(" "), 40)) for text in texts
    ]
    edited_texts[::2] = [
        f"{generate_text(text.count(' ') // 10, 'new')} {text}"
        for text in edited_texts[::2]
    ]
    result_df = find_edited_copies(documents(spark, enumerate(texts + edited_texts)))
    assert_same_rows(
        result_df, [(n, n % len(texts), n < len(texts)) for n in range(2 * len(texts))]
    )
    comparisons_df = documents(spark, enumerate(texts), other=edited_texts).select(
        compare_texts("text", "other")
    )
    assert all(row[0].is_copy == [True] for row in comparisons_df.collect())


def test_aligning_unchanged_blocks_preserves_results(monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_CHARACTERS", 3)
    for seed in range(20):
        original = generate_text(15, seed)
        edited = add_typos(original, seed, seed)
        distance = edit_distance(original, edited)
        assert all(
            within_edits(original, edited, max_edits) == (distance <= max_edits)
            for max_edits in range(70)
        )


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdefg é\0🙂", "".join(map(chr, range(256, 900)))]
)
def test_edit_bounds_never_prune_pairs_within_threshold(monkeypatch, alphabet):
    monkeypatch.setattr(edit_bounds, "LEAST_PAIRS_IN_STEP", 1)
    monkeypatch.setattr(edit_bounds, "WORDS_AT_ONCE", 200)
    rng, texts = random.Random(0), []
    for length in (5, 60, 64, 128, 150, 700, 1100):
        text = "".join(rng.choices(alphabet, k=length))
        texts += [add_typos(text, length * n // 40, n) for n in range(12)]
        texts += [
            text[shift:] + text[:shift] for shift in (length // 10, length // 10 + 1)
        ]
        texts += ["§" * (length // 5 + n) + text for n in (0, 1)]
    indices = np.arange(len(texts))
    candidate_pairs = EditSimilarity().plausible_pairs(
        pa.array(texts), indices, indices, indices
    )
    candidate_pairs = sorted(tuple(sorted(pair)) for pair in candidate_pairs)
    expected_pairs = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(texts), 2)
        if within_edits(left, right, min(len(left), len(right)) // 5)
    ]
    assert set(candidate_pairs) >= set(expected_pairs)
    assert candidate_pairs == expected_pairs or len(alphabet) >= edit_bounds.CLASSES


@pytest.mark.parametrize("template", ["{own} {own} {own} {own}", "{stock} {own}"])
def test_bucket_of_dissimilar_texts_avoids_all_pairs_verification(
    monkeypatch, template
):
    texts = [
        template.format(stock=generate_text(30, "stock"), own=generate_text(30, n))
        for n in range(150)
    ]
    texts += [add_typos(text, len(text) // 6, n) for n, text in enumerate(texts[:5])]
    ids = range(len(texts))
    all_true = [True] * len(texts)
    tile = {
        "doc_id": ids,
        "group": ids,
        "text": texts,
        "is_probe": all_true,
        "is_target": all_true,
    }
    calls = []

    def spy_within_edits(left: str, right: str, max_edits: int) -> bool:
        calls.append(max_edits)
        return within_edits(left, right, max_edits)

    monkeypatch.setattr(fingerprints, "within_edits", spy_within_edits)
    links = linking._find_cross_group_links(
        pa.table(tile), EditSimilarity()
    ).to_pylist()
    assert sorted(sorted(link.values()) for link in links) == [
        [n, 150 + n] for n in range(5)
    ]
    assert len(calls) < len(texts)
