"""Tests for MinHash near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm import frames, linking
from firmatlas.llm.batches import sizes_to_offsets
from firmatlas.llm.minhash import ShingleSimilarity, find_near_duplicates
from firmatlas.llm.parity import ParityBitmaps
from firmatlas.llm.words import random_bits
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    documents,
    generate_text,
    replace_words,
    words_of,
)
from tests.support import assert_same_rows, treated_as_large


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of(text)
    return set(zip(*(words[n:] for n in range(5)))) or (
        {tuple(words)} if words else set()
    )


def expected_rows(rows: list[tuple]) -> list[tuple]:
    shingled_docs = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingled_docs
        if doc_id is not None and shingles
    ]
    links = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(valid_docs, 2)
        if 100 * len(left & right) >= 75 * (len(left) + len(right) - len(left & right))
    ]
    components = reference_components((doc_id for doc_id, _ in rows), links)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingled_docs
    ]


def make_similar_docs() -> list[tuple]:
    rng = random.Random(1)
    base_text = generate_text(150, "base")
    passage = generate_text(60, "passage")
    chain_words = generate_text(300, "chain").split()
    boundary_words = [f"w{i}" for i in range(300)]
    texts = [
        *[base_text] * 30,
        # Near duplicates on both sides of the threshold, and unrelated texts sharing a passage.
        *(
            replace_words(base_text, rng.sample(range(150), n % 6), n)
            for n in range(90)
        ),
        *(f"{passage} {generate_text(n % 30 + 8, n)}" for n in range(60)),
        # Sliding windows, each linked only to the adjacent windows.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)),
        # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
        *(
            " ".join(boundary_words[start:end])
            for start, end in [(0, 104), (0, 79), (150, 254), (150, 228)]
        ),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


def test_skewed_buckets_yield_exact_components_with_small_tiles_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_SIDE", 16)
    monkeypatch.setattr(frames, "MOST_BROADCAST_IDS", 0)
    with treated_as_large(spark):
        result_df = find_near_duplicates(documents(spark, make_similar_docs()))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_same_rows(result_df, expected_rows(make_similar_docs()))


def test_returns_all_edge_case_rows_and_keeps_one_per_component(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = find_near_duplicates(docs_df)
    assert_same_rows(result_df, expected_rows(EDGE_CASE_ROWS))
    deduplicated_df = linking.keep_group_representatives(docs_df, result_df)
    dropped_rows = {
        EDGE_CASE_ROWS[4],
        (10, generate_text(40, "first version")),
        EDGE_CASE_ROWS[-1],
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_tile_of_near_duplicates_returns_only_spanning_tree_links():
    texts = [
        replace_words(generate_text(200, 0), [position]) for position in range(100)
    ]
    role_flags = dict.fromkeys(["is_target", "is_probe"], [True] * 100)
    tile = pa.table(
        {"doc_id": range(100), "group": range(100), "text": texts} | role_flags
    )
    links = list(
        zip(
            *linking._find_cross_group_links(tile, ShingleSimilarity())
            .to_pydict()
            .values()
        )
    )
    assert len(links) == 99 and set(
        reference_components(range(100), links).values()
    ) == {0}


def test_lsh_miss_rate_matches_theoretical_probability():
    similarity = ShingleSimilarity(collections=6)
    word_lists = [generate_text(104, seed).split() for seed in range(600)]
    full_keys, prefix_keys = (
        similarity.sketches(
            pa.array([" ".join(words[:end]) for words in word_lists])
        ).field("keys")
        for end in (104, 79)
    )
    is_missed = [
        len(set(a) & set(b)) < 2
        for a, b in zip(full_keys.to_pylist(), prefix_keys.to_pylist())
    ]
    assert np.mean(is_missed) == pytest.approx(
        similarity.miss_probability(0.75), abs=0.05
    )
    assert ShingleSimilarity().miss_probability(0.75) < 0.0003


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    items = random_bits(0, 3000)
    ranges = [
        range(start, start + size)
        for start in (0, 3, 900)
        for size in (0, 1, 40, 130, 2000)
    ]
    hashes = np.concatenate([items[list(indices)] for indices in ranges])
    bitmaps = ParityBitmaps(hashes, sizes_to_offsets(list(map(len, ranges))))
    left, right = np.triu_indices(len(ranges))
    exact_differences = np.array(
        [len(set(ranges[a]) ^ set(ranges[b])) for a, b in zip(left, right)]
    )
    lower_bounds = bitmaps.least_differences(left, right)
    assert (lower_bounds <= exact_differences).all() and lower_bounds.max() > 1000
