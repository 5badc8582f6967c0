"""Tests that word and shingle hashes are equal if and only if their words are equal."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.batches import (
    BATCH_BYTES,
    BATCH_SETTING,
    limit_arrow_batch_size,
    iter_text_slices,
    count_values_per_text,
)
from firmatlas.llm.words import tokenize_alphanumeric, shingles, tokenize_whitespace
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = [*"aAbé\0\xa0 \n\v", "abcdefgh", "12345678"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def assert_one_to_one(
    hashes: np.ndarray, bounds: np.ndarray, expected: list[list]
) -> None:
    assert np.diff(bounds).tolist() == list(map(len, expected))
    items = [item for text_items in expected for item in text_items]
    assert (
        len(set(zip(hashes.tolist(), items)))
        == len(set(items))
        == len(set(hashes.tolist()))
    )


@settings(max_examples=200, database=None, deadline=None)
@given(TEXTS)
def test_hashes_map_one_to_one_to_words_and_shingles(texts):
    words = tokenize_whitespace(pa.array(["sliced off", *texts])[1:])
    expected = list(map(words_of, texts))
    assert_one_to_one(words.hashes, words.bounds, expected)
    expected_shingles = [
        list(zip(w, w[1:], w[2:])) or ([tuple(w)] if w else []) for w in expected
    ]
    assert_one_to_one(*shingles(words, 3), expected_shingles)

    _, counts, bounds = count_values_per_text(words.hashes, words.bounds)
    actual = [sorted(text_counts) for text_counts in np.split(counts, bounds[1:-1])]
    assert actual == [
        sorted(map(text_words.count, set(text_words))) for text_words in expected
    ]


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["«ÉTÉ»—ЛЕТО, 2.0🙂ok", "été лето 2 0 ok"]))
    assert words.bounds.tolist() == [0, 5, 10]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a" * 36] * 4 + ["b" * 5000, ""])
    assert list(iter_text_slices(texts, 200)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
        slice(5, 6),
    ]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_SETTING, "1000")
    for session, size in ((default_session, BATCH_BYTES), (configured_session, 1000)):
        limit_arrow_batch_size(session)
        assert session.conf.get(BATCH_SETTING) == str(size)
