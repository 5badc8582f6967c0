"""Tests for byte-level BPE: parity with tiktoken and round-trip decoding."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.bpe import Vocabulary, decode, encode
from firmatlas.llm.rank_queue import RankQueue
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def build_reference_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    pattern = vocabulary.pattern
    return tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="module")
def yardstick(vocabulary) -> tiktoken.Encoding:
    return build_reference_encoding(vocabulary)


def assert_encoding_matches_reference(
    vocabulary: Vocabulary, reference: tiktoken.Encoding, texts: list
) -> None:
    token_ids = vocabulary.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_rank_queue_pops_in_order_across_all_levels():
    queue = RankQueue(300_000)
    ranks = np.array([299_999, 64, 0, 4096, 63, 64, 262_144])
    queue.push(ranks, np.arange(7))
    assert queue.pop()[0] == 0
    queue.push(np.array([1, 64]), np.array([7, 8]))
    popped = []
    while queue:
        rank, positions = queue.pop()
        popped.append((rank, sorted(positions)))
    first_word_entries = [(1, [7]), (63, [4])]
    assert popped == [
        *first_word_entries,
        (64, [1, 5, 8]),
        (4096, [3]),
        (262_144, [6]),
        (299_999, [0]),
    ]


@settings(max_examples=30, database=None, deadline=None)
@given(
    st.lists(
        st.text("ab the's 'll 12=.\n\t\x1c\x85\xa0é漢🙂", max_size=40), max_size=20
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, yardstick, texts):
    assert_encoding_matches_reference(vocabulary, yardstick, [*texts, "<|endoftext|>"])


def test_long_pretokens_are_merged_without_splitting(vocabulary, yardstick):
    letters = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    runs = ["=" * 9999, " " * 999, "ab" * 3000, "0" * 777]
    assert_encoding_matches_reference(vocabulary, yardstick, [letters, *runs])
    (token_ids,) = vocabulary.encode(pa.array(["a" * 2_000_000])).to_pylist()
    assert token_ids == yardstick.encode_ordinary("aaaa") * 500_000


@pytest.mark.parametrize("seed", range(10))
def test_random_vocabulary_merges_lowest_rank_then_leftmost(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(t) for size in (2, 3, 4, 5) for t in itertools.product(b"ab", repeat=size)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 40),
    ]
    vocabulary = Vocabulary.of({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("aab", k=size % 60)) for size in range(300)]
    assert_encoding_matches_reference(
        vocabulary, build_reference_encoding(vocabulary), texts
    )


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary.of({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, yardstick):
    encoded_df = encode(documents(spark, EDGE_CASE_ROWS), vocabulary)
    expected = [
        (doc_id, tuple(yardstick.encode_ordinary(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    actual = [
        (row.doc_id, tuple(row.token_ids), row.n_tokens) for row in encoded_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected]
    )
    assert_same_rows(
        decode(encoded_df, vocabulary),
        [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_invalid_utf8_is_replaced_before_encoding(spark, vocabulary):
    # Synthetic input: the byte 0xFF never occurs in valid UTF-8.
    df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    (row,) = encode(df, vocabulary, round_trip=True).collect()
    assert row.decoded.decode() == "a\N{REPLACEMENT CHARACTER}b"


def test_decode_handles_null_arrays_and_unknown_ids(spark, vocabulary):
    df = spark.sql(
        "VALUES (1, NULL), (2, array(64, NULL, -1, 99999)) AS rows(doc_id, token_ids)"
    )
    assert_same_rows(
        decode(df, vocabulary), [(1, b""), (2, b"a" + "\ufffd".encode() * 3)]
    )
