"""Vectorized tokenization and shingling of text arrays into 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.batches import sizes_to_offsets, flatten_bytes, local_positions

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_LETTER_OR_DIGIT = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
# Non-ASCII punctuation, spaces and symbols: Latin-1, general, CJK and emoji.
_WIDE_PUNCTUATION = (
    r"[\x{a0}-\x{bf}\x{2000}-\x{2bff}\x{3000}-\x{303f}\x{1f000}-\x{1faff}]"
)


class Words(NamedTuple):
    """Token hashes and offsets for a batch of texts, with the underlying byte buffer."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    data_bounds: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    return _tokenize(texts, _IS_NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into alphanumeric tokens, with Unicode-aware lowercasing."""
    cleaned = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
    return _tokenize(pc.utf8_lower(cleaned), _IS_LETTER_OR_DIGIT)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, in order, and their per-text offsets.

    A non-empty text with fewer than ``width`` words yields one shorter shingle.
    """
    remaining = count_remaining_words(words)
    hashes = words.hashes.copy()
    for offset in range(1, width):
        hashes = chained(hashes, np.roll(words.hashes, -offset) * (remaining > offset))
    counts = np.diff(words.bounds)
    is_start = remaining >= width
    is_start[words.bounds[:-1][counts > 0]] = True
    return mix64(hashes[is_start]), sizes_to_offsets(
        np.maximum(counts - width + 1, counts > 0)
    )


def count_remaining_words(words: Words) -> np.ndarray:
    """Count the words from each position to the end of its text, inclusive."""
    return np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.hashes)
    )


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (first ^ (first >> np.uint64(29))) * _GOLDEN_RATIO + second


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_bits(seed: int, count: int) -> np.ndarray:
    """Generate seeded pseudorandom 64-bit integers, reproducible across NumPy versions."""
    state = mix64(np.array([seed], np.uint64) + _GOLDEN_RATIO)
    return mix64(state + np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO)


def permutation_multipliers(seed: int, count: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, each defining a permutation of the 32-bit hash space."""
    return random_bits(seed, count).astype(np.uint32) | np.uint32(1)


def _tokenize(texts: pa.Array, is_word_byte: bytes) -> Words:
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    raw, data_bounds = flatten_bytes(pc.binary_join_element_wise(texts, empty, newline))
    data = raw.tobytes().lower()
    word_mask = np.frombuffer(data.translate(is_word_byte), bool)
    transitions = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = transitions[::2].copy()
    ends = transitions[1::2].copy()
    bounds = np.searchsorted(starts, data_bounds)
    return Words(
        _hash_spans(data, starts, ends), bounds, starts, ends, data, data_bounds
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte chunks. Most words fit in the first chunk."""
    chunks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) >> 3
    bounds = sizes_to_offsets(num_extra_chunks)
    span = np.repeat(long_spans, num_extra_chunks)
    offset = (local_positions(bounds) + 1) << 3
    values = (
        chunks[starts[span] + offset]
        & _LOW_BYTES[np.minimum(lengths[span] - offset, 8)]
    )
    chunk_hashes = mix64(mix64(values) + offset.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(chunk_hashes, bounds[:-1])
    return mix64(hashes + lengths.view(np.uint64))
