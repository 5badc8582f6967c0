"""Byte-level BPE: encode texts to token ids using a merge rank table, and decode them back.

The distinct pre-tokens in each chunk of the corpus are concatenated as linked lists of bytes. Every
adjacent pair that forms a token is pushed to a ``RankQueue``, and all pairs with the lowest rank
are merged in one step. Pre-tokens are never rescanned, so the cost per byte is the same for a
million-byte pre-token as for a word. Encoding and decoding each take one pass with no shuffle.

Letter and number classes follow the Unicode version of the ``regex`` package. A tokenizer built on
an older version may split text differently around characters that were added since.
"""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from firmatlas.llm.batches import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    split_batches,
    iter_text_slices,
    sums,
    whole_text,
)
from firmatlas.llm.rank_queue import RankQueue

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger chunks have a higher share of duplicate pre-tokens, which are only merged once.
CHUNK_BYTES = 4 << 20
# Sentinel for a missing token, rank or neighbour.
NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` indexed by rank, and the merge rank of each mergeable pair."""

    tokens: pa.BinaryArray
    byte_ranks: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load one base64 token and rank per line. The default file is in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        byte_ranks = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ranks:
            raise ValueError(
                "A byte-level vocabulary needs a rank for every single byte."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (_pack_pair(ranks[token[:split_at]], ranks[token[split_at:]]), rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, pair_ranks = np.array(
            [*merges, (np.iinfo(np.int64).max, NO_TOKEN)]
        ).T.copy()
        tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        return cls(tokens, np.array(byte_ranks), pairs, pair_ranks, pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(self.pattern).findall
        counts = []
        pretokens = []
        for chunk in iter_text_slices(texts):
            matches = pa.array(
                map(pretokenize, texts[chunk].to_pylist()), pa.list_(pa.string())
            )
            counts.append(matches.value_lengths().to_numpy())
            pretokens.append(matches.flatten().cast(pa.binary()))
        deduped = pa.chunked_array(pretokens).dictionary_encode().combine_chunks()
        ids, offsets = flatten_lists(
            self._encode_pretokens(deduped.dictionary).take(deduped.indices)
        )
        return to_list_array(ids, offsets[sizes_to_offsets(np.concatenate(counts))])

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_known, ids, None))
        data, offsets = flatten_bytes(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, offsets[sizes_to_offsets(counts)])

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_TOKEN`` if it cannot be merged."""
        pair_keys = _pack_pair(left, right)
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_TOKEN
        )

    def _encode_pretokens(self, pretokens: pa.BinaryArray) -> pa.ListArray:
        # Pre-tokens already in the vocabulary skip merging and use a one-byte placeholder.
        exact_ids = pc.index_in(pretokens, self.tokens).fill_null(NO_TOKEN).to_numpy()
        data, offsets = flatten_bytes(
            pc.if_else(exact_ids == NO_TOKEN, pretokens, b"\0")
        )
        tokens = self.byte_ranks[data]
        tokens[offsets[:-1][exact_ids != NO_TOKEN]] = exact_ids[exact_ids != NO_TOKEN]
        tokens = _TokenLinkedLists(tokens, offsets, self).merged()
        is_token = tokens != NO_TOKEN
        return to_list_array(
            tokens[is_token].astype(np.int32), sizes_to_offsets(sums(is_token, offsets))
        )


class _TokenLinkedLists:
    """Pre-tokens as doubly linked lists. Both ends of each list point to a trailing sentinel."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.token = np.append(tokens, NO_TOKEN)
        positions = np.arange(len(self.token))
        self.before = positions - 1
        self.after = positions + 1
        self.before[offsets] = self.after[offsets - 1] = NO_TOKEN
        self.waiting = vocabulary.ranks_of(self.token, self.token[self.after])
        self.queue = RankQueue(len(vocabulary.tokens))
        self._enqueue(positions)

    def merged(self) -> np.ndarray:
        """Apply all merges and return each token at its first byte, with ``NO_TOKEN`` elsewhere."""
        while self.queue:
            rank, positions = self.queue.pop()
            pending = positions[self.waiting[positions] == rank]
            if len(pending):
                pending.sort()
                self._merge(rank, pending)
        return self.token[:-1]

    def _merge(self, rank: int, pending: np.ndarray) -> None:
        """Merge pairs of the given rank, matching the result of sequential left-to-right merges."""
        left = self._without_overlaps(pending)
        right = self.after[left]
        prev_pos = self.before[left]
        next_pos = self.after[right]
        follows_merge = np.concatenate([[False], prev_pos[1:] == right[:-1]])
        prev_token = np.where(follows_merge, rank, self.token[prev_pos])
        prev_pos = np.where(follows_merge, self.before[prev_pos], prev_pos)
        prev_rank = self.vocabulary.ranks_of(prev_token, rank)
        next_rank = self.vocabulary.ranks_of(rank, self.token[next_pos])

        # A new pair with a lower rank takes priority, so defer the merges to its right.
        has_lower_rank = (
            np.minimum(prev_rank.view(np.uint64), next_rank.view(np.uint64)) < rank
        )
        ready = slice(has_lower_rank.argmax() + 1 if has_lower_rank.any() else None)
        left = left[ready]
        right = right[ready]
        prev_pos = prev_pos[ready]
        next_pos = next_pos[ready]

        self.token[left], self.token[right] = rank, NO_TOKEN
        self.after[left], self.before[next_pos] = next_pos, left
        self.waiting[right], self.waiting[left] = NO_TOKEN, next_rank[ready]
        self.waiting[prev_pos] = prev_rank[ready]
        self._enqueue(
            np.concatenate(
                [left, prev_pos[~follows_merge[ready]], pending[pending > right[-1]]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in runs of overlapping pairs such as "aaaaa"."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(indices * np.concatenate([[True], ~overlaps]))
        return positions[(indices - run_start) % 2 == 0]

    def _enqueue(self, positions: np.ndarray) -> None:
        positions = positions[self.waiting[positions] != NO_TOKEN]
        self.queue.push(self.waiting[positions], positions)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``.

    No special tokens are added, and a null or empty text yields no tokens. With ``round_trip``, the
    same pass also decodes the ids into a binary ``decoded`` column.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns = [f"doc_id {id_type}", "token_ids array<int>", "n_tokens bigint"]
    schema = ", ".join([*columns, "decoded binary"] if round_trip else columns)
    return texts.mapInArrow(partial(_encode_batches, vocabulary, round_trip), schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list is treated as empty. A null or unknown id decodes to U+FFFD.
    """
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(
        partial(_decode_batches, vocabulary), f"doc_id {id_type}, decoded binary"
    )


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two token ids into one integer key, which is negative if either is ``NO_TOKEN``."""
    return left << 32 | right


def _encode_batches(
    vocabulary: Vocabulary, round_trip: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, CHUNK_BYTES):
        ids = vocabulary.encode(chunk["text"])
        counts = ids.value_lengths().cast(pa.int64())
        columns = {"doc_id": chunk["doc_id"], "token_ids": ids, "n_tokens": counts}
        yield pa.record_batch(
            columns | ({"decoded": vocabulary.decode(ids)} if round_trip else {})
        )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        decoded = vocabulary.decode(batch["token_ids"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})
