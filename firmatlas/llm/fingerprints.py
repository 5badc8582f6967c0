"""Near-duplicate detection with fingerprints that embed edit distance into Hamming distance.

A random walk scans a text from left to right. At each step it emits the current character, and a
random bit that depends on the step and the character decides whether it advances. All texts share
these bits. After an edit, the walks over two texts diverge, soon resynchronize, and from then on
emit the same output (Chakraborty, Goldenberg and Koucký, 2016).

A fingerprint starts with one byte for the level (log2 of the sampling interval), followed by evenly
spaced samples covering several such walks from start to end. Bands of samples are hashed into LSH
keys, and texts that share a key are verified by exact edit distance (Zhang and Zhang, 2017).

After k edits the walks are out of sync for about k * k steps, so their bands tolerate only a few
edits. Additional bands are therefore built from anchors: the character n-grams with the minimum
hash in each third of a text, which are unaffected by edits elsewhere. These bands tolerate changed
words and inserted passages, but often miss duplicates with scattered typos in well over 5% of
their characters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from firmatlas.llm.batches import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    matrix_to_lists,
    slice_by_budget,
    concat_ranges,
    make_text_udf,
    whole_text,
)
from firmatlas.llm.edit_bounds import find_candidate_pairs
from firmatlas.llm.linking import group_documents
from firmatlas.llm.words import chained, permutation_multipliers, random_bits, mix64

# A single walk can be slow to resynchronize, so use the best of several.
WALKS = 6
SAMPLES = 64
# A walk always fills the first half of its samples, and part of the second.
BANDS_PER_WALK = 5
EARLY_SAMPLES_PER_BAND = 10
LATE_SAMPLES_PER_BAND = 4
# All texts in a chunk are walked in lockstep, so large chunks amortize the cost of the longest one.
PIECE_BYTES = 8 << 20
# Number of characters processed per slab, summed over all texts.
SLAB_CHARACTERS = 1 << 17
# Together these limits keep a text's step count within a slab below 2 ** 16.
MOST_SLAB_ROWS, LONGEST_STAY = 4096, 15
# A band takes one anchor from each text segment, so a shared header or footer cannot dominate it.
ANCHORED_BANDS = 48
ANCHORS_PER_BAND = 3
ANCHOR_CHARACTERS = 12
# Number of characters between early-exit checks in the exact edit distance test.
COLUMNS_AT_ONCE = 128
# Block size for the fast path, which confirms most duplicates from their unchanged blocks.
BLOCK_CHARACTERS = 8


@dataclass(frozen=True)
class EditSimilarity:
    """Links texts whose edit distance is at most ``most_percent`` of the shorter one's length.

    An edit inserts, deletes or replaces one code point.
    """

    most_percent: int = 20

    def most_edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.asarray(lengths, np.int64) * self.most_percent // 100

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        lengths = pc.utf8_length(texts).to_numpy()
        max_edits = self.most_edits(lengths)
        fingerprints = compute_fingerprints(texts)
        # A text just below the next level also needs keys there to match slightly longer texts.
        levels = np.stack([_levels(lengths), _levels(lengths + max_edits)], axis=1)
        key_mask = np.diff(levels, prepend=-1) > 0
        keys = np.stack([_band_keys(fingerprints, level) for level in levels.T], axis=1)
        anchor_keys = _anchored_keys(texts)
        key_mask = np.repeat(key_mask, keys.shape[2], axis=1)
        key_mask = np.hstack([key_mask, anchor_keys != 0])
        keys = np.hstack([keys.reshape(len(texts), -1), anchor_keys])
        digests = [
            xxhash.xxh3_128_digest(text) if text else None for text in texts.to_pylist()
        ]
        return to_struct_array(
            size=lengths.astype(np.int64),
            digest=pa.array(digests, pa.binary()),
            keys=to_list_array(keys[key_mask], sizes_to_offsets(key_mask.sum(1))),
        )

    def plausible_pairs(
        self,
        texts: pa.Array,
        probes: np.ndarray,
        targets: np.ndarray,
        group: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        return find_candidate_pairs(texts, probes, targets, group, self.most_edits)

    def bucket_keys(self, shared_keys: Column) -> None:
        return None

    def are_linked(self, first: pa.Array, second: pa.Array) -> np.ndarray:
        max_edits = self.most_edits(
            np.minimum(pc.utf8_length(first), pc.utf8_length(second))
        ).tolist()
        return np.array(
            list(map(within_edits, first.to_pylist(), second.to_pylist(), max_edits))
        )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a binary ``fingerprint`` of each row's full text. Null text is treated as empty."""
    return docs.withColumn("fingerprint", compare_texts("text")["fingerprints"][0])


def compare_texts(
    text: Column | str,
    *others: Column | str,
    likeness: EditSimilarity = EditSimilarity(),
) -> Column:
    """Return a struct with all texts' ``fingerprints`` and how ``others`` compare to ``text``.

    The ``likeness`` field is the fraction of equal samples in the best-matching walk, from 0 to 1.
    ``is_copy`` is the result of the exact edit distance test; explicit pairs need no LSH banding.
    Nulls are treated as empty. Two empty texts have a similarity of 1 but are not duplicates, and
    an empty text has a similarity of 0 to any non-empty text.
    """
    schema = (
        "fingerprints array<binary>, likeness array<double>, is_copy array<boolean>"
    )
    compare_udf = make_text_udf(partial(_compare_batch, likeness), schema, PIECE_BYTES)
    return compare_udf(text, *map(whole_text, others))


def find_edited_copies(
    docs: DataFrame, likeness: EditSimilarity = EditSimilarity()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``component_id`` and ``kept`` for each row.

    Every link is verified on the full texts. Null and empty texts are never linked.
    See ``group_documents`` for how null and duplicate ids are handled.
    """
    return group_documents(docs, likeness, PIECE_BYTES).drop("size")


def compute_fingerprints(texts: pa.Array) -> np.ndarray:
    """Return one row of fingerprint bytes per text. Samples past the end of a walk are zero."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    levels = _levels(lengths)
    symbols = np.empty(offsets[-1], np.uint16)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        symbols[start:end] = np.frombuffer(text.as_py().encode("utf-32-le"), np.uint32)

    dwell_steps = _compute_dwell_steps()
    samples = np.zeros((len(texts), WALKS, SAMPLES), np.uint8)
    steps_taken = np.zeros((len(texts), WALKS), np.int64)
    position = 0
    while len(active := np.flatnonzero(lengths > position)):
        remaining = lengths[active] - position
        n_rows = min(
            max(SLAB_CHARACTERS // len(active), 1), MOST_SLAB_ROWS, remaining.max()
        )
        slab = symbols.take(
            offsets[active] + position + np.arange(n_rows)[:, None], mode="clip"
        )
        steps_before = steps_taken[active]
        slab_steps = _compute_walk_steps(slab, steps_before, dwell_steps)
        steps_after = (
            steps_before
            + slab_steps[np.minimum(remaining, n_rows), np.arange(len(active))]
        )

        # Find the samples that fall in this slab and the character emitted at each sampled step.
        level = levels[active, None]
        first, end = (
            np.minimum(-(-steps >> level), SAMPLES).ravel()
            for steps in (steps_before, steps_after)
        )
        lane = np.repeat(np.arange(steps_before.size), end - first)
        sample = concat_ranges(first, end - first)
        text, walk = np.divmod(lane, WALKS)
        step = (sample << level[text, 0]) - steps_before[text, walk]
        row = _search_sorted_columns(slab_steps.reshape(n_rows + 1, -1), lane, step)
        samples[active[text], walk, sample] = slab[row, text] % 255 + 1
        steps_taken[active], position = steps_after, position + n_rows
    return np.column_stack([levels.astype(np.uint8), samples.reshape(len(texts), -1)])


def fingerprint_similarity(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return 1 minus the minimum normalized Hamming distance over walks, per fingerprint pair."""
    level = np.maximum(first[:, 0], second[:, 0])
    left = _downsample_to_level(first, level)
    right = _downsample_to_level(second, level)
    n_samples = np.count_nonzero(left | right, axis=2)
    return 1 - (np.count_nonzero(left ^ right, axis=2) / np.maximum(n_samples, 1)).min(
        axis=1
    )


def within_edits(a: str, b: str, most: int) -> bool:
    """Check whether the edit distance is at most ``most``, using bit vectors (Myers, 1999).

    Each column of the distance matrix is stored as its top value plus bit vectors of positive and
    negative vertical deltas, restricted to the rows reachable within the edit limit.
    """
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    length_diff = len(a) - len(b)
    if length_diff > most:
        return False
    if _blocks_align(a, b, most):
        return True
    prefix_length = _common_prefix_length(a, b)
    a = _code_points(a[prefix_length:])
    b = b[prefix_length:]
    slack = (most - length_diff) // 2
    top = v_pos = v_neg = row_start = row_end = col_end = 0
    # Along the diagonal that ends in the final cell, each step adds 0 or 1 to the distance.
    distance = length_diff
    while distance <= most < distance + len(b) - col_end:
        col_start = col_end
        col_end = min(col_end + COLUMNS_AT_ONCE, len(b))
        shift = max(col_start - slack, 0) - row_start
        next_row_end = min(col_end + length_diff + slack, len(a))
        v_pos |= ((1 << next_row_end - row_end) - 1) << row_end - row_start
        top += _sum_deltas(v_pos, v_neg, shift) + col_end - col_start
        row_start = row_start + shift
        row_end = next_row_end
        v_pos, v_neg = _advance_bit_vectors(
            v_pos >> shift, v_neg >> shift, a[row_start:row_end], b[col_start:col_end]
        )
        distance = top + _sum_deltas(v_pos, v_neg, col_end + length_diff - row_start)
    return distance <= most


def _blocks_align(a: str, b: str, most: int) -> bool:
    """Check whether a greedy, in-order alignment of matching blocks stays within ``most`` edits.

    The alignment only gives an upper bound on the edit distance, so False is inconclusive.
    """
    edits = a_pos = b_pos = 0
    for start in range(0, len(b), BLOCK_CHARACTERS):
        block = b[start : start + BLOCK_CHARACTERS]
        skipped = start - b_pos
        if edits + skipped > most:
            return False
        match_pos = a.find(block, a_pos, a_pos + 3 * skipped + len(block))
        if match_pos >= 0:
            edits += max(match_pos - a_pos, skipped)
            a_pos = match_pos + len(block)
            b_pos = start + len(block)
    return edits + max(len(a) - a_pos, len(b) - b_pos) <= most


def _advance_bit_vectors(
    v_pos: int, v_neg: int, rows: np.ndarray, columns: str
) -> tuple[int, int]:
    alphabet = "".join(set(columns))
    mask = (1 << len(rows)) - 1
    packed = np.packbits(
        _code_points(alphabet)[:, None] == rows, axis=1, bitorder="little"
    )
    match_masks = {
        char: int.from_bytes(bits, "little") for char, bits in zip(alphabet, packed)
    }
    for char in columns:
        equal = match_masks[char] | v_neg
        diag_zero = ((equal & v_pos) + v_pos ^ v_pos) | equal
        h_pos = (v_neg | mask ^ (diag_zero | v_pos)) << 1 | 1
        v_pos = ((v_pos & diag_zero) << 1 | mask ^ (diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero
    return v_pos, v_neg & mask


def _sum_deltas(v_pos: int, v_neg: int, rows: int) -> int:
    mask = (1 << rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _common_prefix_length(a: str, b: str) -> int:
    """Return the length of the longest common prefix of two texts."""
    position, end, width = 0, min(len(a), len(b)), 1
    while width and position < end:
        width = min(width, end - position)
        if a.startswith(b[position : position + width], position):
            position, width = position + width, width * 2
        else:
            width //= 2
    return position


def _levels(lengths: np.ndarray) -> np.ndarray:
    """Return the log2 sampling interval that covers a walk of about two steps per character."""
    steps = 2.0 * lengths + 4 * np.sqrt(2.0 * lengths)
    return np.ceil(np.log2(np.maximum(steps / SAMPLES, 1))).astype(np.int64)


def _compute_dwell_steps() -> np.ndarray:
    """Return the steps until a walk advances, for each position in the shared random bits."""
    advance_positions = np.flatnonzero(
        np.tile(random_bits(1, 1 << 16) & np.uint64(1), 2)
    )
    positions = np.arange(1 << 16)
    dwell_steps = (
        advance_positions[np.searchsorted(advance_positions, positions)] - positions + 1
    )
    return np.minimum(dwell_steps, LONGEST_STAY).astype(np.uint16)


def _compute_walk_steps(
    slab: np.ndarray, steps_before: np.ndarray, dwell_steps: np.ndarray
) -> np.ndarray:
    """Return cumulative step counts from the start of a slab, indexed by row, text and walk.

    Each (character, walk) pair reads the shared random bits from its own offset.
    """
    offsets = np.repeat(slab + np.uint16(1), WALKS, axis=1)
    offsets *= np.tile(
        permutation_multipliers(2, WALKS).astype(np.uint16), slab.shape[1]
    )
    steps = np.empty((len(slab) + 1, steps_before.size), np.uint16)
    steps[0] = steps_before.ravel()
    for offset, current_steps, next_steps in zip(offsets, steps, steps[1:]):
        np.add(current_steps, dwell_steps.take(current_steps + offset), out=next_steps)
    return (steps - steps[0]).reshape(len(steps), -1, WALKS)


def _search_sorted_columns(
    table: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Binary search for each value in its corresponding ascending column of the table."""
    rows = np.zeros(len(columns), np.int64)
    for bit in reversed(range(len(table).bit_length())):
        probe_rows = np.minimum(rows + (1 << bit), len(table) - 1)
        rows = np.where(
            table.take(probe_rows * table.shape[1] + columns) <= values,
            probe_rows,
            rows,
        )
    return rows


def _downsample_to_level(fingerprints: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Return samples by text and walk, downsampled to a level no lower than their own."""
    samples = fingerprints[:, 1:].reshape(len(fingerprints), WALKS, SAMPLES)
    downsampled = np.zeros_like(samples)
    level_diffs = level - fingerprints[:, 0]
    for diff in np.unique(level_diffs).tolist():
        selected = samples[level_diffs == diff, :, :: 1 << diff]
        downsampled[level_diffs == diff, :, : selected.shape[2]] = selected
    return downsampled


def _band_keys(fingerprints: np.ndarray, level: np.ndarray) -> np.ndarray:
    n_bands = WALKS * BANDS_PER_WALK
    half = SAMPLES // 2
    early, late = (
        random_bits(3, n_bands * SAMPLES).reshape(2, half, n_bands).argsort(axis=1)
    )
    samples = _downsample_to_level(fingerprints, level)
    walk = np.arange(n_bands) % WALKS
    keys = (level[:, None] * n_bands + np.arange(n_bands)).astype(np.uint64)
    for sample in (
        *early[:EARLY_SAMPLES_PER_BAND],
        *(half + late[:LATE_SAMPLES_PER_BAND]),
    ):
        keys = chained(keys, samples[:, walk, sample])
    return mix64(keys).view(np.int64)


def _anchored_keys(texts: pa.Array) -> np.ndarray:
    """Return the hash of the anchors for each text and band, or zero if the text is too short."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    keys = np.zeros((len(texts), ANCHORED_BANDS), np.uint64)
    rows = np.flatnonzero(lengths >= ANCHORS_PER_BAND)
    padding = "\0" * ANCHOR_CHARACTERS
    for chunk in slice_by_budget(lengths[rows], SLAB_CHARACTERS):
        chunk_rows = rows[chunk]
        sizes = lengths[rows[chunk]]
        symbols = _code_points(
            padding.join([*texts.take(chunk_rows).to_pylist(), ""])
        ).astype(np.uint64)
        hashes = np.zeros(len(symbols) - ANCHOR_CHARACTERS, np.uint64)
        for offset in range(ANCHOR_CHARACTERS):
            hashes = chained(hashes, symbols[offset : offset + len(hashes)])
        hashes = hashes[
            concat_ranges(sizes_to_offsets(sizes + len(padding))[:-1], sizes)
        ]
        hashes = mix64(hashes).astype(np.uint32)
        segment_starts = (
            sizes[:, None] * np.arange(ANCHORS_PER_BAND) // ANCHORS_PER_BAND
        )
        segment_starts += sizes_to_offsets(sizes)[:-1, None]
        for band, factor in enumerate(permutation_multipliers(4, ANCHORED_BANDS)):
            anchors = np.minimum.reduceat(
                hashes * factor, segment_starts.ravel()
            ).reshape(segment_starts.shape)
            keys[chunk_rows, band] = reduce(
                chained, anchors.T, np.full(len(chunk_rows), band + 1, np.uint64)
            )
    return mix64(keys).view(np.int64)


def _compare_batch(
    likeness: EditSimilarity, texts: pa.Array, *others: pa.Array
) -> pa.StructArray:
    encoded = pa.chunked_array([texts, *others]).dictionary_encode().combine_chunks()
    indices = encoded.indices.to_numpy().reshape(-1, len(texts)).T
    fingerprints = np.ascontiguousarray(
        compute_fingerprints(encoded.dictionary)[indices]
    )

    similarities, is_copy = (
        np.zeros((len(texts), len(others)), dtype) for dtype in (float, bool)
    )
    for column, other_texts in enumerate(others):
        left = fingerprints[:, 0]
        right = fingerprints[:, column + 1]
        similarities[:, column] = fingerprint_similarity(left, right)
        rows = np.flatnonzero(left.any(axis=1))
        is_copy[rows, column] = likeness.are_linked(
            texts.take(rows), other_texts.take(rows)
        )

    binaries = to_binary_array(
        fingerprints.ravel(), np.arange(indices.size + 1) * fingerprints.shape[2]
    )
    return to_struct_array(
        fingerprints=to_list_array(
            binaries, np.arange(len(texts) + 1) * indices.shape[1]
        ),
        likeness=matrix_to_lists(similarities),
        is_copy=matrix_to_lists(is_copy),
    )
