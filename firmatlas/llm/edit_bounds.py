"""Edit distance lower bounds that prune candidate pairs in bulk, with no false negatives.

Repetitive and boilerplate texts share buckets without being duplicates. Their pairs far outnumber
the texts, so three increasingly expensive filters run before any pair is verified individually:

1. The edit distance between two texts is at least the difference in their lengths.
2. Each disjoint n-gram of one text that is missing from the other costs an edit (Ehrenfeucht and
   Haussler, 1988). One pass over a text counts these against 64 other texts, using one bit each.
3. Bit-parallel edit distance (Myers, 1999) over a reduced alphabet, vectorized across pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmatlas.llm.batches import sizes_to_offsets, slice_by_budget, concat_ranges

BITS = 64
ALL_BITS = ~np.uint64(0)
# Number of character classes in the reduced alphabet. Class 0 is reserved for trailing padding.
CLASSES = 64
LONGEST_PIECE = 6
# Below these pair counts, a filter costs more to set up than it saves.
LEAST_PAIRS_FOR_PIECES = 6
LEAST_PAIRS_IN_STEP = 24
# Batch size in 64-bit words, chosen so that arrays fit in the CPU cache.
WORDS_AT_ONCE = 1 << 13


class ChunkedTexts:
    """Texts encoded as character classes in ``chunks`` of 64. Texts must be non-empty."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.sizes = -(-self.lengths // BITS)
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self.chunks = np.zeros((self.sizes.sum(), BITS), np.uint8)
        code_points = (
            np.frombuffer(text.as_py().encode("utf-32-le"), np.uint32) for text in texts
        )
        codes_by_text = [(points & 4095).astype(np.uint16) for points in code_points]
        # Assign distinct classes to the most frequent characters.
        counts = sum(np.bincount(codes, minlength=4096) for codes in codes_by_text)
        used = np.flatnonzero(counts)
        classes = np.zeros(4096, np.uint8)
        classes[used[np.argsort(-counts[used])]] = (
            np.arange(len(used)) % (CLASSES - 1) + 1
        )
        for text_id, codes in enumerate(codes_by_text):
            self.symbols(text_id)[:] = classes.take(codes)

    def symbols(self, text_id: int) -> np.ndarray:
        return self.chunks[self.starts[text_id] :].ravel()[: self.lengths[text_id]]

    def chunks_of(self, text_ids: np.ndarray) -> np.ndarray:
        return concat_ranges(self.starts[text_ids], self.sizes[text_ids])

    def missing_pieces(self, text_ids: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
        """Count each text's disjoint n-grams that are missing from each of up to 64 other texts."""
        missing_masks = np.full((LONGEST_PIECE, 1 << 16), ALL_BITS)
        for bit, other_id in enumerate(other_ids):
            for table, hashes in zip(
                missing_masks, _hash_ngrams(self.symbols(other_id))
            ):
                slots = hashes.astype(np.intp)
                table[slots] = table.take(slots) & ~np.uint64(1 << bit)
        counts = np.zeros((len(text_ids), BITS), np.int32)
        for batch in slice_by_budget(self.sizes[text_ids], WORDS_AT_ONCE):
            by_chunk = _count_cuts(
                self.chunks[self.chunks_of(text_ids[batch])].T.copy(), missing_masks
            )
            starts = sizes_to_offsets(self.sizes[text_ids[batch]])[:-1]
            counts[batch] = np.add.reduceat(by_chunk, starts, dtype=np.int32)
        return counts[:, : len(other_ids)]

    def matches(self, text_ids: np.ndarray) -> np.ndarray:
        """Build these texts' position bitmasks by chunk and class. Padding matches any position."""
        masks = np.zeros((len(self.chunks), CLASSES), np.uint64)
        chunk_ids = self.chunks_of(text_ids)
        for position, symbols in enumerate(self.chunks[chunk_ids].T):
            masks.ravel()[chunk_ids * CLASSES + symbols] |= np.uint64(1 << position)
        masks[:, 0] = ALL_BITS
        return masks

    def may_be_within(
        self,
        match_masks: np.ndarray,
        longer: np.ndarray,
        shorter: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Return False for pairs whose edit distance is known to exceed ``max_edits``.

        Each column of a pair's distance matrix is stored as its ``top`` value and bit vectors of
        positive (``vp``) and negative (``vn``) vertical deltas. Only the band of words reachable
        within ``max_edits`` is kept. Values never decrease along the diagonal that ends in the
        final distance, so a pair is pruned as soon as that diagonal exceeds the limit.
        """
        length_diff = self.lengths[longer] - self.lengths[shorter]
        is_candidate = length_diff <= max_edits
        active, end = np.flatnonzero(is_candidate), 0
        top, first_word = np.zeros((2, len(active)), np.int64)
        vp = np.full(
            ((length_diff + max_edits).max() // 2 // BITS + 2, len(active)), ALL_BITS
        )
        vn = np.zeros_like(vp)
        while len(active) >= LEAST_PAIRS_IN_STEP:
            words = first_word + np.arange(len(vp) + 1)[:, None]
            columns = self.chunks[self.starts[shorter[active]] + end // BITS].T
            _advance_bit_vectors(
                vp, vn, match_masks, self.starts[longer[active]] + words[:-1], columns
            )
            top, end = top + BITS, end + BITS

            to_diagonal = end + length_diff[active] - words * BITS
            above = ~(ALL_BITS << to_diagonal[:-1].clip(0, BITS).view(np.uint64))
            is_candidate[active] = (
                top + _sum_deltas(vp & above, vn & above).sum(0) <= max_edits[active]
            )
            remaining = np.flatnonzero(
                is_candidate[active] & (end < self.lengths[shorter[active]])
            )

            word_tops = np.vstack([top, _sum_deltas(vp, vn)]).cumsum(axis=0)
            exceeds_limit = word_tops + abs(to_diagonal) > max_edits[active]
            n_above = (exceeds_limit & (to_diagonal > 0))[1:, remaining].sum(axis=0)
            n_below = (exceeds_limit & (to_diagonal < 0))[:-1, remaining].sum(axis=0)
            band_width = (len(words) - n_above - n_below).max(initial=0)
            band = np.minimum(n_above + np.arange(band_width)[:, None], len(vp))
            zeros = np.zeros(len(active), np.uint64)
            vp = np.vstack([vp, ~zeros])[band, remaining]
            vn = np.vstack([vn, zeros])[band, remaining]
            active = active[remaining]
            top = word_tops[n_above, remaining]
            first_word = first_word[remaining] + n_above
        return is_candidate


def find_candidate_pairs(
    texts: pa.Array,
    probes: np.ndarray,
    targets: np.ndarray,
    group: np.ndarray,
    most_edits: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[int, int]]:
    """Yield each distinct probe-target pair that may be within the shorter text's edit limit.

    Pairs in the same ``group`` are skipped. The caller may merge groups while iterating.
    """
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    order = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    # Rows index the longer text of each pair, and columns the shorter.
    is_candidate = np.isin(order, probes)[:, None] & np.isin(order, targets)
    is_candidate = np.tril(is_candidate | is_candidate.T) & (
        group[order, None] != group[order]
    )
    is_candidate &= lengths[order, None] <= lengths[order] + most_edits(lengths[order])
    if np.count_nonzero(is_candidate) < LEAST_PAIRS_FOR_PIECES:
        yield from map(tuple, order[np.argwhere(is_candidate)].tolist())
        return

    has_candidate = is_candidate.any(axis=0) | is_candidate.any(axis=1)
    order = order[has_candidate]
    is_candidate = is_candidate[has_candidate][:, has_candidate]
    chunked = ChunkedTexts(texts.take(order))
    max_edits = most_edits(lengths[order])
    candidate_columns = np.flatnonzero(is_candidate.any(axis=0))
    for start in range(0, len(candidate_columns), BITS):
        columns = candidate_columns[start : start + BITS]
        rows = np.flatnonzero(is_candidate[:, columns].any(axis=1))
        is_candidate[np.ix_(rows, columns)] &= (
            chunked.missing_pieces(rows, columns) <= max_edits[columns]
        )

    pairs = np.argwhere(is_candidate)
    match_masks = None
    for batch in _batch_by_width(pairs, max_edits[pairs[:, 1]] // BITS + 2):
        batch = batch[group[order[batch[:, 0]]] != group[order[batch[:, 1]]]]
        if len(batch) >= LEAST_PAIRS_IN_STEP:
            match_masks = (
                chunked.matches(np.unique(pairs[:, 0]))
                if match_masks is None
                else match_masks
            )
            batch = batch[
                chunked.may_be_within(match_masks, *batch.T, max_edits[batch[:, 1]])
            ]
        yield from map(tuple, order[batch].tolist())


def _batch_by_width(pairs: np.ndarray, widths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of pairs whose band widths differ by less than a factor of two."""
    exponents = np.log2(widths).astype(np.int64)
    for exponent in np.unique(exponents):
        indices = np.flatnonzero(exponents == exponent)
        yield from (
            pairs[indices[batch]]
            for batch in slice_by_budget(widths[indices], WORDS_AT_ONCE)
        )


def _hash_ngrams(symbols: np.ndarray) -> list[np.ndarray]:
    """Hash the n-grams at each position along the first axis. The result is indexed by n - 1."""
    hashes = [symbols.astype(np.uint16)]
    for offset in range(1, LONGEST_PIECE):
        hashes.append(hashes[-1][:-1] * np.uint16(40503) + symbols[offset:])
    return hashes


def _count_cuts(symbols: np.ndarray, missing_masks: np.ndarray) -> np.ndarray:
    """Greedily cut each column after every missing n-gram, and count cuts by column and bit."""
    hashes, uncut_masks = _hash_ngrams(symbols), []
    counts = np.zeros(symbols.shape[1] * BITS, np.uint8)
    for position, is_text in enumerate((symbols > 0) * ALL_BITS):
        cut_mask = np.zeros(symbols.shape[1], "<u8")
        for lookback in reversed(range(min(position + 1, LONGEST_PIECE))):
            cut_mask |= missing_masks[lookback].take(
                hashes[lookback][position - lookback]
            )
            cut_mask &= uncut_masks[-lookback] if lookback else is_text
        uncut_masks.append(~cut_mask)
        counts += np.unpackbits(cut_mask.view(np.uint8), bitorder="little")
    return counts.reshape(-1, BITS)


def _advance_bit_vectors(
    vp: np.ndarray,
    vn: np.ndarray,
    match_masks: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> None:
    """Advance the Myers bit vectors by 64 columns, in place.

    ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and horizontal deltas. Each
    word lags one column behind the word above because it needs that word's carry.
    """
    offsets = rows * CLASSES
    reversed_cols = np.ascontiguousarray(columns[::-1], np.int64)
    hp_carry, hn_carry = np.zeros((2, len(vp) + 1, vp.shape[1]), np.uint64)
    hp_carry[0] = 1
    for step in range(1 - BITS, len(vp)):
        start = max(step, 0)
        end = min(step + BITS, len(vp))
        current = slice(start, end)
        below = slice(start + 1, end + 1)
        prev_vp, prev_vn = vp[current], vn[current]
        eq = match_masks.take(
            offsets[current] + reversed_cols[start - step : end - step], mode="clip"
        )
        eq |= prev_vn | hn_carry[current]
        diag_zero = ((eq & prev_vp) + prev_vp ^ prev_vp) | eq
        hp = prev_vn | ~(diag_zero | prev_vp)
        hn = prev_vp & diag_zero
        hp_shifted = hp << 1 | hp_carry[current]
        hn_shifted = hn << 1 | hn_carry[current]
        hp_carry[below], hn_carry[below] = hp >> BITS - 1, hn >> BITS - 1
        vp[current], vn[current] = (
            hn_shifted | ~(diag_zero | hp_shifted),
            hp_shifted & diag_zero,
        )


def _sum_deltas(vp: np.ndarray, vn: np.ndarray) -> np.ndarray:
    return np.bitwise_count(vp).astype(np.int64) - np.bitwise_count(vn)
