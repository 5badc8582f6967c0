"""Detect license notices anywhere in a text using sliding-window MinHash and exact containment.

A text's word shingles are covered by windows of several sizes with 50% overlap, so any passage as
long as a template fits within one window of that template's size. If the window contains enough of
the template, their Jaccard similarity has a known lower bound. The number of LSH bands is derived
from that bound and the accepted false negative rate. Windows that share a band key with a template
are then verified exactly. Templates are shipped to the executors, so a scan takes a single pass
with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.batches import sizes_to_offsets, concat_ranges, make_text_udf
from firmatlas.llm.license_notices import NOTICES
from firmatlas.llm.words import (
    Words,
    permutation_multipliers,
    tokenize_alphanumeric,
    shingles,
)

SHINGLE_WORDS = 2
ROWS_PER_BAND = 2
# Windows are two strides long. The stride doubles from one window size to the next.
MIN_STRIDE = 4
# Longer notices are split into clauses of at most this many shingles, each matched independently.
MAX_TEMPLATE_SHINGLES = 32
MATCHES_SCHEMA = (
    "array<struct<license string, containment double, start bigint, end bigint>>"
)


class _Template(NamedTuple):
    license: str
    shingles: frozenset[int]


class _TemplateGroup(NamedTuple):
    """Templates that share a window stride, with their LSH keys indexed by band."""

    stride: int
    templates: list[_Template]
    keys: np.ndarray


class _Match(NamedTuple):
    """A template match spanning shingles ``first`` to ``last``. Better matches compare greater."""

    containment: float
    size: int
    license: str
    first: int
    last: int


@dataclass(frozen=True)
class TemplateIndex:
    """LSH index of all template band keys, with each band's MinHash multipliers in ``factors``."""

    least_containment: float
    factors: np.ndarray
    sizes: list[_TemplateGroup]

    @classmethod
    def of(
        cls,
        notices: Mapping[str, Iterable[str]] = NOTICES,
        min_containment: float = 0.9,
        false_negative_rate: float = 1e-4,
    ) -> Self:
        """Build an index from the notices of each license.

        Args:
            min_containment: minimum fraction of a template's shingles that a window must contain.
            false_negative_rate: maximum probability that such a window shares no band key with it.
        """
        templates_by_stride: dict[int, list[_Template]] = {}
        for license_id, clause in _iter_clauses(notices):
            stride = max(MIN_STRIDE, 1 << (len(clause) - 2).bit_length())
            templates_by_stride.setdefault(stride, []).append(
                _Template(license_id, frozenset(clause.tolist()))
            )
        band_counts = {
            stride: compute_band_count(
                min(len(template.shingles) for template in templates),
                2 * stride,
                min_containment,
                false_negative_rate,
            )
            for stride, templates in templates_by_stride.items()
        }
        factors = permutation_multipliers(
            0, max(band_counts.values()) * ROWS_PER_BAND
        ).reshape(-1, ROWS_PER_BAND)
        groups = []
        for stride, templates in sorted(templates_by_stride.items()):
            hashes = (
                _truncate_hashes(np.array(list(template.shingles), np.uint64))
                for template in templates
            )
            minhashes = np.stack(
                [(factors[: band_counts[stride], :, None] * h).min(2) for h in hashes],
                2,
            )
            groups.append(
                _TemplateGroup(
                    stride, templates, np.stack(list(map(_band_key, minhashes)))
                )
            )
        return cls(min_containment, factors, groups)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        words = tokenize_alphanumeric(texts)
        hashes, offsets = shingles(words, SHINGLE_WORDS)
        matches_by_text: list[set[_Match]] = [set() for _ in range(len(texts))]
        for text_idx, start, stride, template in self._candidates(hashes, offsets):
            window = hashes[offsets[text_idx] : offsets[text_idx + 1]][
                start : start + 2 * stride
            ].tolist()
            size = len(template.shingles)
            containment = len(template.shingles.intersection(window)) / size
            if containment >= self.least_containment:
                positions = [
                    i
                    for i, shingle in enumerate(window, start)
                    if shingle in template.shingles
                ]
                matches_by_text[text_idx].add(
                    _Match(
                        containment, size, template.license, positions[0], positions[-1]
                    )
                )
        fields = {"license": pa.string(), "containment": pa.float64()}
        match_type = pa.struct(fields | {"start": pa.int64(), "end": pa.int64()})
        results = [
            [_locate_match(m, words, i) for m in _select_best_matches(matches)]
            for i, matches in enumerate(matches_by_text)
        ]
        return pa.array(results, pa.list_(match_type))

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, _Template]]:
        """Yield (text index, window start, stride, template) for each LSH candidate pair."""
        # Pad each text with its last shingle so that no window crosses into the next text.
        counts = np.diff(offsets)
        max_stride = self.sizes[-1].stride
        padded_sizes = (-(-counts // max_stride) + (counts > 0)) * max_stride
        padded_indices = np.minimum(
            concat_ranges(offsets[:-1], padded_sizes),
            np.repeat(offsets[1:] - 1, padded_sizes),
        )
        padded_offsets = sizes_to_offsets(padded_sizes)
        for group_idx, window_idx, template_idx in self._collisions(
            _truncate_hashes(hashes[padded_indices])
        ):
            stride, templates, _ = self.sizes[group_idx]
            text_idx = (
                int(np.searchsorted(padded_offsets, window_idx * stride, "right")) - 1
            )
            start = window_idx * stride - int(padded_offsets[text_idx])
            if start < counts[text_idx]:
                yield text_idx, start, stride, templates[template_idx]

    def _collisions(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        block_hashes = hashes.reshape(-1, MIN_STRIDE).T.copy()
        collisions = set()
        prefix_filter = np.zeros(1 << 16, bool)
        for band, factors in enumerate(self.factors):
            minhashes = np.stack([(block_hashes * f).min(axis=0) for f in factors])
            stride = MIN_STRIDE
            for group_idx, group in enumerate(self.sizes):
                if band >= len(group.keys):
                    continue
                while stride < group.stride:
                    minhashes = np.minimum(minhashes[:, ::2], minhashes[:, 1::2])
                    stride = 2 * stride
                keys = _band_key(np.minimum(minhashes[:, :-1], minhashes[:, 1:]))
                # Prefilter on the key's top 16 bits to rule out nearly all windows in one lookup.
                prefix_filter[group.keys[band] >> 16] = True
                candidates = prefix_filter.take(keys >> 16).nonzero()[0]
                prefix_filter[group.keys[band] >> 16] = False
                rows, template_indices = (
                    keys[candidates, None] == group.keys[band]
                ).nonzero()
                pairs = zip(candidates[rows].tolist(), template_indices.tolist())
                collisions.update(
                    (group_idx, window_idx, template_idx)
                    for window_idx, template_idx in pairs
                )
        return collisions


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Add the ``matches`` found in each row's full text and their sorted, distinct ``licenses``.

    Each match has a ``license``, its template's ``containment``, and zero-based ``start`` and
    ``end`` code point offsets. Matching ignores case, punctuation and line breaks. Overlapping
    matches are resolved by highest containment, then longest template, then last license name in
    sort order. Null or empty text produces empty lists.
    """
    matches = make_text_udf((index or TemplateIndex.of()).matches, MATCHES_SCHEMA)(
        "text"
    )
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return docs.withColumn("matches", matches).withColumn("licenses", licenses)


def compute_band_count(
    template_size: int, window_size: int, containment: float, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to meet the false negative rate at this containment."""
    overlap = math.ceil(containment * template_size - 1e-9)
    jaccard = overlap / (window_size + template_size - overlap)
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(jaccard**ROWS_PER_BAND))
    )


def _iter_clauses(
    notices: Mapping[str, Iterable[str]],
) -> Iterator[tuple[str, np.ndarray]]:
    for license_id, texts in notices.items():
        for text in texts:
            words = tokenize_alphanumeric(pa.array([text]))
            if len(words.hashes) < SHINGLE_WORDS:
                raise ValueError(
                    f"A notice needs at least {SHINGLE_WORDS} words: {text!r}"
                )
            hashes, _ = shingles(words, SHINGLE_WORDS)
            for clause in np.array_split(
                hashes, math.ceil(len(hashes) / MAX_TEMPLATE_SHINGLES)
            ):
                yield license_id, clause


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _band_key(minima: np.ndarray) -> np.ndarray:
    """Combine a band's MinHash values into one key per column."""
    key = np.uint32(0)
    for row in minima:
        key = (key + row) * np.uint32(0x9E3779B1)
    return key


def _select_best_matches(matches: Iterable[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected, covered = [], set()
    for match in sorted(matches, reverse=True):
        span = range(match.first, match.last + 1)
        if covered.isdisjoint(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected, key=lambda match: match.first)


def _locate_match(
    match: _Match, words: Words, text_idx: int
) -> tuple[str, float, int, int]:
    first_word = words.bounds[text_idx]
    text_start = words.data_bounds[text_idx]
    byte_start = words.starts[first_word + match.first]
    byte_end = words.ends[first_word + match.last + SHINGLE_WORDS - 1]
    char_start = len(words.data[text_start:byte_start].decode())
    return (
        match.license,
        match.containment,
        char_start,
        char_start + len(words.data[byte_start:byte_end].decode()),
    )
