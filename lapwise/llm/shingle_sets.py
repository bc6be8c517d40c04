"""Word shingle sets for a chunk of texts, and the join keys used to find similar sets.

Sets are compared within size bands, each bounded by a power of two. A band hash-partitions shingles
into d + 1 segments, where d is the most shingles in which its largest set can differ from a similar
set. A set's shingles in one segment form a subset, keyed by the sum of their hashes. The key of a
deletion variant (a subset with one shingle removed) therefore takes a single subtraction.
"""

import hashlib
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapwise.llm.words import LOWER_CASE, HASH_MULTIPLIER, TokenizedTexts, mix64


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each pair of `starts` and `sizes`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class SimilarityConfig(NamedTuple):
    """Similarity settings: the number of words per shingle and the minimum Jaccard similarity."""

    shingle_words: int
    threshold: Fraction

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum symmetric difference from a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def smallest_partners(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the minimum size of a similar set."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes - 1)[1].astype(np.int64)


class ShingleSets:
    """The distinct word shingles of each text in a chunk.

    A text shorter than a shingle has one shingle, or none if it has no words. Text `t` has
    `sizes[t]` entries in `shingles`, starting at `starts[t]`. Shingle ids are valid only within the
    chunk and come from exact word comparison, not from hashing.
    """

    def __init__(self, texts: Sequence[bytes], measure: SimilarityConfig):
        self.measure = measure
        self._words = words = TokenizedTexts(texts, LOWER_CASE)
        shingle_counts = np.maximum(
            words.counts - measure.shingle_words + 1, words.counts > 0
        )
        text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
        shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
        word_ids = factorize(words.array()) + 1
        shingles = np.zeros_like(shingle_starts)
        base = int(word_ids.max(initial=0)) + 1
        for ids_at_offset in self._by_place(word_ids, shingle_starts, text_ids):
            fits_int64 = (int(shingles.max(initial=0)) + 1) * base < 1 << 63
            shingles = (
                shingles if fits_int64 else factorize(shingles)
            ) * base + ids_at_offset
        shingles = factorize(shingles)
        _, unique_indices = np.unique(text_ids << 32 | shingles, return_index=True)
        self._firsts = shingle_starts[unique_indices]
        self._owners = text_ids[unique_indices]
        self.shingles = shingles[unique_indices]
        self.sizes = np.bincount(self._owners, minlength=len(texts))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _by_place(
        self, word_values: np.ndarray, shingle_starts: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each shingle's word value at offset 0, 1 and so on; 0 past the end of the text."""
        text_ends = self._words.bounds[1:][text_ids]
        for offset in range(self.measure.shingle_words):
            yield word_values.take(shingle_starts + offset, mode="clip") * (
                shingle_starts + offset < text_ends
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entry in `shingles` that is stable across chunks."""
        hashes = np.zeros(len(self.shingles), np.uint64)
        for word_hashes in self._by_place(
            self._words.hashes(), self._firsts, self._owners
        ):
            hashes = hashes * HASH_MULTIPLIER + word_hashes
        return mix64(hashes)

    def digests(self) -> list[bytes | None]:
        """Return the SHA-256 digest of each text's words, or None if it has no words."""
        normalized_texts = self._words.phrases(
            self._words.bounds[:-1], self._words.bounds[1:]
        )
        return [
            hashlib.sha256(text).digest() if size else None
            for text, size in zip(normalized_texts, self.sizes)
        ]

    def similar(self, text_id: int, candidate_ids: Sequence[int]) -> np.ndarray:
        """Return whether each candidate is similar to text `text_id`, which must have words."""
        in_text = np.zeros(len(self._words.starts), bool)
        in_text[self.shingles[self.starts[text_id] :][: self.sizes[text_id]]] = True
        sizes = self.sizes[candidate_ids]
        is_shared = in_text[
            self.shingles[concat_ranges(self.starts[candidate_ids], sizes)]
        ]
        intersection_sizes = np.diff(
            np.append(0, np.cumsum(is_shared))[np.cumsum(sizes)], prepend=0
        )
        return intersection_sizes >= self.measure.smallest_partners(
            sizes + self.sizes[text_id] - intersection_sizes
        )


class Segmented(NamedTuple):
    """Sets partitioned into segments, once per band in which they can match a set no larger.

    Entry `i` is the set of text `texts[i]` in band `bands[i]`, where it differs from any similar
    set in fewer than `needed[i]` shingles. It has `segments[i]` subsets, stored contiguously in
    `keys`. `shorter_keys[j]` is the key of subset `deleted_from[j]` with one shingle deleted.
    """

    texts: np.ndarray
    bands: np.ndarray
    segments: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    deleted_from: np.ndarray
    shorter_keys: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets) -> "Segmented":
        """Partition the non-empty sets into segments."""
        min_bands = _size_band(sets.measure.smallest_partners(sets.sizes))
        band_counts = (_size_band(sets.sizes) - min_bands + 1) * (sets.sizes > 0)
        text_ids = np.repeat(np.arange(len(band_counts)), band_counts)
        bands = concat_ranges(min_bands, band_counts)
        sizes = sets.sizes[text_ids]
        segment_counts = sets.measure.most_differences(1 << bands) + 1
        needed = sets.measure.most_differences(np.minimum(sizes, 1 << bands)) + 1

        hashes = sets.hashes()[concat_ranges(sets.starts[text_ids], sizes)]
        segment_ids = (hashes >> 33).astype(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        subset_ids = (
            np.repeat(np.cumsum(segment_counts) - segment_counts, sizes) + segment_ids
        )
        keys = mix64(concat_ranges(bands + 1 << 40, segment_counts).view(np.uint64))
        np.add.at(keys, subset_ids, hashes)
        deletion_keys = (keys[subset_ids] - hashes).view(np.int64)
        return cls(
            text_ids,
            bands,
            segment_counts,
            needed,
            keys.view(np.int64),
            subset_ids,
            deletion_keys,
        )

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Allocate 0, 1 or 2 units per subset by greedily taking each entry's `needed` cheapest.

        A subset's second unit is priced no lower than its first, which must be allocated before it.
        """
        entry_ids = np.tile(np.repeat(np.arange(len(self.needed)), self.segments), 2)
        costs = np.append(first_costs, np.maximum(first_costs, second_costs))
        cost_order = np.lexsort([costs, entry_ids])
        selected_units = cost_order[
            concat_ranges(2 * (np.cumsum(self.segments) - self.segments), self.needed)
        ]
        return np.bincount(selected_units % len(self.keys), minlength=len(self.keys))
