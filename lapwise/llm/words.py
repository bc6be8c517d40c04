"""Vectorized word tokenization and n-gram hashing for batches of UTF-8 texts."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from lapwise.llm.batches import Columns, apply_text_udf

_BYTES = bytes(range(256))
_SPACE = ord(" ")

# Byte translation tables, passed as `spelling`. Any byte mapped to a space is a word delimiter.
VERBATIM = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in _BYTES)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else _SPACE for b in _BYTES
).lower()

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_PHRASES_AT_ONCE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling hash of every complete window of `size` words."""
    powers = np.cumprod(np.full(len(word_hashes), HASH_MULTIPLIER))
    prefix_sums = np.cumsum(
        np.concatenate([np.zeros(1, np.uint64), word_hashes * powers])
    )
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return mix64(
        window_sums * np.cumprod(np.full(len(window_sums), _INVERSE_MULTIPLIER))
    )


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text `t` has `counts[t]` words, starting at index `bounds[t]`. `data` holds all words, normalized
    by the `spelling` table and each followed by one space. Word `w` begins at its byte `starts[w]`.
    """

    def __init__(self, texts: Sequence[bytes], spelling: bytes):
        raw = np.frombuffer(b" ".join([b"", *texts, b""]).translate(spelling), np.uint8)
        in_word = raw != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._raw_starts = boundaries[::2]
        self._text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self._raw_starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.data = raw[1:][in_word[1:] | in_word[:-1]].tobytes()
        self.starts = np.concatenate(
            [[0], np.cumsum(boundaries[1::2] - boundaries[::2] + 1)]
        )

    def array(self) -> pa.Array:
        """Return a zero-copy Arrow array of the words, with trailing spaces, for exact lookups."""
        buffers = [
            None,
            pa.py_buffer(self.starts.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1, buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = np.diff(self.starts)
        hashes = mix64(
            uint64_view[self.starts[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[long_words] - offset
            next_bytes = (
                uint64_view[self.starts[long_words] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[long_words] = mix64(hashes[long_words] ^ next_bytes)
            long_words = long_words[remaining > 8]
        hashes[long_words] = self.digests(long_words, long_words + 1)
        return hashes

    def phrases(
        self, word_starts: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[bytes]:
        """Iterate over the word ranges (end exclusive), each joined by single spaces."""

        def get_byte_slices(offset: int) -> Iterator[slice]:
            batch = slice(offset, offset + _PHRASES_AT_ONCE)
            byte_starts = self.starts[word_starts[batch]]
            byte_ends = self.starts[word_ends[batch]] - 1
            return map(slice, byte_starts.tolist(), byte_ends.tolist())

        slice_batches = map(
            get_byte_slices, range(0, len(word_starts), _PHRASES_AT_ONCE)
        )
        return map(self.data.__getitem__, chain.from_iterable(slice_batches))

    def digests(self, word_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the 64-bit XXH3 digest of each word range, as produced by `phrases`."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.phrases(word_starts, word_ends)), np.uint64
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every `size`-word window within a single text."""
        text_indices = np.repeat(np.arange(len(self.counts)), self.counts)
        window_starts = np.flatnonzero(
            np.arange(len(text_indices)) + size <= self.bounds[1:][text_indices]
        )
        return window_starts, text_indices[window_starts]

    def original_offset(self, text_index: int, word_index: int) -> int:
        """Return a word's byte offset in its original text, or the text length if past the last word."""
        if word_index < self.counts[text_index]:
            return (
                self._raw_starts[self.bounds[text_index] + word_index]
                - self._text_starts[text_index]
            )
        return self._text_starts[text_index + 1] - self._text_starts[text_index] - 1


def _remove_spans_batch(
    texts: list[bytes], spans: list[list[dict] | None], spelling: bytes
) -> Columns:
    tokens = TokenizedTexts(texts, spelling)
    removed_counts = np.zeros(len(texts), np.int64)
    remainders = []
    for index, text in enumerate(texts):
        segments, next_word, next_byte = [], 0, 0
        for start, end in sorted(
            (span["start"], span["end"]) for span in spans[index] or ()
        ):
            if end > next_word:
                segments.append(text[next_byte : tokens.original_offset(index, start)])
                removed_counts[index] += end - max(start, next_word)
                next_word = end
                next_byte = tokens.original_offset(index, end)
        remainders.append(b"".join([*segments, text[next_byte:]]))
    return tokens.counts, removed_counts, remainders


def remove_spans(text: Column, spans: Column, spelling: bytes) -> Column:
    """Remove word spans (`start`, `end` exclusive, in any order) from a binary text column.

    Returns a struct of `n_words`, `n_removed` and `remainder`. Each word is removed along with its
    trailing delimiters; all other bytes are preserved.
    """
    schema = "n_words long, n_removed long, remainder binary"
    return apply_text_udf(
        partial(_remove_spans_batch, spelling=spelling), schema, text, spans
    )
