"""Tests for the tokenization and batching array helpers against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm.batches import compress_arrays, chunk_text_batches, decompress_arrays
from lapwise.llm.words import ALPHANUMERIC, VERBATIM, TokenizedTexts, window_hashes

HYPOTHESIS_SETTINGS = settings(database=None, deadline=None)
TEXTS_STRATEGY = st.lists(
    st.text("aB, \n\x0b\x1cé", max_size=60).map(str.encode), max_size=5
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokenization_matches_reference(texts):
    tokenizers = {
        VERBATIM: bytes.split,
        ALPHANUMERIC: lambda text: re.findall(rb"[a-z0-9\x80-\xff]+", text.lower()),
    }
    for mode, tokenize in tokenizers.items():
        tokenized = TokenizedTexts(texts, mode)
        word_indices = np.arange(tokenized.bounds[-1])
        assert tokenized.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert list(tokenized.phrases(word_indices, word_indices + 1)) == [
            w for t in texts for w in tokenize(t)
        ]


def test_phrase_order_is_preserved_across_batches(monkeypatch):
    monkeypatch.setattr("lapwise.llm.words._PHRASES_AT_ONCE", 2)
    starts = np.arange(5)
    phrases = TokenizedTexts([b"a b c d e f"], VERBATIM).phrases(starts, starts + 2)
    assert list(phrases) == [b"a b", b"b c", b"c d", b"d e", b"e f"]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 6, 7, 8, 30, 31, 32, 70]), st.sampled_from("ab\0")
        )
    )
)
def test_window_hashes_are_equal_iff_words_are_equal(word_specs):
    tokenized = TokenizedTexts(
        [
            " ".join(
                "x" * prefix_length + suffix for prefix_length, suffix in word_specs
            ).encode()
        ],
        VERBATIM,
    )
    for size in (1, 3):
        starts, _ = tokenized.windows(size)
        pairs = set(
            zip(
                tokenized.phrases(starts, starts + size),
                window_hashes(tokenized.hashes(), size),
            )
        )
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({window_hash for _, window_hash in pairs})
        )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_array_compression_round_trip(values):
    assert (
        decompress_arrays(compress_arrays([np.array(values, np.int64)]))[0].tolist()
        == values
    )


def test_chunking_preserves_row_order_and_bounds_chunk_size():
    texts = [b"", b"a" * 500, *[b"b" * 30] * 20, b""]
    batches = [
        pa.record_batch([pa.array(batch_texts, pa.binary())], ["text"])
        for batch_texts in (texts, [])
    ]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in chunk_text_batches(batches, chunk_bytes=100)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) < 100 for chunk in chunks)
