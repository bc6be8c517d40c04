"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as single characters. A priority queue holds the adjacent pairs that form a piece,
ordered by best score and then leftmost position, and each merge pushes the new pairs it creates.
No merge can cross two characters that are never adjacent in any piece. These boundaries split a
text into roughly word-sized segments, which each task caches to avoid merging them again.

The sentencepiece library provides the vocabulary, normalisation and decoding. It also validates
each Arrow batch: every newly merged segment and a sample of full texts. A mismatch fails the job.

The queue uses hundreds of bytes per character, and the library's uses nearly as much. Long texts
are therefore merged, validated and decoded in chunks, split only where the result is unaffected.
"""

import os
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, array_join, arrow_udf, col, sha2, size
from sentencepiece import SentencePieceProcessor

from lapwise.llm.batches import Columns, apply_text_udf
from lapwise.llm.corpus import text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"
CHECK_INTERVAL = 64

_MAX_CACHE_BYTES = 32 << 20
# A private-use character that is unchanged by normalisation and appears in no piece.
_SEPARATOR = "\ue123"
_SEGMENT_CHECK_INTERVAL = 16
# Characters or ids per chunk of a long text, and characters per merge window of a long run.
_CHUNK_SIZE = 1 << 17
_MERGE_WINDOW_SIZE = 1 << 11


def merge_symbols(word: str, costs: dict[str, float]) -> list[str]:
    """Merge adjacent symbols, lowest-cost pair first, until no remaining pair is in `costs`."""
    length = len(word)
    # `ends[i]` is the exclusive end of the symbol starting at `i`, or 0 once it is merged away.
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    heap = [
        (cost, i, i + 2)
        for i in range(length - 1)
        if (cost := costs.get(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (cost := costs.get(word[prev_starts[start] : end])) is not None:
            heappush(heap, (cost, prev_starts[start], end))
        if end < length and (cost := costs.get(word[start : ends[end]])) is not None:
            heappush(heap, (cost, start, ends[end]))
    return [word[start:end] for start, end in enumerate(ends) if end]


def merge_long_run(run: str, costs: dict[str, float]) -> list[str]:
    """Return the same result as `merge_symbols`, merging one window at a time to limit memory use.

    A symbol sequence is the correct BPE result if and only if each adjacent pair is reproduced when
    its text is merged in isolation. Each window is therefore re-merged with a growing number of
    preceding symbols until the pair at its boundary passes that check.
    """
    symbols: list[str] = []
    for start in range(0, len(run), _MERGE_WINDOW_SIZE):
        window = run[start : start + _MERGE_WINDOW_SIZE]
        lookback = 4
        while True:
            window = "".join(symbols[-lookback:]) + window
            del symbols[-lookback:]
            merged = merge_symbols(window, costs)
            boundary_pair = symbols[-1:] + merged[:1]
            if merge_symbols("".join(boundary_pair), costs) == boundary_pair:
                break
            lookback *= 2
        symbols.extend(map(sys.intern, merged))
    return symbols


def _split_into_chunks(
    items: Sequence, is_joined: Callable[..., bool]
) -> Iterator[Sequence]:
    """Yield one or more chunks of `_CHUNK_SIZE` items, extended to avoid splitting joined items."""
    start, end = 0, _CHUNK_SIZE
    while end < len(items):
        if is_joined(items[end - 1], items[end]):
            end += 1
        else:
            yield items[start:end]
            start, end = end, end + _CHUNK_SIZE
    yield items[start:]


class SentencePieceCodec:
    """SentencePiece encoder and decoder, serialized as the model bytes and initialised lazily."""

    def __init__(
        self, model_path: str | None = None, check_every: int = CHECK_INTERVAL
    ):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._model = Path(path).read_bytes()
        self._check_every = check_every
        # Cache mapping each UTF-32 segment to its packed token ids.
        self._merged: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = (
            token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        )
        return {processor.id_to_piece(token_id): token_id for token_id in regular_ids}

    @cached_property
    def _costs(self) -> dict[str, float]:
        return {
            piece: -self._library.get_score(token_id)
            for piece, token_id in self._ids.items()
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        return self._library.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray]:
        """A code point index and an adjacency matrix of the character pairs found in any piece."""
        pairs = np.array(
            [pair for piece in self._ids for pair in pairwise(map(ord, piece))]
        )
        code_points = np.unique(pairs)
        char_to_index = np.zeros(sys.maxunicode + 1, np.uint16)
        char_to_index[code_points] = np.arange(1, len(code_points) + 1)
        adjacency = np.zeros((len(code_points) + 1,) * 2, bool)
        adjacency[*char_to_index[pairs.T]] = True
        return char_to_index, adjacency

    def require_support(self) -> None:
        """Raise `ValueError` if the model has no byte fallback for unknown characters."""
        if not all(map(self._library.is_byte, self._byte_ids)):
            raise ValueError("The model must have byte fallback.")

    def _encode_segment(self, segment: str) -> list[int]:
        ids, piece_to_id = [], self._ids
        for symbol in merge_symbols(segment, self._costs):
            if symbol in piece_to_id:
                ids.append(piece_to_id[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _check_segments(self, segments: list[str], encoded: list[list[int]]) -> None:
        """Validate the encoded segments against the library, in batches joined by `_SEPARATOR`."""
        prefix_ids = self._library.encode(_SEPARATOR)
        separator_ids = self._encode_segment(_SEPARATOR)
        for start in range(0, len(segments), _SEGMENT_CHECK_INTERVAL):
            batch_slice = slice(start, start + _SEGMENT_CHECK_INTERVAL)
            actual_ids = prefix_ids + [
                token_id
                for ids in encoded[batch_slice]
                for token_id in ids + separator_ids
            ]
            _check_ids_match(
                actual_ids,
                self._library.encode(_SEPARATOR.join(["", *segments[batch_slice], ""])),
            )

    def _ids_of(self, segments: list[bytes]) -> pa.Array:
        if self._cached_bytes > _MAX_CACHE_BYTES:
            self._merged, self._cached_bytes = {}, 0
        uncached = [segment for segment in segments if segment not in self._merged]
        segment_texts = [segment.decode("utf-32-le") for segment in uncached]
        encoded = [self._encode_segment(segment) for segment in segment_texts]
        self._check_segments(segment_texts, encoded)
        self._merged.update(
            zip(uncached, (array("i", ids).tobytes() for ids in encoded))
        )
        self._cached_bytes += sum(map(len, uncached))
        return pa.array(map(self._merged.get, segments), pa.large_binary())

    def _can_merge(self, left: str, right: str) -> bool:
        char_to_index, adjacency = self._adjacency
        return adjacency[char_to_index[ord(left)], char_to_index[ord(right)]]

    def _parts(self, text: bytes) -> Iterator[str]:
        """Normalise the text and yield bounded chunks that can be encoded independently."""
        for chunk in _split_into_chunks(
            self._library.normalize(text).decode(), self._can_merge
        ):
            if len(chunk) <= _CHUNK_SIZE + _MERGE_WINDOW_SIZE:
                yield chunk
            else:
                symbols = merge_long_run(chunk, self._costs)
                for start in range(0, len(symbols), _MERGE_WINDOW_SIZE):
                    yield "".join(symbols[start : start + _MERGE_WINDOW_SIZE])

    def _segments(
        self, normalised_texts: list[str]
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded segments of all texts and each text's segment offset."""
        text_starts = np.cumsum([0, *map(len, normalised_texts)])
        utf32_bytes = "".join(normalised_texts).encode("utf-32-le")
        char_to_index, adjacency = self._adjacency
        char_indices = char_to_index.take(np.frombuffer(utf32_bytes, "<u4"))
        is_boundary = np.ones(len(char_indices) + 1, bool)
        is_boundary[1:-1] = ~adjacency[char_indices[:-1], char_indices[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(utf32_bytes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return segments.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def _encode_parts(self, chunks: list[str]) -> list[np.ndarray]:
        segments, offsets = self._segments(chunks)
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_segment = self._ids_of(unique_segments).take(segments.indices)
        ids_by_chunk = pa.LargeListArray.from_arrays(offsets, ids_by_segment)
        joined = pc.binary_join(ids_by_chunk, pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(ids, np.int32) for ids in joined.to_pylist()]

    def _encode_long_text(self, chunks: list[str], should_validate: bool) -> np.ndarray:
        encoded = []
        for chunk in chunks:
            encoded += self._encode_parts([chunk])
            if should_validate:
                self._check_segments([chunk], [encoded[-1].tolist()])
        return np.concatenate(encoded)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without BOS or EOS tokens."""
        chunks_by_text = [list(self._parts(text)) for text in texts]
        short_text_ids = iter(
            self._encode_parts(
                [chunks[0] for chunks in chunks_by_text if len(chunks) == 1]
            )
        )
        encoded = []
        for i, chunks in enumerate(chunks_by_text):
            should_validate = i % self._check_every == 0
            if len(chunks) > 1:
                encoded.append(self._encode_long_text(chunks, should_validate))
            else:
                encoded.append(next(short_text_ids))
                if should_validate:
                    _check_ids_match(
                        encoded[-1].tolist(), self._library.encode(texts[i])
                    )
        return encoded

    def _decode_together(self, left: int, right: int) -> bool:
        """Return whether `right` is a UTF-8 continuation byte or may still start the text."""
        return right in self._byte_ids[0x80:0xC0] or not self._library.decode(
            [int(left)]
        )

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token ids to text."""
        if not len(ids):
            return ""
        first_chunk, *remaining_chunks = _split_into_chunks(
            np.asarray(ids), self._decode_together
        )
        # The library strips a leading space, so prefix later chunks with a placeholder letter.
        placeholder_id = self._byte_ids[ord("x")]
        decode = self._library.decode
        remaining_texts = (
            decode([placeholder_id, *chunk.tolist()])[1:] for chunk in remaining_chunks
        )
        return "".join([decode(first_chunk.tolist()), *remaining_texts])


def _check_ids_match(actual: list[int], expected: list[int]) -> None:
    if actual != expected:
        raise ValueError(
            "The ids differ from the library's. Is this a plain merge-type model?"
        )


def encode_documents(
    docs: DataFrame,
    model_path: str | None = None,
    with_decoded: bool = False,
    check_every: int = CHECK_INTERVAL,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` and optionally the round-trip `decoded` text.

    The model defaults to the 32k vocabulary in `TOKENIZER_DIR`. All segments are validated against
    the library, as is one full text in every `check_every`. Null and empty texts produce no tokens
    and decode to an empty string. Rows are encoded independently, so null and duplicate `doc_id`
    values pass through. Other columns are ignored. Texts are never truncated, and empty input
    returns no rows.
    """
    SentencePieceCodec(model_path).require_support()
    codec = SentencePieceCodec(model_path, check_every)

    def encode_batch(texts: list[bytes]) -> Columns:
        encoded = codec.encode(texts)
        if with_decoded:
            return encoded, [codec.decode(ids) for ids in encoded]
        return [encoded]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    encoded_df = docs.select(
        "doc_id", apply_text_udf(encode_batch, schema, text_bytes()).alias("pieces")
    )
    return encoded_df.select("doc_id", "pieces.*")


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. Null token ids are skipped."""
    codec = SentencePieceCodec(model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            ids, lengths = (
                id_lists.flatten().to_numpy(),
                id_lists.value_lengths().fill_null(0).to_numpy(),
            )
            spans = pairwise([0, *np.cumsum(lengths)])
            yield pa.array(
                [codec.decode(ids[start:end]) for start, end in spans], pa.string()
            )

    return encoded_df.select("doc_id", decode(array_compact("ids")).alias("text"))


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, SHA-256s of the comma-joined ids and decoded text, and `ids`."""
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
