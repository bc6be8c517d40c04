"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

A document's reference is all documents with a smaller id. To narrow the search, each window of
words gets an anchor (minimizer): the smallest hash among its shorter word n-grams. Consecutive
windows with the same anchor form a passage, and passages with the same anchor form a reference
block. Equal windows have equal anchors, so a passage only has to be matched within its own block.

Each block is indexed by its sorted suffixes, and its passages are factorized greedily against those
of earlier documents. A greedy parse can split a repeated window, so windows that cross a factor's
end are looked up as well. Factors at least one window long are the duplicate spans.

Text is shuffled only for blocks that span multiple documents. Passages with the same anchor and
64-bit digest form an equivalence class. The passage from its first document is factorized in the
block. One later passage is factorized against the first by comparing actual bytes, and its factors
are reused for the rest of the class. A block that is still oversized is split into sub-blocks with
whole windows as anchors, which are factorized the same way.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from lapwise.llm.batches import Columns, map_batches, chunk_text_batches
from lapwise.llm.corpus import Materializer, row_key, text_bytes, working_tables
from lapwise.llm.words import VERBATIM, TokenizedTexts, window_hashes, remove_spans
from lapwise.operators.joins import join_group
from lapwise.operators.unions import union_all
from lapwise.storage import materialize

WINDOW_WORDS = 50
BLOCK_PASSAGES = 1000

_FACTORS_PER_BATCH = 10_000
# A text is either a whole document or an excerpt starting at word `offset`.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_TEXT_KEY = [*_DOCUMENT_KEY, "offset"]
_PASSAGE_SCHEMA = "doc_id long, text_hash long, offset int, start int, end int, anchor long, digest long"
# A block's digest is 0, unless the block represents a single equivalence class.
_BLOCK_KEY = ["anchor", "digest"]
_LOCATION_SCHEMA = (
    "doc_id long, text_hash long, offset int, anchor long, digest long, role string"
)
_EXCERPT_SCHEMA = f"{_LOCATION_SCHEMA}, text binary"
_FACTOR_SCHEMA = f"{_LOCATION_SCHEMA}, start int, end int, source_id long"
# Excerpt roles: factorized for its own document, factorized for its class, or split again.
_OWN, _CLASS, _CROWDED = "own", "class", "crowded"


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches):
        tokens = TokenizedTexts(chunk["text"].to_pylist(), VERBATIM)
        window_starts, text_indices = tokens.windows(window)
        if not len(window_starts):
            continue
        anchors = _sliding_minimum(
            window_hashes(tokens.hashes(), anchor), window - anchor + 1
        )
        anchors = anchors[window_starts].view(np.int64)
        positions = np.arange(len(window_starts))
        changed = np.append(
            True,
            (anchors[1:] != anchors[:-1]) | (text_indices[1:] != text_indices[:-1]),
        )
        # The anchor never changes in periodic text, so also cap each passage at `window` windows.
        first_windows = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * changed)) % window == 0
        )
        starts, ends = (
            window_starts[first_windows],
            window_starts[np.append(first_windows[1:], len(window_starts)) - 1]
            + window,
        )
        text_indices, digests = text_indices[first_windows], tokens.digests(
            starts, ends
        ).view(np.int64)
        spans = (boundary - tokens.bounds[text_indices] for boundary in (starts, ends))
        yield *chunk.select(_TEXT_KEY).take(text_indices).columns, *spans, anchors[
            first_windows
        ], digests


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches):
        tokens = TokenizedTexts(chunk["text"].to_pylist(), VERBATIM)
        text_indices = np.repeat(np.arange(len(chunk)), chunk["wanted"].value_lengths())
        starts, ends, *block_columns = chunk["wanted"].flatten().flatten()
        texts = tokens.phrases(
            *(
                tokens.bounds[text_indices] + boundary.to_numpy()
                for boundary in (starts, ends)
            )
        )
        offsets = chunk["offset"].to_numpy()[text_indices] + starts.to_numpy()
        yield *chunk.select(_DOCUMENT_KEY).take(
            text_indices
        ).columns, offsets, *block_columns, list(texts)


class ReferenceBlock:
    """A sorted index of passage suffixes that are at least one window long."""

    def __init__(self, window: int):
        self._window = window
        self._suffixes: list[bytes] = []
        self._sources: list[int] = []

    def _word_starts(self, passage: bytes) -> list[int]:
        return list(
            accumulate((len(word) + 1 for word in passage.split(b" ")), initial=0)
        )

    def add(self, passage: bytes, doc_id: int) -> None:
        """Index a passage, given as words joined by single spaces."""
        terminated = passage + b" "
        for start in self._word_starts(passage)[: -self._window]:
            suffix = terminated[start:]
            index = bisect_left(self._suffixes, suffix)
            if index == len(self._suffixes) or not self._suffixes[index].startswith(
                suffix
            ):
                self._suffixes.insert(index, suffix)
                self._sources.insert(index, doc_id)

    def _longest_match(
        self, suffix: bytes, first_window: bytes
    ) -> tuple[int, int] | None:
        """Return the word count and source id of the longest match, or None if there is no match.

        The longest match is always adjacent to `suffix` in sorted order.
        """
        insertion_point = bisect_left(self._suffixes, suffix)
        matches = [
            (
                commonprefix([suffix, self._suffixes[index]]).count(b" "),
                self._sources[index],
            )
            for index in range(
                max(insertion_point - 1, 0),
                min(insertion_point + 1, len(self._suffixes)),
            )
            if self._suffixes[index].startswith(first_window)
        ]
        return max(matches, default=None)

    def factors(self, passage: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, source_id)` factors covering every indexed window in the passage."""
        terminated = passage + b" "
        starts = self._word_starts(passage)
        word_index = 0
        while self._suffixes and word_index + self._window < len(starts):
            first_window = terminated[
                starts[word_index] : starts[word_index + self._window]
            ]
            if match := self._longest_match(
                terminated[starts[word_index] :], first_window
            ):
                length, source_id = match
                yield word_index, word_index + length, source_id
                # Resume at the first window that crosses the factor's end.
                word_index += length - self._window
            word_index += 1


def _factorize_blocks(excerpts: Iterator[dict], window: int) -> Iterator[tuple]:
    for _, block in groupby(excerpts, itemgetter(*_BLOCK_KEY)):
        reference, pending = ReferenceBlock(window), {}
        for doc_id, doc_excerpts in groupby(block, itemgetter("doc_id")):
            while pending:
                reference.add(*pending.popitem())
            for excerpt in doc_excerpts:
                pending[excerpt["text"]] = doc_id
                for factor in reference.factors(excerpt["text"]):
                    yield *itemgetter(*_TEXT_KEY, *_BLOCK_KEY, "role")(excerpt), *factor


def _factorize_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    excerpts = (
        row for chunk in chunk_text_batches(batches) for row in chunk.to_pylist()
    )
    factors = _factorize_blocks(excerpts, window)
    while batch := list(islice(factors, _FACTORS_PER_BATCH)):
        yield list(zip(*batch))


def _find_shared_passages(
    texts: DataFrame, window: int, anchor: int, persist: Materializer
) -> DataFrame:
    """Return the passages in multi-document blocks, with each class's first and last document id."""
    with working_tables(texts.sparkSession, "passages") as persist_temp:
        extract_passages = partial(_extract_passages, window=window, anchor=anchor)
        passages = persist_temp(map_batches(texts, extract_passages, _PASSAGE_SCHEMA))
        blocks = passages.groupBy("anchor").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("digest") < F.max("digest")).alias("varied"),
        )
        shared = persist_temp(
            join_group(passages, blocks.where("shared").drop("shared"), ["anchor"])
        )
        id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        return persist(
            join_group(shared, shared.groupBy(*_BLOCK_KEY).agg(*id_bounds), _BLOCK_KEY)
        )


def _build_block_excerpts(
    texts: DataFrame, shared: DataFrame, block_passages: float
) -> DataFrame:
    """Extract the text of each passage that needs factorizing, with its block key and `role`."""
    doc_id = col("doc_id")
    first_id = col("first_id")
    last_id = col("last_id")
    originals = shared.where(col("varied") & (doc_id == first_id))
    role = when(count("*") > block_passages, _CROWDED).otherwise(_OWN).alias("role")
    originals = join_group(originals, originals.groupBy("anchor").agg(role), ["anchor"])
    representatives = shared.where(
        (first_id < last_id) & doc_id.isin(first_id, last_id)
    )
    representatives = representatives.withColumn("role", lit(_CLASS))
    selected = originals.withColumn("digest", lit(0)).unionByName(representatives)
    spans = collect_set(struct("start", "end", *_BLOCK_KEY, "role")).alias("wanted")
    return map_batches(
        texts.join(selected.groupBy(*_TEXT_KEY).agg(spans), _TEXT_KEY),
        _extract_excerpts,
        _EXCERPT_SCHEMA,
    )


def _find_long_factors(
    documents: DataFrame, window: int, block_passages: int, persist: Materializer
) -> DataFrame:
    texts = documents.where(col("doc_id").isNotNull()).withColumn("offset", lit(0))
    role, excerpts, duplicates = col("role"), [], []
    for anchor, limit in (
        (max(window // 3, 1), block_passages),
        (window, float("inf")),
    ):
        shared = _find_shared_passages(texts, window, anchor, persist)
        later_passages = shared.where(col("doc_id") > col("first_id"))
        duplicates.append(
            later_passages.selectExpr(
                *_DOCUMENT_KEY, "offset + start AS offset", *_BLOCK_KEY
            )
        )
        block_excerpts = persist(_build_block_excerpts(texts, shared, limit))
        excerpts.append(block_excerpts.where(role != _CROWDED))
        texts = block_excerpts.where(role == _CROWDED).select(*_TEXT_KEY, "text")
        if texts.isEmpty():
            break
    blocks = (
        union_all(excerpts)
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, *_TEXT_KEY)
    )
    factors = persist(
        map_batches(blocks, partial(_factorize_batches, window=window), _FACTOR_SCHEMA)
    )
    class_factors = factors.where(role == _CLASS).drop(*_TEXT_KEY).distinct()
    duplicate_factors = join_group(union_all(duplicates), class_factors, _BLOCK_KEY)
    document_bounds = (
        (col("offset") + col(boundary)).alias(boundary) for boundary in ("start", "end")
    )
    all_factors = duplicate_factors.unionByName(factors.where(role == _OWN))
    return all_factors.select(*_DOCUMENT_KEY, *document_bounds, "source_id")


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_passages: int = BLOCK_PASSAGES,
) -> DataFrame:
    """Remove every run of `window_words` words that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the remaining `text`, and the
    removed word `spans` (`start`, `end` exclusive, `source_id`), which may overlap.

    Words are split on ASCII whitespace and compared verbatim, always against the original input.
    Null text is treated as empty. Repeats within a document are kept, and rows with the same id are
    not deduplicated against each other. Rows with a null id are never matched. Texts are never
    truncated, and empty input returns no rows. Other columns are ignored.
    `block_passages` limits the size of a reference block and does not affect which words are removed.
    """
    documents = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    documents = documents.select("row.doc_id", "row.text_hash", "text")
    with working_tables(docs.sparkSession, "factors") as persist:
        factors = _find_long_factors(documents, window_words, block_passages, persist)
        spans = sort_array(collect_set(struct("start", "end", "source_id"))).alias(
            "spans"
        )
        spans_by_document = materialize(
            factors.groupBy(*_DOCUMENT_KEY).agg(spans), "duplicate-spans"
        )
    with_spans = documents.join(spans_by_document, _DOCUMENT_KEY, "left")
    return with_spans.withColumn(
        "cut", remove_spans(col("text"), col("spans"), VERBATIM)
    ).select(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        col("cut.remainder").cast("string").alias("text"),
        coalesce("spans", array()).alias("spans"),
    )
