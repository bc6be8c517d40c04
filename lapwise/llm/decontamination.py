"""Detect and remove benchmark text in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast. Tasks compute the same rolling
hash over their documents and verify every hit against the benchmark text, so the corpus is read
once and not shuffled. A benchmark too large to broadcast is sharded, with one scan per shard.

Words are runs of digits, lowercased ASCII letters and non-ASCII characters. An item shorter than
the window size forms a single window; a null item or one without words has no windows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lapwise.llm.batches import Columns, apply_text_udf
from lapwise.llm.corpus import row_key, text_bytes
from lapwise.llm.words import ALPHANUMERIC, TokenizedTexts, window_hashes, remove_spans
from lapwise.storage import materialize

WINDOW_WORDS = 13
# A document is contaminated if at least 1 in this many of its words matches the benchmark.
WORDS_PER_HIT = 20
# Bytes of benchmark text per broadcast. The window index is about eight times as large.
BENCHMARK_SHARD_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 16
_HITS_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, items array<string>"
)


class _WindowIndex(NamedTuple):
    """Benchmark windows sorted by hash, each with its item and byte offsets in `data`."""

    sizes: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    item_ids: list[str | None]
    data: bytes

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in `hashes` of the values present in the index."""
        candidates = np.flatnonzero(
            self.occupied[_hash_to_slots(hashes, len(self.occupied))]
        )
        nearest = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        return candidates[self.hashes[nearest] == hashes[candidates]]

    def items_with(
        self, phrase: bytes, phrase_hash: np.uint64
    ) -> frozenset[str | None]:
        """Return the ids of the items that contain this window, excluding hash collisions."""
        start, end = (
            np.searchsorted(self.hashes, phrase_hash, side)
            for side in ("left", "right")
        )
        locations = self.places[start:end].tolist()
        return frozenset(
            self.item_ids[item]
            for item, lo, hi in locations
            if self.data[lo:hi] == phrase
        )


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _build_window_index(items: list[Row], window_words: int) -> _WindowIndex:
    words = TokenizedTexts([bytes(item.text) for item in items], ALPHANUMERIC)
    word_hashes = words.hashes()
    item_sizes = np.minimum(words.counts, window_words)
    sizes = sorted(set(item_sizes.tolist()) - {0})
    hashes = [np.empty(0, np.uint64)]
    locations = [np.empty((0, 3), np.uint32)]
    for size in sizes:
        starts, item_indices = words.windows(size)
        starts, item_indices = (
            values[item_sizes[item_indices] == size]
            for values in (starts, item_indices)
        )
        hashes.append(window_hashes(word_hashes, size)[starts])
        location_cols = [
            item_indices,
            words.starts[starts],
            words.starts[starts + size] - 1,
        ]
        locations.append(np.column_stack(location_cols).astype(np.uint32))
    hashes = np.concatenate(hashes)
    locations = np.concatenate(locations)
    occupied = np.zeros(max(8 << len(hashes).bit_length(), 1 << 18), bool)
    occupied[_hash_to_slots(hashes, len(occupied))] = True
    order = np.argsort(hashes)
    item_ids = [item.item_id for item in items]
    return _WindowIndex(
        sizes, occupied, hashes[order], locations[order], item_ids, words.data
    )


def _find_verified_hits(
    words: TokenizedTexts, windows: _WindowIndex
) -> Iterator[tuple[int, int, int, frozenset]]:
    """Yield (text index, start word, window size, item ids) for each benchmark window match."""
    word_hashes, items_by_phrase = words.hashes(), {}
    for size in windows.sizes:
        starts, text_indices = words.windows(size)
        hashes = window_hashes(word_hashes, size)[starts]
        matches = windows.probe(hashes)
        for i, phrase in zip(
            matches, words.phrases(starts[matches], starts[matches] + size)
        ):
            if phrase not in items_by_phrase:
                items_by_phrase[phrase] = windows.items_with(phrase, hashes[i])
            if items_by_phrase[phrase]:
                yield text_indices[i], starts[i], size, items_by_phrase[phrase]


def _scan(texts: list[bytes], windows: _WindowIndex) -> Columns:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hit_mask = np.zeros(words.bounds[-1], bool)
    item_sets_by_text = defaultdict(set)
    for text_idx, start, size, items in _find_verified_hits(words, windows):
        hit_mask[start : start + size] = True
        item_sets_by_text[text_idx].add(items)
    spans = [()] * len(texts)
    items = [()] * len(texts)
    for text_idx, item_sets in item_sets_by_text.items():
        text_mask = hit_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        boundaries = np.flatnonzero(
            np.diff(text_mask, prepend=False, append=False)
        ).tolist()
        spans[text_idx] = list(zip(boundaries[::2], boundaries[1::2]))
        items[text_idx] = sorted(frozenset().union(*item_sets) - {None})
    return words.counts, spans, items


def _broadcast_window_index(items: DataFrame, window_words: int) -> Broadcast:
    windows = _build_window_index(items.collect(), window_words)
    return items.sparkSession.sparkContext.broadcast(tuple(windows))


def _hits_column(windows: Broadcast) -> Column:
    return apply_text_udf(
        lambda texts: _scan(texts, _WindowIndex(*windows.value)),
        _HITS_SCHEMA,
        text_bytes(),
    )


def _shard_benchmark(benchmark: DataFrame, portion_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    (total_bytes,) = items.agg(F.sum(length("text") + _ITEM_OVERHEAD_BYTES)).first()
    n_shards = math.ceil((total_bytes or 1) / portion_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [items.where(shard_id == i) for i in range(n_shards)]


def _materialize_hits(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Eagerly scan for one shard, so its broadcast index is freed before the next one is built."""
    windows = _broadcast_window_index(items, window_words)
    scanned = docs.select(row_key().alias("row"), _hits_column(windows).alias("hits"))
    materialized = materialize(
        scanned.select("row", "hits.spans", "hits.items"), "benchmark-hits"
    )
    windows.destroy()
    return materialized.where(F.size("spans") > 0)


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_covered = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(n_covered.alias("words"), max_end.alias("reach"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "reach")))
    return aggregate(spans, initial, merge_span)["words"]


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int, portion_bytes: int
) -> DataFrame:
    """Return each row as `doc`, with its `n_words`, `n_hit`, `spans` and `items`."""
    lazy_shard, *eager_shards = _shard_benchmark(benchmark, portion_bytes)
    shard_hits = [
        _materialize_hits(docs, shard, window_words) for shard in eager_shards
    ]
    hits = _hits_column(_broadcast_window_index(lazy_shard, window_words))
    matched = docs.select(
        struct("*").alias("doc"), row_key().alias("row"), hits.alias("hits")
    )
    matched = matched.select("doc", "row", "hits.*")
    if shard_hits:
        array_cols = ("spans", "items")
        extra_hits = reduce(DataFrame.unionByName, shard_hits).distinct().groupBy("row")
        extra_hits = extra_hits.agg(
            *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
        )
        matched = matched.join(extra_hits, "row", "left").withColumns(
            {
                c: array_sort(array_union(c, coalesce(f"more_{c}", c)))
                for c in array_cols
            }
        )
    return matched.withColumn("n_hit", _count_covered_words(col("spans")))


def _is_contaminated(words_per_hit: int) -> Column:
    return (col("n_hit") > 0) & (col("n_hit") * words_per_hit >= col("n_words"))


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    portion_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `items` and `contaminated` for each input row.

    A word is a hit if it lies in a window that also occurs in `benchmark` (`item_id`, `text`).
    `spans` covers the hits, and `items` lists the distinct ids of the matched items, sorted as
    strings. An item with a null id produces hits but is not listed. A null text has no words. Rows
    are evaluated independently, so null ids and duplicates pass through. Other columns are ignored.
    Texts are never truncated. An empty input returns no rows, and an empty benchmark has no hits.
    """
    matched = _match_benchmark(docs, benchmark, window_words, portion_bytes)
    contaminated = _is_contaminated(words_per_hit).alias("contaminated")
    return matched.select(
        "doc.doc_id", "n_words", "n_hit", "spans", "items", contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    portion_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `compute_benchmark_overlap` flags as contaminated; keep the rest as is."""
    matched = _match_benchmark(docs, benchmark, window_words, portion_bytes)
    return matched.where(~_is_contaminated(words_per_hit)).select("doc.*")


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    portion_bytes: int = BENCHMARK_SHARD_BYTES,
) -> DataFrame:
    """Remove the matched words from `text`, keeping all rows and columns. A null text stays null."""
    matched = _match_benchmark(docs, benchmark, window_words, portion_bytes)
    matched = matched.withColumn("text", col("doc.text"))
    remainder = remove_spans(text_bytes(), col("spans"), ALPHANUMERIC)["remainder"]
    cleaned = when(col("text").isNotNull(), remainder.cast("string"))
    return matched.select(col("doc").withField("text", cleaned).alias("doc")).select(
        "doc.*"
    )
