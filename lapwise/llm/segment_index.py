"""Inverted index for the Jaccard join: candidate screening and the posting lists each set probes.

The index has about as many keys as the corpus has words, so keys are shuffled in packed blocks and
counted with `compute_key_totals`. Even a hot key shared by a third of all documents takes only one
entry per block.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct, zeroifnull

from lapwise.llm.batches import (
    Columns,
    make_batch_builder,
    map_batches,
    compress_arrays,
    chunk_text_batches,
    decompress_arrays,
)
from lapwise.llm.corpus import (
    Materializer,
    bloom_filter_by_ids,
    row_key,
    text_bytes,
    working_tables,
)
from lapwise.llm.key_totals import (
    PartialCounts,
    concat_totals,
    compute_key_totals,
    stored_tally,
    sum_by_key,
)
from lapwise.llm.shingle_sets import SimilarityConfig, Segmented, ShingleSets
from lapwise.storage import materialize

_CHUNKS_PER_BLOCK = 32
_INDEXED_BLOCK_BYTES = 1 << 21
_SHINGLES_PER_TASK = 1 << 20
_ROW_KEY = ["doc_id", "text_hash"]
_SUBSET_BLOCK_SCHEMA = """
    part long, keys binary, counts binary, holders binary, needed binary, owners binary,
    doc_id array<long>, text_hash array<long>, size array<long>, digest array<binary>"""
_SCREENED_SCHEMA = (
    "doc_id long, text_hash long, size long, digest binary, unsettled boolean"
)
_TEXT_BLOCK_SCHEMA = "part long, texts array<binary>"
_INDEX_SCHEMA = """
    text binary, digest binary, size long, company long, lists array<long>, probes array<long>"""


def _build_subset_blocks(
    batches: Iterator[pa.RecordBatch], measure: SimilarityConfig
) -> Iterator[Columns]:
    """Yield blocks of partial counts by subset key.

    `holders` maps each key to one entry that contains it, and `owners` maps each entry to its row.
    """

    def summarize_chunk(chunk: pa.RecordBatch) -> tuple:
        sets = ShingleSets(chunk["text"].to_pylist(), measure)
        segmented = Segmented.of(sets)
        key_columns = (chunk[name].to_pylist() for name in _ROW_KEY)
        rows = list(zip(*key_columns, sets.sizes.tolist(), sets.digests()))
        return (
            rows,
            np.bincount(segmented.texts, minlength=len(rows)),
            segmented.needed,
            segmented.segments,
            segmented.keys,
        )

    summaries = map(summarize_chunk, chunk_text_batches(batches))
    block_id = TaskContext.get().partitionId() << 32
    while block := list(islice(summaries, _CHUNKS_PER_BLOCK)):
        rows, *arrays = zip(*block)
        entry_counts, needed, segments, keys = map(np.concatenate, arrays)
        # Append a sentinel: partial counts need at least one key, and all texts may be empty.
        keys, first_indices, counts = np.unique(
            np.append(keys, 0), return_index=True, return_counts=True
        )
        key_entries = np.repeat(np.arange(len(needed) + 1), np.append(segments, 1))[
            first_indices
        ]
        packed = compress_arrays(
            [
                keys,
                counts,
                key_entries,
                needed,
                np.repeat(np.arange(len(entry_counts)), entry_counts),
            ]
        )
        block_id += 1
        yield list(
            zip([block_id, *packed, *zip(*(row for chunk in rows for row in chunk))])
        )


def _screen_block(block: dict, totals: np.ndarray) -> Columns:
    key_entries, needed, entry_rows = decompress_arrays(
        block[name] for name in ("holders", "needed", "owners")
    )
    unique_subset_counts = np.bincount(key_entries[totals == 1], minlength=len(needed))[
        : len(needed)
    ]
    is_candidate = np.isin(
        np.arange(len(block["size"])), entry_rows[unique_subset_counts < needed]
    )
    return *(block[name] for name in (*_ROW_KEY, "size", "digest")), is_candidate


def _build_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = chunk_text_batches(batches, _INDEXED_BLOCK_BYTES)
    for block_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        yield [block_id], [chunk["text"].to_pylist()]


def _count_postings(segmented: Segmented) -> tuple[np.ndarray, ...]:
    """Count postings by key: full subsets in the low 32 bits, deletion variants in the high 32."""
    counts = np.repeat([1, 1 << 32], [len(segmented.keys), len(segmented.shorter_keys)])
    return sum_by_key(np.append(segmented.keys, segmented.shorter_keys), counts)


def _count_block_postings(block: dict, measure: SimilarityConfig) -> PartialCounts:
    keys, counts, _ = _count_postings(
        Segmented.of(ShingleSets(block["texts"], measure))
    )
    return block["part"], keys, counts


def _index_block(block: dict, totals: np.ndarray, measure: SimilarityConfig) -> Columns:
    sets = ShingleSets(block["texts"], measure)
    segmented = Segmented.of(sets)
    deletion_counts, full_counts = np.divmod(
        totals[_count_postings(segmented)[2]], 1 << 32
    )
    keys = np.append(segmented.keys, segmented.shorter_keys)
    subset_ids = np.append(np.arange(len(segmented.keys)), segmented.deleted_from)
    is_full = np.arange(len(keys)) < len(segmented.keys)
    set_ids = np.repeat(segmented.texts, segmented.segments)[subset_ids]

    exact_matches = (full_counts - 1) * is_full
    near_matches = np.where(is_full, deletion_counts % (1 << 32), full_counts)
    allocation = segmented.allocate(
        np.bincount(subset_ids, exact_matches), np.bincount(subset_ids, near_matches)
    )[subset_ids]

    def group_by_set(*selections: tuple[np.ndarray, np.ndarray]) -> pa.Array:
        selected_set_ids = np.concatenate([set_ids[mask] for _, mask in selections])
        list_ids = np.concatenate([ids[mask] for ids, mask in selections])[
            np.argsort(selected_set_ids)
        ]
        end_offsets = np.cumsum(
            np.bincount(selected_set_ids, minlength=len(sets.sizes))
        )
        return pa.ListArray.from_arrays(np.append(0, end_offsets), list_ids)

    # The lowest bit of a posting list id distinguishes full subsets from deletion variants.
    own_list_ids = keys ^ is_full
    opposite_list_ids = keys ^ ~is_full
    probes = (own_list_ids, exact_matches * allocation > 0), (
        opposite_list_ids,
        near_matches * (allocation - 1) > 0,
    )
    shared_subset_counts = np.bincount(set_ids, exact_matches).astype(np.int64)
    posting_lists = group_by_set((own_list_ids, exact_matches + near_matches > 0))
    return (
        block["texts"],
        sets.digests(),
        sets.sizes,
        shared_subset_counts,
        posting_lists,
        group_by_set(*probes),
    )


def _map_blocks_with_totals(
    blocks: DataFrame, tally_of: Callable, block_fn: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply `block_fn` to each block and the corpus-wide totals of its keys from `tally_of`."""
    build_batch = make_batch_builder(schema)
    totals = compute_key_totals(blocks, tally_of, blocks.count())

    def process_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(block_fn(block.to_pylist()[0], concat_totals(block_totals)))
        )

    grouped_blocks = blocks.drop("keys", "counts").groupBy("part")
    return grouped_blocks.cogroup(totals.groupBy("part")).applyInArrow(
        process_block, schema
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    keyed_texts = docs.select(row_key().alias("row"), text_bytes().alias("text"))
    return keyed_texts.select("row.doc_id", "row.text_hash", "text")


def screen_candidates(docs: DataFrame, measure: SimilarityConfig) -> DataFrame:
    """Return each row's key, the `size` and `digest` of its shingle set, and an `unsettled` flag.

    `unsettled` marks the join candidates. It is false if the set shares too few subsets with the
    rest of the corpus to be similar to any other set.
    """
    build_blocks = partial(_build_subset_blocks, measure=measure)
    with working_tables(docs.sparkSession, "segment-subsets") as materialize_temp:
        blocks = materialize_temp(
            map_batches(_select_keyed_texts(docs), build_blocks, _SUBSET_BLOCK_SCHEMA)
        )
        return materialize(
            _map_blocks_with_totals(
                blocks, stored_tally, _screen_block, _SCREENED_SCHEMA
            ),
            "screened",
        )


def build_set_index(
    docs: DataFrame,
    candidates: DataFrame,
    measure: SimilarityConfig,
    materialize_output: Materializer,
) -> DataFrame:
    """Build the index, with one row and a unique `set` id per distinct text in `candidates`.

    Each row has the set's `text`, `digest` and `size`, the posting `lists` it appears in, and the
    posting lists it `probes`. `company` counts the occurrences of its subsets in other sets.
    """
    spark = docs.sparkSession
    row_struct = struct(*_ROW_KEY).alias("row")
    representatives = candidates.groupBy("digest").agg(F.min(row_struct).alias("row"))
    prefiltered = _select_keyed_texts(bloom_filter_by_ids(docs, candidates)).select(
        row_struct, "text"
    )
    distinct_texts = (
        prefiltered.join(representatives, "row", "left_semi").distinct().select("text")
    )
    (n_shingles,) = candidates.agg(zeroifnull(F.sum("size"))).first()
    n_partitions = max(
        math.ceil(n_shingles / _SHINGLES_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    with working_tables(spark, "segment-postings") as materialize_temp:
        blocks = materialize_temp(
            map_batches(
                distinct_texts.repartition(n_partitions),
                _build_text_blocks,
                _TEXT_BLOCK_SCHEMA,
            )
        )
        steps = (
            partial(step, measure=measure)
            for step in (_count_block_postings, _index_block)
        )
        indexed = _map_blocks_with_totals(blocks, *steps, _INDEX_SCHEMA)
        return materialize_output(
            indexed.withColumn("set", monotonically_increasing_id())
        )
