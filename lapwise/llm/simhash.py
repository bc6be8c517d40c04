"""Near-duplicate detection by SimHash and pigeonhole blocks (Manku, Jain and Das Sarma, 2007).

When fingerprints are split into blocks of bits, two that differ in at most `d` bits differ in at
most `d` blocks. Fingerprints are therefore self-joined on every combination of all but `d` blocks,
and the candidate pairs are verified by Hamming distance. Fingerprints are deduplicated before the
join, so a group of exact duplicates contributes only one row.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
)
from xxhash import xxh64_intdigest

from lapwise.llm.batches import Columns, apply_text_udf
from lapwise.llm.corpus import (
    Materializer,
    keep_first_per_group,
    row_key,
    text_bytes,
    working_tables,
)
from lapwise.llm.words import LOWER_CASE, TokenizedTexts
from lapwise.operators.components import connected_components
from lapwise.operators.joins import join_group
from lapwise.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 128

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
# At distance 2 this gives 38-bit keys, so unrelated fingerprints rarely collide among billions.
_INITIAL_SHARED_BLOCKS = 3
_RESPLIT_SHARED_BLOCKS = 2
_BUCKET_KEY = ["mask", "block"]


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> Columns:
    words = TokenizedTexts(texts, LOWER_CASE)
    widths = np.clip(words.counts, 1, shingle_words)
    n_shingles = words.counts - widths + 1
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for text_id, (first_word, width, count) in enumerate(
        zip(words.bounds, widths, n_shingles)
    ):
        for offset in range(0, count, _SHINGLES_PER_BATCH):
            starts = first_word + np.arange(
                offset, min(offset + _SHINGLES_PER_BATCH, count)
            )
            hashes = map(
                xxh64_intdigest,
                words.phrases(starts, starts + width),
                repeat(_HASH_SEED),
            )
            bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
            bit_counts[text_id] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return [np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")]


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text`: the bitwise majority of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle is
    treated as one shingle. A null text, or one without words, has fingerprint 0.
    """
    compute_fingerprints = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_text_udf(compute_fingerprints, "fingerprint long", text_bytes())[
        "fingerprint"
    ]


def _extend_mask(mask: int, max_distance: int, shared_blocks: int) -> list[int]:
    """Return extensions of `mask` such that any near-duplicate pair matching on it matches on one."""
    free_bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if not bit & mask
    ]
    n_blocks = min(max_distance + shared_blocks, len(free_bits))
    blocks = [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [
        mask + sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    ]


def _assign_buckets(
    fingerprints: DataFrame, extended_masks: dict[int, list[int]]
) -> DataFrame:
    mask_lookup = map_from_arrays(
        lit(list(extended_masks)), lit(list(extended_masks.values()))
    )
    row_masks = mask_lookup.cast("map<long, array<long>>")[col("mask")]
    exploded = fingerprints.select("fingerprint", explode(row_masks).alias("mask"))
    return exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _find_candidate_pairs_within_distance(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return all pairs (`a`, `b`) of distinct fingerprints within `max_distance`; pairs may repeat.

    To limit skew, buckets with more than `max_bucket_size` rows are split again by the same rule,
    on the bits outside their mask. This loses no pairs, and terminates because the fingerprints
    are distinct.
    """
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, shared_blocks, final_buckets = [0], _INITIAL_SHARED_BLOCKS, []
    while masks:
        extended_masks = {
            mask: _extend_mask(mask, max_distance, shared_blocks) for mask in masks
        }
        bucketed = _assign_buckets(pending, extended_masks)
        is_splittable = bit_count("mask") < 64 - max_distance
        bucket_sizes = bucketed.groupBy(*_BUCKET_KEY).count()
        oversized_buckets = materialize_temp(
            bucket_sizes.where((col("count") > max_bucket_size) & is_splittable).drop(
                "count"
            )
        )
        final_buckets.append(bucketed.join(oversized_buckets, _BUCKET_KEY, "left_anti"))
        pending = bucketed.join(oversized_buckets, _BUCKET_KEY, "left_semi")
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        shared_blocks = _RESPLIT_SHARED_BLOCKS

    buckets = reduce(DataFrame.unionByName, final_buckets)
    left, right = (
        buckets.withColumnRenamed("fingerprint", side) for side in ("a", "b")
    )
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    pairs = left.join(right, _BUCKET_KEY).where(
        (col("a") < col("b")) & (distance <= max_distance)
    )
    return pairs.select("a", "b")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each `row` with its `fingerprint` and its component's `first` row and `group_size`."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63 bits."
        )
    rows = docs.select(
        row_key().alias("row"), simhash_fingerprint(shingle_words).alias("fingerprint")
    )
    rows = materialize(rows, "fingerprints")
    with working_tables(docs.sparkSession, "simhash") as materialize_temp:
        fingerprints = materialize_temp(rows.select("fingerprint").distinct())
        components = connected_components(
            _find_candidate_pairs_within_distance(
                fingerprints, max_distance, max_bucket_size, materialize_temp
            )
        )
    labeled_rows = rows.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_rows = labeled_rows.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    aggregations = F.min("row").alias("first"), F.count("*").alias("group_size")
    return join_group(
        labeled_rows,
        labeled_rows.groupBy("component").agg(*aggregations),
        ["component"],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = BUCKET_ROWS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are linked like any other. Duplicate rows are preserved. Rows with a null id
    are also linked, but never determine the `component_id`. Other columns are ignored.
    `max_bucket_size` bounds the work per join key and does not affect the result.

    Texts are never truncated, and empty input returns no rows.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, max_bucket_size)
    return grouped.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group in `near_duplicate_groups`.

    The retained row has the group's smallest id, or a null id if all ids in the group are null.
    """
    return keep_first_per_group(
        docs, _assign_components(docs, shingle_words, max_distance, BUCKET_ROWS)
    )
