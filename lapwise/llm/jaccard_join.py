"""Exact Jaccard similarity join on word shingles by partitioning their universe (Deng et al., 2015).

Two similar sets differ in fewer than `needed` shingles. Each set therefore allocates `needed` units
across its segments: one unit probes for sets with the same subset in that segment, and a second for
those that differ by one shingle. By the pigeonhole principle any such allocation finds every match,
so each set picks the units with the shortest posting lists. This avoids probing on boilerplate.

1. Count the subsets of all sets. A set with `needed` unique subsets has a zero-cost allocation, and
   therefore no match. This prunes most of a corpus.
2. Deduplicate the remaining sets, index them by their subsets and by those subsets with one shingle
   deleted, and select their probes.
3. Compare each set with its pivot, the most central set that its probes find. This merges a group
   of near-duplicates of any size with one comparison per member.
4. Process the posting lists that still span several groups, in tiles of bounded size.

Hashes only generate candidates. Sets are verified on their words, and a tile emits only the edges
that merge groups, so pairs within a group are never enumerated.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapwise.llm.batches import Columns, map_batches, apply_text_udf, chunk_text_batches
from lapwise.llm.corpus import working_tables
from lapwise.llm.segment_index import build_set_index, screen_candidates
from lapwise.llm.shingle_sets import SimilarityConfig, ShingleSets
from lapwise.operators.components import connected_components
from lapwise.operators.joins import join_group
from lapwise.storage import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80
TILE_SHINGLES = 1 << 16

_EDGES_PER_BATCH = 10_000
_TILE_KEY = ["pivot", "probing_part", "listed_part"]


def _are_similar(
    texts: list[bytes], others: list[bytes], measure: SimilarityConfig
) -> Columns:
    index_by_text = {text: i for i, text in enumerate(dict.fromkeys(texts + others))}
    sets = ShingleSets(list(index_by_text), measure)
    return [
        [
            sets.similar(index_by_text[a], [index_by_text[b]])[0]
            for a, b in zip(texts, others)
        ]
    ]


def _find_tile_edges(rows: list[dict], measure: SimilarityConfig) -> Iterator[tuple]:
    """Yield edges between groups by comparing each probing set with candidates outside its group."""
    sets = ShingleSets([row["text"] for row in rows], measure)
    groups = np.array([row["group"] for row in rows])
    postings = defaultdict(list)
    for i, row in enumerate(rows):
        for list_id in () if row["probing"] else row["lists"]:
            postings[list_id].append(i)
    for i, row in enumerate(rows):
        if row["probing"]:
            candidates = np.fromiter(
                set().union(*(postings[list_id] for list_id in row["lists"])), np.int64
            )
            candidates = candidates[groups[candidates] != groups[i]]
            if len(candidates):
                matched_groups = np.unique(
                    groups[candidates[sets.similar(i, candidates)]]
                )
                yield from ((groups[i], other) for other in matched_groups)
                groups[np.isin(groups, matched_groups)] = groups[i]


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], measure: SimilarityConfig
) -> Iterator[Columns]:
    rows = (row for chunk in chunk_text_batches(batches) for row in chunk.to_pylist())
    tiles = (list(tile) for _, tile in groupby(rows, itemgetter(*_TILE_KEY)))
    edges = (edge for tile in tiles for edge in _find_tile_edges(tile, measure))
    while batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield list(zip(*batch))


def _group_by_pivot(sets: DataFrame, measure: SimilarityConfig) -> DataFrame:
    """Assign each set a `centre`: the most central set it probes if they are similar, else itself."""
    centrality_key = struct("company", "set")
    postings = sets.select(
        explode("lists").alias("list"), centrality_key.alias("pivot")
    )
    list_pivots = postings.groupBy("list").agg(F.max("pivot").alias("pivot"))
    candidates = join_group(
        sets.select("set", explode("probes").alias("list")), list_pivots, ["list"]
    )
    with_pivot = sets.join(
        candidates.groupBy("set").agg(F.max("pivot").alias("pivot")), "set", "left"
    )
    pivot_texts = sets.select(centrality_key.alias("pivot"), col("text").alias("other"))
    compare = partial(_are_similar, measure=measure)
    comparison = apply_text_udf(
        compare, "linked boolean", col("text"), coalesce("other", lit(b""))
    )
    pairs = join_group(with_pivot, pivot_texts, ["pivot"], "left")
    centre = (
        when(comparison["linked"], col("pivot"))
        .otherwise(centrality_key)
        .alias("centre")
    )
    return pairs.select("set", "digest", "size", "company", "lists", "probes", centre)


def _find_cross_group_candidates(grouped: DataFrame) -> DataFrame:
    """Collect each set's cross-group posting `lists`, by `pivot` and side (`probing` or indexed).

    Matches can be found from either side, so only the less central group probes the other.
    """
    probing = col("probing")
    centre = col("centre")
    sides = create_map(lit(True), "probes", lit(False), "lists")
    postings = grouped.select("*", explode(sides).alias("probing", "names"))
    postings = postings.withColumn("list", explode("names"))
    centre_bounds = postings.groupBy("list").agg(
        F.min(when(probing, centre)).alias("lowest"),
        F.max(when(~probing, centre)).alias("highest"),
    )
    cross_group = join_group(
        postings, centre_bounds.where("lowest < highest"), ["list"]
    )
    is_candidate = when(probing, centre < col("highest")).otherwise(
        centre > col("lowest")
    )
    key_cols = col("highest.set").alias("pivot"), centre["set"].alias("group")
    by_set = cross_group.where(is_candidate).groupBy(
        *key_cols, "set", "size", "probing"
    )
    return by_set.agg(collect_list("list").alias("lists"))


def _build_tiles(
    candidates: DataFrame, sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Split both sides of a pivot's lists into parts of about `tile_shingles` and cross the parts.

    A pivot's posting lists hold mostly the same sets, so each set is shuffled once for all of them.
    """
    sides = {"probing": col("probing"), "listed": ~col("probing")}
    shingle_totals = {
        name: F.sum(when(side, col("size"))) for name, side in sides.items()
    }
    part_counts = (
        least(ceil(shingle_totals[name] / tile_shingles), count_if(side)).alias(
            f"{name}_parts"
        )
        for name, side in sides.items()
    )
    assigned = join_group(
        candidates, candidates.groupBy("pivot").agg(*part_counts), ["pivot"]
    )
    for name, side in sides.items():
        n_parts = col(f"{name}_parts")
        hashed_part = array(pmod(xxhash64("set"), n_parts))
        all_parts = sequence(lit(0), n_parts - 1)
        assigned = assigned.withColumn(
            f"{name}_part", explode(when(side, hashed_part).otherwise(all_parts))
        )
    tiles = assigned.join(sets.select("set", "text"), "set")
    tiles = tiles.select(*_TILE_KEY, "group", "probing", "lists", "text")
    return tiles.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    A text's shingle set is its distinct sequences of `shingle_words` words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Texts are never truncated. Two documents
    are connected if their Jaccard similarity is at least `min_percent` percent, and `component_id`
    is the smallest id in the connected component.

    A null text or one without words has no shingles and no edges. Duplicate rows are preserved, and
    rows that share an id are each evaluated on their own text. A row with a null id can have edges
    but never supplies the component id. An empty input returns no rows. Other columns are ignored.
    `tile_shingles` limits how much is compared at once and does not affect the result.
    """
    if min(shingle_words, tile_shingles) < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Sizes must be positive, and the similarity from 1 to 100 percent."
        )
    measure = SimilarityConfig(shingle_words, Fraction(min_percent, 100))
    screened = screen_candidates(docs, measure)
    candidates = screened.where("unsettled")
    with working_tables(docs.sparkSession, "jaccard-join") as checkpoint:
        sets = build_set_index(docs, candidates, measure, checkpoint)
        grouped = materialize(_group_by_pivot(sets, measure), "similar-sets")
        tiles = _build_tiles(
            checkpoint(_find_cross_group_candidates(grouped)), sets, tile_shingles
        )
        edges = checkpoint(
            map_batches(
                tiles, partial(_find_partition_edges, measure=measure), "a long, b long"
            )
        )
        components = connected_components(edges)
    groups = grouped.selectExpr("digest", "centre.set AS node").join(
        components, "node", "left"
    )
    members = candidates.join(groups, "digest").withColumn(
        "group", coalesce("component", "node")
    )
    component_ids = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    singletons = screened.where(~col("unsettled")).withColumn(
        "component_id", col("doc_id")
    )
    labelled = (
        join_group(members, component_ids, ["group"])
        .select(singletons.columns)
        .union(singletons)
    )
    return labelled.select("doc_id", col("size").alias("n_shingles"), "component_id")
