"""BM25 ranked search (Robertson and Zaragoza, 2009) using integer arithmetic and ball trees.

A score is the inner product of a query's term weights and a document's saturated term frequencies.
Queries are broadcast in shards of bounded size. One scan per shard reduces each document to its
length and its counts of the shard's terms, from which Spark aggregates the corpus statistics. Each
task then builds ball trees over its partition and searches them for every query, keeping a running
top-k per query across trees. Only each task's top hits are shuffled, never texts or vectors.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    spark_partition_id,
    zeroifnull,
)

from lapwise.llm.ball_tree import BallTree, SparseRows
from lapwise.llm.batches import Columns, map_batches, chunk_text_batches
from lapwise.llm.corpus import Materializer, text_bytes, working_tables
from lapwise.llm.words import ALPHANUMERIC, TokenizedTexts
from lapwise.operators.unions import union_all
from lapwise.sources.tables import create_empty_df
from lapwise.storage import materialize

TOP_K = 10
# BM25 parameters: k1 in tenths and b in hundredths.
TF_SATURATION = 8
LENGTH_NORMALIZATION = 75
LEAF_SIZE = 32
QUERY_SHARD_BYTES = 1 << 20

_ENTRIES_PER_TREE = 1 << 19
# Fixed overhead, excluding terms, per document (in entries) and per query (in bytes).
_DOCUMENT_OVERHEAD_ENTRIES = 64
_QUERY_OVERHEAD_BYTES = 128
_MERGE_GROUPS = 64
_TERM_COUNTS_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_HITS_SCHEMA = "query long, doc_id long, score long"

# Term counts for a subset of the queries, keyed by query id.
QueryShard = dict[int, Counter[bytes]]


def _shard_queries(queries: DataFrame, portion_bytes: int) -> Iterator[QueryShard]:
    shard, shard_bytes = {}, 0
    for query_id, text in queries.select("query", "text").toLocalIterator():
        if term_counts := Counter(bytes(text).translate(ALPHANUMERIC).split()):
            shard[query_id] = term_counts
            shard_bytes += _QUERY_OVERHEAD_BYTES + sum(map(len, term_counts))
        if shard_bytes >= portion_bytes:
            yield shard
            shard, shard_bytes = {}, 0
    if shard:
        yield shard


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[Columns]:
    vocab_terms = TokenizedTexts(vocabulary.value, ALPHANUMERIC).array()
    for chunk in chunk_text_batches(batches):
        tokens = TokenizedTexts(chunk["text"].to_pylist(), ALPHANUMERIC)
        term_ids = pc.index_in(tokens.array(), vocab_terms).fill_null(-1).to_numpy()
        doc_indices = np.repeat(np.arange(len(chunk)), tokens.counts)
        doc_term_keys, counts = np.unique(
            (doc_indices * len(vocab_terms) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        offsets = np.searchsorted(
            doc_term_keys, np.arange(len(chunk) + 1) * len(vocab_terms)
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (doc_term_keys % len(vocab_terms), counts)
        )
        yield chunk["doc_id"], tokens.counts, *list_arrays


def _rebatch_for_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches of about `_ENTRIES_PER_TREE` entries to bound memory use."""
    buffer, total_entries, current_tree_id = [], 0, 0
    for batch in batches:
        sizes = (
            batch["terms"].value_lengths().to_numpy().astype(np.int64)
            + _DOCUMENT_OVERHEAD_ENTRIES
        )
        tree_ids = (total_entries + np.cumsum(sizes) - sizes) // _ENTRIES_PER_TREE
        total_entries += sizes.sum()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(tree_ids, prepend=-1)), len(batch)]
        ):
            if tree_ids[start] != current_tree_id:
                yield pa.concat_batches(buffer)
                buffer, current_tree_id = [], tree_ids[start]
            buffer.append(batch.slice(start, end - start))
    if buffer:
        yield pa.concat_batches(buffer)


def _search_trees(
    batches: Iterator[pa.RecordBatch], portion: Broadcast, top: int, leaf_documents: int
) -> Iterator[Columns]:
    query_ids = portion.value[0]
    query_vectors = SparseRows(*portion.value[1:])
    dense_query = np.zeros(query_vectors.terms.max() + 1, np.int64)
    top_hits = [[] for _ in query_ids]
    split_points = query_vectors.starts[1:]
    term_ids = np.split(query_vectors.terms, split_points)
    weights = np.split(query_vectors.values, split_points)
    for batch in _rebatch_for_trees(batches):
        arrays = (
            batch["terms"].value_lengths(),
            batch["terms"].flatten(),
            batch["impacts"].flatten(),
        )
        doc_vectors = SparseRows(
            *(array.to_numpy().astype(np.int64) for array in arrays)
        )
        tree = BallTree(doc_vectors, leaf_documents)
        tiebreak_keys = [
            (doc_id is not None, -(doc_id or 0))
            for doc_id in batch["doc_id"].to_pylist()
        ]
        for i, bounds in enumerate(tree.bounds(query_vectors)):
            dense_query[term_ids[i]] = weights[i]
            tree.search(dense_query, bounds.tolist(), tiebreak_keys, top_hits[i], top)
            dense_query[term_ids[i]] = 0
    hits = [
        (query_id, -negated_id if has_id else None, score)
        for query_id, query_hits in zip(query_ids, top_hits)
        for score, has_id, negated_id in query_hits
    ]
    if hits:
        yield list(zip(*hits))


def _select_top_k(hits_df: DataFrame, top: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= top
    )


def _build_query_vectors(
    portion: QueryShard,
    vocabulary: list[bytes],
    term_counts_df: DataFrame,
    num_docs: int,
) -> SparseRows:
    """Build a sparse vector per query, weighting each term by its IDF and count in the query."""
    doc_terms_df = term_counts_df.select(explode("terms").alias("term"))
    doc_frequencies = dict(doc_terms_df.groupBy("term").count().collect())
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def compute_idf(term_id: int) -> int:
        return math.floor(
            1000
            * math.log((2 * num_docs + 2) / (2 * doc_frequencies.get(term_id, 0) + 1))
        )

    entries = [
        (term_to_id[term], count)
        for terms in portion.values()
        for term, count in terms.items()
    ]
    return SparseRows(
        np.array([len(terms) for terms in portion.values()]),
        np.array([term_id for term_id, _ in entries]),
        np.array([count * compute_idf(term_id) for term_id, count in entries]),
    )


def _build_document_vectors(
    term_counts_df: DataFrame,
    num_docs: int,
    total_terms: int,
    saturation: int,
    length_normalization: int,
) -> DataFrame:
    """Convert term counts to `impacts`, which saturate at 1,000,000, faster for shorter texts."""
    scaled_length = col("length").cast("decimal(19,0)") * (
        length_normalization * num_docs
    )
    norm = (
        100
        - length_normalization
        + call_function("div", scaled_length, lit(total_terms))
    )
    impact = f"(1000000000L * tf) div (1000L * tf + {saturation:d} * norm)"
    matching_df = term_counts_df.where(size("terms") > 0).withColumn("norm", norm)
    return matching_df.selectExpr(
        "doc_id", "terms", f"transform(counts, tf -> {impact}) AS impacts"
    )


def _search_query_shard(
    texts_df: DataFrame,
    portion: QueryShard,
    top: int,
    bm25_params: tuple[int, int],
    leaf_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    spark = texts_df.sparkSession
    vocabulary = sorted(set().union(*portion.values()))
    with working_tables(spark, "term-counts") as materialize_counts:
        count_fn = partial(
            _count_terms, vocabulary=spark.sparkContext.broadcast(vocabulary)
        )
        term_counts_df = materialize_counts(
            map_batches(texts_df, count_fn, _TERM_COUNTS_SCHEMA).where(
                col("length") > 0
            )
        )
        num_docs, total_terms = term_counts_df.agg(
            F.count("*"), zeroifnull(F.sum("length"))
        ).first()
        query_vectors = _build_query_vectors(
            portion, vocabulary, term_counts_df, num_docs
        )
        broadcast_queries = spark.sparkContext.broadcast(
            (list(portion), *query_vectors)
        )
        search_fn = partial(
            _search_trees, portion=broadcast_queries, top=top, leaf_documents=leaf_size
        )
        hits_df = map_batches(
            _build_document_vectors(
                term_counts_df, num_docs, total_terms, *bm25_params
            ),
            search_fn,
            _HITS_SCHEMA,
        )
        # Every task can emit hits for a query, so salt the key and merge the top-k in two stages.
        salted_df = hits_df.withColumn("merger", spark_partition_id() % _MERGE_GROUPS)
        partial_top_k_df = _select_top_k(salted_df, top, "query", "merger").select(
            hits_df.columns
        )
        return materialize_temp(_select_top_k(partial_top_k_df, top, "query"))


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = TOP_K,
    saturation: int = TF_SATURATION,
    length_normalization: int = LENGTH_NORMALIZATION,
    leaf_documents: int = LEAF_SIZE,
    portion_bytes: int = QUERY_SHARD_BYTES,
) -> DataFrame:
    """Return the `top` documents by BM25 score for each row of `queries` (`item_id`, `text`).

    Results are identical to a brute-force scan. The output has `item_id`, a 1-based `rank`,
    `doc_id` and `score`, and includes only positive scores. Terms are runs of lowercased ASCII
    letters, digits and non-ASCII characters. Given N documents with at least one term and L terms
    in total, each query term adds the following to the score of a document with n terms:

        floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + saturation * m)),
        where m = 100 - length_normalization + (length_normalization * n * N div L).

    Ties are broken by ascending `doc_id`, nulls last. Texts are never truncated. Null and empty
    texts have no terms and never match, and the result is empty if either input is empty. Each row
    is a separate document or query, even if its id is null or duplicated. Other columns are
    ignored. `leaf_documents` and `portion_bytes` do not affect the result.
    """
    if min(top, leaf_documents, portion_bytes) < 1 or saturation < 0:
        raise ValueError(
            "The sizes must be positive, and the saturation must not be negative."
        )
    if not 0 <= length_normalization <= 100:
        raise ValueError("The effect of a document's length must be from 0 to 100.")
    spark = docs.sparkSession
    bm25_params = (saturation, length_normalization)
    texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    query_id = monotonically_increasing_id().alias("query")
    with working_tables(spark, "lexical-search") as materialize_temp:
        indexed_queries_df = materialize_temp(
            queries.select("item_id", query_id, text_bytes().alias("text"))
        )
        shard_results = [
            _search_query_shard(
                texts_df, shard, top, bm25_params, leaf_documents, materialize_temp
            )
            for shard in _shard_queries(indexed_queries_df, portion_bytes)
        ]
        hits_df = union_all(
            [create_empty_df(spark, f"{_HITS_SCHEMA}, rank int"), *shard_results]
        ).join(indexed_queries_df, "query")
        return materialize(
            hits_df.select("item_id", "rank", "doc_id", "score"), "search-results"
        )
