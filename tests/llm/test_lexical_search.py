"""Tests for ranked search against a full-scan reference, and for ball tree pruning."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm.ball_tree import BallTree, SparseRows
from lapwise.llm.lexical_search import search_documents
from tests.llm.support import (
    to_multiset,
    documents,
    ascii_lower,
    odd_documents,
    generate_text,
)
from tests.support import make_df


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(rows, query_rows, top=10):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    total_terms = sum(c.total() for _, c in docs)
    doc_freqs = Counter(t for _, c in docs for t in c)

    def score(query_terms, term_freqs):
        length_norm = 25 + 75 * term_freqs.total() * len(docs) // total_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in query_terms
        )

    results = Counter()
    for item_id, text in query_rows:
        hits = [
            (doc_id, score(extract_terms(text), term_freqs))
            for doc_id, term_freqs in docs
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:top], 1) if hit[1]
        )
    return results


def make_queries_df(spark, query_rows):
    return make_df(spark, "item_id bigint, text string", query_rows).selectExpr(
        "*", "1 query", "2 rank"
    )


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(np.bincount(rows), terms, matrix[rows, terms])


def top_k_by_index(matrix, query, k, leaf_rows):
    tree = BallTree(to_sparse_rows(matrix), leaf_rows)
    top_hits = []
    (bounds,) = tree.bounds(to_sparse_rows(query[None])).tolist()
    n_scored = tree.search(
        query, bounds, [(-row,) for row in range(len(matrix))], top_hits, k
    )
    return sorted(top_hits, reverse=True), n_scored


def top_k_by_scan(matrix, query, k):
    scores = [
        (score, -row) for row, score in enumerate((matrix @ query).tolist()) if score
    ]
    return sorted(scores, reverse=True)[:k]


@pytest.mark.parametrize("sizes", [{}, {"leaf_documents": 1, "portion_bytes": 500}])
def test_ranking_matches_reference_for_edge_cases_and_ties(spark, sizes):
    rows = odd_documents() + [
        (100 + i, generate_text(i, 5 + i, vocabulary=300)) for i in range(120)
    ]
    rows += [(900 - i, "One more, one") for i in range(70)] + [(None, "one: MORE one")]
    query_rows = [
        (1, generate_text(1, 30)),
        (2, "ONE one; two"),
        (3, None),
        (4, " ,. "),
        (5, "absent"),
    ]
    query_rows += [
        (None, "é 車🏁 la"),
        (6, "more"),
        (6, "more"),
        (7, generate_text(9, 3000, vocabulary=300)),
    ]
    result_df = search_documents(
        documents(spark, rows), make_queries_df(spark, query_rows), **sizes
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_multiset(result_df) == reference_search(rows, query_rows)


def test_top_k_accumulates_across_trees_within_a_partition(spark):
    rows = [(i, generate_text(i, 8, vocabulary=40)) for i in range(20_000)]
    query_rows = [(i, generate_text(i, 6, vocabulary=40)) for i in range(3)]
    result_df = search_documents(
        documents(spark, rows, partitions=1), make_queries_df(spark, query_rows), top=25
    )
    assert to_multiset(result_df) == reference_search(rows, query_rows, top=25)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "a")])]
)
def test_empty_documents_or_queries_return_no_results(spark, rows, items):
    assert (
        search_documents(
            documents(spark, rows), make_queries_df(spark, items)
        ).collect()
        == []
    )


VECTOR_STRATEGY = st.lists(
    st.sampled_from([0, 0, 1, 2, 999_999, 10**6]), min_size=5, max_size=5
).filter(any)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(VECTOR_STRATEGY, min_size=1, max_size=40),
    VECTOR_STRATEGY,
    st.integers(1, 5),
    st.integers(1, 4),
)
def test_ball_tree_top_k_matches_full_scan_including_ties(
    vectors, weights, k, leaf_rows
):
    # Scores this large cannot be represented exactly as doubles.
    matrix = np.array(vectors)
    query = np.array(weights) * 999_983
    assert top_k_by_index(matrix, query, k, leaf_rows)[0] == top_k_by_scan(
        matrix, query, k
    )


def test_ball_tree_prunes_rows_on_other_topics():
    rng, n_topics = np.random.default_rng(1), 16
    topic_mask = np.arange(2048)[:, None] % n_topics == np.arange(800) % n_topics
    nonzero_mask = topic_mask & (rng.random(topic_mask.shape) < 0.5)
    matrix = rng.integers(1, 10**6, nonzero_mask.shape) * nonzero_mask
    query = matrix[3] // 1000
    top_hits, n_scored = top_k_by_index(matrix, query, k=10, leaf_rows=16)
    assert top_hits == top_k_by_scan(matrix, query, 10)
    assert n_scored < len(matrix) / 6
