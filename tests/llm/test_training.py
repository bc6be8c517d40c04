"""Tests for joining labels to a corpus, with and without broadcasting the labels."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from lapwise.llm import corpus, training
from tests.llm.support import (
    assert_rows_unchanged,
    to_multiset,
    documents,
    odd_documents,
)
from tests.support import make_df


@pytest.mark.parametrize("broadcast_labels", [0, 100])
def test_join_returns_labelled_rows_with_and_without_broadcast(spark, broadcast_labels):
    rows = odd_documents()
    labels_by_id = {5: 1, 7: 0, 12: None, -15: 1, 999: 0}
    labels_df = make_df(
        spark, "doc_id int, toxic int", [*labels_by_id.items(), (None, 1)]
    )
    joined_df = training.join_labels(
        documents(spark, rows), labels_df, broadcast_labels
    )
    assert to_multiset(joined_df, "doc_id", "text", "toxic") == Counter(
        (doc_id, text, labels_by_id[doc_id])
        for doc_id, text in rows
        if doc_id in labels_by_id
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(200_000).toDF("doc_id")
    is_labelled = col("doc_id") % 20 == 0
    filtered_df = corpus.bloom_filter_by_ids(
        docs_df, docs_df.where(is_labelled), words=1024
    )
    counts = dict(filtered_df.groupBy(is_labelled).count().collect())
    assert counts[True] == 10_000
    assert counts[False] < 190_000 / 12


def test_bloom_filter_passes_all_rows_when_saturated_and_none_when_empty(spark):
    rows = [(1, "one"), (1, "one"), (2**62, None), (None, "")]
    docs_df = documents(spark, rows)
    labels_df = spark.range(5000).toDF("doc_id")
    assert_rows_unchanged(corpus.bloom_filter_by_ids(docs_df, labels_df, words=1), rows)
    assert_rows_unchanged(corpus.bloom_filter_by_ids(docs_df, labels_df.limit(0)), [])
