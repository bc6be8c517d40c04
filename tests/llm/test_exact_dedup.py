"""Tests for exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from lapwise.llm import corpus, exact_dedup
from lapwise.llm.corpus import (
    BLOOM_FILTER_WORDS,
    keep_first_per_group,
    keep_rows,
    read_corpus_table,
    row_key,
)
from lapwise.storage import materialize
from tests.llm.support import (
    assert_rows_unchanged,
    to_multiset,
    documents,
    odd_documents,
    sha256,
)
from tests.support import settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        yield from (
            (member_id, ids[0], len(ids), i == 0, sha256(text))
            for i, member_id in enumerate(ids)
        )


def crowded_rows():
    """Return skewed rows: a third share a text, a third are identical, a third share a prefix."""
    prefix = "the same heading " * 10
    triples = (
        ((n, "copy"), (-1, "row"), (-n, f"{prefix}{n % 99}")) for n in range(300)
    )
    return [row for triple in triples for row in triple]


@pytest.mark.parametrize("rows", [odd_documents, crowded_rows])
def test_duplicate_groups_are_complete_across_partition_boundaries(spark, rows):
    actual = exact_dedup.find_duplicate_groups(documents(spark, rows()))
    assert to_multiset(actual) == Counter(reference_duplicate_groups(rows()))


def test_skewed_groups_are_spread_across_range_partitions(spark):
    partitioned = exact_dedup._range_partition_and_sort(
        documents(spark, crowded_rows(), partitions=8)
    )
    partition_sizes = partitioned.groupBy(spark_partition_id()).agg(
        count("place").alias("rows")
    )
    assert partition_sizes.agg(F.max("rows")).first()[0] < 200


def test_distinct_texts_with_colliding_range_keys_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(1).cast("long"))
    rows = [(n, f"{'x' * 40}{n % 3}") for n in range(90)]
    actual = exact_dedup.find_duplicate_groups(documents(spark, rows))
    assert to_multiset(actual) == Counter(reference_duplicate_groups(rows))


def test_drop_duplicates_keeps_first_row_with_original_text(spark):
    rows = [
        (4, "a b"),
        (2, "a\n\nb"),
        (2, "a\n\nb"),
        (None, "a b"),
        (2, "A b"),
        (6, ""),
        (5, None),
    ]
    deduplicated = exact_dedup.drop_duplicates(
        documents(spark, [*rows, (None, "a b ")])
    )
    assert_rows_unchanged(
        deduplicated, [(2, "a\n\nb"), (2, "A b"), (5, None), (None, "a b ")]
    )


def test_keep_rows_shuffles_texts_once(spark, small_data):
    docs = read_corpus_table(spark, small_data, "documents")
    selected_keys = materialize(docs.select(row_key().alias("row")), "chosen")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            keep_rows(docs, selected_keys)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("FileScan")[0].count("Exchange") == 1


@pytest.mark.parametrize(("words", "moved"), [(BLOOM_FILTER_WORDS, 304), (1, 1004)])
def test_only_candidate_duplicates_are_shuffled(spark, monkeypatch, words, moved):
    unique_rows = [(n, f"text {n}") for n in range(300, 1000)]
    duplicate_rows = [
        *((n, "copy") for n in range(300)),
        (None, "copy"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    docs = documents(
        spark, [*unique_rows, *duplicate_rows, (7, "only the id of a copy")]
    )
    text_window = Window.partitionBy("text")
    shuffled_counts = []
    members = docs.select(
        row_key().alias("row"),
        F.min(row_key()).over(text_window).alias("first"),
        count("*").over(text_window).alias("group_size"),
    )

    def spy_keep_rows(df, selected_keys):
        shuffled_counts.append(df.count())
        return keep_rows(df, selected_keys)

    monkeypatch.setattr(corpus, "keep_rows", spy_keep_rows)
    expected = [*unique_rows, (0, "copy"), (-1, "twice"), (7, "only the id of a copy")]
    assert_rows_unchanged(keep_first_per_group(docs, members, words), expected)
    assert shuffled_counts == [moved]
