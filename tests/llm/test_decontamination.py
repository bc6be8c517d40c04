"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from lapwise.llm import decontamination
from tests.llm.support import (
    assert_rows_unchanged,
    documents,
    ascii_lower,
    odd_documents,
    generate_text,
)
from tests.support import make_df

QUESTION = generate_text(20, 20)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, QUESTION[: QUESTION.rindex(" ")].upper()),
    (11, "What's 2+2?"),
    (12, "É"),
    (13, None),
    (14, "?!"),
    (None, "one two"),
    (15, "la " * 13),
    (16, generate_text(2, 130_000)[-200:]),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id bigint, text string", items)


def reference_overlap(rows):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for item_id, item in BENCHMARK_ITEMS:
            item = tokenize(item)
            ngram_size = min(len(item), 13)
            ngrams = {
                item[i : i + ngram_size] for i in range(len(item) - ngram_size + 1)
            }
            for i in range(len(words) if ngram_size else 0):
                if words[i : i + ngram_size] in ngrams:
                    matched_positions.update(range(i, i + ngram_size))
                    matched_items.add(item_id)
        item_ids = tuple(sorted(map(str, matched_items - {None})))
        yield doc_id, len(words), len(matched_positions), item_ids, bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize("portion_bytes", [decontamination.BENCHMARK_SHARD_BYTES, 200])
def test_edge_cases_match_reference_with_single_or_sharded_broadcast(
    spark, portion_bytes
):
    rows = [
        *odd_documents(),
        (30, f"{QUESTION.replace(' ', ', ')} {generate_text(1, 380)}"),
        (31, f"{QUESTION} {generate_text(1, 381)}"),
        (31, f"{QUESTION} {generate_text(1, 381)}"),
        (32, " ".join(QUESTION.split()[:12])),
        (33, " ".join(QUESTION.split()[12:])),
        (34, "so WHAT s 2 2 what's 2+2"),
    ]
    actual = decontamination.compute_benchmark_overlap(
        documents(spark, rows), make_benchmark_df(spark), portion_bytes=portion_bytes
    ).collect()
    assert Counter(
        (*r[:3], tuple(r["items"]), r.contaminated) for r in actual
    ) == Counter(reference_overlap(rows))
    assert {row.doc_id: row.contaminated for row in actual}.items() >= {
        (30, True),
        (31, False),
    }


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    window_index = decontamination._build_window_index(
        [Row(item_id="7", text=b"a b")], window_words=13
    )
    _, spans, items = decontamination._scan([b"b a c a b"], window_index)
    assert (spans, items) == ([[(3, 5)]], [["7"]])


def test_corpus_is_not_shuffled(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    decontaminated = decontamination.drop_contaminated(docs, make_benchmark_df(spark))
    plan = decontaminated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "Quiz:\nwhat's 2 + 2? Four."), (2, "Clean, really."), (3, None)]
    docs = documents(spark, rows)
    assert_rows_unchanged(
        decontamination.drop_contaminated(docs, make_benchmark_df(spark)), rows[1:]
    )
    assert_rows_unchanged(
        decontamination.drop_contaminated(docs, make_benchmark_df(spark, [])), rows
    )
    cleaned = decontamination.remove_benchmark_spans(docs, make_benchmark_df(spark))
    assert_rows_unchanged(cleaned, [(1, "Quiz:\nFour."), *rows[1:]])
