"""Tests for the interpolated language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapwise.llm import queries
from lapwise.llm.interpolated_lm import fit_mixture_weights, score_documents
from lapwise.llm.key_totals import concat_totals, compute_key_totals
from tests.llm.support import (
    documents,
    assign_fold,
    ascii_lower,
    odd_documents,
    read_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, make_df

START, END = object(), object()


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


def reference_base_scores(rows, is_training):
    counts = Counter(
        token for i, text in rows if is_training(i) for token in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, is_training(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def reference_trigram_scores(training, texts):
    def iter_events(text):
        tokens = [START, START, *tokenize(text)]
        for i in range(2, len(tokens)):
            yield [(tuple(tokens[i - n : i]), tokens[i]) for n in range(3)]

    def count_ngrams(corpus):
        ngram_counts = Counter(
            ngram for text in corpus for event in iter_events(text) for ngram in event
        )
        return ngram_counts, Counter(context for context, _ in ngram_counts.elements())

    def estimate_probs(event, ngram_counts, context_counts):
        seen = [ngram for ngram in event if context_counts[ngram[0]]]
        bucket = len(seen), context_counts[seen[-1][0]].bit_length() * (len(seen) > 1)
        return bucket, [
            uniform_prob,
            *(ngram_counts[ngram] / context_counts[ngram[0]] for ngram in seen),
        ]

    uniform_prob = 1 / (
        len({token for text in training for token in tokenize(text)}) + 1
    )
    corpus_counts = count_ngrams(training)
    held_out_probs = defaultdict(list)
    for text in training:
        leave_one_out_counts = [
            totals - doc_counts
            for totals, doc_counts in zip(corpus_counts, count_ngrams([text]))
        ]
        for event in iter_events(text):
            bucket, (_, *probs_by_order) = estimate_probs(event, *leave_one_out_counts)
            quantized_probs = [
                p and 2 ** (round(2 * math.log2(p)) / 2) for p in probs_by_order
            ]
            held_out_probs[bucket].append([uniform_prob, *quantized_probs])
    weights = {
        b: fit_mixture_weights(np.array(e).T, np.ones(len(e)))
        for b, e in held_out_probs.items()
    }
    for text in texts:
        estimates = (
            estimate_probs(event, *corpus_counts) for event in iter_events(text)
        )
        yield sum(
            math.log10(np.average(p, weights=weights.get(bucket)))
            for bucket, p in estimates
        )


def generate_markov_text(seed, n_words):
    """Generate text from a Markov chain in which each word has only a few likely successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (state * 7 + rng.choice([1, 1, 2, 3, rng.randrange(200)])) % 200
        words.append(f"w{state}")
    return " ".join(words)


def collect_base_columns(scored):
    columns = (
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    )
    return list(map(tuple, scored.select(*columns).collect()))


def test_edge_case_counts_and_base_scores_match_reference(spark):
    rows = odd_documents()
    scored = score_documents(documents(spark, rows), col("doc_id") % 2 == 1)
    expected = reference_base_scores(
        rows, lambda i: i is not None and i > 0 and i % 2 == 1
    )
    assert_same_rows(collect_base_columns(scored), list(expected))
    assert all(-math.inf < score < 0 for (score,) in scored.select("score").collect())


def test_sample_corpus_matches_reference_and_model_beats_baseline(spark, medium_data):
    scored = queries.language_model_scores(spark, medium_data)
    rows = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = reference_base_scores(rows, lambda doc_id: assign_fold(doc_id, 10) != 0)
    actual = collect_base_columns(scored.withColumn("training", ~col("held_out")))
    assert_same_rows(actual, list(expected))
    model_score, base_score = (
        scored.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert model_score > base_score


def test_scores_match_reference_when_corpus_is_split_into_blocks(spark):
    training = [generate_markov_text(seed, 60) for seed in range(40)] + [
        "",
        generate_markov_text(0, 60),
    ]
    fluent_text = generate_markov_text(99, 60)
    texts = [
        *training,
        fluent_text,
        " ".join(sorted(fluent_text.split())),
        "never seen",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    scored = score_documents(docs, col("doc_id") < len(training), block_bytes=1000)
    scores = [row.score for row in scored.orderBy("doc_id").collect()]
    assert scores == pytest.approx(
        list(reference_trigram_scores(training, texts)), rel=1e-6
    )
    assert scores[-4] > scores[-3] + 20


def test_probabilities_of_all_short_texts_sum_to_nearly_one(spark):
    training = ["", "", "a", "a", "", "a a"] * 20
    texts = [""]
    for text in texts:
        if len(text) < 14:
            texts += [f"{text} a", f"{text} ?"]
    docs = documents(
        spark, [*((0, text) for text in training), *((1, text) for text in texts)]
    )
    scored = score_documents(docs, col("doc_id") == 0, order=2).where(~col("training"))
    assert 0.999 < scored.agg(F.sum(F.pow(10, "score"))).first()[0] <= 1


def test_scores_are_zero_without_training_rows(spark):
    scored = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(None))
    assert (
        scored.select("n_known", "base_score", "score").collect() == [(0, 0.0, 0.0)] * 2
    )


def test_em_recovers_true_mixture_weights():
    components = np.array([[0.5, 0.5, 0.0], [0.0, 0.1, 0.9]])
    occurrences = np.array([0.3, 0.7]) @ components * 1e6
    assert fit_mixture_weights(components, occurrences) == pytest.approx(
        [0.3, 0.7], abs=1e-4
    )


@pytest.mark.parametrize("fan_out_bits", [10, 1])
def test_key_totals_are_independent_of_aggregation_depth(spark, fan_out_bits):
    rng = random.Random(3)
    keys = [
        -(2**63),
        2**63 - 1,
        0,
        -1,
        *(rng.getrandbits(64) - 2**63 for _ in range(60)),
    ]
    partial_counts = [
        (n, sorted(rng.sample(keys, 30)), rng.choices(range(9), k=30)) for n in range(7)
    ]
    expected_totals = Counter()
    for _, part_keys, counts in partial_counts:
        expected_totals.update(dict(zip(part_keys, counts)))
    totals_table = compute_key_totals(
        make_df(
            spark,
            "part bigint, keys array<bigint>, counts array<bigint>",
            partial_counts,
        ),
        lambda row: (row["part"], np.array(row["keys"]), np.array(row["counts"])),
        len(partial_counts),
        fan_out_bits,
    ).toArrow()
    for part, part_keys, _ in partial_counts:
        actual = concat_totals(
            totals_table.filter(totals_table["part"].to_numpy() == part)
        )
        assert actual.tolist() == [expected_totals[key] for key in part_keys]
