"""Tests for the byte-level language ID network: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapwise.llm import language_id, queries
from tests.llm.support import (
    assert_rows_unchanged,
    documents,
    assign_fold,
    odd_documents,
    read_sample_rows,
)
from tests.support import make_df

# Synthetic languages. The first two use the same letters and differ only in letter order.
SYLLABLES = {
    "ka": ["kat", "tos", "sik"],
    "ta": ["tak", "sot", "kis"],
    "ru": ["да", "нет", "мир"],
}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


def make_labelled_df(spark):
    rows = [
        (n, generate_language_text(lang, 30, n), lang)
        for lang in SYLLABLES
        for n in range(20)
    ]
    rows += [
        (1, None, "xx"),
        (2, "1234", "xx"),
        (None, generate_language_text("ka", 9), None),
        rows[0],
    ]
    return make_df(spark, "doc_id bigint, text string, lang string", rows)


@pytest.fixture(scope="module")
def network(spark):
    return language_id.fit_language_network(make_labelled_df(spark), steps=150)


def test_gradients_match_finite_differences():
    network = language_id.LanguageNetwork.untrained(
        ["a", "b"], 2, np.random.default_rng(1)
    )
    for name in ("embedding", "filters", "filter_bias", "output", "output_bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))
    windows = language_id._pad_windows([b"some text", b"other words"])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            language_id._softmax(network.logits(windows))[[0, 1], labels]
        ).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        loss_before = compute_loss()
        parameter[index] += 1e-7
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_predictions_match_reference_forward_pass(network):
    text = f"{generate_language_text('ka', 22)} {generate_language_text('ta', 21)} É".upper().encode()
    padded, logits = text.lower() + b"\xff" * 132, 0
    for start in range(0, len(text), 128):
        pooled = []
        for filter_index, width in enumerate(np.repeat([1, 2, 3, 5], 16)):
            weights = network.filters[: 8 * width, filter_index]
            patches = (padded[i : i + width] for i in range(start, start + 128))
            max_activation = max(
                network.embedding[list(patch)].ravel() @ weights for patch in patches
            )
            pooled.append(max(max_activation + network.filter_bias[filter_index], 0))
        window_weight = len(text[start : start + 128]) / len(text)
        logits += window_weight * (
            np.array(pooled) @ network.output + network.output_bias
        )
    (language,), (score,) = network.predict([text])
    assert language == network.languages[logits.argmax()]
    assert score == pytest.approx(np.exp(logits).max() / np.exp(logits).sum(), rel=1e-4)


def test_training_windows_are_sampled_across_entire_text(spark):
    text = "".join(letter * 10_000 for letter in "abcdefghij")
    df = make_df(spark, "draw bigint, text string", [(1, text)])
    (windows,) = df.select(language_id.sample_training_windows(300)).first()
    assert {window[0] for window in windows} == set(b"abcdefghij")


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    true_languages = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, medium_data).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in predictions)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(spark, network):
    rows = [
        (
            1,
            f"{generate_language_text('ru', 300)} {generate_language_text('ta', 3000)}",
        ),
        (2, generate_language_text("ka", 5).upper()),
    ]
    result_df = language_id.identify_languages(documents(spark, rows), network).orderBy(
        "doc_id"
    )
    assert [row.lang_pred for row in result_df.collect()] == ["ta", "ka"]


def test_only_texts_without_letters_are_undetermined(spark, network):
    rows = [*odd_documents(), (20, "12 + 34 = 46 🏁"), (21, "车")]
    predictions = language_id.identify_languages(
        documents(spark, rows), network
    ).collect()
    assert network.languages == ["ka", "ru", "ta"]
    assert len(predictions) == len(rows)
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (None, 7, 8, 9, 20)}


def test_small_sample_covers_all_languages_and_is_independent_of_partitioning(spark):
    labelled_df = make_labelled_df(spark).where(
        (col("lang") != "ru") | (col("doc_id") == 0)
    )
    first, second = (
        language_id.fit_language_network(
            labelled_df.repartition(n), max_rows=24, steps=5
        )
        for n in (1, 5)
    )
    assert first.languages == ["ka", "ru", "ta"]
    assert np.array_equal(first.filters, second.filters)


def test_unidentified_texts_are_dropped(spark, network):
    rows = [
        (1, generate_language_text("ka", 20)),
        (1, generate_language_text("ka", 20)),
        (2, "q"),
        (3, "..."),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    assert_rows_unchanged(
        language_id.drop_unidentified(docs_df, network, min_score=0.999), rows[:2]
    )
    untrained_network = language_id.fit_language_network(
        make_labelled_df(spark).where("lang IS NULL")
    )
    assert_rows_unchanged(
        language_id.drop_unidentified(docs_df, untrained_network), rows[:3]
    )
    predictions = language_id.identify_languages(docs_df, untrained_network).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
