"""Toxicity scoring from character n-grams with naive Bayes features (Wang and Manning, 2012).

Spark computes each hashed n-gram's document frequency in the toxic and non-toxic training texts.
N-grams that are significantly more frequent in either class become features, each scaled by its
log-count ratio, and a logistic regression is fitted on a bounded sample. Features are binary, so a
few abusive words weigh the same in a long text as in a short one. Hashing bounds the model's size.

N-grams are extracted within lowercased words, each padded with a space on both sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, try_divide, xxhash64, zeroifnull

from lapwise.llm.batches import (
    Columns,
    map_batches,
    compress_arrays,
    apply_text_udf,
    chunk_text_batches,
    decompress_arrays,
)
from lapwise.llm.corpus import text_bytes, working_tables
from lapwise.llm.training import (
    balanced_sample,
    join_labels,
    count_by_label,
    minimise_with_adam,
)
from lapwise.llm.words import ALPHANUMERIC

MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.3

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 9
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 20
_BATCH_ROWS = 256
# Critical value of the G-test at p = 0.0001.
_MIN_TEST_STATISTIC = 15.14


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _hash_ngrams(
    texts: list[bytes], vocabulary_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram hash) pairs, optionally filtered by `vocabulary_mask`."""
    decoded = (text.translate(ALPHANUMERIC).decode(errors="replace") for text in texts)
    padded = [f" {text.lower()} " for text in decoded]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    pairs = np.empty(0, np.int64)
    for offset in range(0, len(characters), _CHARS_PER_BATCH):
        code_points = characters[offset : offset + _CHARS_PER_BATCH + _LONGEST_NGRAM]
        in_word = code_points != ord(" ")
        pair_arrays = [pairs]
        hashes = code_points * _HASH_MULTIPLIER
        within_one_word = np.ones(len(code_points), bool)
        for size in range(2, _LONGEST_NGRAM + 1):
            hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
            within_one_word = within_one_word[:-1] & (
                in_word[size - 2 : -1] if size > 2 else True
            )
            if size >= _SHORTEST_NGRAM:
                positions = np.flatnonzero(within_one_word)
                ngrams = hashes[positions] >> (32 - _HASH_BITS)
                if vocabulary_mask is not None:
                    selected = np.flatnonzero(vocabulary_mask.take(ngrams))
                    positions = positions[selected]
                    ngrams = ngrams[selected]
                pair_arrays.append(
                    text_indices[offset + positions].astype(np.int64) << _HASH_BITS
                    | ngrams
                )
        pairs = _dedupe_sorted(np.concatenate(pair_arrays))
    return pairs >> _HASH_BITS, pairs & ((1 << _HASH_BITS) - 1)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    for chunk in chunk_text_batches(batches):
        text_indices, ngrams = _hash_ngrams(chunk["text"].to_pylist())
        labels = chunk["label"].to_numpy().astype(np.int64)
        np.add.at(
            counts.ravel(), labels[text_indices] << _HASH_BITS | ngrams, np.int32(1)
        )
    for seen_ngrams in np.array_split(np.flatnonzero(counts.any(axis=0)), 16):
        yield seen_ngrams, *counts[:, seen_ngrams]


def _select_significant_ngrams(
    examples: DataFrame, label_counts: dict[int, int]
) -> list[np.ndarray]:
    """Return the sorted n-grams that pass the G-test, and their log-count ratios."""
    if len(label_counts) < 2:
        return [np.empty(0, np.int32), np.empty(0)]
    schema = "ngram int, harmless int, toxic int"
    counts = map_batches(examples, _document_frequencies, schema).groupBy("ngram")
    counts = counts.agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")
    )
    harmless = col("harmless")
    toxic = col("toxic")
    pooled_rate = (harmless + toxic) / (label_counts[0] + label_counts[1])
    cells = [
        cell
        for doc_count, class_size in (
            (harmless, label_counts[0]),
            (toxic, label_counts[1]),
        )
        for cell in (
            (doc_count, class_size * pooled_rate),
            (class_size - doc_count, class_size * (1 - pooled_rate)),
        )
    ]
    g_statistic = 2 * sum(
        zeroifnull(observed * ln(try_divide(observed, expected)))
        for observed, expected in cells
    )
    # Additive smoothing: split one pseudo-count between the classes in proportion to their sizes.
    prior = 1 / (label_counts[0] + label_counts[1])
    log_ratio = ln(
        (toxic / label_counts[1] + prior) / (harmless / label_counts[0] + prior)
    )
    significant = (
        counts.where(g_statistic >= _MIN_TEST_STATISTIC)
        .select("ngram", log_ratio)
        .toArrow()
    )
    return [column.to_numpy() for column in significant.sort_by("ngram").columns]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass
class ToxicityModel:
    """A logistic regression over the presence of `ngrams`, each scaled by its log-count ratio."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        vocabulary_mask = np.zeros(1 << _HASH_BITS, bool)
        vocabulary_mask[self.ngrams] = True
        return vocabulary_mask

    @cached_property
    def _numbers(self) -> np.ndarray:
        return np.cumsum(self._wanted, dtype=np.int32) - 1

    def _features(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text_indices, ngrams = _hash_ngrams(texts, self._wanted)
        return text_indices, self._numbers[ngrams]

    def presence(self, texts: list[bytes]) -> Columns:
        """Return each text's feature indices, delta-encoded and compressed."""
        text_indices, features = self._features(texts)
        features_by_text = np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
        return [
            compress_arrays(np.diff(indices, prepend=0) for indices in features_by_text)
        ]

    def scores(self, texts: list[bytes]) -> Columns:
        """Return the probability that each text is toxic."""
        text_indices, features = self._features(texts)
        margins = np.bincount(
            text_indices, (self.weights * self.ratios)[features], len(texts)
        )
        return [_sigmoid(margins + float(self.bias))]

    def fit(self, sample: list[Row], penalty: float, steps: int) -> None:
        """Minimise the L2-regularised log loss, weighting rows by their inverse sampling rate.

        The L2 penalty spreads weight across co-occurring abusive words, so each also counts alone.
        Weights are non-negative, so a feature's contribution never opposes its log-count ratio.
        """
        features = [
            np.cumsum(*decompress_arrays([row.presence]), dtype=np.int32)
            for row in sample
        ]
        labels = np.array([row.label for row in sample], np.float32)
        sample_weights = np.array([1 / row.rate for row in sample], np.float32)
        sample_weights /= sample_weights.mean()
        rng = np.random.default_rng(0)

        def compute_gradients() -> list[np.ndarray]:
            np.maximum(self.weights, 0, out=self.weights)
            batch = rng.integers(len(sample), size=_BATCH_ROWS)
            features_by_row = [features[index] for index in batch]
            feature_indices = np.concatenate(features_by_row)
            row_indices = np.repeat(
                np.arange(_BATCH_ROWS), [len(indices) for indices in features_by_row]
            )
            margins = np.bincount(
                row_indices, (self.weights * self.ratios)[feature_indices], _BATCH_ROWS
            )
            errors = (_sigmoid(margins + self.bias) - labels[batch]) * sample_weights[
                batch
            ]
            loss_gradient = (
                np.bincount(feature_indices, errors[row_indices], len(self.ngrams))
                / _BATCH_ROWS
            )
            return [
                loss_gradient * self.ratios + penalty / len(sample) * self.weights,
                errors.mean(),
            ]

        minimise_with_adam(
            [self.weights, self.bias], compute_gradients, steps, learning_rate=0.03
        )
        np.maximum(self.weights, 0, out=self.weights)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 1.0,
    steps: int = 1500,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The log-count ratios use all labelled documents, and the regression uses at most `max_rows`.
    Texts are never truncated. Null ids and labels are dropped. An id is toxic if any of its labels
    is 1. Identical texts with the same label are deduplicated.
    Unless both classes occur, the model scores every text with the smoothed fraction of toxic
    examples, which is below the default threshold if there are no examples at all.
    """
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    with working_tables(docs.sparkSession, "toxicity") as persist:
        texts = join_labels(
            docs.select("doc_id", text_bytes().alias("text")), persist(valid_labels)
        )
        examples = persist(texts.select("text", "label").distinct())
        label_counts = count_by_label(examples)
        ngrams, ratios = _select_significant_ngrams(examples, label_counts)
        odds = (label_counts.get(1, 0) + 0.1) / (label_counts.get(0, 0) + 0.9)
        model = ToxicityModel(
            ngrams, ratios, np.zeros(len(ngrams)), np.array(np.log(odds))
        )
        if len(ngrams):
            presence = apply_text_udf(model.presence, "presence binary", col("text"))[
                "presence"
            ]
            hashed_examples = examples.withColumn("draw", xxhash64("text"))
            model.fit(
                balanced_sample(
                    hashed_examples, label_counts, max_rows, presence=presence
                ),
                penalty,
                steps,
            )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for each row.

    The score depends only on the full text. Null and empty texts get the score of a text with no
    features. Null ids and duplicates pass through, and empty input returns no rows.
    Other columns are ignored.
    """
    score = apply_text_udf(model.scores, "score double", text_bytes())["score"]
    scored = docs.select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
