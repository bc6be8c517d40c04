"""Language identification with a small byte-level convolutional network (after Kim, 2014).

Each text is split into fixed-length windows. The network embeds each byte, applies convolution
filters of several widths, max-pools over positions, and classifies the result with a softmax layer.
It is trained on a bounded sample and then applied to every window of every text.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from lapwise.llm.batches import Columns, apply_text_udf
from lapwise.llm.corpus import text_bytes, text_or_empty
from lapwise.llm.training import balanced_sample, count_by_label, minimise_with_adam

UNDETERMINED_LANGUAGE = "und"
MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.5

_WINDOW_BYTES = 128
_FILTER_WIDTHS = (1, 2, 3, 5)
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_WINDOWS_PER_BATCH = 64
# This byte never occurs in UTF-8.
_PADDING = b"\xff"


def _pad_windows(windows: list[bytes]) -> np.ndarray:
    """Return one lowercased row per window, padded to fit a filter starting at its last byte."""
    width = _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    padded = b"".join(window.ljust(width, _PADDING) for window in windows).lower()
    return np.frombuffer(padded, np.uint8).reshape(-1, width)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass
class LanguageNetwork:
    """Language classifier weights. All filters share one matrix; `taps` masks each to its width."""

    languages: list[str]
    taps: np.ndarray
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], filters_per_width: int, rng: np.random.Generator
    ) -> "LanguageNetwork":
        """Create a network with randomly initialised weights."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        widths = np.repeat(_FILTER_WIDTHS, filters_per_width)
        taps = (
            np.repeat(np.arange(_MAX_FILTER_WIDTH), _EMBEDDING_SIZE)[:, None] < widths
        )
        return cls(
            languages,
            taps,
            embedding=init_weights(0.5, 256, _EMBEDDING_SIZE),
            filters=init_weights(0.2, *taps.shape) * taps,
            filter_bias=init_weights(0, len(widths)),
            output=init_weights(0.1, len(widths), len(languages)),
            output_bias=init_weights(0, len(languages)),
        )

    def parameters(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as `gradients`."""
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output, with shape (positions, windows, filters)."""
        byte_ngrams = sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(byte_ngrams, axis=0).reshape(
            -1, len(self.filters)
        )
        return (patches @ self.filters).reshape(_WINDOW_BYTES, len(windows), -1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the logits, with shape (windows, languages)."""
        pooled = np.maximum(self._responses(windows).max(axis=0) + self.filter_bias, 0)
        return pooled @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients, which flow only through max-pooled positions."""
        responses = self._responses(windows)
        row_indices = np.arange(len(windows))
        pooled = np.maximum(responses.max(axis=0) + self.filter_bias, 0)
        grad_logits = _softmax(pooled @ self.output + self.output_bias)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        byte_ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            row_indices[:, None], responses.argmax(axis=0)
        ]
        patches = self.embedding.take(byte_ngrams, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_filters = np.einsum("wfp,wf->pf", patches, grad_pooled) * self.taps
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.column_stack(
            [np.bincount(byte_ngrams.ravel(), grad, 256) for grad in grad_patches.T]
        )
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def predict(self, texts: list[bytes]) -> Columns:
        """Predict each text's language and probability from length-weighted mean window logits."""
        if not self.languages:
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        lengths = [len(text) for text in texts]
        window_starts = [
            (i, start)
            for i, length in enumerate(lengths)
            for start in range(0, length, _WINDOW_BYTES)
        ]
        mean_logits = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            batch = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            windows = [
                texts[i][start : start + _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1]
                for i, start in batch
            ]
            weights = [
                [min(_WINDOW_BYTES, lengths[i] - start) / lengths[i]]
                for i, start in batch
            ]
            np.add.at(
                mean_logits,
                [i for i, _ in batch],
                self.logits(_pad_windows(windows)) * weights,
            )
        probabilities = _softmax(mean_logits)
        is_nonempty = np.array(lengths) > 0
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        return (
            np.where(is_nonempty, predictions, UNDETERMINED_LANGUAGE),
            probabilities.max(axis=1) * is_nonempty,
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def sample_training_windows(num_windows: int) -> Column:
    """Sample windows at pseudorandom offsets in `text`, seeded by the `draw` column.

    Window lengths vary so that training also covers short texts and partial final windows.
    """
    text = text_bytes()

    def sample_window(index: Column) -> Column:
        fraction = pmod(xxhash64("draw", -index), lit(1000)) / 1000
        window_length = least(
            F.pow(2, 3 + 5 * fraction).cast("int"),
            lit(_WINDOW_BYTES + _MAX_FILTER_WIDTH - 1),
        )
        num_offsets = greatest(F.length(text) - window_length, lit(0)) + 1
        return substring(
            text,
            pmod(xxhash64("draw", index), num_offsets).cast("int") + 1,
            window_length,
        )

    return transform(sequence(lit(1), lit(num_windows)), sample_window)


def fit_language_network(
    labelled_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a network to predict `lang` from the full `text` of at most `max_rows` documents.

    Each step uses new windows, which Spark samples from anywhere in those texts, regardless of
    length. Every language has the same row quota. Rows with a null `lang` or no letters are
    excluded, and duplicate rows count once. If no rows remain, the network has no languages.
    """
    training_df = labelled_df.where(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string").alias("label"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
        "text",
    )
    label_counts = count_by_label(training_df)
    expected_rows = sum(
        min(count, max_rows / len(label_counts)) for count in label_counts.values()
    )
    windows_col = sample_training_windows(
        math.ceil(steps * _WINDOWS_PER_BATCH / max(expected_rows, 1))
    )
    sample = balanced_sample(training_df, label_counts, max_rows, windows=windows_col)
    windows = [bytes(window) for row in sample for window in row.windows]
    window_labels = [row.label for row in sample for _ in row.windows]
    languages, labels = np.unique(window_labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    network = LanguageNetwork.untrained(languages.tolist(), filters_per_width, rng)
    batches = iter(
        np.resize(rng.permutation(len(windows)), (steps, _WINDOWS_PER_BATCH))
    )

    def compute_batch_gradients() -> list[np.ndarray]:
        batch = next(batches)
        return network.gradients(
            _pad_windows([windows[i] for i in batch]), labels[batch]
        )

    if len(languages) > 1:
        minimise_with_adam(
            network.parameters(), compute_batch_gradients, steps, learning_rate=0.02
        )
    return network


def predict_language(network: LanguageNetwork) -> Column:
    """Return a struct of `lang_pred` and its `score` (0 to 1), computed from `text` only."""
    input_bytes = when(_has_letter(), text_bytes()).otherwise(lit(b""))
    return apply_text_udf(
        network.predict, "lang_pred string, score double", input_bytes
    )


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each input row.

    Null texts and texts with no letters get `und` with a score of 0, as do all texts if the network
    has no languages. Ties go to the language that sorts first. Each row is classified independently
    using every window of its text, so null and duplicate ids pass through and empty input returns
    no rows. Other columns are ignored.
    """
    predictions_df = docs.select(
        "doc_id", predict_language(network).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, network: LanguageNetwork, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows that contain a letter and have a language score of at least `min_score`.

    Rows are returned unchanged. If the network has no languages, the score filter is skipped.
    """
    with_letters_df = docs.where(_has_letter())
    if not network.languages:
        return with_letters_df
    return with_letters_df.where(predict_language(network)["score"] >= min_score)
