"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. The weights are bucketed by the longest context seen in training and its frequency.
They are learned by expectation-maximisation on leave-one-out counts: each training document in turn
is removed from the counts and predicted from all the others.

No n-gram is pruned and the counts stay distributed. Documents are packed into blocks, and each
block gets the corpus-wide counts of its n-grams from `compute_key_totals`. N-grams are keyed by
64-bit hashes, so among ten trillion of them about one in two million collides and shares a count.

Tokens are the words split on ASCII whitespace, with A-Z lowercased, plus one end token per text.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from lapwise.llm.batches import (
    Columns,
    make_batch_builder,
    map_batches,
    compress_arrays,
    iter_records,
    chunk_text_batches,
    decompress_arrays,
)
from lapwise.llm.corpus import text_bytes, working_tables
from lapwise.llm.key_totals import (
    PartialCounts,
    concat_totals,
    compute_key_totals,
    sum_by_key,
)
from lapwise.llm.words import LOWER_CASE, HASH_MULTIPLIER, TokenizedTexts, mix64
from lapwise.storage import materialize

NGRAM_ORDER = 3
BLOCK_BYTES = 3 << 20
BASE_PSEUDOCOUNT = 0.1

_MAX_ORDER = 5
_START, _END = np.uint64(1), np.uint64(2)
_FREQUENCY_BUCKETS = 64
# Held-out events are quantised on a log scale, one byte per order, which bounds their cardinality.
_LEVELS_PER_OCTAVE = 2
_ZERO_PROBABILITY_LEVEL = 255
_MAX_EM_STEPS = 200
_EM_TOLERANCE = 1e-6

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, n_tokens array<long>, words binary"
)
_COUNTED_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, n_tokens array<long>, counts binary,"
    " vocabulary_share double, events array<long>, event_counts array<long>"
)
_SCORES_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


class _TrainingStats(NamedTuple):
    """Document and token counts of the training set."""

    documents: int
    tokens: int | np.ndarray


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Columns]:
    for chunk in chunk_text_batches(batches, block_bytes):
        words = TokenizedTexts(chunk["text"].to_pylist(), LOWER_CASE)
        passthrough_cols = (chunk[name].to_pylist() for name in ("doc_id", "training"))
        yield [
            [value]
            for value in (
                *passthrough_cols,
                words.counts + 1,
                zstandard.compress(words.data),
            )
        ]


def _document_start_offsets(n_tokens: np.ndarray) -> np.ndarray:
    return np.cumsum(n_tokens) - n_tokens


def _compute_ngram_keys(block: dict, order: int) -> list[np.ndarray]:
    """For each n from 1 to `order`, return the key of the n-gram ending at each token of the block."""
    n_tokens = np.array(block["n_tokens"])
    word_hashes = TokenizedTexts(
        [zstandard.decompress(block["words"])], LOWER_CASE
    ).hashes()
    keys = [np.insert(word_hashes, np.cumsum(n_tokens - 1), _END)]
    while len(keys) < order:
        contexts = np.roll(keys[-1], 1)
        contexts[_document_start_offsets(n_tokens)] = _START
        keys.append(mix64(contexts * HASH_MULTIPLIER + keys[0]))
    return [order_keys.view(np.int64) for order_keys in keys]


def _count_block_ngrams(block: dict, order: int) -> PartialCounts:
    train_mask = np.repeat(block["training"], block["n_tokens"])
    keys, counts, _ = sum_by_key(_compute_ngram_keys(block, order)[-1], train_mask)
    return block["part"], keys, counts


def _estimate_probabilities(
    counts: np.ndarray, n_tokens: np.ndarray, training: _TrainingStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its maximum-likelihood estimate for each order.

    A token's context is the (n-1)-gram that ends at the previous token.
    """
    context_counts = np.empty_like(counts)
    context_counts[0] = training.tokens
    context_counts[1:, 1:] = counts[:-1, :-1]
    context_counts[1:, _document_start_offsets(n_tokens)] = training.documents
    usable_orders = (context_counts > 0).sum(axis=0)
    longest_context_count = np.take_along_axis(
        context_counts, usable_orders[None] - 1, axis=0
    )[0]
    frequency_class = np.frexp(np.where(usable_orders > 1, longest_context_count, 0))[1]
    return usable_orders * _FREQUENCY_BUCKETS + frequency_class, counts / np.maximum(
        context_counts, 1
    )


def _encode_held_out_events(
    held_out_counts: np.ndarray, n_tokens: np.ndarray, training: _TrainingStats
) -> np.ndarray:
    """Pack each token's bucket and quantised estimates, excluding its document, into one integer."""
    held_out_stats = _TrainingStats(
        training.documents - 1, training.tokens - np.repeat(n_tokens, n_tokens)
    )
    events, estimates = _estimate_probabilities(
        held_out_counts, n_tokens, held_out_stats
    )
    min_probability = 2.0 ** (-_ZERO_PROBABILITY_LEVEL / _LEVELS_PER_OCTAVE)
    for estimate in estimates[::-1]:
        level = np.rint(
            -_LEVELS_PER_OCTAVE * np.log2(np.maximum(estimate, min_probability))
        )
        events = events << 8 | level.astype(np.int64)
    return events


def _lookup_training_counts(
    block: dict, totals: pa.Table, order: int, training: _TrainingStats
) -> list:
    """Build a `_COUNTED_BLOCKS_SCHEMA` row: per-token training counts and statistics for fitting."""
    n_tokens = np.array(block["n_tokens"])
    is_training = np.array(block["training"])
    train_mask = np.repeat(is_training, n_tokens)
    train_lengths = n_tokens[is_training]
    doc_hashes = np.repeat(
        mix64(np.arange(len(train_lengths), dtype=np.uint64)), train_lengths
    )
    counts = np.empty((order, len(train_mask)), np.int64)
    held_out_counts = np.empty((order, len(doc_hashes)), np.int64)
    for i, keys in enumerate(_compute_ngram_keys(block, order)):
        corpus_counts = concat_totals(
            totals.filter(totals["order"].to_numpy() == i + 1)
        )
        _, block_counts, inverse = sum_by_key(keys, train_mask)
        counts[i] = corpus_counts[inverse]
        # Only an n-gram that repeats in the block can repeat in its document.
        repeated = np.flatnonzero(block_counts[inverse[train_mask]] > 1)
        doc_ngram_keys = (
            keys[train_mask][repeated] ^ doc_hashes.view(np.int64)[repeated]
        )
        _, doc_counts, doc_inverse = sum_by_key(doc_ngram_keys)
        held_out_counts[i] = counts[i][train_mask] - 1
        held_out_counts[i][repeated] -= doc_counts[doc_inverse] - 1
    events = np.unique(
        _encode_held_out_events(held_out_counts, train_lengths, training),
        return_counts=True,
    )
    # Each occurrence of a word contributes 1 / count, so the block sums add up to the vocabulary size.
    vocabulary_share = (1 / counts[0][train_mask]).sum()
    return [
        block["doc_ids"],
        is_training,
        n_tokens,
        *compress_arrays([counts]),
        vocabulary_share,
        *events,
    ]


def _build_counted_blocks(
    docs: DataFrame, order: int, block_bytes: int
) -> tuple[DataFrame, _TrainingStats]:
    with working_tables(docs.sparkSession, "ngram-counts") as checkpoint:
        blocks = map_batches(
            docs, partial(_tokenize_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
        )
        blocks = checkpoint(blocks.withColumn("part", monotonically_increasing_id()))
        train_lengths = blocks.select(inline(arrays_zip("training", "n_tokens"))).where(
            "training"
        )
        n_docs, total_tokens = train_lengths.agg(count("*"), F.sum("n_tokens")).first()
        training = _TrainingStats(n_docs, total_tokens or 0)
        n_blocks = blocks.count()

        totals_by_order = []
        for n in range(1, order + 1):
            totals = checkpoint(
                compute_key_totals(
                    blocks, partial(_count_block_ngrams, order=n), n_blocks
                )
            )
            totals_by_order.append(totals.withColumn("order", lit(n)))
        build_batch = make_batch_builder(_COUNTED_BLOCKS_SCHEMA)

        def attach_counts(block: pa.Table, totals: pa.Table) -> pa.Table:
            row = _lookup_training_counts(block.to_pylist()[0], totals, order, training)
            return pa.table(build_batch([[value] for value in row]))

        grouped_totals = reduce(DataFrame.unionByName, totals_by_order).groupBy("part")
        counted_blocks = (
            blocks.groupBy("part")
            .cogroup(grouped_totals)
            .applyInArrow(attach_counts, _COUNTED_BLOCKS_SCHEMA)
        )
        return materialize(counted_blocks, "token-counts"), training


def fit_mixture_weights(
    probabilities: np.ndarray, event_counts: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM. `probabilities` has shape (components, held-out events).

    Each component gets a pseudocount of one, so that no weight becomes zero.
    """
    weights = np.full(len(probabilities), 1 / len(probabilities))
    for _ in range(_MAX_EM_STEPS):
        expected_counts = (
            weights * (probabilities @ (event_counts / (weights @ probabilities))) + 1
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_bucket_weights(
    counted_blocks: DataFrame, order: int, uniform: float
) -> np.ndarray:
    """Fit per-bucket weights for the uniform term and each order. Unseen buckets get equal weights."""
    schema = "bucket long, weights array<double>"
    build_batch = make_batch_builder(schema)

    def fit_bucket(group: pa.Table) -> pa.Table:
        group, bucket = group.sort_by("events"), group["bucket"][0].as_py()
        shifts = 8 * np.arange(bucket // _FREQUENCY_BUCKETS)[:, None]
        levels = group["events"].to_numpy() >> shifts & 0xFF
        estimates = np.where(
            levels == _ZERO_PROBABILITY_LEVEL, 0, 2.0 ** (-levels / _LEVELS_PER_OCTAVE)
        )
        probabilities = np.vstack([np.full(len(group), uniform), estimates])
        return pa.table(
            build_batch(
                [[bucket], [fit_mixture_weights(probabilities, group["n"].to_numpy())]]
            )
        )

    fitted = (
        counted_blocks.select(inline(arrays_zip("events", "event_counts")))
        .groupBy("events")
        .agg(F.sum("event_counts").alias("n"))
        .withColumn("bucket", shiftright("events", 8 * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, schema)
    )
    usable_mask = np.repeat(np.tri(order + 1), _FREQUENCY_BUCKETS, axis=0)
    weights = usable_mask / usable_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in fitted.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _score_blocks(
    batches: Iterator[pa.RecordBatch],
    training: _TrainingStats,
    vocabulary: int,
    weights: np.ndarray,
) -> Iterator[Columns]:
    base_total = training.tokens + BASE_PSEUDOCOUNT * (vocabulary + 1)
    for block in iter_records(batches):
        n_tokens = np.array(block["n_tokens"])
        counts = decompress_arrays([block["counts"]])[0].reshape(-1, n_tokens.sum())
        buckets, estimates = _estimate_probabilities(counts, n_tokens, training)
        components = zip(weights.T, [1 / (vocabulary + 1), *estimates])
        mixture_probs = sum(
            weight[buckets] * estimate for weight, estimate in components
        )
        base_probs = (counts[0] + BASE_PSEUDOCOUNT) / base_total
        token_metrics = (
            np.sign(counts[0]),
            np.log10(base_probs),
            np.log10(mixture_probs),
        )
        doc_sums = (
            np.add.reduceat(values, _document_start_offsets(n_tokens))
            for values in token_metrics
        )
        yield block["doc_ids"], block["training"], n_tokens, *doc_sums


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = NGRAM_ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `training` is true, and score all rows.

    Returns one row per input row: `doc_id`, `training`, `n_tokens`, `n_known` (tokens seen in
    training), `base_score` (log10 probability under an additively smoothed unigram model), `score`
    (the same under the interpolated model), `train_tokens` and `perplexity`.

    A null text is treated as empty, so it has only the end token. Ids are passed through. Rows are
    not deduplicated for training or output. Without training rows, every token maps to the single
    unknown token and all scores are 0. Other columns are ignored. `block_bytes` sets how much text
    a task holds at once and does not affect the result. A longer text is not truncated, and its
    task needs about thirty times its size in memory.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {_MAX_ORDER}.")
    prepared_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        training.eqNullSafe(True).alias("training"),
        text_bytes().alias("text"),
    )
    counted_blocks, train_stats = _build_counted_blocks(
        prepared_docs, order, block_bytes
    )
    vocab_size = round(counted_blocks.agg(F.sum("vocabulary_share")).first()[0] or 0)
    weights = _fit_bucket_weights(counted_blocks, order, uniform=1 / (vocab_size + 1))
    scored = map_batches(
        counted_blocks.select("doc_ids", "training", "n_tokens", "counts"),
        partial(
            _score_blocks, training=train_stats, vocabulary=vocab_size, weights=weights
        ),
        _SCORES_SCHEMA,
    )
    return scored.withColumns(
        {
            "train_tokens": lit(train_stats.tokens).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )
