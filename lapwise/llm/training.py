"""Shared classifier training utilities: label joins, bounded sampling and the Adam optimiser."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, map_from_arrays, pmod, struct

from lapwise.llm.corpus import bloom_filter_by_ids, working_tables

MAX_LABELS = 1000
# Limits the broadcast to about 60 MB.
MAX_BROADCAST_LABELS = 1_000_000

_SAMPLE_HASH_RANGE = 1 << 53


def join_labels(
    docs: DataFrame, labels: DataFrame, max_broadcast_labels: int = MAX_BROADCAST_LABELS
) -> DataFrame:
    """Inner join `docs` to `labels` on `doc_id` without shuffling the unlabelled bulk of the corpus.

    `labels` should be narrow, and is broadcast if it has at most `max_broadcast_labels` rows.
    Otherwise, only documents that pass `bloom_filter_by_ids` are shuffled. Both strategies return
    the same rows.
    """
    if labels.count() <= max_broadcast_labels:
        return docs.join(broadcast(labels), "doc_id")
    return bloom_filter_by_ids(docs, labels).join(labels, "doc_id")


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each `label`, ordered by label."""
    label_counts = df.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    return dict(label_counts)


def balanced_sample(
    df: DataFrame, label_counts: Mapping, max_rows: int, **features: Column
) -> list[Row]:
    """Collect at most `max_rows` distinct rows, with an equal quota per `label` in `label_counts`.

    Sampling uses the hash in the `draw` column, so it is deterministic regardless of partitioning.
    Each row includes its label's sampling `rate` and the `features`, which are computed only for
    sampled rows.
    """
    if not label_counts:
        return []
    rates = [
        min(1.0, max_rows / len(label_counts) / count)
        for count in label_counts.values()
    ]
    rate_by_label = map_from_arrays(lit(list(label_counts)), lit(rates))
    with_rate = df.withColumn("rate", rate_by_label[col("label")])
    sampled = with_rate.where(
        pmod("draw", lit(_SAMPLE_HASH_RANGE)) < col("rate") * _SAMPLE_HASH_RANGE
    ).withColumns(features)
    deduplicated = sampled.select("label", "draw", "rate", *features).distinct()
    with working_tables(df.sparkSession, "sample") as persist:
        persisted = persist(deduplicated)
        sort_key = struct("draw", "label").alias("place")
        cutoff = (
            persisted.select(sort_key)
            .orderBy("place")
            .limit(max_rows)
            .agg(F.max("place"))
        )
        return sorted(persisted.where(sort_key <= cutoff.scalar()).collect())


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update `parameters` in place using Adam (Kingma and Ba, 2015) with linear learning rate decay."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for parameter, gradient, m, v in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
