"""Compute corpus-wide counts for key sets that are far too large to broadcast.

Each part of a corpus supplies partial counts: its sorted, distinct 64-bit keys and their counts.
These are sliced by the keys' leading bits, slices with the same prefix are summed, and each slice
gets back only the totals, in key order. Slices are compressed arrays, so a key costs about seven
bytes in the aggregation shuffle and one in the return shuffle.

A group holds at most about two parts' worth of data, regardless of key skew. When there are too
many parts for that, they are pre-aggregated in pools and the pools' partial counts are aggregated
recursively, so slices stay large at any corpus size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftleft, shiftright, xxhash64

from lapwise.llm.batches import (
    Columns,
    make_batch_builder,
    map_batches,
    compress_arrays,
    iter_records,
    decompress_arrays,
)

FAN_OUT_BITS = 10

PartialCounts = tuple[int, np.ndarray, np.ndarray]
PartialCountsFn = Callable[[dict], PartialCounts]

_SLICES_SCHEMA = "part long, low_key long, keys binary, counts binary"
_TOTALS_SCHEMA = "part long, low_key long, totals binary"
_POOLED_SCHEMA = "part long, keys binary, counts binary"


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, their summed counts (default 1 each) and the inverse indices."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct_keys), np.int64)
    np.add.at(
        sums, inverse, 1 if counts is None else counts.astype(np.int64, copy=False)
    )
    return distinct_keys, sums, inverse


def concat_totals(part_totals: pa.Table) -> np.ndarray:
    """Concatenate one part's rows from `compute_key_totals` into an array of totals in key order."""
    return np.concatenate(_decompress_column(part_totals.sort_by("low_key")["totals"]))


def _decompress_column(column: pa.ChunkedArray) -> list[np.ndarray]:
    return decompress_arrays(column.to_pylist())


def _split_by_key_range(
    batches: Iterator[pa.RecordBatch], tally_of: PartialCountsFn, free_bits: int
) -> Iterator[Columns]:
    for part, keys, counts in map(tally_of, iter_records(batches)):
        low_keys = keys >> free_bits << free_bits
        split_points = np.flatnonzero(low_keys[1:] != low_keys[:-1]) + 1
        compressed = (
            compress_arrays(np.split(values, split_points)) for values in (keys, counts)
        )
        yield [part] * (len(split_points) + 1), low_keys[
            np.append(0, split_points)
        ], *compressed


def _sum_slices(slices: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Apply `sum_by_key` across several slices, returning the inverse indices per slice."""
    keys = _decompress_column(slices["keys"])
    counts = _decompress_column(slices["counts"])
    distinct_keys, sums, inverse = sum_by_key(
        np.concatenate(keys), np.concatenate(counts)
    )
    return (
        distinct_keys,
        sums,
        np.split(inverse, np.cumsum([len(slice_keys) for slice_keys in keys])[:-1]),
    )


def stored_tally(row: dict) -> PartialCounts:
    """Decode the partial counts from a row with `part` and compressed `keys` and `counts`."""
    return row["part"], *decompress_arrays([row["keys"], row["counts"]])


def compute_key_totals(
    parts: DataFrame,
    tally_of: PartialCountsFn,
    n_parts: int,
    fan_out_bits: int = FAN_OUT_BITS,
    free_bits: int = 64,
) -> DataFrame:
    """Return rows of `part`, `low_key` and `totals`. Combine a part's rows with `concat_totals`.

    `tally_of` maps a row of `parts` to its `PartialCounts`: the part id, its sorted distinct keys
    (at least one) and their counts. The keys of a row must differ only in their lowest `free_bits`
    bits, and be uniformly distributed over those bits.
    """
    needed_bits = max((n_parts - 1) // 2, 1).bit_length()
    free_bits -= min(needed_bits, fan_out_bits)
    n_pools = 1 if needed_bits <= fan_out_bits else math.ceil(n_parts / 2**fan_out_bits)
    slices = map_batches(
        parts,
        partial(_split_by_key_range, tally_of=tally_of, free_bits=free_bits),
        _SLICES_SCHEMA,
    )
    pool_id = pmod(xxhash64("part"), lit(n_pools))
    groups = slices.withColumn("pool", pool_id).groupBy("low_key", "pool")
    build_totals = make_batch_builder(_TOTALS_SCHEMA)
    build_pooled = make_batch_builder(_POOLED_SCHEMA)

    def compute_slice_totals(group: pa.Table, pool_totals: pa.Table | None) -> pa.Table:
        _, sums, inverses = _sum_slices(group)
        totals = sums if pool_totals is None else concat_totals(pool_totals)
        id_cols = (group[name].to_numpy() for name in ("part", "low_key"))
        return pa.table(
            build_totals(
                [*id_cols, compress_arrays(totals[inverse] for inverse in inverses)]
            )
        )

    def aggregate_pool(group: pa.Table) -> pa.Table:
        keys, sums, _ = _sum_slices(group)
        return pa.table(
            build_pooled(
                [
                    [group["pool"][0].as_py()],
                    compress_arrays([keys]),
                    compress_arrays([sums]),
                ]
            )
        )

    if n_pools == 1:
        return groups.applyInArrow(
            lambda group: compute_slice_totals(group, None), _TOTALS_SCHEMA
        )
    pools = groups.applyInArrow(aggregate_pool, _POOLED_SCHEMA)
    pool_totals = compute_key_totals(
        pools, stored_tally, n_pools, fan_out_bits, free_bits
    ).withColumn(
        "wider_low_key", shiftleft(shiftright("low_key", free_bits), free_bits)
    )
    return groups.cogroup(pool_totals.groupBy("wider_low_key", "part")).applyInArrow(
        compute_slice_totals, _TOTALS_SCHEMA
    )
