"""Skew detection, so that query plans can handle groups that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

SKEW_THRESHOLD_SETTING = "spark.lapwise.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000

_HASH_BUCKETS = 65_536
_ROWS_PER_TASK = 250_000


def find_skew_predicates(
    df: DataFrame, *key_sets: Sequence[str]
) -> list[Column | None]:
    """Return a predicate per key set that matches all skewed groups, or `None` if it has no skew.

    Runs one job over the key columns. Rows are counted per hash bucket rather than per key, so at
    most 65,536 counts per key set are shuffled per task and collected. A bucket is skewed if its
    row count exceeds both `spark.lapwise.crowdedGroupRows` and twice its uniform share.
    """
    threshold = int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )
    bucket_exprs = [pmod(xxhash64(*keys), lit(_HASH_BUCKETS)) for keys in key_sets]
    bucketed = df.select(posexplode(array(bucket_exprs)).alias("grouping", "bucket"))
    large_buckets = (
        bucketed.groupBy("grouping", "bucket")
        .count()
        .where(col("count") > threshold)
        .collect()
    )

    def build_predicate(key_set_index: int) -> Column | None:
        sizes = {
            bucket: size
            for index, bucket, size in large_buckets
            if index == key_set_index
        }
        uniform_share = sum(sizes.values()) / _HASH_BUCKETS
        skewed_buckets = sorted(
            bucket for bucket, size in sizes.items() if size > 2 * uniform_share
        )
        return (
            bucket_exprs[key_set_index].isin(skewed_buckets) if skewed_buckets else None
        )

    return [build_predicate(key_set_index) for key_set_index in range(len(key_sets))]


def find_skew_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the result of `find_skew_predicates` for a single key set."""
    return find_skew_predicates(df, keys)[0]


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about `row_count` rows by `keys` into partitions small enough to sort in memory.

    Adaptive execution sizes partitions by compressed bytes and never adds any to such a shuffle.
    """
    num_partitions = math.ceil(row_count / _ROWS_PER_TASK)
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(num_partitions, *keys)
    return df.repartition(*keys)


def colocate_unless_skewed(
    skew_predicate: Column | None, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition like `colocate`, using a precomputed skew predicate for `keys`."""
    return repartition_by_keys(df, keys, df.count()) if skew_predicate is None else df


def colocate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` once so that later aggregations and windows can reuse the shuffle.

    If any key is skewed, `df` is returned unchanged. Each later step then does its own shuffle,
    but only after reducing the skewed groups map-side.
    """
    return colocate_unless_skewed(find_skew_predicate(df, keys), df, keys)
