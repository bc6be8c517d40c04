"""Null-safe joins to per-group values and as-of joins to time series.

There are no broadcast hints here, because every lookup table grows with the data. Spark broadcasts
a side when its size is below the configured threshold and shuffles it otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    get,
    last,
    sort_array,
    struct,
)

from lapwise.operators.picks import drop_null_rows


def join_group(
    df: DataFrame, group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in `group_df`. Null keys match each other, as in `groupBy`.

    A plain join to an aggregate on the same keys reuses the aggregate's shuffle, which prevents
    adaptive execution from splitting a hot key. A null-safe comparison gives the join its own
    shuffles, so skewed partitions can be split.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(group_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    row_time: str,
    series_time: str,
    bucket_width: int,
) -> DataFrame:
    """Join each row to the latest `series` row with the same key at or before its time.

    The added columns are null if there is no match. Times must be integers, and `series` must be
    unique per key and time. Both sides are bucketed by time, and a row is compared only with the
    entries in its bucket and the last entry forward-filled from earlier buckets. This avoids join
    fan-out, allows unlimited lookback and spreads a hot key across its buckets.
    """
    value_cols = [name for name in series.columns if name not in (*keys, series_time)]
    bucket_keys = [*keys, "_bucket"]
    bucketed = df.withColumn("_bucket", floor(col(row_time) / bucket_width))
    entries = drop_null_rows(series, *keys, series_time).select(
        *keys,
        floor(col(series_time) / bucket_width).alias("_bucket"),
        struct(series_time, *value_cols).alias("_entry"),
    )

    prior_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    prior_buckets = prior_buckets.rowsBetween(Window.unboundedPreceding, -1)
    timeline = (
        entries.unionByName(
            bucketed.select(*bucket_keys).distinct(), allowMissingColumns=True
        )
        .groupBy(*bucket_keys)
        .agg(sort_array(collect_list("_entry"), asc=False).alias("_newest_first"))
        .withColumn(
            "_carried",
            last(get("_newest_first", 0), ignorenulls=True).over(prior_buckets),
        )
    )

    candidates = F.filter(
        "_newest_first", lambda entry: entry[series_time] <= col(row_time)
    )
    return (
        join_group(bucketed, timeline, bucket_keys, "left")
        .select(*df.columns, coalesce(get(candidates, 0), "_carried").alias("_match"))
        .select(*df.columns, "_match.*")
    )
