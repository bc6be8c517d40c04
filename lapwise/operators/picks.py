"""Deduplication to one row per key. Rows are reduced map-side before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to scans."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    version_col: str = "row_id",
) -> DataFrame:
    """Return each key with its highest `version_col` and that row's `value_cols`, including nulls.

    `version_col` must be unique within a key, or the values could come from different rows.
    """
    latest_values = [max_by(name, version_col).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(F.max(version_col).alias(version_col), *latest_values)
