"""Exact ranks and medians, computed on value counts instead of on rows.

A group can have any number of rows, but racing measures are discrete: positions, points and
whole milliseconds. Counting rows per value is a fully parallel aggregation, and reduces each
window partition to one row per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc

from lapwise.operators.joins import join_group
from lapwise.operators.picks import drop_null_rows


def _value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Count the rows per group and value (`_rows`) and the rows sorted before them (`_before`)."""
    order = [desc(name) if descending else asc(name) for name in value_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        drop_null_rows(df, *value_cols)
        .groupBy(*keys, *value_cols)
        .agg(count("*").alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(running_window) - col("_rows"))
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank by `value_cols` within its group.

    Ties share a rank and leave a gap, as in SQL `RANK`. Rows with a null value get a null rank.
    """
    ranks = _value_counts(df, keys, value_cols, descending).select(
        *keys, *value_cols, (col("_before") + 1).cast("int").alias(output_col)
    )
    return join_group(df, ranks, [*keys, *value_cols], "left")


def medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of `value_col` for each group that has non-null values.

    For an even count, this is the mean of the two middle values.
    """
    midpoint = F.sum("_rows").over(Window.partitionBy(*keys)) / 2
    return (
        _value_counts(df, keys, [value_col])
        .withColumn("_half", midpoint)
        .where(col("_half").between(col("_before"), col("_before") + col("_rows")))
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
