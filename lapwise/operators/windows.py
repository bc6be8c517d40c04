"""Skew-aware ordered window operations that avoid processing a hot key in a single task.

Non-skewed groups use a regular window. A skewed group is split into consecutive slices along
its sort order; each slice is windowed independently, together with a one-row aggregate of the
preceding slices. Both paths produce the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lag,
    lead,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
)

from lapwise.operators.joins import join_group
from lapwise.operators.unions import union_all


def block_of(column: str, size: int) -> Column:
    """Bin an integer column into ranges of `size` values, for use in `WindowOrdering.slices`."""
    return floor(col(column) / size)


@dataclass(frozen=True)
class WindowOrdering:
    """Partitioning, ordering and skew handling for a window.

    Attributes:
        keys: The partition key columns.
        order: The columns to sort each group by, ascending.
        slices: Expressions that split a skewed group into slices. Compared as a tuple, they must
            be non-decreasing in the sort order.
        crowded: Predicate selecting the skewed rows to process in slices, as returned by
            `find_skew_predicate` for a subset of the keys.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]
    crowded: Column | None

    @property
    def slice_columns(self) -> list[str]:
        return [f"_slice{index}" for index in range(len(self.slices))]

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, *self.slice_columns]

    def over_group(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def over_slice(self, *leading_columns: str) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(
            *leading_columns, *self.order
        )

    def over_summaries(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.slice_columns)

    def route(
        self,
        df: DataFrame,
        regular_fn: Callable[[DataFrame], DataFrame],
        skewed_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `regular_fn` to non-skewed groups and `skewed_fn` to the sliced skewed groups."""
        if self.crowded is None:
            return regular_fn(df)
        skewed_df = df.where(self.crowded).withColumns(
            dict(zip(self.slice_columns, self.slices))
        )
        regular_df = regular_fn(df.where(~self.crowded))
        return regular_df.unionByName(skewed_fn(skewed_df).select(*regular_df.columns))


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can merge its own partial results, with a default for empty input."""

    value: Column
    aggregate: Callable[[str], Column]
    empty: int | None = None


def sum_of(value: Column) -> MergeableAggregate:
    """Return a sum aggregate that yields zero for empty input."""
    return MergeableAggregate(value, F.sum, empty=0)


def min_of(value: Column) -> MergeableAggregate:
    """Return a min aggregate that yields null for empty input."""
    return MergeableAggregate(value, F.min)


def max_of(value: Column) -> MergeableAggregate:
    """Return a max aggregate. On a struct starting with the sort columns, it acts like `lag`."""
    return MergeableAggregate(value, F.max)


def with_preceding(
    df: DataFrame, ordering: WindowOrdering, **measures: MergeableAggregate
) -> DataFrame:
    """Add a column for each measure, aggregated over all preceding rows in the group."""

    def aggregate_preceding(subset_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return subset_df.withColumns(
            {
                name: coalesce(
                    measure.aggregate(name).over(preceding_window), lit(measure.empty)
                )
                for name, measure in measures.items()
            }
        )

    def process_regular(subset_df: DataFrame) -> DataFrame:
        return aggregate_preceding(subset_df, ordering.over_group())

    def process_skewed(subset_df: DataFrame) -> DataFrame:
        slice_aggregates = subset_df.groupBy(ordering.slice_keys).agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        # Prepend a seed row to each slice that holds the aggregate of all preceding slices.
        seed_rows = aggregate_preceding(slice_aggregates, ordering.over_summaries())
        seeded_df = union_all([subset_df.withColumn("_real", lit(True)), seed_rows])
        return aggregate_preceding(seeded_df, ordering.over_slice("_real")).where(
            "_real"
        )

    input_columns = {name: measure.value for name, measure in measures.items()}
    return ordering.route(
        df.withColumns(input_columns), process_regular, process_skewed
    )


def _collapse_duplicates(df: DataFrame, keep: int) -> DataFrame:
    """Keep up to `keep` numbered copies of each distinct row.

    The last copy's `_stands_for` weight counts both itself and the dropped duplicates.
    """
    copy_number = col("_copy")
    copy_count = col("_copies")
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_copy", explode(sequence(lit(1), least(copy_count, lit(keep)))))
        .withColumn(
            "_stands_for", when(copy_number == keep, copy_count - keep + 1).otherwise(1)
        )
    )


def _expand_duplicates(df: DataFrame, batch_size: int = 100_000) -> DataFrame:
    """Restore the rows dropped by `_collapse_duplicates`, in batches rebalanced across tasks."""
    remaining = explode(sequence("_stands_for", lit(1), lit(-batch_size)))
    copy_numbers = sequence(lit(1), least("_left", lit(batch_size)))
    return (
        df.withColumn("_left", remaining)
        .hint("rebalance")
        .withColumn("_copy", explode(copy_numbers))
    )


def with_trailing_values(
    df: DataFrame,
    ordering: WindowOrdering,
    value_column: str,
    length: int,
    output_column: str,
) -> DataFrame:
    """Add an array of `value_column` from the current and up to `length - 1` preceding rows.

    The array is ordered newest first, and `value_column` must not be null. Slicing cannot split
    exact duplicates, but every duplicate from the `length`-th onward gets the same array, so a
    skewed group passes at most `length` copies of each row through the window.
    """

    def truncate(values: Column) -> Column:
        return F.slice(values, 1, length)

    def collect_trailing(column: str, window: WindowSpec, frame_end: int) -> Column:
        return reverse(
            collect_list(column).over(
                window.rowsBetween(frame_end + 1 - length, frame_end)
            )
        )

    def process_regular(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumn(
            output_column, collect_trailing(value_column, ordering.over_group(), 0)
        )

    def process_skewed(subset_df: DataFrame) -> DataFrame:
        slice_window = ordering.over_slice().orderBy(*ordering.order, "_copy")
        partial_df = _collapse_duplicates(subset_df, keep=length).withColumns(
            {
                output_column: collect_trailing(value_column, slice_window, 0),
                "_ends_slice": lead(value_column).over(slice_window).isNull(),
            }
        )
        carryover_df = partial_df.where("_ends_slice").select(
            *ordering.slice_keys,
            truncate(
                flatten(collect_trailing(output_column, ordering.over_summaries(), -1))
            ).alias("_carried"),
        )
        joined_df = join_group(partial_df, carryover_df, ordering.slice_keys)
        return _expand_duplicates(
            joined_df.withColumn(
                output_column, truncate(concat(output_column, "_carried"))
            )
        )

    return ordering.route(df, process_regular, process_skewed)


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Number the runs of consecutive rows with equal `value_columns`, using null-safe equality.

    This does not handle skew, so use it for groups of bounded size such as the rounds of a season.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    current = struct(*value_columns)
    is_run_start = ~current.eqNullSafe(lag(current).over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(output_column, is_run_start).withColumn(
        output_column, count_if(output_column).over(cumulative_window)
    )
