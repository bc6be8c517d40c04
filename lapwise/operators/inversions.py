"""Count the inversions between two row orderings without a pairwise self-join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    explode,
    getbit,
    greatest,
    length,
    lit,
    sequence,
    when,
)

from lapwise.operators.joins import join_group
from lapwise.operators.windows import WindowOrdering, sum_of, with_preceding

_MASK_INDEX_BITS = 5
_MASK_WIDTH = 2**_MASK_INDEX_BITS


def count_inversions(
    df: DataFrame, before: WindowOrdering, after: WindowOrdering
) -> DataFrame:
    """Return each group's `size` and `inversions`, the number of row pairs that change order.

    Both orderings must have the same keys and no ties. Rows are indexed in the `after` order; a
    row then forms an inversion with each row that precedes it in the `before` order and has a
    higher index. These rows are counted by the most significant bit in which the indices differ:

    * If it is one of the lowest five bits, both rows are in the same block of 32 indices, and a
      running bitmask of the indices seen in the block gives the count. This fully covers groups
      of up to 32 rows.
    * If it is a higher bit, the other row has a 1 there and this row a 0. This is a running count
      over the rows that share all bits above it.

    A group of n rows therefore costs about n log2(n / 16) window rows. Skewed groups are split
    into slices.
    """
    keys = list(after.keys)
    sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    indexed = join_group(with_preceding(df, after, _place=sum_of(lit(1))), sizes, keys)

    index = col("_place")
    bit_width = col("_width")
    max_bit_width = greatest(length(F.bin(col("size") - 1)), lit(_MASK_INDEX_BITS))
    blocks = indexed.withColumn(
        "_width", explode(sequence(lit(_MASK_INDEX_BITS), max_bit_width))
    ).withColumn("_block", call_function("shiftright", index, bit_width))

    uses_mask = bit_width == _MASK_INDEX_BITS
    offset = (index % _MASK_WIDTH).cast("int")
    row_bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    in_upper_half = getbit(index, bit_width - 1)
    block_ordering = WindowOrdering(
        [*keys, "_width", "_block"], before.order, before.slices, before.crowded
    )
    running_sums = with_preceding(
        blocks,
        block_ordering,
        _seen=sum_of(when(uses_mask, row_bit).otherwise(in_upper_half)),
    )

    row_inversions = (
        when(uses_mask, bit_count(call_function("shiftright", col("_seen"), offset)))
        .when(in_upper_half == 0, col("_seen"))
        .otherwise(0)
    )
    return running_sums.groupBy(*keys, "size").agg(
        F.sum(row_inversions).alias("inversions")
    )
