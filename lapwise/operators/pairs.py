"""Self-joins within groups, for pairwise metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapwise.operators.joins import join_group


def pairs_within(
    df: DataFrame, keys: Sequence[str], member_col: str, rows_per_block: int = 100
) -> DataFrame:
    """Return the row pairs in each group as the keys plus structs `a` and `b` of the other columns.

    `a` has the lower `member_col`, and rows with a null key or member are excluded. Groups are
    expected to be small. If one has more than `rows_per_block` rows, its `a` side is salted into
    blocks that are joined in separate tasks.
    """
    block_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_block).alias("_blocks")
    )
    with_block_counts = join_group(df, block_counts, keys)
    payload = struct(*df.drop(*keys).columns)
    salt = pmod(xxhash64(member_col), "_blocks")
    all_salts = explode(sequence(lit(0), col("_blocks") - 1))
    left = with_block_counts.select(*keys, salt.alias("_block"), payload.alias("a"))
    right = with_block_counts.select(
        *keys, all_salts.alias("_block"), payload.alias("b")
    )
    # Force a sort-merge join: a broadcast would leave a group's blocks in the task that read them.
    return (
        left.join(right.hint("merge"), [*keys, "_block"])
        .where(col("a")[member_col] < col("b")[member_col])
        .drop("_block")
    )
