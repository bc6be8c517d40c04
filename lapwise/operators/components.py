"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from lapwise.operators.joins import join_group
from lapwise.storage import materialize, scratch_tables


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("a", "b")
    backward = struct(col("b").alias("a"), col("a").alias("b"))
    non_loop_edges = edges.where(col("a") != col("b"))
    return non_loop_edges.select(inline(array(forward, backward))).distinct()


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the node with the lowest seeded hash among itself and its neighbours."""
    source, neighbour = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    )
    representative = F.min(least(source, neighbour))
    return edges.groupBy(col("a").alias("node")).agg(
        representative.node.alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = join_group(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the edges (`a`, `b`) with its `component` representative.

    Each iteration contracts nodes into their neighbours, shrinking the graph by a constant factor
    regardless of its shape. Even a long path therefore takes a logarithmic number of iterations,
    and the total cost is a small multiple of the first. No task ever holds an adjacency list.
    """
    with scratch_tables(edges.sparkSession, "contraction") as checkpoint:
        remaining = checkpoint(_symmetrize_edges(edges))
        mappings = []
        while not mappings or not remaining.isEmpty():
            mapping = _pick_representatives(remaining, seed=len(mappings))
            mappings.append(mapping)
            remaining = checkpoint(
                _symmetrize_edges(
                    _relabel(_relabel(remaining, "a", mapping), "b", mapping)
                )
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "component", labels)
        return materialize(labels, "components")
