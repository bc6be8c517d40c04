"""Ridge regression on two crossed factors that both have very many levels.

MLlib keeps a model's coefficients in one vector, which cannot hold an effect for every level.
Here the effects stay in tables, and only three numbers per step leave the cluster.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lapwise.operators.joins import join_group
from lapwise.operators.unions import union_all
from lapwise.storage import materialize, scratch_tables

_MAX_STEPS = 500


class ConvergenceError(RuntimeError):
    """The effects could not be brought within the tolerance."""


def _fit_a_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """The effects of `a` that best explain the cells' sums `y` of `entries` rows each."""
    entries = F.sum("entries")
    return cells.groupBy("a").agg(
        entries.alias("entries"), (F.sum("y") / (entries + penalty)).alias("effect")
    )


def _with_absorbed(
    levels: DataFrame, cells: DataFrame, a_effects: DataFrame
) -> DataFrame:
    """Sum `levels` by `b`, and add how much of each level the `a` effects have `absorbed`."""
    absorbed = join_group(cells, a_effects.drop("entries"), ["a"]).select(
        "b", (col("entries") * col("effect")).alias("absorbed")
    )
    stacked = union_all([levels, absorbed])
    sums = (F.sum(name).alias(name) for name in stacked.columns if name != "b")
    return stacked.groupBy("b").agg(*sums)


def _solve_b_effects(
    cells: DataFrame,
    penalty: float,
    tolerance: float,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Diagonally scaled conjugate gradients with one pass per step (Chronopoulos and Gear)."""
    residual = col("residual")
    scaled = residual / (col("entries") + penalty)
    # The equations' matrix times `scaled`.
    product = residual - col("absorbed")

    state = keep(
        _with_absorbed(cells.drop("a"), cells, _fit_a_effects(cells, penalty)).select(
            "b",
            "entries",
            (col("y") - col("absorbed")).alias("residual"),
            *(lit(0.0).alias(name) for name in ("effect", "direction", "image")),
        )
    )
    last_size = last_step = float("inf")
    for _ in range(_MAX_STEPS):
        probe = join_group(cells, state.select("b", scaled.alias("scaled")), ["b"])
        probe = probe.withColumn("y", col("entries") * col("scaled"))
        sums = Observation()
        state = keep(
            _with_absorbed(state, cells, _fit_a_effects(probe, penalty)).observe(
                sums,
                F.sum(residual * scaled).alias("size"),
                F.sum(product * scaled).alias("curvature"),
                F.max(F.abs(residual)).alias("worst"),
            )
        )
        found = sums.get
        if (found["worst"] or 0.0) <= penalty * tolerance:
            return state.select("b", "entries", "effect")

        momentum = found["size"] / last_size
        step = found["size"] / (
            found["curvature"] - momentum * found["size"] / last_step
        )
        direction = scaled + momentum * col("direction")
        image = product + momentum * col("image")
        moved = {
            "effect": col("effect") + step * direction,
            "residual": residual - step * image,
            "direction": direction,
            "image": image,
        }
        state = state.withColumns(moved).drop("absorbed")
        last_size, last_step = found["size"], step
    raise ConvergenceError(
        f"The effects are not within {tolerance} after {_MAX_STEPS} steps."
    )


def fit_crossed_effects(
    observations: DataFrame, penalty: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Minimise the sum of `(y - effect[a] - effect[b])²` plus `penalty` times all squared effects.

    `observations` has the columns `a`, `b` and `y`. The result is a table for each factor, with
    its levels, their `entries` and their `effect`.

    Given the effects of `b`, those of `a` follow directly, so only `b` is solved for. The
    equations are diagonally dominant by `penalty`, so no effect is further from the exact one
    than the largest residual divided by `penalty`. The steps stop once that is within `tolerance`.
    """
    sums = observations.groupBy("a", "b").agg(
        count("*").alias("entries"), F.sum("y").alias("y")
    )
    with scratch_tables(observations.sparkSession, "ridge") as keep:
        cells = keep(sums)
        b_effects = materialize(
            _solve_b_effects(cells, penalty, tolerance, keep), "effects"
        )
        unexplained = join_group(cells, b_effects.drop("entries"), ["b"]).withColumn(
            "y", col("y") - col("entries") * col("effect")
        )
        return materialize(_fit_a_effects(unexplained, penalty), "effects"), b_effects
