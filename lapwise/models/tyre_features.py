"""Tyre features for the lap time models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, upper, when

from lapwise.functions.racing import DRY_COMPOUNDS, WET_COMPOUNDS


def is_compound(compound: str) -> Column:
    """Return whether the upper-cased `compound` column equals the given value. Never null."""
    return upper("compound").eqNullSafe(compound)


def tyre_features() -> dict[str, Column]:
    """Build per-compound indicator and wear features, plus `lap_number` as a fuel load proxy."""
    features = {"lap_number": col("lap_number"), "tyre_life": col("tyre_life")}
    for compound in (*DRY_COMPOUNDS, *WET_COMPOUNDS):
        features[f"on_{compound}"] = is_compound(compound)
        features[f"wear_{compound}"] = when(
            is_compound(compound), col("tyre_life")
        ).otherwise(0)
    return features
