"""Schema alignment and unions for tables from different sources."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from lapwise.operators.joins import join_group


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast and reorder columns to match `schema`, adding missing ones as null and dropping extras."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)
    return df.select(
        [
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_with_fallback(
    preferred: DataFrame, fallback: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `preferred` rows plus the `fallback` rows whose keys are not in `preferred`."""
    preferred_keys = preferred.select(*keys).distinct()
    return preferred.unionByName(
        join_group(fallback, preferred_keys, keys, "left_anti")
    )


def retain_held_groups(
    held_keys: DataFrame, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Return the `old` rows, if any, for groups in `held_keys` and the `new` rows for all others."""
    groups = held_keys.distinct()
    retained = join_group(old, groups, groups.columns, "left_semi")
    return retained.union(
        join_group(new, groups, groups.columns, "left_anti").select(old.columns)
    )
