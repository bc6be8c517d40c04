"""Detect key problems that cause joins between the reporting tables to fan out or drop rows.

Reports join on driver codes and team names, which the sources do not keep unique or consistent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from lapwise.functions.numbers import sum_or_zero
from lapwise.keys import SEASON_KEY
from lapwise.layouts import reporting
from lapwise.layouts.forms import Layout
from lapwise.operators.joins import join_group
from lapwise.operators.unions import union_all, union_labelled

_ENTRY_KEY = ("round_no", "driver")
TABLE_KEYS = {
    reporting.SEASON_SCHEDULE: ("round_no",),
    reporting.DRIVER_MASTER: ("driver_code",),
    reporting.DRIVER_STANDINGS: ("driver_code",),
    reporting.CONSTRUCTOR_MASTER: ("constructor_name",),
    reporting.CONSTRUCTOR_STANDINGS: ("constructor_name",),
    reporting.CONSTRUCTOR_POINTS: ("constructor_name",),
    reporting.QUALIFYING_RESULTS: _ENTRY_KEY,
    reporting.RACE_RESULTS: _ENTRY_KEY,
    reporting.DRIVER_POINTS: _ENTRY_KEY,
    reporting.FASTEST_LAPS: _ENTRY_KEY,
    reporting.LAPS: (*_ENTRY_KEY, "lap_number"),
    reporting.PIT_STOPS: (*_ENTRY_KEY, "lap_number"),
    reporting.TYRE_STRATEGY: (*_ENTRY_KEY, "stint"),
    reporting.WEATHER: ("round_no", "time_seconds"),
}

# Each entry is (metric name, foreign key column, dimension table, dimension key column).
_FOREIGN_KEYS = (
    ("unknown_drivers", "driver", reporting.DRIVER_MASTER, "driver_code"),
    ("unknown_teams", "team_name", reporting.CONSTRUCTOR_MASTER, "constructor_name"),
)
_TABLE_SEASON_KEY = ("table_name", *SEASON_KEY)


def _select_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    has_complete_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in key)).alias(
        "is_whole"
    )
    return df.withColumnRenamed("abbreviation", "driver").select(
        *SEASON_KEY, *key, has_complete_key
    )


def _counts_by_name(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Pre-aggregate each table's counts by driver code and team name to keep dimension joins small.

    The keys of all tables are unioned first so that they share the same shuffles.
    """
    key_dfs = {
        layout.name: _select_keys(tables[layout], key)
        for layout, key in TABLE_KEYS.items()
    }
    unioned_df = union_labelled(key_dfs, "table_name")
    key_counts = unioned_df.groupBy(*unioned_df.columns).count()
    row_count = col("count")
    has_complete_key = col("is_whole")
    driver_counts = key_counts.groupBy(*_TABLE_SEASON_KEY, "driver").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(row_count).alias("mentions"),
        sum_or_zero(when(~has_complete_key, row_count)).alias("null_keys"),
        sum_or_zero(when(has_complete_key, row_count - 1)).alias("surplus_rows"),
    )
    team_dfs = {
        layout.name: tables[layout].select(*SEASON_KEY, "team_name")
        for layout in TABLE_KEYS
        if "team_name" in tables[layout].columns
    }
    grouped_by_team = union_labelled(team_dfs, "table_name").groupBy(
        *_TABLE_SEASON_KEY, "team_name"
    )
    return union_all([driver_counts, grouped_by_team.agg(count("*").alias("mentions"))])


def audit_keys(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Count rows and join key violations per table and season.

    `null_keys` counts rows with a null key column, and `surplus_rows` counts duplicates beyond the
    first row for each key. `unknown_drivers` and `unknown_teams` count rows whose foreign key is
    missing from that season's dimension. Strings are matched exactly, and duplicate rows are
    counted individually.
    """
    counts_df = _counts_by_name(tables)
    for metric, foreign_key, dimension, dimension_key in _FOREIGN_KEYS:
        known_keys = (
            tables[dimension]
            .select(*SEASON_KEY, col(dimension_key).alias(foreign_key))
            .distinct()
        )
        counts_df = join_group(
            counts_df,
            known_keys.withColumn("known", lit(True)),
            [*SEASON_KEY, foreign_key],
            "left",
        )
        is_unknown = col(foreign_key).isNotNull() & col("known").isNull()
        counts_df = counts_df.withColumn(
            metric, when(is_unknown, col("mentions"))
        ).drop("known")
    metrics = (
        "row_count",
        "null_keys",
        "surplus_rows",
        "unknown_drivers",
        "unknown_teams",
    )
    totals = (sum_or_zero(metric).alias(metric) for metric in metrics)
    return counts_df.groupBy(*_TABLE_SEASON_KEY).agg(*totals)
