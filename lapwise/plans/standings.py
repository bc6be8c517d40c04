"""Official standings and the driver and team dimensions derived from them.

Standings include sprint points and penalties, so they are used as fetched and never recomputed
from race results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from lapwise.keys import SEASON_KEY, EntrantKind
from lapwise.operators.joins import join_group
from lapwise.operators.picks import first_per_key

_STANDING_COLUMNS = ("position_no", "position_text", "points", "wins")
_DRIVER_COLUMNS = (
    "driver_id",
    "driver_number",
    "driver_code",
    "url",
    "given_name",
    "family_name",
    "date_of_birth",
    "nationality",
)
_CONSTRUCTOR_COLUMNS = ("constructor_id", "url", "constructor_name", "nationality")


def _filter_by_kind(standings: DataFrame, kind: str) -> DataFrame:
    return standings.where(col("kind") == kind).withColumnRenamed(
        "entrant_id", f"{kind}_id"
    )


def latest_snapshot(standings: DataFrame, kind: str) -> DataFrame:
    """Return each season's latest snapshot for `kind`, renaming `entrant_id` to `<kind>_id`."""
    snapshots = _filter_by_kind(standings, kind)
    latest_fetch_times = snapshots.groupBy(*SEASON_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return join_group(
        snapshots, latest_fetch_times, [*SEASON_KEY, "fetched_at"], "left_semi"
    )


def _latest_per_entrant(standings: DataFrame, kind: str) -> DataFrame:
    return first_per_key(
        _filter_by_kind(standings, kind),
        [*SEASON_KEY, f"{kind}_id"],
        desc("fetched_at"),
    )


def driver_master(standings: DataFrame) -> DataFrame:
    """Return the latest record per season and driver across all snapshots."""
    return _latest_per_entrant(standings, EntrantKind.DRIVER).select(
        *SEASON_KEY, *_DRIVER_COLUMNS
    )


def constructor_master(standings: DataFrame) -> DataFrame:
    """Return the latest record per season and team across all snapshots."""
    return _latest_per_entrant(standings, EntrantKind.CONSTRUCTOR).select(
        *SEASON_KEY, *_CONSTRUCTOR_COLUMNS
    )


def driver_standings_current(standings: DataFrame) -> DataFrame:
    """Return the latest driver standings, with each driver's teams as four parallel arrays."""
    return latest_snapshot(standings, EntrantKind.DRIVER).select(
        *SEASON_KEY,
        *_STANDING_COLUMNS,
        *_DRIVER_COLUMNS,
        col("constructors.id").alias("constructor_ids"),
        col("constructors.url").alias("constructor_urls"),
        col("constructors.name").alias("constructor_names"),
        col("constructors.nationality").alias("constructor_nationalities"),
    )


def constructor_standings_current(standings: DataFrame) -> DataFrame:
    """Return the latest team standings, including unranked teams."""
    return latest_snapshot(standings, EntrantKind.CONSTRUCTOR).select(
        *SEASON_KEY, *_STANDING_COLUMNS, *_CONSTRUCTOR_COLUMNS
    )


def constructor_points_breakdown(constructor_standings: DataFrame) -> DataFrame:
    """Select the columns needed for a points chart from the current team standings."""
    return constructor_standings.select(
        *SEASON_KEY, "position_no", "points", "constructor_name", "constructor_id"
    )
