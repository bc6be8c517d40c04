"""Reconciliation checks between the timing feed, session results and official standings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    lower,
    max_by,
    trim,
    when,
)

from lapwise.functions.numbers import sum_or_zero
from lapwise.keys import RACE, SEASON_KEY, SESSION_KEY, EntrantKind, SessionKind
from lapwise.operators.picks import drop_null_rows, first_per_key
from lapwise.operators.similarity import edit_distance_join
from lapwise.operators.unions import union_all
from lapwise.plans.feed_calendar import finished_races, race_sessions
from lapwise.plans.feed_timing import drop_null_lap_keys
from lapwise.plans.results import deduplicate_results
from lapwise.plans.standings import latest_snapshot

MAX_NAME_DISTANCE = 2

_RACE_START_KEY = (*SEASON_KEY, "start_time")


def _official_start_times(schedule: DataFrame) -> DataFrame:
    """Return each round's race start time, the only join key the feed and schedule share."""
    return schedule.select(*RACE, col("session5_utc").alias("start_time"))


def reconcile_round_numbers(
    sessions: DataFrame, schedule: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare the feed's round number with the official one for each finished race."""
    official_rounds = _official_start_times(schedule).groupBy(*_RACE_START_KEY)
    official_rounds = official_rounds.agg(F.min("round_no").alias("official_round"))
    return (
        finished_races(sessions, as_of)
        .join(official_rounds, list(_RACE_START_KEY), "left")
        .select(
            *SESSION_KEY,
            *SEASON_KEY,
            col("round_no").alias("feed_round"),
            "official_round"
        )
        .withColumn("shift", col("official_round") - col("feed_round"))
    )


def reconcile_lap_sources(
    feed_laps: DataFrame,
    session_laps: DataFrame,
    sessions: DataFrame,
    schedule: DataFrame,
) -> DataFrame:
    """Count matching, mismatched and single-source laps for each race present in both sources.

    The sources are unioned and grouped by lap key, so a single shuffle deduplicates the rows,
    applies the feed's corrections and matches the laps.
    """
    race_key = [*SESSION_KEY, *RACE]
    race_mapping = (
        race_sessions(sessions)
        .join(_official_start_times(schedule), list(_RACE_START_KEY))
        .select(race_key)
    )
    lap_key = [*race_key, "driver_number", "lap_number"]
    feed_df = drop_null_lap_keys(feed_laps).join(race_mapping, list(SESSION_KEY))
    core_df = session_laps.join(race_mapping, list(RACE))
    unioned_df = union_all(
        [
            feed_df.select(*lap_key, "row_id", "lap_duration"),
            core_df.select(*lap_key, "lap_time_ms"),
        ]
    )
    matched_df = unioned_df.groupBy(*lap_key).agg(
        bool_or(col("row_id").isNotNull()).alias("in_feed"),
        bool_or(col("row_id").isNull()).alias("in_core"),
        (max_by("lap_duration", "row_id") * 1000).alias("feed_ms"),
        F.max("lap_time_ms").alias("core_ms"),
    )

    in_feed = col("in_feed")
    in_core = col("in_core")
    feed_ms = col("feed_ms")
    core_ms = col("core_ms")
    times_match = coalesce(
        F.abs(feed_ms - core_ms) < 0.5, feed_ms.isNull() & core_ms.isNull()
    )
    return (
        matched_df.groupBy(*race_key)
        .agg(
            count_if(in_feed & in_core & times_match).alias("equal_laps"),
            count_if(in_feed & in_core & ~times_match).alias("different_laps"),
            count_if(~in_feed).alias("core_only"),
            count_if(~in_core).alias("feed_only"),
            (bool_or(in_feed) & bool_or(in_core)).alias("timed_twice"),
        )
        .where("timed_twice")
        .drop("timed_twice")
    )


def reconcile_standings_points(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Subtract each driver's race and sprint points from their official points.

    Any difference comes from penalties or from results that were never delivered.
    """
    driver_key = [*SEASON_KEY, "driver_id"]
    official_standings = latest_snapshot(standings, EntrantKind.DRIVER).select(
        *driver_key, "after_round", col("points").alias("official_points")
    )
    kind_by_column = {
        "race_points": SessionKind.RACE,
        "sprint_points": SessionKind.SPRINT,
    }
    session_points = (
        deduplicate_results(
            results, list(kind_by_column.values()), "driver_id", "points"
        )
        .groupBy(*driver_key, "round_no", "kind")
        .agg(F.sum("points").alias("points"))
    )
    points_to_date = when(col("round_no") <= col("after_round"), col("points"))
    aggregations = [
        sum_or_zero(when(col("kind") == kind, points_to_date)).alias(name)
        for name, kind in kind_by_column.items()
    ]
    unexplained_points = (
        col("official_points") - col("race_points") - col("sprint_points")
    )
    return (
        official_standings.join(session_points, driver_key, "left")
        .groupBy(*official_standings.columns)
        .agg(*aggregations)
        .withColumn("unexplained", unexplained_points)
    )


def match_team_names(
    results: DataFrame, standings: DataFrame, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Match each team name in a season's results to the closest team in its standings.

    Names are trimmed and lowercased first. Most then match exactly, so only the unmatched ones
    go through the fuzzy join on edit distance.
    """
    team_names = (
        drop_null_rows(results, "team_name").select(*SEASON_KEY, "team_name").distinct()
    )
    team_names = team_names.withColumn("probe", lower(trim("team_name")))
    teams = (
        drop_null_rows(
            latest_snapshot(standings, EntrantKind.CONSTRUCTOR), "constructor_name"
        )
        .groupBy(*SEASON_KEY, lower(trim("constructor_name")).alias("candidate"))
        .agg(F.min("constructor_id").alias("constructor_id"))
    )

    join_key = [*SEASON_KEY, "probe"]
    exact_matches = teams.withColumns({"probe": col("candidate"), "distance": lit(0)})
    unmatched_names = team_names.join(exact_matches, join_key, "left_anti")
    fuzzy_matches = edit_distance_join(unmatched_names, teams, SEASON_KEY, max_distance)
    closest_matches = first_per_key(
        fuzzy_matches.join(teams, [*SEASON_KEY, "candidate"]),
        join_key,
        "distance",
        "constructor_id",
    )
    return team_names.join(
        exact_matches.unionByName(closest_matches), join_key, "left"
    ).select(*SEASON_KEY, "team_name", "constructor_id", "distance")
