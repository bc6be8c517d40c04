"""Qualifying and race classifications from the results source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwise.functions.times import add_seconds_columns
from lapwise.keys import RACE, RESULT_KEY, SEASON_KEY, SessionKind
from lapwise.plans.schedule import attach_round

_CLASSIFICATION_COLUMNS = (
    *SEASON_KEY,
    "driver_number",
    "abbreviation",
    "full_name",
    "team_name",
    "position_no",
)


def filter_by_session_kind(results: DataFrame, *kinds: str) -> DataFrame:
    """Filter results to the given session kinds."""
    return results.where(col("kind").isin(*kinds))


def deduplicate_results(
    results: DataFrame, kinds: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per car and session of the given kinds, with only the key and `columns`.

    Rows that share a key are exact duplicates, so the other columns need not be read or shuffled.
    """
    return (
        filter_by_session_kind(results, *kinds).select(*RESULT_KEY, *columns).distinct()
    )


def qualifying_results(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return qualifying results for the given rounds, with segment times in seconds."""
    qualifying_df = attach_round(
        filter_by_session_kind(results, SessionKind.QUALIFYING), rounds
    )
    return add_seconds_columns(qualifying_df, "q1", "q2", "q3").select(
        *_CLASSIFICATION_COLUMNS,
        "round_no",
        "event_name",
        "q1_seconds",
        "q2_seconds",
        "q3_seconds"
    )


def race_results(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return race results for the given rounds, including retirements.

    `time_seconds` is the total race time for the winner but a gap for all other drivers, so do
    not sum or rank it.
    """
    race_df = attach_round(filter_by_session_kind(results, SessionKind.RACE), rounds)
    return add_seconds_columns(race_df, "time").select(
        *_CLASSIFICATION_COLUMNS,
        "grid_position",
        "points",
        "status",
        "round_no",
        "event_name",
        "time_seconds"
    )


def driver_points_per_round(race_results_df: DataFrame) -> DataFrame:
    """Select the `race_results` columns needed for a points progression, keeping every row."""
    return race_results_df.select(
        *RACE,
        "event_name",
        "driver_number",
        "abbreviation",
        "team_name",
        "position_no",
        "points"
    )
