"""Denormalized fact table with one row per car and race, for use by downstream reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, min_by, when

from lapwise.functions.numbers import positive_or_null
from lapwise.keys import RACE, RACE_CAR_KEY, SessionKind
from lapwise.operators.joins import join_group
from lapwise.plans.core_timing import deduplicate_laps, deduplicate_readings

_RACE_RESULT_COLUMNS = (
    "driver_id",
    "team_name",
    "grid_position",
    "position_no",
    "status",
    "points",
)


def _join_weekend_results(results: DataFrame) -> DataFrame:
    """Pivot race, qualifying and sprint results per entry. Duplicates are exact, so `max` is safe."""

    def get_session_value(kind: str, name: str) -> Column:
        return F.max(when(col("kind") == kind, col(name)))

    pivoted = results.groupBy(*RACE_CAR_KEY).agg(
        bool_or(col("kind") == SessionKind.RACE).alias("raced"),
        *(
            get_session_value(SessionKind.RACE, name).alias(name)
            for name in _RACE_RESULT_COLUMNS
        ),
        get_session_value(SessionKind.QUALIFYING, "position_no").alias(
            "quali_position"
        ),
        get_session_value(SessionKind.SPRINT, "points").alias("sprint_points"),
    )
    return pivoted.where("raced")


def _aggregate_car_laps(laps: DataFrame) -> DataFrame:
    lap_with_compound = when(col("compound").isNotNull(), col("lap_number"))
    return (
        deduplicate_laps(laps, "lap_time_ms", "pit_in_ms", "compound")
        .groupBy(*RACE_CAR_KEY)
        .agg(
            count("*").alias("laps"),
            count("pit_in_ms").alias("pit_stops"),
            F.min(positive_or_null(col("lap_time_ms"))).alias("best_lap_ms"),
            min_by("compound", lap_with_compound).alias("start_compound"),
        )
    )


def _build_race_attributes(
    rounds: DataFrame, laps: DataFrame, weather: DataFrame
) -> DataFrame:
    timed_laps = laps.where(col("lap_time_ms") > 0)
    fastest_laps = timed_laps.groupBy(*RACE).agg(
        F.min("lap_time_ms").alias("race_best_ms")
    )
    race_weather = (
        deduplicate_readings(weather, "track_temp", "rainfall")
        .groupBy(*RACE)
        .agg(avg("track_temp").alias("track_temp"), bool_or("rainfall").alias("wet"))
    )
    return rounds.join(fastest_laps, list(RACE), "left").join(
        race_weather, list(RACE), "left"
    )


def driver_race_facts(
    results: DataFrame, laps: DataFrame, weather: DataFrame, rounds: DataFrame
) -> DataFrame:
    """Return one row per race entry in the given rounds. Duplicate input rows are counted once.

    Values with no source data are null, including the counts for a car without laps.
    `best_lap_gap_ms` is relative to the fastest lap of any car in the race, classified or not.
    """
    car_facts = _join_weekend_results(results).join(
        _aggregate_car_laps(laps), list(RACE_CAR_KEY), "left"
    )
    return join_group(
        car_facts, _build_race_attributes(rounds, laps, weather), RACE
    ).select(
        *RACE_CAR_KEY,
        "event_name",
        "driver_id",
        "team_name",
        "quali_position",
        "grid_position",
        "position_no",
        "status",
        "points",
        "sprint_points",
        "laps",
        "pit_stops",
        "best_lap_ms",
        (col("best_lap_ms") - col("race_best_ms")).alias("best_lap_gap_ms"),
        "start_compound",
        "track_temp",
        "wet",
    )
