"""Lap, stint, pit and weather tables from the results source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapwise.functions.times import add_seconds_columns
from lapwise.keys import RACE, RACE_CAR_LAP_KEY
from lapwise.operators.picks import drop_null_rows, first_per_key
from lapwise.plans import timing_columns
from lapwise.plans.schedule import attach_round


def deduplicate_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Select the lap key and `columns`, and deduplicate. Rows sharing a key are duplicates."""
    return laps.select(*RACE_CAR_LAP_KEY, *columns).distinct()


def deduplicate_readings(weather: DataFrame, *columns: str) -> DataFrame:
    """Return one row per weather reading, with only the race key, `time_ms` and `columns`."""
    return weather.select(*RACE, "time_ms", *columns).distinct()


def lap_table(laps: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return all lap rows for the given rounds, with times converted to seconds."""
    laps_with_seconds = add_seconds_columns(
        laps, "lap_time", "sector1", "sector2", "sector3", "pit_in", "pit_out"
    )
    return attach_round(laps_with_seconds, rounds).select(*timing_columns.LAP_COLUMNS)


def pit_laps(laps: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return the in-laps and out-laps. A typical pit stop produces two rows."""
    in_out_laps = laps.where(
        col("pit_in_ms").isNotNull() | col("pit_out_ms").isNotNull()
    )
    return lap_table(in_out_laps, rounds).select(*timing_columns.PIT_STOP_COLUMNS)


def tyre_strategy(laps: DataFrame, rounds: DataFrame) -> DataFrame:
    """Aggregate each driver's laps into stints. `total_laps` is a row count, not the lap range.

    Laps with a null driver code, stint, compound or event name are excluded.
    """
    stint_key = ("driver", "stint", "compound")
    stints = (
        drop_null_rows(laps, *stint_key)
        .groupBy(*RACE, *stint_key)
        .agg(
            F.min("lap_number").alias("stint_start_lap"),
            F.max("lap_number").alias("stint_end_lap"),
            count("*").alias("total_laps"),
        )
    )
    return attach_round(stints, drop_null_rows(rounds, "event_name")).select(
        *timing_columns.STINT_COLUMNS
    )


def fastest_laps(laps: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return the fastest lap per race and driver code, breaking ties by lowest lap number."""
    best_laps = first_per_key(
        drop_null_rows(laps, "driver", "lap_time_ms"),
        [*RACE, "driver"],
        "lap_time_ms",
        "lap_number",
        "driver_number",
    )
    return attach_round(add_seconds_columns(best_laps, "lap_time"), rounds).select(
        *timing_columns.FASTEST_LAP_COLUMNS
    )


def weather_table(weather: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return all weather readings for the given rounds, with session time in seconds."""
    return attach_round(add_seconds_columns(weather, "time"), rounds).select(
        *timing_columns.WEATHER_COLUMNS
    )
