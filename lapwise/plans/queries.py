"""Queries that build each reporting table directly from a directory of input tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lapwise.plans import (
    combined,
    core_timing,
    feed_calendar,
    feed_timing,
    results,
    schedule,
    standings,
)
from lapwise.sources.tables import read_table, read_tables

# Default cutoff timestamp, fixed so that query results are reproducible.
AS_OF = datetime(2026, 8, 30, 15, tzinfo=timezone.utc)


def season_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's calendar of numbered rounds."""
    return schedule.season_schedule(read_table(spark, data_dir, "event_schedule"))


def started_rounds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rounds that the results source is expected to have data for."""
    return schedule.started_rounds(read_table(spark, data_dir, "event_schedule"), as_of)


def driver_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's driver dimension."""
    return standings.driver_master(read_table(spark, data_dir, "standings"))


def constructor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's team dimension."""
    return standings.constructor_master(read_table(spark, data_dir, "standings"))


def driver_standings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's latest official driver standings."""
    return standings.driver_standings_current(read_table(spark, data_dir, "standings"))


def constructor_standings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's latest official team standings."""
    return standings.constructor_standings_current(
        read_table(spark, data_dir, "standings")
    )


def constructor_points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's current position and points."""
    return standings.constructor_points_breakdown(
        constructor_standings_current(spark, data_dir)
    )


def qualifying_results(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the qualifying classification for every started round."""
    rounds = started_rounds(spark, data_dir, as_of)
    return results.qualifying_results(
        read_table(spark, data_dir, "session_results"), rounds
    )


def complete_race_results(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the race classification for every started round."""
    rounds = started_rounds(spark, data_dir, as_of)
    return results.race_results(read_table(spark, data_dir, "session_results"), rounds)


def driver_points_per_round(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's race position and points for every started round."""
    return results.driver_points_per_round(
        complete_race_results(spark, data_dir, as_of)
    )


def core_lap_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all laps for started rounds, from the results source."""
    rounds = started_rounds(spark, data_dir, as_of)
    return core_timing.lap_table(read_table(spark, data_dir, "session_laps"), rounds)


def core_tyre_strategy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's tyre stints, derived from the laps in the results source."""
    rounds = started_rounds(spark, data_dir, as_of)
    return core_timing.tyre_strategy(
        read_table(spark, data_dir, "session_laps"), rounds
    )


def core_pit_laps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the in-laps and out-laps from the results source."""
    rounds = started_rounds(spark, data_dir, as_of)
    return core_timing.pit_laps(read_table(spark, data_dir, "session_laps"), rounds)


def core_fastest_laps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's fastest lap per race, from the results source."""
    rounds = started_rounds(spark, data_dir, as_of)
    return core_timing.fastest_laps(read_table(spark, data_dir, "session_laps"), rounds)


def core_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weather readings for started rounds, from the results source."""
    rounds = started_rounds(spark, data_dir, as_of)
    return core_timing.weather_table(
        read_table(spark, data_dir, "session_weather"), rounds
    )


def race_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the feed's finished races with per-season round numbers and event names."""
    tables = read_tables(spark, data_dir, "feed_sessions", "feed_meetings")
    return feed_calendar.race_calendar(*tables, as_of)


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver code for each car in each feed session."""
    return feed_timing.driver_directory(read_table(spark, data_dir, "feed_drivers"))


def feed_tyre_strategy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the tyre stints for finished races, from the timing feed."""
    tables = read_tables(spark, data_dir, "feed_stints", "feed_drivers")
    return feed_timing.tyre_strategy(*tables, race_calendar(spark, data_dir, as_of))


def feed_lap_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all feed laps for finished races, with driver code, tyre data and pit times."""
    table_names = ("feed_laps", "feed_stints", "feed_drivers", "feed_pits")
    laps, *detail_tables = read_tables(spark, data_dir, *table_names)
    details = feed_timing.car_details(*detail_tables)
    return feed_timing.lap_table(laps, details, race_calendar(spark, data_dir, as_of))


def feed_pit_stops(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the pit stops for finished races, from the timing feed."""
    pits, *detail_tables = read_tables(
        spark, data_dir, "feed_pits", "feed_stints", "feed_drivers"
    )
    details = feed_timing.car_details(*detail_tables)
    return feed_timing.pit_stops(pits, details, race_calendar(spark, data_dir, as_of))


def feed_fastest_laps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's fastest lap per finished race, from the timing feed."""
    laps, *detail_tables = read_tables(
        spark, data_dir, "feed_laps", "feed_stints", "feed_drivers"
    )
    details = feed_timing.car_details(*detail_tables)
    return feed_timing.fastest_laps(
        laps, details, race_calendar(spark, data_dir, as_of)
    )


def prefer_feed_tyre_strategy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return tyre stints from the feed, falling back to the results source for missing seasons."""
    return combined.prefer_feed(
        core_tyre_strategy(spark, data_dir, as_of),
        feed_tyre_strategy(spark, data_dir, as_of),
    )


def conformed_lap_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the laps from both sources under a common schema."""
    return combined.conformed_laps(
        *read_tables(spark, data_dir, "session_laps", "feed_laps")
    )
