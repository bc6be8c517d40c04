"""Dry runs of the publishing jobs.

Each function runs a job on a directory of input tables, writes to a new scratch location and
reads the output back. This previews what the job would publish without touching published data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapwise.jobs import exports
from lapwise.jobs.core_build import build_core
from lapwise.keys import RACE_CAR_KEY, SEASON_KEY, SESSION_KEY
from lapwise.layouts import reporting
from lapwise.plans import feed_timing
from lapwise.plans import queries as tables
from lapwise.plans.feed_calendar import race_calendar
from lapwise.plans.queries import AS_OF
from lapwise.session import run_concurrently
from lapwise.sinks.bucketed import BucketedLaps
from lapwise.sinks.database import session_database
from lapwise.sinks.folders import publish_csv
from lapwise.sources.tables import read_table, read_tables
from lapwise.storage import new_scratch_path


def bucketed_lap_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bucket the feed laps by car and build the lap table without shuffling them."""
    laps = BucketedLaps(spark, new_scratch_path(spark, "bucketed-laps"))
    laps.add(read_table(spark, data_dir, "feed_laps"))
    car_tables = read_tables(
        spark, data_dir, "feed_stints", "feed_drivers", "feed_pits"
    )
    calendar = race_calendar(
        *read_tables(spark, data_dir, "feed_sessions", "feed_meetings"), as_of
    )
    return feed_timing.lap_table(
        laps.read(), feed_timing.car_details(*car_tables), calendar
    )


def results_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the race results and return their numeric and time fields as raw CSV text."""
    folder = new_scratch_path(spark, "extract")
    exports.export_results(read_table(spark, data_dir, "session_results"), folder)
    raw_columns = {
        "position_text": "Position",
        "grid_text": "GridPosition",
        "points_text": "Points",
        "time_text": "Time",
    }
    results = exports.import_extract(spark, folder, exports.RESULTS, **raw_columns)
    return results.select(*RACE_CAR_KEY, "full_name", "team_name", *raw_columns)


def lap_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the laps to CSV and parse them back into typed columns."""
    folder = new_scratch_path(spark, "extract")
    exports.export_laps(read_table(spark, data_dir, "session_laps"), folder)
    return exports.import_extract(
        spark, folder, exports.LAPS, lap_time_text="LapTime"
    ).select(
        *RACE_CAR_KEY,
        "driver",
        "lap_number",
        "stint",
        "compound",
        "tyre_life",
        "fresh_tyre",
        "is_accurate",
        "lap_time_text",
        "lap_time_ms",
        "sector1_ms",
        "sector2_ms",
        "sector3_ms",
        "pit_in_ms",
        "pit_out_ms",
    )


def weather_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed weather and return its signed session time offsets, raw and decoded."""
    folder = new_scratch_path(spark, "extract")
    responses, sessions = read_tables(
        spark, data_dir, "weather_responses", "feed_sessions"
    )
    exports.export_weather(responses, sessions, folder)
    readings = exports.import_extract(
        spark, folder, exports.WEATHER, time_text="Time", rainfall_text="Rainfall"
    )
    return readings.select(
        *SESSION_KEY, "reading_no", "time_text", "time_micros", "rainfall_text"
    )


def standings_list_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the driver standings and return their team lists, raw and decoded."""
    folder = new_scratch_path(spark, "extract")
    exports.export_driver_standings(read_table(spark, data_dir, "standings"), folder)
    drivers = exports.import_extract(
        spark, folder, exports.DRIVER_STANDINGS, names_text="constructorNames"
    )
    return drivers.select(
        *SEASON_KEY, "fetched_at", "driver_id", "names_text", "constructor_names"
    )
