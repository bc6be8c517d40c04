"""CSV exports of individual input tables, using the same text formats as the reporting tables.

Each export overwrites the previous one. Values round-trip through export and import, except that
empty strings become null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from lapwise.functions.times import elapsed_micros, parse_utc
from lapwise.keys import SESSION_KEY, EntrantKind, SessionKind
from lapwise.layouts.forms import (
    BIGINT,
    DECIMAL,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LIST,
    MICROS_DURATION,
    MILLIS_DURATION,
    NON_EMPTY_TEXT,
    INT_AS_FLOAT,
    TEXT,
    Layout,
)
from lapwise.plans.feed_weather import current_readings
from lapwise.plans.results import filter_by_session_kind
from lapwise.sinks.folders import publish_csv
from lapwise.sources.published import read_records

RESULTS = Layout(
    "race_results",
    ("Round", "round_no", INT),
    ("DriverNumber", "driver_number", BIGINT),
    ("Abbreviation", "abbreviation", NON_EMPTY_TEXT),
    ("FullName", "full_name", NON_EMPTY_TEXT),
    ("TeamName", "team_name", NON_EMPTY_TEXT),
    ("Position", "position_no", INT_AS_FLOAT),
    ("GridPosition", "grid_position", INT_AS_FLOAT),
    ("Points", "points", DECIMAL),
    ("Status", "status", NON_EMPTY_TEXT),
    ("Time", "time_ms", MILLIS_DURATION),
)

LAPS = Layout(
    "laps",
    ("Round", "round_no", INT),
    ("DriverNumber", "driver_number", BIGINT),
    ("Driver", "driver", NON_EMPTY_TEXT),
    ("LapNumber", "lap_number", INT_AS_FLOAT),
    ("Stint", "stint", INT_AS_FLOAT),
    ("Compound", "compound", NON_EMPTY_TEXT),
    ("TyreLife", "tyre_life", INT_AS_FLOAT),
    ("FreshTyre", "fresh_tyre", BOOLEAN),
    ("IsAccurate", "is_accurate", BOOLEAN),
    ("LapStartTime", "lap_start_ms", MILLIS_DURATION),
    ("LapTime", "lap_time_ms", MILLIS_DURATION),
    ("Sector1Time", "sector1_ms", MILLIS_DURATION),
    ("Sector2Time", "sector2_ms", MILLIS_DURATION),
    ("Sector3Time", "sector3_ms", MILLIS_DURATION),
    ("PitInTime", "pit_in_ms", MILLIS_DURATION),
    ("PitOutTime", "pit_out_ms", MILLIS_DURATION),
)

WEATHER = Layout(
    "weather_readings",
    ("SessionKey", "session_key", BIGINT),
    ("Reading", "reading_no", INT),
    ("Time", "time_micros", MICROS_DURATION),
    ("AirTemp", "air_temp", DECIMAL),
    ("Humidity", "humidity", DECIMAL),
    ("Pressure", "pressure", DECIMAL),
    ("Rainfall", "rainfall", BOOLEAN),
    ("TrackTemp", "track_temp", DECIMAL),
    ("WindDirection", "wind_direction", INT),
    ("WindSpeed", "wind_speed", DECIMAL),
)

DRIVER_STANDINGS = Layout(
    "driver_standings",
    ("fetchedAt", "fetched_at", TIMESTAMP),
    ("driverId", "driver_id", NON_EMPTY_TEXT),
    ("position", "position_no", INT),
    ("points", "points", DECIMAL),
    ("wins", "wins", INT),
    ("constructorNames", "constructor_names", LIST),
)


def _export(df: DataFrame, layout: Layout, destination: str) -> int:
    return publish_csv(df, layout, destination, keep_other_seasons=False)


def export_results(results: DataFrame, destination: str) -> int:
    """Export all race results and return the row count."""
    return _export(
        filter_by_session_kind(results, SessionKind.RACE), RESULTS, destination
    )


def export_laps(laps: DataFrame, destination: str) -> int:
    """Export all laps from the results source and return the row count."""
    return _export(laps, LAPS, destination)


def export_weather(responses: DataFrame, sessions: DataFrame, destination: str) -> int:
    """Export the current weather readings for each session in `sessions`; return the row count.

    Readings taken before the session start have a negative time offset.
    """
    time_offset = elapsed_micros(col("read_at"), parse_utc(col("date_start")))
    readings = current_readings(responses).join(sessions, list(SESSION_KEY))
    return _export(
        readings.withColumn("time_micros", time_offset), WEATHER, destination
    )


def export_driver_standings(standings: DataFrame, destination: str) -> int:
    """Export all driver standings snapshots with their team names and return the row count."""
    drivers = standings.where(col("kind") == EntrantKind.DRIVER).withColumns(
        {
            "driver_id": col("entrant_id"),
            "constructor_names": array_compact("constructors.name"),
        }
    )
    return _export(drivers, DRIVER_STANDINGS, destination)


def import_extract(
    spark: SparkSession, folder: str, layout: Layout, **raw_columns: str
) -> DataFrame:
    """Read a CSV extract into typed columns.

    Each `name=header` keyword argument adds a column `name` with the raw text of that CSV field.
    """
    raw_fields = ((header, name, TEXT) for name, header in raw_columns.items())
    return Layout(layout.name, *layout.fields, *raw_fields).decode(
        read_records(spark, folder, layout)
    )
