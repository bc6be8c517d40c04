"""CSV layouts of the fourteen reporting tables.

Downstream dashboards and SQL depend on these table names, headers and column orders, so new
fields must be appended at the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from lapwise.layouts.forms import (
    BIGINT,
    DATE,
    DECIMAL,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LIST,
    INT_AS_FLOAT,
    SECONDS,
    SECONDS_DURATION,
    TEXT,
    Layout,
)

_EVENT_FIELDS = (("Round", "round_no", INT), ("EventName", "event_name", TEXT))

_STANDING_FIELDS = (
    ("position", "position_no", INT),
    ("positionText", "position_text", TEXT),
    ("points", "points", DECIMAL),
    ("wins", "wins", INT),
)

_DRIVER_FIELDS = (
    ("driverId", "driver_id", TEXT),
    ("driverNumber", "driver_number", BIGINT),
    ("driverCode", "driver_code", TEXT),
    ("driverUrl", "url", TEXT),
    ("givenName", "given_name", TEXT),
    ("familyName", "family_name", TEXT),
    ("dateOfBirth", "date_of_birth", DATE),
    ("driverNationality", "nationality", TEXT),
)

_CONSTRUCTOR_FIELDS = (
    ("constructorId", "constructor_id", TEXT),
    ("constructorUrl", "url", TEXT),
    ("constructorName", "constructor_name", TEXT),
    ("constructorNationality", "nationality", TEXT),
)

_CLASSIFICATION_FIELDS = (
    ("DriverNumber", "driver_number", BIGINT),
    ("Abbreviation", "abbreviation", TEXT),
    ("FullName", "full_name", TEXT),
    ("TeamName", "team_name", TEXT),
    ("Position", "position_no", INT_AS_FLOAT),
)

_TYRE_FIELDS = (("Stint", "stint", INT_AS_FLOAT), ("Compound", "compound", TEXT))

_PIT_SECONDS_FIELDS = (
    ("PitInTime_Seconds", "pit_in_seconds", SECONDS),
    ("PitOutTime_Seconds", "pit_out_seconds", SECONDS),
)

SEASON_SCHEDULE = Layout(
    "season_schedule",
    ("RoundNumber", "round_no", INT),
    ("Country", "country", TEXT),
    ("Location", "venue", TEXT),
    ("OfficialEventName", "official_event_name", TEXT),
    ("EventDate", "event_date", DATE),
    ("EventName", "event_name", TEXT),
    ("EventFormat", "event_format", TEXT),
    *(
        field
        for n in range(1, 6)
        for field in (
            (f"Session{n}", f"session{n}", TEXT),
            (f"Session{n}Date", f"session{n}_local", TEXT),
            (f"Session{n}DateUtc", f"session{n}_utc", TIMESTAMP),
        )
    ),
    ("F1ApiSupport", "api_support", BOOLEAN),
    ("SeriesId", "series_id", BIGINT),
    ("SeasonYear", "season_year", INT),
)

DRIVER_MASTER = Layout("driver_master", *_DRIVER_FIELDS)

CONSTRUCTOR_MASTER = Layout("constructor_master", *_CONSTRUCTOR_FIELDS)

DRIVER_STANDINGS = Layout(
    "driver_standings_current",
    *_STANDING_FIELDS,
    *_DRIVER_FIELDS,
    ("constructorIds", "constructor_ids", LIST),
    ("constructorUrls", "constructor_urls", LIST),
    ("constructorNames", "constructor_names", LIST),
    ("constructorNationalities", "constructor_nationalities", LIST),
)

CONSTRUCTOR_STANDINGS = Layout(
    "constructor_standings_current", *_STANDING_FIELDS, *_CONSTRUCTOR_FIELDS
)

CONSTRUCTOR_POINTS = Layout(
    "constructor_points_breakdown",
    ("position", "position_no", INT),
    ("points", "points", DECIMAL),
    ("constructorName", "constructor_name", TEXT),
    ("constructorId", "constructor_id", TEXT),
)

QUALIFYING_RESULTS = Layout(
    "qualifying_results",
    *_CLASSIFICATION_FIELDS,
    ("Q1", "q1_seconds", SECONDS_DURATION),
    ("Q2", "q2_seconds", SECONDS_DURATION),
    ("Q3", "q3_seconds", SECONDS_DURATION),
    *_EVENT_FIELDS,
    ("Q1_Seconds", "q1_seconds", SECONDS),
    ("Q2_Seconds", "q2_seconds", SECONDS),
    ("Q3_Seconds", "q3_seconds", SECONDS),
)

RACE_RESULTS = Layout(
    "complete_race_results",
    *_CLASSIFICATION_FIELDS,
    ("GridPosition", "grid_position", INT_AS_FLOAT),
    ("Points", "points", DECIMAL),
    ("Status", "status", TEXT),
    ("Time", "time_seconds", SECONDS_DURATION),
    *_EVENT_FIELDS,
    ("Time_Seconds", "time_seconds", SECONDS),
)

DRIVER_POINTS = Layout(
    "driver_points_per_round",
    *_EVENT_FIELDS,
    ("DriverNumber", "driver_number", BIGINT),
    ("Abbreviation", "abbreviation", TEXT),
    ("TeamName", "team_name", TEXT),
    ("Position", "position_no", INT_AS_FLOAT),
    ("Points", "points", DECIMAL),
)

LAPS = Layout(
    "lap_by_lap_data",
    ("Driver", "driver", TEXT),
    ("DriverNumber", "driver_number", BIGINT),
    ("LapNumber", "lap_number", INT_AS_FLOAT),
    ("LapTime", "lap_time_seconds", SECONDS_DURATION),
    *_TYRE_FIELDS,
    ("TyreLife", "tyre_life", INT_AS_FLOAT),
    ("FreshTyre", "fresh_tyre", BOOLEAN),
    ("Sector1Time", "sector1_seconds", SECONDS_DURATION),
    ("Sector2Time", "sector2_seconds", SECONDS_DURATION),
    ("Sector3Time", "sector3_seconds", SECONDS_DURATION),
    ("IsAccurate", "is_accurate", BOOLEAN),
    ("PitOutTime", "pit_out_seconds", SECONDS_DURATION),
    ("PitInTime", "pit_in_seconds", SECONDS_DURATION),
    *_EVENT_FIELDS,
    ("LapTime_Seconds", "lap_time_seconds", SECONDS),
    ("Sector1Time_Seconds", "sector1_seconds", SECONDS),
    ("Sector2Time_Seconds", "sector2_seconds", SECONDS),
    ("Sector3Time_Seconds", "sector3_seconds", SECONDS),
    *_PIT_SECONDS_FIELDS,
)

TYRE_STRATEGY = Layout(
    "tyre_strategy",
    *_EVENT_FIELDS,
    ("Driver", "driver", TEXT),
    *_TYRE_FIELDS,
    ("StintStartLap", "stint_start_lap", INT_AS_FLOAT),
    ("StintEndLap", "stint_end_lap", INT_AS_FLOAT),
    ("TotalLapsOnStint", "total_laps", BIGINT),
)

PIT_STOPS = Layout(
    "pit_stop_summary",
    *_EVENT_FIELDS,
    ("Driver", "driver", TEXT),
    ("LapNumber", "lap_number", INT_AS_FLOAT),
    *_TYRE_FIELDS,
    ("PitInTime", "pit_in_seconds", SECONDS_DURATION),
    ("PitOutTime", "pit_out_seconds", SECONDS_DURATION),
    *_PIT_SECONDS_FIELDS,
)

FASTEST_LAPS = Layout(
    "fastest_laps",
    *_EVENT_FIELDS,
    ("Driver", "driver", TEXT),
    ("LapNumber", "lap_number", INT_AS_FLOAT),
    ("Compound", "compound", TEXT),
    ("LapTime_Seconds", "lap_time_seconds", SECONDS),
)

WEATHER = Layout(
    "weather_data",
    ("Time", "time_seconds", SECONDS_DURATION),
    ("AirTemp", "air_temp", DECIMAL),
    ("Humidity", "humidity", DECIMAL),
    ("Pressure", "pressure", DECIMAL),
    ("Rainfall", "rainfall", BOOLEAN),
    ("TrackTemp", "track_temp", DECIMAL),
    ("WindDirection", "wind_direction", INT),
    ("WindSpeed", "wind_speed", DECIMAL),
    *_EVENT_FIELDS,
    ("Time_Seconds", "time_seconds", SECONDS),
)

# Tables that can be overwritten with data from the timing feed.
TIMING_TABLES = (LAPS, TYRE_STRATEGY, PIT_STOPS, FASTEST_LAPS, WEATHER)

ALL_TABLES = (
    *TIMING_TABLES,
    QUALIFYING_RESULTS,
    RACE_RESULTS,
    DRIVER_POINTS,
    SEASON_SCHEDULE,
    DRIVER_MASTER,
    CONSTRUCTOR_MASTER,
    DRIVER_STANDINGS,
    CONSTRUCTOR_STANDINGS,
    CONSTRUCTOR_POINTS,
)

_CONTROL_TOTAL_COLUMNS = (
    "points q1_seconds lap_time_seconds total_laps pit_in_seconds track_temp".split()
)


def control_total_column(layout: Layout) -> Column:
    """Return the measure that is summed to reconcile copies of a table, or null if it has none."""
    candidates = (
        col(name) for name in _CONTROL_TOTAL_COLUMNS if name in layout.columns
    )
    return next(candidates, lit(None)).cast("double")
