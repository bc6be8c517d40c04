"""Declared schemas of the input tables and of the feed's JSON payloads."""

from typing import NamedTuple

_WEEKEND_SESSION_FIELDS = ", ".join(
    f"session{n} string, session{n}_local string, session{n}_utc timestamp"
    for n in range(1, 6)
)

# The results source. Rows with the same key are exact duplicates.
RESULTS_TABLES = {
    "event_schedule": f"""
        season_id bigint, round_no int, series_id bigint, season_year int, country string,
        venue string, official_event_name string, event_date date, event_name string,
        event_format string, {_WEEKEND_SESSION_FIELDS}, api_support boolean""",
    "session_results": """
        season_id bigint, round_no int, kind string, driver_number bigint, driver_id string,
        abbreviation string, full_name string, team_name string, position_no int,
        grid_position int, points double, status string, time_ms bigint, q1_ms bigint,
        q2_ms bigint, q3_ms bigint, landed_at timestamp""",
    "session_laps": """
        season_id bigint, round_no int, driver_number bigint, lap_number int, driver string,
        lap_start_ms bigint, lap_time_ms bigint, sector1_ms bigint, sector2_ms bigint,
        sector3_ms bigint, stint int, compound string, tyre_life int, fresh_tyre boolean,
        is_accurate boolean, pit_in_ms bigint, pit_out_ms bigint, landed_at timestamp""",
    "session_weather": """
        season_id bigint, round_no int, time_ms bigint, air_temp double, humidity double,
        pressure double, rainfall boolean, track_temp double, wind_direction int,
        wind_speed double, landed_at timestamp""",
    "standings": """
        season_id bigint, kind string, fetched_at timestamp, entrant_id string, after_round int,
        position_no int, position_text string, points double, wins int, url string,
        nationality string, constructor_name string, driver_number bigint, driver_code string,
        given_name string, family_name string, date_of_birth date,
        constructors array<struct<id: string, url: string, name: string, nationality: string>>""",
}

# The timing feed. Corrections arrive as additional rows; a higher `row_id` is more recent.
FEED_TABLES = {
    "feed_sessions": """
        session_key bigint, season_id bigint, meeting_key bigint, session_name string,
        date_start string, date_end string, is_cancelled boolean""",
    "feed_meetings": """
        row_id bigint, season_id bigint, meeting_key bigint, meeting_name string,
        landed_at timestamp""",
    "feed_drivers": """
        row_id bigint, session_key bigint, driver_number bigint, name_acronym string,
        team_name string, landed_at timestamp""",
    "feed_stints": """
        row_id bigint, session_key bigint, driver_number bigint, stint_number int,
        compound string, lap_start int, lap_end int, tyre_age_at_start int,
        landed_at timestamp""",
    "feed_laps": """
        row_id bigint, session_key bigint, driver_number bigint, lap_number int,
        date_start timestamp, lap_duration double, duration_sector_1 double,
        duration_sector_2 double, duration_sector_3 double, landed_at timestamp""",
    "feed_pits": """
        row_id bigint, session_key bigint, driver_number bigint, lap_number int,
        pit_date string, lane_duration double, landed_at timestamp""",
    "weather_responses": """
        row_id bigint, session_key bigint, http_status int, body string, landed_at timestamp""",
}

# Race officials' incident reports for individual laps. Coverage is far from complete.
OFFICIALS_TABLES = {
    "incident_reports": """
        row_id bigint, session_key bigint, driver_number bigint, lap_number int, cause string,
        landed_at timestamp""",
}

TABLES = {**RESULTS_TABLES, **FEED_TABLES, **OFFICIALS_TABLES}

FEED_SECTOR_COLUMNS = ("duration_sector_1", "duration_sector_2", "duration_sector_3")
FEED_DURATION_COLUMNS = ("lap_duration", *FEED_SECTOR_COLUMNS)


class Endpoint(NamedTuple):
    """A feed endpoint: the key it is queried by, and the schema of each record in its response."""

    scope: str
    fields: str


ENDPOINTS = {
    "sessions": Endpoint(
        "season_id",
        """session_key bigint, meeting_key bigint, session_name string, date_start string,
        date_end string, is_cancelled boolean""",
    ),
    "meetings": Endpoint("season_id", "meeting_key bigint, meeting_name string"),
    "drivers": Endpoint(
        "session_key", "driver_number bigint, name_acronym string, team_name string"
    ),
    "stints": Endpoint(
        "session_key",
        """driver_number bigint, stint_number int, compound string, lap_start int, lap_end int,
        tyre_age_at_start int""",
    ),
    "laps": Endpoint(
        "session_key",
        """driver_number bigint, lap_number int, date_start string, lap_duration double,
        duration_sector_1 double, duration_sector_2 double, duration_sector_3 double""",
    ),
    "pit": Endpoint(
        "session_key",
        "driver_number bigint, lap_number int, date string, lane_duration double",
    ),
    "weather": Endpoint(
        "session_key",
        """date string, air_temperature double, humidity double, pressure double,
        rainfall double, track_temperature double, wind_direction double, wind_speed double""",
    ),
}
