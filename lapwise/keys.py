"""Key columns of the two sources, and the allowed values of their `kind` columns."""

SEASON_KEY = ("season_id",)

# The results source identifies events by season and round number.
RACE = (*SEASON_KEY, "round_no")
RACE_CAR_KEY = (*RACE, "driver_number")
RACE_CAR_LAP_KEY = (*RACE_CAR_KEY, "lap_number")
RESULT_KEY = (*RACE_CAR_KEY, "kind")

# The timing feed is keyed by session rather than by season and round.
SESSION_KEY = ("session_key",)
SESSION_CAR_KEY = (*SESSION_KEY, "driver_number")
SESSION_CAR_LAP_KEY = (*SESSION_CAR_KEY, "lap_number")
# Bucketed laps also have a non-null column that combines the session and car keys.
CAR_KEY_COLUMN = "car_key"

# Placeholder for a null key in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class SessionKind:
    """Values of `session_results.kind`."""

    QUALIFYING = "Q"
    RACE = "R"
    SPRINT = "S"


class EntrantKind:
    """Values of `standings.kind`."""

    DRIVER = "driver"
    CONSTRUCTOR = "constructor"
