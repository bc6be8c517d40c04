"""Output columns of the five timing tables, shared so that the two sources are interchangeable."""

LAP_COLUMNS = (
    "season_id",
    "driver",
    "driver_number",
    "lap_number",
    "stint",
    "compound",
    "tyre_life",
    "fresh_tyre",
    "is_accurate",
    "pit_out_seconds",
    "pit_in_seconds",
    "round_no",
    "event_name",
    "lap_time_seconds",
    "sector1_seconds",
    "sector2_seconds",
    "sector3_seconds",
)

_DRIVER_EVENT_COLUMNS = ("season_id", "round_no", "event_name", "driver")

STINT_COLUMNS = (
    *_DRIVER_EVENT_COLUMNS,
    "stint",
    "compound",
    "stint_start_lap",
    "stint_end_lap",
    "total_laps",
)

PIT_STOP_COLUMNS = (
    *_DRIVER_EVENT_COLUMNS,
    "lap_number",
    "stint",
    "compound",
    "pit_in_seconds",
    "pit_out_seconds",
)

FASTEST_LAP_COLUMNS = (
    *_DRIVER_EVENT_COLUMNS,
    "lap_number",
    "compound",
    "lap_time_seconds",
)

WEATHER_COLUMNS = (
    "season_id",
    "air_temp",
    "humidity",
    "pressure",
    "rainfall",
    "track_temp",
    "wind_direction",
    "wind_speed",
    "round_no",
    "event_name",
    "time_seconds",
)
