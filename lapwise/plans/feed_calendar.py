"""The timing feed's race calendar. The feed has no round numbers, so they are derived here."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number

from lapwise.functions.racing import event_label, is_race, is_not_cancelled
from lapwise.functions.times import timestamp_literal, parse_utc
from lapwise.keys import RACE, SEASON_KEY, SESSION_KEY
from lapwise.operators.picks import latest_per_key

_MEETING_KEY = (*SEASON_KEY, "meeting_key")


def race_sessions(sessions: DataFrame) -> DataFrame:
    """Filter to race sessions and add `start_time`, which is null if it cannot be parsed."""
    races = sessions.where(is_race(col("session_name")))
    return races.withColumn("start_time", parse_utc(col("date_start")))


def drop_cancelled(sessions: DataFrame) -> DataFrame:
    """Drop sessions that are flagged as cancelled."""
    return sessions.where(is_not_cancelled(col("is_cancelled")))


def finished_races(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return non-cancelled races that ended by `as_of`, with `round_no` assigned by start time.

    Numbering happens after filtering, so one dropped race offsets all later races from their
    official round numbers.
    """
    has_ended = parse_utc(col("date_end")) <= timestamp_literal(as_of)
    season_window = Window.partitionBy(*SEASON_KEY).orderBy(
        asc_nulls_last("start_time"), *SESSION_KEY
    )
    races = drop_cancelled(race_sessions(sessions)).where(has_ended)
    return races.withColumn("round_no", row_number().over(season_window))


def race_calendar(
    sessions: DataFrame, meetings: DataFrame, as_of: datetime
) -> DataFrame:
    """Return finished races with their latest meeting name, falling back to a round label."""
    meeting_names = latest_per_key(meetings, _MEETING_KEY, ["meeting_name"])
    return (
        finished_races(sessions, as_of)
        .join(meeting_names, list(_MEETING_KEY), "left")
        .withColumn("event_name", event_label(col("meeting_name"), col("round_no")))
        .select(*SESSION_KEY, *RACE, "event_name", "start_time")
    )


def attach_race(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner join facts to the calendar, adding season, round, event name and start time."""
    return facts.join(calendar, list(SESSION_KEY))
