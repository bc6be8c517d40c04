"""The official calendar from the results source, and the rounds that have started."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapwise.functions.racing import is_championship_event
from lapwise.functions.times import timestamp_literal
from lapwise.keys import RACE
from lapwise.operators.picks import drop_null_rows


def season_schedule(schedule: DataFrame) -> DataFrame:
    """Return all numbered rounds, including future ones. Excludes round 0 (pre-season testing)."""
    return schedule.where(col("round_no") > 0)


def started_rounds(schedule: DataFrame, as_of: datetime) -> DataFrame:
    """Return the key and event name of each round whose first session began before `as_of`.

    A round starts with its first session, so qualifying results are published before the race.
    """
    has_started = col("session1_utc") < timestamp_literal(as_of)
    return schedule.where(
        is_championship_event(col("event_format")) & has_started
    ).select(*RACE, "event_name")


def attach_round(facts: DataFrame, rounds: DataFrame) -> DataFrame:
    """Inner join facts to the given rounds, adding `event_name`."""
    return facts.join(rounds, list(RACE))


def attach_event(facts: DataFrame, schedule: DataFrame, *columns: str) -> DataFrame:
    """Inner join schedule `columns` to the facts, dropping rounds where any of them is null."""
    return facts.join(
        drop_null_rows(schedule, *columns).select(*RACE, *columns), list(RACE)
    )
