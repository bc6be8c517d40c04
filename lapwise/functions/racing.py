"""Row-level racing rules shared by several tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower

# Compound names as they appear in the results source.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
UNKNOWN_COMPOUND = "UNKNOWN"


def is_race(session_name: Column) -> Column:
    """Check whether a feed session is the race. Ignores case but does not trim whitespace."""
    return lower(session_name) == "race"


def is_not_cancelled(is_cancelled: Column) -> Column:
    """Check that a session is not cancelled, treating a null flag as not cancelled."""
    return ~is_cancelled.eqNullSafe(True)


def is_championship_event(event_format: Column) -> Column:
    """Return true for all non-testing events, including those with a null format."""
    return ~event_format.eqNullSafe("testing")


def event_label(name: Column, round_no: Column) -> Column:
    """Return the event name, falling back to a label such as `Round 7` if it is null."""
    return coalesce(name, concat(lit("Round "), round_no.cast("string")))


def is_win(position: Column) -> Column:
    """Check whether a classified position is first."""
    return position == 1


def is_podium(position: Column) -> Column:
    """Check whether a classified position is in the top three."""
    return position.between(1, 3)


def is_clean_lap(is_accurate: Column, lap_time: Column) -> Column:
    """Check whether a lap was fully timed at racing speed, making it valid for pace analysis."""
    return is_accurate & (lap_time > 0)


def is_fully_timed(*durations: Column) -> Column:
    """Check that every duration is non-null. Does not validate that they add up."""
    return reduce(and_, (duration.isNotNull() for duration in durations))


def stint_length(first_lap: Column, last_lap: Column) -> Column:
    """Count the laps in an inclusive range. A tyre set changed before lap 1 has the range 1 to 0."""
    return last_lap.cast("bigint") - first_lap + 1


def tyre_life(age_at_start: Column, lap: Column, first_lap: Column) -> Column:
    """Return the number of laps completed on a tyre before the given lap."""
    return (age_at_start.cast("bigint") + lap - first_lap).try_cast("int")


def is_fresh_tyre(
    has_stint: Column, age_at_start: Column, ages_reported: Column
) -> Column:
    """Check whether a stint began on new tyres, which is assumed if the session has no tyre ages."""
    return coalesce(has_stint & ((age_at_start == 0) | ~ages_reported), lit(False))
