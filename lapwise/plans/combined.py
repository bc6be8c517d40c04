"""Tables that combine the results source and the timing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring, when

from lapwise.functions.times import parse_utc, add_seconds_columns
from lapwise.keys import SEASON_KEY
from lapwise.operators.unions import (
    conform_to_schema,
    union_with_fallback,
    union_labelled,
)
from lapwise.plans.feed_timing import SECONDS_COLUMNS

CORE_SOURCE = "core"
FEED_SOURCE = "feed"

_CONFORMED_LAP_SCHEMA = """
    season_id bigint, round_no int, session_key bigint, driver_number bigint, lap_number int,
    compound string, lap_time_seconds double, sector1_seconds double, sector2_seconds double,
    sector3_seconds double"""


def prefer_feed(core_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Use the feed for each season it has rows for, falling back to the results source.

    The sources number rounds differently, so they are never mixed within a season.
    """
    return union_with_fallback(
        feed_df.select(lit(FEED_SOURCE).alias("source"), *core_df.columns),
        core_df.select(lit(CORE_SOURCE).alias("source"), *core_df.columns),
        SEASON_KEY,
    )


def season_ids_for_year(
    schedule: DataFrame, sessions: DataFrame, year: int
) -> DataFrame:
    """Return the season IDs for `year`.

    A season missing from the schedule falls back to the year of its earliest feed session.
    """
    date_start = col("date_start")
    local_year = when(
        parse_utc(date_start).isNotNull(), substring(date_start, 1, 4).cast("int")
    )
    season_years = union_with_fallback(
        schedule.select(*SEASON_KEY, "season_year").distinct(),
        sessions.groupBy(*SEASON_KEY).agg(F.min(local_year).alias("season_year")),
        SEASON_KEY,
    )
    return season_years.where(col("season_year") == year).select(*SEASON_KEY)


def conformed_laps(session_laps: DataFrame, feed_laps: DataFrame) -> DataFrame:
    """Union all lap rows from both sources under a common schema, with a `source` column."""
    core_df = add_seconds_columns(
        session_laps, "lap_time", "sector1", "sector2", "sector3"
    )
    feed_df = feed_laps.withColumnsRenamed(SECONDS_COLUMNS)
    return union_labelled(
        {
            CORE_SOURCE: conform_to_schema(core_df, _CONFORMED_LAP_SCHEMA),
            FEED_SOURCE: conform_to_schema(feed_df, _CONFORMED_LAP_SCHEMA),
        },
        "source",
    )
