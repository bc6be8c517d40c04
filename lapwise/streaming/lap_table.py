"""The feed's lap table, refreshed incrementally for each affected session."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from lapwise.keys import RACE, SESSION_KEY
from lapwise.layouts import reporting
from lapwise.plans.feed_calendar import attach_race, race_calendar
from lapwise.plans.feed_timing import (
    car_details,
    cars_with_laps,
    enrich_laps,
    lap_table_columns,
)
from lapwise.sinks.folders import publish_csv
from lapwise.storage import scratch_tables
from lapwise.streaming.feeds import SessionFeedStream


class IncrementalLapTable(SessionFeedStream):
    """Laps enriched with driver codes, tyres and pit stops, recomputed for sessions with new data.

    Laps are stored by session, and the calendar is joined at read time. A cancellation or a newly
    finished race therefore renumbers the rounds without recomputing any stored laps.
    """

    feeds = ("feed_laps", "feed_stints", "feed_drivers", "feed_pits")
    schema = """
        session_key bigint, row_id bigint, driver_number bigint, lap_number int,
        lap_duration double, duration_sector_1 double, duration_sector_2 double,
        duration_sector_3 double, driver string, stint int, compound string, tyre_life int,
        fresh_tyre boolean, stop struct<entered: timestamp, lane_duration: double>,
        previous_stop struct<entered: timestamp, lane_duration: double>"""
    key = (*SESSION_KEY, "row_id")
    fact_sections = ("feed",)

    def lap_table(
        self, sessions_df: DataFrame, meetings_df: DataFrame, as_of: datetime
    ) -> DataFrame:
        """Return the lap table, including `session_key`, joined to the race calendar at `as_of`."""
        calendar_df = race_calendar(sessions_df, meetings_df, as_of)
        laps_df = self.table.read(only=calendar_df.select(*SESSION_KEY))
        return lap_table_columns(attach_race(laps_df, calendar_df), *SESSION_KEY)

    def publish(
        self,
        sessions_df: DataFrame,
        meetings_df: DataFrame,
        destination: str,
        as_of: datetime,
    ) -> int:
        """Write `lap_table` as `lap_by_lap_data` for the seasons in `sessions_df`; return the row count."""
        return publish_csv(
            self.lap_table(sessions_df, meetings_df, as_of), reporting.LAPS, destination
        )

    def _update(self, facts_df: DataFrame) -> None:
        laps_df = self._by_feed(facts_df)["feed_laps"]
        # `car_details` selects one row per stint, driver code and pit stop, which also deduplicates them.
        _, *car_detail_dfs = self._as_stored(facts_df).values()
        with scratch_tables(self.spark, "touched-cars") as materialize:
            cars_df = materialize(cars_with_laps(laps_df))
            # Laps inherit the week column from their car, so the write needs no cache or extra join.
            cars_df = self.index.with_weeks(
                cars_df, self.index.enter(cars_df, materialize)
            )
            self.table.write(
                enrich_laps(laps_df, cars_df, car_details(*car_detail_dfs))
            )


def count_enriched_laps_by_race(laps_df: DataFrame) -> DataFrame:
    """Count the laps with each enrichment per race, given `IncrementalLapTable.lap_table` output."""
    return laps_df.groupBy(*SESSION_KEY, *RACE).agg(
        count("*").alias("laps"),
        count("driver").alias("coded_laps"),
        count("compound").alias("compound_laps"),
        count("pit_in_seconds").alias("pit_in_laps"),
        count("pit_out_seconds").alias("pit_out_laps"),
        count_if("fresh_tyre").alias("fresh_laps"),
    )
