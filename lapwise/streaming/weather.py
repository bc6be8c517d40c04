"""Streaming ingestion of weather readings from feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lapwise.keys import SESSION_KEY
from lapwise.plans.feed_weather import (
    decode_readings,
    newest_responses,
    usable_responses,
)
from lapwise.storage import scratch_tables
from lapwise.streaming.base import TableStream


class WeatherIngest(TableStream):
    """Weather readings per session, taken from the valid response with the highest `row_id`.

    A newer response overwrites all of the session's readings; older or invalid ones are ignored.
    """

    schema = """
        session_key bigint, row_id bigint, reading_no int, read_at timestamp, air_temp double,
        humidity double, pressure double, rainfall boolean, track_temp double,
        wind_direction int, wind_speed double"""
    key = SESSION_KEY

    def summary(self) -> DataFrame:
        """Return one row per session with its current response ID and aggregated readings."""
        return (
            self.read()
            .groupBy(*SESSION_KEY, "row_id")
            .agg(
                count("*").alias("readings"),
                count_if("rainfall").alias("rainy_readings"),
                F.max("track_temp").alias("max_track_temp"),
            )
        )

    def _changes(self) -> DataFrame:
        return self._landed("weather_responses")

    def _merge(self, batch: DataFrame) -> None:
        with scratch_tables(self.spark, "landed-keys") as materialize:
            self.index.enter(batch, materialize)
        stored_row_id = col("stored_row_id")
        newer_responses = (
            self.table.read(only=batch.select(*SESSION_KEY))
            .groupBy(*SESSION_KEY)
            .agg(F.max("row_id").alias("stored_row_id"))
            .join(newest_responses(usable_responses(batch)), list(SESSION_KEY), "right")
            .where(stored_row_id.isNull() | (col("row_id") > stored_row_id))
        )
        self.table.write(decode_readings(newer_responses))
