"""Streaming views of the timing feed. Rows can arrive weeks late, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, session_window, struct, when, window

from lapwise.functions.times import elapsed_seconds, parse_utc
from lapwise.keys import SESSION_KEY, SESSION_CAR_KEY, SESSION_CAR_LAP_KEY
from lapwise.operators.histograms import with_rank
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.unions import union_with_fallback, union_labelled
from lapwise.plans.feed_timing import latest_per_lap, drop_null_lap_keys
from lapwise.session import HASH_JOIN_SETTINGS, default_settings
from lapwise.sinks.versioned import AppendOnlyTable
from lapwise.storage import scratch_tables
from lapwise.streaming.base import DerivingStream

PACE_WINDOW_DURATION = "5 minutes"
# A longer gap between lap starts means the car was in the garage or held by a red flag.
RUN_GAP_DURATION = "3 minutes"
# A pit stop only matches a lap that started at most this many seconds earlier.
MAX_LAP_SECONDS = 30 * 60

_LAP_KEY_SCHEMA = "session_key bigint, driver_number bigint, lap_number int"


class SessionLeaderboard(DerivingStream):
    """Best lap and rank per car and session. A correction can retract a best lap.

    Each batch recomputes the best laps of the affected cars and re-ranks their sessions. Only
    changed rows are written.
    """

    schema = """
        session_key bigint, driver_number bigint, laps bigint, best_seconds double, best_lap int,
        best_rank int"""
    fact_schema = f"{_LAP_KEY_SCHEMA}, row_id bigint, lap_duration double"
    key = group = SESSION_CAR_KEY

    def _changes(self) -> DataFrame:
        return drop_null_lap_keys(self._landed("feed_laps"))

    def _update(self, facts: DataFrame) -> None:
        best_lap = F.min(
            when(col("lap_duration") > 0, struct("lap_duration", "lap_number"))
        )
        best_laps = (
            latest_per_lap(facts, "lap_duration")
            .groupBy(*SESSION_CAR_KEY)
            .agg(
                count("*").alias("laps"),
                best_lap.lap_duration.alias("best_seconds"),
                best_lap.lap_number.alias("best_lap"),
            )
        )
        with scratch_tables(self.spark, "best-laps") as materialize:
            updates = materialize(best_laps)
            existing = self.table.read(only=updates.select(*SESSION_KEY).distinct())
            leaderboard = union_with_fallback(
                updates, existing.drop("best_rank"), SESSION_CAR_KEY
            )
            ranked = with_rank(leaderboard, SESSION_KEY, ["best_seconds"], "best_rank")
            self.table.write(ranked.select(existing.columns).subtract(existing))


class PaceWindows(DerivingStream):
    """Pace per session, aggregated over five-minute tumbling windows of lap start time.

    Exact duplicates are removed across batches. A corrected time counts as an additional lap.
    """

    schema = """
        session_key bigint, window_start timestamp, laps bigint, best_seconds double,
        mean_seconds double"""
    fact_schema = f"{_LAP_KEY_SCHEMA}, date_start timestamp, lap_duration double, window_start timestamp"
    key = group = (*SESSION_KEY, "window_start")

    def _changes(self) -> DataFrame:
        timed_laps = drop_null_rows(self._landed("feed_laps"), "date_start")
        timed_laps = timed_laps.where(col("lap_duration") > 0)
        return timed_laps.withColumn(
            "window_start", window("date_start", PACE_WINDOW_DURATION).start
        )

    def _update(self, facts: DataFrame) -> None:
        self.table.write(
            facts.distinct()
            .groupBy(*self.group)
            .agg(
                count("*").alias("laps"),
                F.min("lap_duration").alias("best_seconds"),
                avg("lap_duration").alias("mean_seconds"),
            )
        )


class TrackRuns(DerivingStream):
    """Track runs per car and session, built by grouping laps into session windows.

    A new lap recomputes all of that car's runs, so a late-arriving lap can merge two runs.
    """

    schema = """
        session_key bigint, driver_number bigint, first_start timestamp, last_start timestamp,
        laps bigint"""
    fact_schema = "session_key bigint, driver_number bigint, date_start timestamp"
    key = group = SESSION_CAR_KEY

    def _changes(self) -> DataFrame:
        return drop_null_rows(self._landed("feed_laps"), "driver_number", "date_start")

    def _update(self, facts: DataFrame) -> None:
        self.table.write(
            facts.distinct()
            .groupBy(*SESSION_CAR_KEY, session_window("date_start", RUN_GAP_DURATION))
            .agg(
                F.min("date_start").alias("first_start"),
                F.max("date_start").alias("last_start"),
                count("*").alias("laps"),
            )
        )


class PitLapMatch(DerivingStream):
    """Stream-stream join of each pit stop to its lap, regardless of which arrives first.

    Each batch appends only new pairs, so the table's files contain each pair exactly once. Few laps
    have a pit stop, so it selects the affected cars' stops first and looks up only those laps.
    """

    schema = f"""
        pit_row_id bigint, lap_row_id bigint, {_LAP_KEY_SCHEMA}, seconds_into_lap double,
        lane_duration double"""
    fact_schema = f"feed string, {_LAP_KEY_SCHEMA}, row_id bigint, time timestamp, lane_duration double"
    key = SESSION_CAR_LAP_KEY
    group = SESSION_CAR_KEY

    def _open_table(self, path: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, path, self.schema, self.key, index=self.index
        )

    def _changes(self) -> DataFrame:
        feeds = {
            "pit": self._landed("feed_pits").withColumn(
                "time", parse_utc(col("pit_date"))
            ),
            "lap": self._landed("feed_laps").withColumnRenamed("date_start", "time"),
        }
        return drop_null_rows(
            union_labelled(feeds, "feed"), *SESSION_CAR_LAP_KEY, "time"
        )

    def _update(self, facts: DataFrame) -> None:
        with (
            default_settings(self.spark, HASH_JOIN_SETTINGS),
            scratch_tables(self.spark, "touched-stops") as materialize,
        ):
            pit_stops = materialize(facts.where(col("feed") == "pit"))
            lap_keys = pit_stops.select(*self.key)
            laps = self.facts.read(only=lap_keys).where(col("feed") == "lap")
            existing = self.table.read(only=lap_keys)
            new_pairs = self._pairs(pit_stops, laps).join(
                existing, ["pit_row_id", "lap_row_id"], "left_anti"
            )
            self.table.write(materialize(new_pairs), cache=False)

    @staticmethod
    def _pairs(pit_stops: DataFrame, laps: DataFrame) -> DataFrame:
        seconds_into_lap = elapsed_seconds(col("pit.time"), col("lap.time"))
        return (
            pit_stops.alias("pit")
            .join(laps.alias("lap"), list(SESSION_CAR_LAP_KEY))
            .where(seconds_into_lap.between(0, MAX_LAP_SECONDS))
            .select(
                col("pit.row_id").alias("pit_row_id"),
                col("lap.row_id").alias("lap_row_id"),
                *SESSION_CAR_LAP_KEY,
                seconds_into_lap.alias("seconds_into_lap"),
                "pit.lane_duration",
            )
            .distinct()
        )
