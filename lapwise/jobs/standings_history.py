"""SCD Type 2 history of the standings, preserving the values that weekly overwrites would lose."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit

from lapwise.keys import SEASON_KEY
from lapwise.operators.windows import with_run_number
from lapwise.sinks.versioned import LandingIndex, UpsertTable

log = logging.getLogger(__name__)

_ENTRANT_KEY = (*SEASON_KEY, "kind", "entrant_id")
_TRACKED_COLUMNS = ("position_no", "points", "wins")
_SCHEMA = """
    season_id bigint, kind string, entrant_id string, valid_from timestamp, valid_to timestamp,
    position_no int, points double, wins int, snapshots bigint, last_seen timestamp"""


class StandingsHistory:
    """A persisted table with one version per change in an entrant's position, points or wins."""

    def __init__(self, spark: SparkSession, path: str):
        week_index = LandingIndex(spark, f"{path}/_weeks", "season_id", "valid_from")
        self._table = UpsertTable(
            spark, path, _SCHEMA, [*_ENTRANT_KEY, "valid_from"], index=week_index
        )

    def read(self) -> DataFrame:
        """Return all versions with their `snapshots` count. Current ones have a null `valid_to`."""
        return self._table.read().drop("last_seen")

    def merge(self, snapshots: DataFrame) -> None:
        """Merge a batch of standings snapshots. Batches must arrive in chronological order.

        Only each entrant's current version is read and rewritten. Rows no newer than its
        `last_seen` are ignored, which makes the merge idempotent. Older rows log a warning.
        """
        entrants = snapshots.select(*_ENTRANT_KEY)
        current_versions = self._table.read(only=entrants).where(
            col("valid_to").isNull()
        )
        fetched_at = col("fetched_at")
        joined = snapshots.join(
            current_versions.select(*_ENTRANT_KEY, "last_seen"),
            list(_ENTRANT_KEY),
            "left",
        )
        if stale_count := joined.where(fetched_at < col("last_seen")).count():
            log.warning(
                "%d standings rows are older than the history and are ignored.",
                stale_count,
            )
        new_rows = joined.where(
            col("last_seen").isNull() | (fetched_at > col("last_seen"))
        )
        new_rows = new_rows.withColumns(
            {"valid_from": fetched_at, "last_seen": fetched_at, "snapshots": lit(1)}
        )
        columns = [
            *_ENTRANT_KEY,
            *_TRACKED_COLUMNS,
            "valid_from",
            "last_seen",
            "snapshots",
        ]
        timeline = current_versions.select(columns).union(new_rows.select(columns))
        entrant_window = Window.partitionBy(*_ENTRANT_KEY).orderBy("valid_from")
        self._table.write(
            with_run_number(
                timeline, _ENTRANT_KEY, "valid_from", _TRACKED_COLUMNS, "version"
            )
            .groupBy(*_ENTRANT_KEY, "version", *_TRACKED_COLUMNS)
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.max("last_seen").alias("last_seen"),
                F.sum("snapshots").alias("snapshots"),
            )
            .withColumn("valid_to", lead("valid_from").over(entrant_window))
        )
