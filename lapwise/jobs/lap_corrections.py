"""Maintain one row per lap by upserting new and corrected laps from the timing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, max_by

from lapwise.keys import SESSION_CAR_KEY, SESSION_CAR_LAP_KEY
from lapwise.operators.unions import union_all
from lapwise.plans.feed_timing import drop_null_lap_keys
from lapwise.sinks.versioned import LandingIndex, UpsertTable
from lapwise.sources.schemas import FEED_DURATION_COLUMNS
from lapwise.storage import scratch_tables

_SCHEMA = """
    session_key bigint, driver_number bigint, lap_number int, row_id bigint, lap_duration double,
    duration_sector_1 double, duration_sector_2 double, duration_sector_3 double,
    versions bigint, first_landed_at timestamp, receipt bigint"""


def _aggregate_laps_by_car(incoming: DataFrame) -> DataFrame:
    """Return each car's distinct `lap_numbers` (a small set) and earliest `first_landed_at`."""
    return incoming.groupBy(*SESSION_CAR_KEY).agg(
        collect_set("lap_number").alias("lap_numbers"),
        F.min("first_landed_at").alias("first_landed_at"),
    )


class CorrectedLaps:
    """A persisted table that keeps the values from the highest `row_id` for each lap.

    The table also stores a marker row for every applied feed row, with its id in `receipt`.
    Markers are used to skip rows already processed, so batches can be replayed, overlap or arrive
    out of order. Laps and markers are committed in a single write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._weeks = LandingIndex(
            spark, f"{path}/_weeks", "session_key", "first_landed_at"
        )
        upsert_key = [*SESSION_CAR_LAP_KEY, "receipt"]
        self._table = UpsertTable(spark, path, _SCHEMA, upsert_key, index=self._weeks)

    def read(self) -> DataFrame:
        """Return each lap's current values, `versions` count and `first_landed_at`."""
        return self._table.read().where(col("receipt").isNull()).drop("receipt")

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of feed rows, inserting new laps and updating existing ones."""
        lap_key = list(SESSION_CAR_LAP_KEY)
        incoming = drop_null_lap_keys(batch).withColumnRenamed(
            "landed_at", "first_landed_at"
        )
        incoming = incoming.withColumns({"versions": lit(1), "receipt": col("row_id")})
        with scratch_tables(self._spark, "lap-corrections") as checkpoint:
            # Materialize the keys once, since the lookup and the index scan them several times.
            cars = checkpoint(_aggregate_laps_by_car(incoming))
            lookup_keys = cars.select(
                *SESSION_CAR_KEY, explode("lap_numbers").alias("lap_number")
            )
            # Force a sort-merge join: Spark estimates the exploded keys to be as small as `cars`
            # and would otherwise broadcast them.
            existing = checkpoint(self._table.read(only=lookup_keys.hint("merge")))
            unprocessed = incoming.join(existing, "receipt", "left_anti")
            laps = (
                union_all([existing.where(col("receipt").isNull()), unprocessed])
                .groupBy(lap_key)
                .agg(
                    F.max("row_id").alias("row_id"),
                    *(
                        max_by(name, "row_id").alias(name)
                        for name in FEED_DURATION_COLUMNS
                    ),
                    F.sum("versions").alias("versions"),
                    F.min("first_landed_at").alias("first_landed_at"),
                    count("receipt").alias("new_rows"),
                )
                .where(col("new_rows") > 0)
            )
            changes = union_all([laps, unprocessed.select(*lap_key, "receipt")])
            self._table.write(
                self._weeks.with_weeks(changes, self._weeks.enter(cars, checkpoint))
            )
