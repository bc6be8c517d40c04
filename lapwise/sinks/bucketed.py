"""Feed laps table, bucketed by session and car to avoid a shuffle in joins."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from lapwise import storage
from lapwise.keys import CAR_KEY_COLUMN, SESSION_CAR_KEY
from lapwise.operators.unions import conform_to_schema
from lapwise.sources.schemas import FEED_TABLES

_SCHEMA = f"{FEED_TABLES['feed_laps']}, {CAR_KEY_COLUMN} string"
_BUCKET_COUNT_PREFIX = "buckets="


class BucketedLaps:
    """A bucketed table that shuffles each delivery once on ingest to save a shuffle in every build.

    Even the largest session is spread across all buckets, since it has many cars. The bucket count
    is fixed at table creation and defaults to `spark.sql.shuffle.partitions`. It is encoded in the
    directory name, so a later Spark session can register the table without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        existing_dirs = [entry.name for entry in storage.list_folder(spark, path)]
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self._spark = spark
        self._buckets = int(
            existing_dirs[0].removeprefix(_BUCKET_COUNT_PREFIX)
            if existing_dirs
            else requested_buckets
        )
        table_dir = storage.qualify_path(
            spark, f"{path}/{_BUCKET_COUNT_PREFIX}{self._buckets}"
        )
        self._name = (
            f"lapwise_laps_{hashlib.sha256(table_dir.encode()).hexdigest()[:32]}"
        )
        storage.make_folder(spark, table_dir)
        location = table_dir.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({_SCHEMA}) USING parquet
            CLUSTERED BY ({CAR_KEY_COLUMN}) INTO {self._buckets} BUCKETS LOCATION '{location}'"""
        )

    def read(self) -> DataFrame:
        """Read the laps, including the `car_key` that `feed_timing` joins on without a shuffle."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def add(self, laps: DataFrame) -> None:
        """Idempotently append laps, skipping any `row_id` already in the table.

        Row IDs increase monotonically, so the lookup can skip files from earlier deliveries.
        """
        (min_row_id,) = laps.agg(F.min("row_id")).first()
        existing_ids = self.read().where(col("row_id") >= min_row_id).select("row_id")
        keyed_laps = laps.withColumn(CAR_KEY_COLUMN, concat_ws("/", *SESSION_CAR_KEY))
        new_laps = conform_to_schema(
            keyed_laps.join(existing_ids, "row_id", "left_anti"), _SCHEMA
        )
        new_laps.repartition(self._buckets, CAR_KEY_COLUMN).write.insertInto(self._name)
