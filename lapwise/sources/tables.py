"""Typed scans of the input tables, each a Parquet file or folder named `<table>.parquet`."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwise import storage
from lapwise.functions.numbers import nan_to_null
from lapwise.sources.schemas import TABLES

MAX_FILE_AGE_SETTING = "spark.lapwise.stream.maxFileAge"

_UNLIMITED_FILE_AGE = "36500d"
_MAX_BYTES_PER_BATCH = 256 << 30
# Inlining more rows than this as a literal would bloat every query plan string that includes them.
_MAX_LITERAL_ROWS = 200


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{data_dir}/{name}.parquet"


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: nan_to_null(col(name)) for name in double_columns})


def read_table(
    spark: SparkSession, data_dir: str, name: str, file_filter: Column | None = None
) -> DataFrame:
    """Read a table with its declared schema. NaN values and missing columns are read as null.

    A corrupt file fails the read unless `file_filter`, a predicate on `_metadata`, excludes it.
    """
    reader = spark.read.schema(TABLES[name]).option("ignoreCorruptFiles", False)
    df = reader.parquet(table_path(data_dir, name))
    return _replace_nan_with_null(df if file_filter is None else df.where(file_filter))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser can recognise as empty."""
    empty_df = spark.range(0).where(lit(False))
    return empty_df.select(lit(None).cast(f"struct<{schema}>").alias("row")).select(
        "row.*"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from plain values. Unlike `createDataFrame`, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    if len(records) > _MAX_LITERAL_ROWS:
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
        )
    records_array = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(records_array))


def read_table_if_present(
    spark: SparkSession, data_dir: str, name: str, file_filter: Column | None = None
) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table does not exist yet."""
    if storage.exists(spark, table_path(data_dir, name)):
        return read_table(spark, data_dir, name, file_filter)
    return create_empty_df(spark, TABLES[name])


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream the files that land in a table's folder, typed as in `read_table`.

    The stream can start before the first file arrives, and splits a large backlog into several
    micro-batches. By default it accepts files of any age, so it tracks every file name it has seen.
    With `MAX_FILE_AGE_SETTING` set, e.g. to `60d`, it stops tracking files that much older than the
    newest one and ignores any that arrive with such a timestamp. Set it only if modification times
    reflect arrival times.
    """
    folder = table_path(landing_dir, name)
    storage.make_folder(spark, folder)
    reader = spark.readStream.schema(TABLES[name]).options(
        maxFileAge=spark.conf.get(MAX_FILE_AGE_SETTING, _UNLIMITED_FILE_AGE),
        maxBytesPerTrigger=_MAX_BYTES_PER_BATCH,
    )
    return _replace_nan_with_null(reader.parquet(folder))


def filter_seasons(df: DataFrame, seasons: Sequence[int] | None) -> DataFrame:
    """Filter to the given seasons, or keep all if `None`. The predicate is pushed down to the scan."""
    return df if seasons is None else df.where(col("season_id").isin(list(seasons)))
