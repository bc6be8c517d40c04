"""Reports that join laps with weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lapwise.functions.racing import WET_COMPOUNDS
from lapwise.keys import RACE, RACE_CAR_LAP_KEY
from lapwise.operators.joins import as_of_join, join_group
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.windows import with_run_number
from lapwise.plans.core_timing import deduplicate_laps, deduplicate_readings

# Readings arrive about once a minute, so the as-of join compares each lap with about five.
_BUCKET_MS = 5 * 60_000


def join_laps_with_weather(
    laps: DataFrame, weather: DataFrame, *lap_columns: str
) -> DataFrame:
    """As-of join each lap, with `lap_columns`, to the latest reading at its start, however stale."""
    weather_columns = ("air_temp", "track_temp", "rainfall")
    return as_of_join(
        deduplicate_laps(laps, "lap_start_ms", *lap_columns),
        deduplicate_readings(weather, *weather_columns),
        RACE,
        row_time="lap_start_ms",
        series_time="time_ms",
        bucket_width=_BUCKET_MS,
    ).select(
        *RACE_CAR_LAP_KEY,
        *lap_columns,
        (col("lap_start_ms") - col("time_ms")).alias("reading_age_ms"),
        *weather_columns,
    )


def rain_spells(weather: DataFrame, laps: DataFrame) -> DataFrame:
    """Return periods of consecutive rainy readings, counting all and wet-tyre laps started in each."""
    readings = deduplicate_readings(drop_null_rows(weather, "rainfall"), "rainfall")
    rain_periods = (
        with_run_number(readings, RACE, "time_ms", ["rainfall"], "spell")
        .where("rainfall")
        .groupBy(*RACE, "spell")
        .agg(
            F.min("time_ms").alias("from_ms"),
            F.max("time_ms").alias("to_ms"),
            count("*").alias("readings"),
        )
        .drop("spell")
    )

    wet_races = weather.where("rainfall").select(*RACE).distinct()
    wet_race_laps = join_group(laps, wet_races, RACE, "left_semi")
    lap_counts = (
        as_of_join(
            deduplicate_laps(wet_race_laps, "lap_start_ms", "compound"),
            rain_periods,
            RACE,
            row_time="lap_start_ms",
            series_time="from_ms",
            bucket_width=_BUCKET_MS,
        )
        .where(col("lap_start_ms") <= col("to_ms"))
        .groupBy(*RACE, "from_ms")
        .agg(
            count("*").alias("laps"),
            count_if(col("compound").isin(*WET_COMPOUNDS)).alias("wet_tyre_laps"),
        )
    )
    return rain_periods.join(lap_counts, [*RACE, "from_ms"], "left").fillna(
        0, ["laps", "wet_tyre_laps"]
    )
