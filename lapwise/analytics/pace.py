"""Lap time and pace analysis for individual cars and the whole field."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from lapwise.functions.numbers import positive_or_null
from lapwise.functions.racing import is_clean_lap
from lapwise.functions.times import seconds_to_millis
from lapwise.keys import RACE, RACE_CAR_KEY, SESSION_CAR_KEY
from lapwise.operators.crowding import colocate
from lapwise.operators.histograms import medians, with_rank
from lapwise.operators.joins import join_group
from lapwise.plans.core_timing import deduplicate_laps
from lapwise.plans.feed_timing import latest_per_lap, drop_null_lap_keys
from lapwise.sources.schemas import FEED_DURATION_COLUMNS, FEED_SECTOR_COLUMNS

# A lap is slow when the field's median time for it exceeds the race median by this factor.
SLOW_FACTOR = 1.25


def compute_race_pace(laps: DataFrame) -> DataFrame:
    """Rank the cars in each race by median clean lap time, with the gap to the field median."""
    clean_laps = laps.where(is_clean_lap(col("is_accurate"), col("lap_time_ms")))
    clean_laps = deduplicate_laps(colocate(clean_laps, RACE_CAR_KEY), "lap_time_ms")
    car_stats = clean_laps.groupBy(*RACE_CAR_KEY).agg(
        count("*").alias("clean_laps"),
        F.min("lap_time_ms").alias("best_ms"),
        median("lap_time_ms").alias("median_ms"),
    )
    ranked = with_rank(car_stats, RACE, ["median_ms"], "pace_rank")
    return join_group(
        ranked, medians(clean_laps, RACE, "lap_time_ms", "field_ms"), RACE
    ).select(
        *car_stats.columns,
        (col("median_ms") - col("field_ms")).alias("gap_to_field_ms"),
        "pace_rank",
    )


def slow_periods(laps: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Return periods of consecutive laps on which the field slowed, e.g. behind a safety car."""
    timed_laps = deduplicate_laps(laps.where(col("lap_time_ms") > 0), "lap_time_ms")
    slow_laps = join_group(
        medians(timed_laps, [*RACE, "lap_number"], "lap_time_ms", "lap_ms"),
        medians(timed_laps, RACE, "lap_time_ms", "race_ms"),
        RACE,
    ).where(col("lap_ms") > factor * col("race_ms"))

    # Gaps and islands: lap number minus row number is constant across consecutive slow laps.
    row_number = F.row_number().over(Window.partitionBy(*RACE).orderBy("lap_number"))
    return (
        slow_laps.withColumn("period", col("lap_number").cast("bigint") - row_number)
        .groupBy(*RACE, "period")
        .agg(
            F.min("lap_number").alias("from_lap"),
            F.max("lap_number").alias("to_lap"),
            F.max(col("lap_ms") / col("race_ms")).alias("worst_ratio"),
        )
        .drop("period")
    )


def ideal_laps(feed_laps: DataFrame) -> DataFrame:
    """Compare each car's best lap in a session with the sum of its three best sector times."""
    output_columns = (
        "best_sector1_ms",
        "best_sector2_ms",
        "best_sector3_ms",
        "best_lap_ms",
    )
    best_time_aggs = [
        F.min(positive_or_null(seconds_to_millis(col(duration_col)))).alias(name)
        for name, duration_col in zip(
            output_columns, (*FEED_SECTOR_COLUMNS, "lap_duration")
        )
    ]
    ideal_lap_ms = (
        col("best_sector1_ms") + col("best_sector2_ms") + col("best_sector3_ms")
    )
    return (
        latest_per_lap(
            colocate(drop_null_lap_keys(feed_laps), SESSION_CAR_KEY),
            *FEED_DURATION_COLUMNS,
        )
        .groupBy(*SESSION_CAR_KEY)
        .agg(*best_time_aggs)
        .withColumns(
            {
                "ideal_lap_ms": ideal_lap_ms,
                "time_left_ms": col("best_lap_ms") - ideal_lap_ms,
            }
        )
    )
