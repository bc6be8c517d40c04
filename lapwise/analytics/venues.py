"""Venue statistics across all series and years.

Venue is a low-cardinality key and the rows per venue grow with the data, so every metric uses
map-side partial aggregation: to value counts, sketches or one row per race.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from lapwise.functions.racing import is_clean_lap, is_podium, is_win
from lapwise.keys import RACE, SessionKind
from lapwise.operators.crowding import find_skew_predicate
from lapwise.operators.histograms import medians
from lapwise.operators.picks import drop_null_rows, first_per_key
from lapwise.operators.windows import WindowOrdering, block_of, min_of, with_preceding
from lapwise.plans.results import deduplicate_results
from lapwise.plans.schedule import attach_event

# Limits a quantile's rank error to 1/1000 of the row count.
QUANTILE_ACCURACY = 1000
# 2^14 registers: about 8 kB per sketch and a standard error of 0.8 percent.
SKETCH_SIZE_BITS = 14

_SEASONS_PER_SLICE = 65_536


def compute_grid_slot_outcomes(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate finishing positions by venue and grid position."""
    position_cols = ("grid_position", "position_no")
    starts = deduplicate_results(
        drop_null_rows(results, *position_cols), [SessionKind.RACE], *position_cols
    )
    starts = attach_event(starts, schedule, "venue")
    slot_key = ["venue", "grid_position"]
    outcomes = starts.groupBy(*slot_key).agg(
        count("*").alias("starts"),
        count_if(is_win(col("position_no"))).alias("wins"),
        count_if(is_podium(col("position_no"))).alias("podiums"),
        avg("position_no").alias("avg_finish"),
    )
    return outcomes.join(
        medians(starts, slot_key, "position_no", "median_finish"), slot_key
    )


def compute_lap_record_history(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return every race whose fastest clean lap set a new lap record at its venue."""
    clean_laps = laps.where(is_clean_lap(col("is_accurate"), col("lap_time_ms")))
    fastest_laps = first_per_key(
        clean_laps, RACE, "lap_time_ms", "lap_number", "driver_number"
    )
    date_ordering = WindowOrdering(
        keys=["venue"],
        order=["event_date", *RACE],
        slices=[col("event_date"), block_of("season_id", _SEASONS_PER_SLICE)],
        crowded=find_skew_predicate(schedule, ["venue"]),
    )
    lap_time = col("lap_time_ms")
    previous_record = col("record_ms")
    laps_with_venue = attach_event(fastest_laps, schedule, "venue", "event_date")
    return (
        with_preceding(laps_with_venue, date_ordering, record_ms=min_of(lap_time))
        .where(previous_record.isNull() | (lap_time < previous_record))
        .withColumn("improvement_ms", previous_record - lap_time)
        .select(
            "venue",
            "event_date",
            *RACE,
            "driver_number",
            "lap_time_ms",
            "improvement_ms",
        )
    )


def estimate_lap_time_quantiles(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile lap times per venue and compound."""
    percentiles = (10, 50, 90)
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("lap_time_ms", fractions, QUANTILE_ACCURACY)
    return (
        attach_event(drop_null_rows(laps, "lap_time_ms"), schedule, "venue")
        .groupBy("venue", "compound")
        .agg(
            count("*").alias("laps"),
            *(
                estimates[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_driver_sketches(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute a row count and a mergeable HyperLogLog sketch of driver IDs per venue and year."""
    return (
        attach_event(
            drop_null_rows(results, "driver_id"), schedule, "venue", "season_year"
        )
        .groupBy("venue", "season_year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("driver_id", SKETCH_SIZE_BITS).alias("sketch"),
        )
    )


def estimate_distinct_drivers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct drivers per venue and year; a null marks a total over that dimension."""
    return sketches.cube("venue", "season_year").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("drivers"),
    )
