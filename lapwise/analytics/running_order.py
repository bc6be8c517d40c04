"""On-track running order, reconstructed from lap end times.

The number of cars in a race is unbounded. Skewed races are sorted in short buckets of session
time, so that no single task has to process every car's row for a lap.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lead,
    lit,
    map_from_entries,
    struct,
    try_add,
    try_element_at,
    when,
)

from lapwise.keys import RACE, RACE_CAR_KEY
from lapwise.operators.crowding import (
    colocate_unless_skewed,
    find_skew_predicate,
    find_skew_predicates,
)
from lapwise.operators.inversions import count_inversions
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.windows import (
    WindowOrdering,
    block_of,
    max_of,
    min_of,
    sum_of,
    with_preceding,
)
from lapwise.plans.core_timing import deduplicate_laps

# A pit stop is an undercut attempt if the car ahead pits within this many laps after it.
UNDERCUT_LAPS = 3

_RACE_LAP_KEY = (*RACE, "lap_number")
_SLICE_MS = 100


def car_laps_window() -> WindowSpec:
    """Return a window partitioned by race and car, ordered by lap number."""
    return Window.partitionBy(*RACE_CAR_KEY).orderBy("lap_number")


def adjacent_lap_value(column: str, offset: int) -> Column:
    """Return `column` from the car's next (`offset` 1) or previous (-1) lap, or null if missing."""
    lap_window = car_laps_window()
    is_adjacent = (
        lead("lap_number", offset).over(lap_window)
        == col("lap_number").cast("bigint") + offset
    )
    return when(is_adjacent, lead(column, offset).over(lap_window))


def _compute_lap_end_times(laps: DataFrame, *columns: str) -> DataFrame:
    """Return one row per lap with its end time `end_ms`, which is null if unknown."""
    lap_ends = laps.withColumn("end_ms", col("lap_start_ms") + col("lap_time_ms"))
    return deduplicate_laps(lap_ends, "end_ms", *columns)


def _build_track_ordering(
    skew_predicate: Column | None, *time_columns: str
) -> WindowOrdering:
    """Order the cars within each lap by `time_columns`, breaking ties by driver number."""
    time_buckets = [block_of(time_columns[0], _SLICE_MS)]
    return WindowOrdering(
        _RACE_LAP_KEY, [*time_columns, "driver_number"], time_buckets, skew_predicate
    )


def _partition_by_car(laps: DataFrame) -> tuple[DataFrame, Column | None]:
    """Return the laps colocated by car and the race skew predicate, using one scan of the keys."""
    car_skew_predicate, race_skew_predicate = find_skew_predicates(
        laps, RACE_CAR_KEY, RACE
    )
    return (
        colocate_unless_skewed(car_skew_predicate, laps, RACE_CAR_KEY),
        race_skew_predicate,
    )


def build_lap_chart(laps: DataFrame) -> DataFrame:
    """Return each car's position and gaps at the end of every lap."""
    end_ms = col("end_ms")
    positions = with_preceding(
        drop_null_rows(_compute_lap_end_times(laps), "end_ms"),
        _build_track_ordering(find_skew_predicate(laps, RACE), "end_ms"),
        cars_ahead=sum_of(lit(1)),
        first_end_ms=min_of(end_ms),
        previous_end_ms=max_of(end_ms),
    ).withColumn("running_position", (col("cars_ahead") + 1).cast("int"))
    places_gained = adjacent_lap_value("running_position", -1) - col("running_position")
    return positions.select(
        *_RACE_LAP_KEY,
        "driver_number",
        "running_position",
        (end_ms - coalesce("first_end_ms", end_ms)).alias("gap_to_leader_ms"),
        (end_ms - col("previous_end_ms")).alias("interval_ms"),
        places_gained.alias("places_gained"),
    )


def count_overtakes(laps: DataFrame) -> DataFrame:
    """Count the pairs of cars that swapped places on each lap, excluding in-laps and out-laps.

    Each ordering uses the other as its tiebreaker, so cars tied on either lap never count as a swap.
    """
    pitted = col("pit_in_ms").isNotNull() | col("pit_out_ms").isNotNull()
    partitioned_laps, skew_predicate = _partition_by_car(laps)
    lap_ends = _compute_lap_end_times(
        partitioned_laps.withColumn("pitted", pitted), "pitted"
    )
    lap_ends = lap_ends.withColumn("previous_end_ms", adjacent_lap_value("end_ms", -1))
    non_pit_laps = drop_null_rows(lap_ends, "previous_end_ms", "end_ms").where(
        ~col("pitted")
    )
    return count_inversions(
        non_pit_laps,
        before=_build_track_ordering(skew_predicate, "previous_end_ms", "end_ms"),
        after=_build_track_ordering(skew_predicate, "end_ms", "previous_end_ms"),
    ).withColumnsRenamed({"size": "cars", "inversions": "overtakes"})


def _extract_pit_stops(lap_ends: DataFrame) -> DataFrame:
    """Return in-laps with the car's `previous_stop` and a `later_ends` map of lap to end time."""
    is_pit_stop = col("pit_in_ms").isNotNull()
    preceding_window = car_laps_window().rowsBetween(Window.unboundedPreceding, -1)
    following_window = car_laps_window().rowsBetween(1, UNDERCUT_LAPS + 1)
    return (
        lap_ends.withColumns(
            {
                "previous_stop": F.max(when(is_pit_stop, col("lap_number"))).over(
                    preceding_window
                ),
                "later_ends": collect_list(struct("lap_number", "end_ms")).over(
                    following_window
                ),
            }
        )
        .where(is_pit_stop)
        .withColumn("later_ends", map_from_entries("later_ends"))
    )


def undercut_attempts(laps: DataFrame) -> DataFrame:
    """Return pit stops made up to three laps before the car ahead, and whether they gained the place."""
    partitioned_laps, skew_predicate = _partition_by_car(laps)
    lap_ends = _compute_lap_end_times(partitioned_laps, "pit_in_ms")
    lap_number = col("lap_number")
    car_ahead = col("ahead")
    gaps_to_rival = with_preceding(
        drop_null_rows(lap_ends, "end_ms"),
        _build_track_ordering(skew_predicate, "end_ms"),
        ahead=max_of(struct("end_ms", "driver_number")),
    ).select(
        *RACE_CAR_KEY,
        try_add(lap_number, lit(1)).alias("pit_lap"),
        car_ahead.driver_number.alias("rival_number"),
        (col("end_ms") - car_ahead.end_ms).alias("gap_before_ms"),
    )

    pit_stops = _extract_pit_stops(lap_ends)
    driver_stops = pit_stops.select(
        *RACE_CAR_KEY, lap_number.alias("pit_lap"), "later_ends"
    )
    rival_stops = pit_stops.select(
        *RACE_CAR_KEY, lap_number, "previous_stop", "later_ends"
    ).toDF(*RACE, "rival_number", "rival_pit_lap", "rival_previous_stop", "rival_ends")
    pit_lap = col("pit_lap")
    rival_pit_lap = col("rival_pit_lap").cast("bigint")
    is_next_stop = coalesce(col("rival_previous_stop") < pit_lap, lit(True))
    driver_end_ms, rival_end_ms = (
        try_element_at(map_col, rival_pit_lap + 1)
        for map_col in ("later_ends", "rival_ends")
    )
    return (
        driver_stops.join(gaps_to_rival, [*RACE_CAR_KEY, "pit_lap"])
        .join(rival_stops, [*RACE, "rival_number"])
        .where(is_next_stop & (rival_pit_lap - pit_lap).between(1, UNDERCUT_LAPS))
        .select(
            *RACE_CAR_KEY,
            "pit_lap",
            "rival_number",
            "rival_pit_lap",
            "gap_before_ms",
            (driver_end_ms - rival_end_ms).alias("gap_after_ms"),
            (driver_end_ms < rival_end_ms).alias("succeeded"),
        )
    )
