"""Tyre degradation, tyre strategy and pit stop time loss analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    median,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from lapwise.analytics.running_order import adjacent_lap_value
from lapwise.functions.numbers import null_to_zero
from lapwise.functions.racing import UNKNOWN_COMPOUND, is_win
from lapwise.functions.times import seconds_to_millis
from lapwise.keys import (
    RACE_CAR_KEY,
    RACE_CAR_LAP_KEY,
    SEASON_KEY,
    SESSION_KEY,
    SESSION_CAR_KEY,
    SessionKind,
)
from lapwise.operators.crowding import colocate
from lapwise.operators.histograms import medians, with_rank
from lapwise.operators.joins import join_group
from lapwise.operators.picks import drop_null_rows, latest_per_key
from lapwise.plans.core_timing import deduplicate_laps
from lapwise.plans.feed_calendar import drop_cancelled, race_sessions
from lapwise.plans.feed_timing import latest_per_lap
from lapwise.plans.results import deduplicate_results
from lapwise.plans.schedule import attach_event


def tyre_degradation(laps: DataFrame) -> DataFrame:
    """Compute the least-squares slope of lap time against tyre life for each stint.

    Only stints with at least three distinct tyre ages are included. There is no correction for
    fuel burn, so the slope can be negative. The sums are over integer values, so both they and
    the rounded slope are independent of row order.
    """
    required_cols = ("stint", "compound", "tyre_life", "lap_time_ms")
    valid_laps = drop_null_rows(
        colocate(laps, RACE_CAR_KEY).where("is_accurate"), *required_cols
    )
    age = col("tyre_life").cast("double")
    lap_time = col("lap_time_ms")
    count = F.count("*")
    slope = try_divide(
        count * F.sum(age * lap_time) - F.sum(age) * F.sum(lap_time),
        count * F.sum(age * age) - F.sum(age) * F.sum(age),
    )
    # Sum of (age - min) * (max - age), which is positive only with three or more distinct ages.
    interior_age_sum = (
        (F.min(age) + F.max(age)) * F.sum(age)
        - F.sum(age * age)
        - count * F.min(age) * F.max(age)
    )
    return (
        deduplicate_laps(valid_laps, *required_cols)
        .groupBy(*RACE_CAR_KEY, "stint", "compound")
        .agg(
            count.alias("laps"),
            avg(lap_time).alias("mean_ms"),
            F.round(slope, 6).alias("ms_per_lap"),
            (interior_age_sum > 0).alias("has_three_ages"),
        )
        .where("has_three_ages")
        .drop("has_three_ages")
    )


def compute_car_strategies(laps: DataFrame) -> DataFrame:
    """Return each car's `strategy` per race: its compounds in stint order, e.g. `SOFT-HARD-HARD`."""
    lap_with_compound = when(col("compound").isNotNull(), col("lap_number"))
    first_compound = coalesce(
        min_by("compound", lap_with_compound), lit(UNKNOWN_COMPOUND)
    )
    sorted_stints = sort_array(collect_list(struct("stint", "compound")))
    return (
        drop_null_rows(laps, "stint")
        .groupBy(*RACE_CAR_KEY, "stint")
        .agg(first_compound.alias("compound"))
        .groupBy(*RACE_CAR_KEY)
        .agg(array_join(sorted_stints.compound, "-").alias("strategy"))
    )


def compute_strategy_outcomes(
    laps: DataFrame, results: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Aggregate race results by venue and tyre strategy."""
    race_results = deduplicate_results(
        drop_null_rows(results, "position_no"),
        [SessionKind.RACE],
        "position_no",
        "points",
    )
    return (
        attach_event(
            compute_car_strategies(laps).join(race_results, list(RACE_CAR_KEY)),
            schedule,
            "venue",
        )
        .groupBy("venue", "strategy")
        .agg(
            F.count("*").alias("cars"),
            count_if(is_win(col("position_no"))).alias("wins"),
            avg("position_no").alias("avg_finish"),
            avg(null_to_zero("points")).alias("avg_points"),
        )
    )


def pit_time_loss(laps: DataFrame) -> DataFrame:
    """Compute the time lost per stop: in-lap plus out-lap, minus twice the car's median accurate lap."""
    columns = ("lap_time_ms", "compound", "is_accurate", "pit_in_ms", "pit_out_ms")
    deduped_laps = deduplicate_laps(colocate(laps, RACE_CAR_KEY), *columns)
    lap_time = col("lap_time_ms")
    median_time = median(when(col("is_accurate"), lap_time)).over(
        Window.partitionBy(*RACE_CAR_KEY)
    )
    stops = deduped_laps.select(
        *RACE_CAR_LAP_KEY,
        "pit_in_ms",
        (adjacent_lap_value("pit_out_ms", 1) - col("pit_in_ms")).alias("lane_ms"),
        col("compound").alias("compound_off"),
        adjacent_lap_value("compound", 1).alias("compound_on"),
        (lap_time + adjacent_lap_value("lap_time_ms", 1) - 2 * median_time).alias(
            "loss_ms"
        ),
    )
    return drop_null_rows(stops, "pit_in_ms").drop("pit_in_ms")


def team_pit_ranking(
    pits: DataFrame, drivers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Rank teams within each season by pit lane time relative to each race's median stop.

    Pit lanes differ in length, so raw durations cannot be compared between races.
    """
    races = drop_cancelled(race_sessions(sessions)).select(*SESSION_KEY, *SEASON_KEY)
    stops = (
        latest_per_lap(pits, "lane_duration")
        .where(col("lane_duration") > 0)
        .select(
            *SESSION_CAR_KEY, seconds_to_millis(col("lane_duration")).alias("lane_ms")
        )
    )
    race_medians = medians(stops, SESSION_KEY, "lane_ms", "norm_ms").join(
        races, list(SESSION_KEY)
    )
    teams = latest_per_key(
        drop_null_rows(drivers, "team_name"), SESSION_CAR_KEY, ["team_name"]
    )
    stop_deltas = join_group(
        stops.join(teams, list(SESSION_CAR_KEY)), race_medians, SESSION_KEY
    ).withColumn("excess_ms", col("lane_ms") - col("norm_ms"))

    team_key = [*SEASON_KEY, "team_name"]
    team_stats = (
        stop_deltas.groupBy(*team_key)
        .agg(F.count("*").alias("stops"), F.min("lane_ms").alias("fastest_ms"))
        .join(medians(stop_deltas, team_key, "excess_ms", "median_excess_ms"), team_key)
    )
    return with_rank(team_stats, SEASON_KEY, ["median_excess_ms"], "team_rank")
