"""Report entry points, each computed directly from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapwise.analytics import (
    championship,
    conditions,
    entrants,
    pace,
    race_facts,
    running_order,
    season_reports,
    strategy,
    venues,
)
from lapwise.keys import SessionKind
from lapwise.plans.queries import (
    AS_OF,
    complete_race_results,
    constructor_standings_current,
    qualifying_results,
    started_rounds,
)
from lapwise.plans.results import filter_by_session_kind
from lapwise.sources.tables import read_table, read_tables
from lapwise.storage import materialize


def driver_rolling_form(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's rolling average finishing position over their last three results."""
    return season_reports.compute_driver_rolling_form(
        complete_race_results(spark, data_dir, as_of),
        drawn_from=filter_by_session_kind(
            read_table(spark, data_dir, "session_results"), SessionKind.RACE
        ),
    )


def cumulative_points(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each driver's race points per round, with the running total."""
    return season_reports.cumulative_points(
        complete_race_results(spark, data_dir, as_of)
    )


def driver_consistency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank each season's drivers by the standard deviation of their finishing positions."""
    return season_reports.driver_consistency(
        complete_race_results(spark, data_dir, as_of)
    )


def qualifying_race_delta(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the places each driver gained between qualifying and the finish."""
    return season_reports.compute_qualifying_race_delta(
        complete_race_results(spark, data_dir, as_of),
        qualifying_results(spark, data_dir, as_of),
    )


def constructor_momentum(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each team's standing with its race points from the last three rounds."""
    return season_reports.constructor_momentum(
        constructor_standings_current(spark, data_dir),
        complete_race_results(spark, data_dir, as_of),
    )


def championship_table_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver standings after each round."""
    return championship.compute_standings_by_round(
        read_table(spark, data_dir, "session_results")
    )


def championship_lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each driver's championship lead streaks."""
    return championship.find_lead_streaks(
        read_table(spark, data_dir, "session_results")
    )


def title_contenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the drivers who can still reach the leader's points."""
    tables = read_tables(spark, data_dir, "standings", "event_schedule")
    return championship.title_contenders(*tables)


def points_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up race points by driver, team, season and overall."""
    return championship.points_rollup(read_table(spark, data_dir, "session_results"))


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying and race head-to-head record for each pair of teammates."""
    return entrants.compute_teammate_head_to_head(
        read_table(spark, data_dir, "session_results")
    )


def qualifying_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's gap to the fastest time in their last qualifying segment."""
    return entrants.compute_qualifying_gaps(
        read_table(spark, data_dir, "session_results")
    )


def team_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's race entries by finishing status."""
    return entrants.compute_team_reliability(
        read_table(spark, data_dir, "session_results")
    )


def driver_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career statistics across all seasons and series."""
    tables = read_tables(spark, data_dir, "session_results", "event_schedule")
    return entrants.driver_careers(*tables)


def grid_slot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race outcomes by venue and starting position."""
    tables = read_tables(spark, data_dir, "session_results", "event_schedule")
    return venues.compute_grid_slot_outcomes(*tables)


def lap_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progression of each venue's race lap record."""
    tables = read_tables(spark, data_dir, "session_laps", "event_schedule")
    return venues.compute_lap_record_history(*tables)


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lap time quantiles per venue and compound."""
    tables = read_tables(spark, data_dir, "session_laps", "event_schedule")
    return venues.estimate_lap_time_quantiles(*tables)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers per venue and year, with totals merged from materialized sketches."""
    tables = read_tables(spark, data_dir, "session_results", "event_schedule")
    return venues.estimate_distinct_drivers(
        materialize(venues.build_driver_sketches(*tables), "driver-sketches")
    )


def race_lap_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running order and gaps for every lap of each race."""
    return running_order.build_lap_chart(read_table(spark, data_dir, "session_laps"))


def overtake_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-track overtakes per lap."""
    return running_order.count_overtakes(read_table(spark, data_dir, "session_laps"))


def undercut_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pit stops made shortly before the car ahead pitted, and whether they gained the place."""
    return running_order.undercut_attempts(read_table(spark, data_dir, "session_laps"))


def race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cars in each race by median clean lap time."""
    return pace.compute_race_pace(read_table(spark, data_dir, "session_laps"))


def slow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive laps on which the whole field slowed."""
    return pace.slow_periods(read_table(spark, data_dir, "session_laps"))


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's best lap in a session with the sum of its best sector times."""
    return pace.ideal_laps(read_table(spark, data_dir, "feed_laps"))


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lap time lost per lap of tyre wear in each stint."""
    return strategy.tyre_degradation(read_table(spark, data_dir, "session_laps"))


def strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race results by venue and tyre strategy."""
    tables = read_tables(
        spark, data_dir, "session_laps", "session_results", "event_schedule"
    )
    return strategy.compute_strategy_outcomes(*tables)


def pit_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race time lost to each pit stop."""
    return strategy.pit_time_loss(read_table(spark, data_dir, "session_laps"))


def team_pit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by pit lane time."""
    tables = read_tables(spark, data_dir, "feed_pits", "feed_drivers", "feed_sessions")
    return strategy.team_pit_ranking(*tables)


def laps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lap to the latest weather reading as of its start."""
    tables = read_tables(spark, data_dir, "session_laps", "session_weather")
    return conditions.join_laps_with_weather(*tables, "lap_time_ms", "compound")


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's rain periods, with the number of laps started in each."""
    return conditions.rain_spells(
        *read_tables(spark, data_dir, "session_weather", "session_laps")
    )


def driver_race_facts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per car and race, with qualifying, result, pace, pit, tyre and weather data."""
    tables = read_tables(
        spark, data_dir, "session_results", "session_laps", "session_weather"
    )
    return race_facts.driver_race_facts(*tables, started_rounds(spark, data_dir, as_of))
