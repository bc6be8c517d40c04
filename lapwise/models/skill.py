"""Separate driver skill from car performance by comparing teammates, who drive the same car."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    signum,
    sort_array,
    stack,
    struct,
    trunc,
)

from lapwise.functions.numbers import sum_or_zero
from lapwise.keys import RACE, SEASON_KEY, SessionKind
from lapwise.operators.components import connected_components
from lapwise.operators.joins import join_group
from lapwise.operators.pairs import pairs_within
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.ridge import fit_crossed_effects
from lapwise.operators.unions import union_all, union_labelled
from lapwise.plans.results import deduplicate_results, filter_by_session_kind
from lapwise.plans.schedule import attach_event
from lapwise.storage import materialize, scratch_tables

INITIAL_RATING = 1500.0
# The maximum rating change per head-to-head, and the rating gap that gives 10:1 odds of winning.
ELO_K_FACTOR = 16
ELO_SCALE = 400

EFFECT_PENALTY = 5.0
EFFECT_TOLERANCE = 0.002

# Identifies one team's entries in one race.
_TEAM_RACE_KEY = (*RACE, "team_name")


def teammate_groups(results: DataFrame) -> DataFrame:
    """Assign each driver to their connected component in the graph of race teammates.

    Each driver is linked to their team's lowest `driver_id` in that race, which connects
    teammates without generating every pair.
    """
    entries = drop_null_rows(
        filter_by_session_kind(results, SessionKind.RACE), "driver_id"
    )
    members = drop_null_rows(entries, "team_name").select(
        *_TEAM_RACE_KEY, col("driver_id").alias("a")
    )
    edges = join_group(
        members,
        members.groupBy(*_TEAM_RACE_KEY).agg(F.min("a").alias("b")),
        _TEAM_RACE_KEY,
    )
    components = connected_components(edges).withColumnRenamed("node", "driver_id")

    drivers = (
        entries.select("driver_id")
        .distinct()
        .join(components, "driver_id", "left")
        .withColumn("component", coalesce("component", "driver_id"))
    )
    groups = drivers.groupBy("component").agg(
        F.min("driver_id").alias("group_id"), count("*").alias("group_size")
    )
    return join_group(drivers, groups, ["component"]).drop("component")


def _monthly_matches(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Aggregate the head-to-head count (`duels`) and `score` by month, driver and `opponent`."""
    entries = deduplicate_results(
        results, [SessionKind.RACE], "driver_id", "team_name", "position_no"
    )
    entries = drop_null_rows(entries, "driver_id", "team_name", "position_no")
    entries = entries.select(*_TEAM_RACE_KEY, "driver_id", "position_no")
    pairs = attach_event(
        pairs_within(entries, _TEAM_RACE_KEY, "driver_id"), schedule, "event_date"
    )
    a, b = col("a"), col("b")
    score = (1 + signum(b.position_no.cast("bigint") - a.position_no)) / 2
    unpivoted = stack(
        lit(2), a.driver_id, b.driver_id, score, b.driver_id, a.driver_id, 1 - score
    )
    month = trunc("event_date", "month").alias("month")
    return (
        pairs.select(month, unpivoted.alias("driver_id", "opponent", "score"))
        .groupBy("month", "driver_id", "opponent")
        .agg(count("*").alias("duels"), F.sum("score").alias("score"))
    )


def _update_ratings(
    ratings: DataFrame, matches: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Apply one quarter's matches month by month and return the participants' new ratings.

    Each match has one row per driver, and a window over both rows gives the opponent's rating.
    Each driver also has a placeholder row with a null month, which carries their rating forward
    through months in which they do not race.
    """
    rating = col("rating")
    pair_cols = ("driver_id", "opponent")
    match_window = Window.partitionBy(least(*pair_cols), greatest(*pair_cols))
    opponent_rating = F.sum(rating).over(match_window) - rating
    expected_score = col("duels") / (
        1 + F.pow(10, (opponent_rating - rating) / ELO_SCALE)
    )
    change = (ELO_K_FACTOR * (col("score") - expected_score)).alias("change")
    new_rating = (F.max(rating) + sum_or_zero("change")).alias("rating")
    for month in months:
        month_matches = matches.where(col("month").isNull() | (col("month") == month))
        joined = join_group(month_matches, ratings, ["driver_id"])
        ratings = (
            joined.select("driver_id", rating, change)
            .groupBy("driver_id")
            .agg(new_rating)
        )
    return ratings


def elo_ratings(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute Elo ratings from head-to-head race results between teammates.

    Ratings are updated monthly, so all matches in a month are scored in parallel. The number of
    iterations depends on the calendar, not the data volume, and ratings are checkpointed after
    each quarter. Drivers who do not race in a quarter are excluded from its monthly updates.
    """
    with scratch_tables(results.sparkSession, "elo") as checkpoint:
        matches = checkpoint(_monthly_matches(results, schedule))
        drivers = matches.groupBy("driver_id").agg(F.sum("duels").alias("duels"))
        matches = matches.withColumn("quarter", trunc("month", "quarter"))
        calendar = (
            matches.groupBy("quarter").agg(sort_array(collect_set("month"))).collect()
        )
        # Write in time order so that each month's scan can skip the data of other months.
        with_placeholders = union_all(
            [matches, matches.select("quarter", "driver_id").distinct()]
        )
        matches = checkpoint(
            with_placeholders.orderBy("quarter", "month", "driver_id", "opponent")
        )
        ratings = drivers.select("driver_id", lit(INITIAL_RATING).alias("rating"))
        for quarter, months in sorted(calendar):
            quarter_matches = matches.where(col("quarter") == quarter)
            inactive = ratings.join(
                quarter_matches.where(col("month").isNull()), "driver_id", "left_anti"
            )
            ratings = checkpoint(
                _update_ratings(ratings, quarter_matches, months).unionByName(inactive)
            )
        return materialize(drivers.join(ratings, "driver_id"), "elo-ratings")


def driver_team_effects(results: DataFrame) -> DataFrame:
    """Estimate the percentage that each driver and each season's car add to the Q1 lap time.

    Lower is faster. The ridge penalty shrinks effects with few observations towards zero.
    """
    q1_results = drop_null_rows(results, "driver_id", "team_name").where(
        col("q1_ms") > 0
    )
    q1_results = deduplicate_results(
        q1_results, [SessionKind.QUALIFYING], "driver_id", "team_name", "q1_ms"
    )
    race_means = q1_results.groupBy(*RACE).agg(avg("q1_ms").alias("norm_ms"))
    observations = join_group(q1_results, race_means, RACE).select(
        col("driver_id").alias("a"),
        struct(*SEASON_KEY, col("team_name").alias("name")).alias("b"),
        (100 * (col("q1_ms") / col("norm_ms") - 1)).alias("y"),
    )
    drivers, teams = fit_crossed_effects(observations, EFFECT_PENALTY, EFFECT_TOLERANCE)
    effects = {
        "team": teams.select("b.*", "entries", "effect"),
        "driver": drivers.withColumnRenamed("a", "name"),
    }
    return union_labelled(effects, "kind")
