"""Championship reports: standings by round, lead streaks, title contention and points rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    min_by,
    try_divide,
    when,
)

from lapwise.functions.numbers import null_to_zero, sum_or_zero
from lapwise.functions.racing import is_championship_event, is_win
from lapwise.keys import RACE, RACE_CAR_KEY, SEASON_KEY, EntrantKind, SessionKind
from lapwise.operators.histograms import with_rank
from lapwise.operators.joins import join_group
from lapwise.operators.picks import first_per_key
from lapwise.operators.windows import with_run_number
from lapwise.plans.results import deduplicate_results
from lapwise.plans.standings import latest_snapshot

RACE_WIN_POINTS = 25
SPRINT_WIN_POINTS = 8
SPRINT_FORMAT = "sprint_qualifying"
SCORING_KINDS = (SessionKind.RACE, SessionKind.SPRINT)


def _compute_cumulative_totals(results: DataFrame) -> DataFrame:
    """Return each car's cumulative `points` and `wins`, forward-filled over missed rounds."""
    scoring_results = deduplicate_results(
        results, SCORING_KINDS, "position_no", "points"
    )
    is_race_win = (col("kind") == SessionKind.RACE) & is_win(col("position_no"))
    driver_window = Window.partitionBy(*SEASON_KEY, "driver_number").orderBy("round_no")
    totals = scoring_results.groupBy(*RACE_CAR_KEY).agg(
        F.sum(sum_or_zero("points")).over(driver_window).alias("points"),
        F.sum(count_if(is_race_win)).over(driver_window).alias("wins"),
        lead("round_no").over(driver_window).alias("next_entry"),
    )

    # Forward-fill totals until the car's next entry. The array size is bounded by the calendar.
    calendars = scoring_results.groupBy(*SEASON_KEY).agg(
        collect_set("round_no").alias("rounds")
    )
    valid_from = col("round_no")
    valid_to = col("next_entry")
    fill_rounds = F.filter(
        "rounds", lambda r: (r >= valid_from) & (valid_to.isNull() | (r < valid_to))
    )
    return join_group(totals, calendars, SEASON_KEY).select(
        *SEASON_KEY,
        explode(fill_rounds).alias("round_no"),
        "driver_number",
        "points",
        "wins",
    )


def compute_standings_by_round(results: DataFrame) -> DataFrame:
    """Return the driver standings after each round, ranked by points and then by wins."""
    totals = _compute_cumulative_totals(results)
    leaders = totals.groupBy(*RACE).agg(F.max("points").alias("leader_points"))
    ranked = with_rank(totals, RACE, ["points", "wins"], "standing", descending=True)
    driver_window = Window.partitionBy(*SEASON_KEY, "driver_number").orderBy("round_no")
    return join_group(ranked, leaders, RACE).select(
        *RACE_CAR_KEY,
        "points",
        "wins",
        "standing",
        (col("leader_points") - col("points")).alias("gap_to_leader"),
        (lag("standing").over(driver_window) - col("standing")).alias("places_moved"),
    )


def find_lead_streaks(results: DataFrame) -> DataFrame:
    """Return each streak of consecutive rounds with the same championship leader."""
    leaders = first_per_key(
        _compute_cumulative_totals(results),
        RACE,
        desc("points"),
        desc("wins"),
        "driver_number",
    )
    return (
        with_run_number(leaders, SEASON_KEY, "round_no", ["driver_number"], "spell")
        .groupBy(*SEASON_KEY, "spell")
        .agg(
            F.min("round_no").alias("from_round"),
            F.max("round_no").alias("to_round"),
            F.min("driver_number").alias("driver_number"),
            count("*").alias("rounds_led"),
            min_by("points", "round_no").alias("points_at_takeover"),
        )
        .drop("spell")
    )


def title_contenders(standings: DataFrame, schedule: DataFrame) -> DataFrame:
    """Flag drivers who could reach the leader's points by winning all remaining races and sprints."""
    drivers = latest_snapshot(standings, EntrantKind.DRIVER).withColumn(
        "points", null_to_zero("points")
    )
    leaders = drivers.groupBy(*SEASON_KEY).agg(F.max("points").alias("leader_points"))
    has_sprint = col("event_format") == SPRINT_FORMAT
    calendars = (
        schedule.where(is_championship_event(col("event_format")))
        .groupBy(*SEASON_KEY)
        .agg(
            collect_list("round_no").alias("races"),
            collect_list(when(has_sprint, col("round_no"))).alias("sprints"),
        )
    )
    races_left, sprints_left = (
        null_to_zero(array_size(F.filter(rounds_col, lambda r: r > col("after_round"))))
        for rounds_col in ("races", "sprints")
    )
    max_points = (
        col("points") + RACE_WIN_POINTS * races_left + SPRINT_WIN_POINTS * sprints_left
    )
    return join_group(
        drivers, leaders.join(calendars, list(SEASON_KEY), "left"), SEASON_KEY
    ).select(
        *SEASON_KEY,
        "driver_id",
        "points",
        races_left.cast("bigint").alias("rounds_left"),
        max_points.alias("max_points"),
        (max_points >= col("leader_points")).alias("in_contention"),
    )


def points_rollup(results: DataFrame) -> DataFrame:
    """Roll up race points by driver, team, season and overall, with each row's share of its parent."""
    races = deduplicate_results(
        results, [SessionKind.RACE], "team_name", "position_no", "points"
    )
    rollup = races.rollup("season_id", "team_name", "driver_number").agg(
        (3 - bit_count(grouping_id())).alias("depth"),
        count("*").alias("entries"),
        count_if(is_win(col("position_no"))).alias("wins"),
        sum_or_zero("points").alias("points"),
    )
    depth = col("depth")
    parent_keys = {
        "parent_depth": depth - 1,
        "parent_season": when(depth > 1, col("season_id")),
        "parent_team": when(depth > 2, col("team_name")),
    }
    parents = rollup.where(depth < 3).select(depth, "season_id", "team_name", "points")
    parents = parents.toDF(*parent_keys, "parent_points")
    return join_group(
        rollup.withColumns(parent_keys), parents, list(parent_keys), "left"
    ).select(
        get(lit(["all", "season", "team", "driver"]), depth).alias("grain"),
        "season_id",
        "team_name",
        "driver_number",
        "entries",
        "wins",
        "points",
        try_divide("points", "parent_points").alias("share_of_parent"),
    )
