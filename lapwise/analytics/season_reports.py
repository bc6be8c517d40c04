"""The five standard season reports, computed from the published tables.

`races`, `qualifying` and `constructor_standings` are the tables `complete_race_results`,
`qualifying_results` and `constructor_standings_current`. Drivers are keyed by their abbreviation.
Rows are not deduplicated, so that the reports reconcile with the published tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, lit, size, struct, when

from lapwise.functions.numbers import rounded_mean, rounded_stddev
from lapwise.keys import RACE, SEASON_KEY
from lapwise.operators.crowding import find_skew_predicate
from lapwise.operators.histograms import with_rank
from lapwise.operators.joins import join_group
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.windows import WindowOrdering, block_of, with_trailing_values

_REPORT_COLUMN_NAMES = {
    "abbreviation": "driver",
    "team_name": "team",
    "event_name": "event",
    "position_no": "finish_position",
}
_DRIVER_KEY = (*SEASON_KEY, "driver")
_CARS_PER_SLICE = 65_536


def _select_classified_results(results: DataFrame) -> DataFrame:
    """Keep rows with a position, which includes retired cars, and apply the report column names."""
    return drop_null_rows(results, "position_no").withColumnsRenamed(
        _REPORT_COLUMN_NAMES
    )


def compute_driver_rolling_form(
    races: DataFrame, window_size: int = 3, drawn_from: DataFrame | None = None
) -> DataFrame:
    """Return each result with the mean of the driver's last `window_size` finishing positions.

    The window spans team changes and skips missed rounds. If `races` is expensive to compute,
    pass its stored source rows as `drawn_from` to run skew detection on those instead.
    """
    finishes = _select_classified_results(races)
    # All cars without an abbreviation share one driver key, which can skew an open-entry season.
    round_ordering = WindowOrdering(
        keys=_DRIVER_KEY,
        order=["round_no", "driver_number"],
        slices=[col("round_no"), block_of("driver_number", _CARS_PER_SLICE)],
        crowded=find_skew_predicate(
            finishes if drawn_from is None else _select_classified_results(drawn_from),
            _DRIVER_KEY,
        ),
    )
    windowed = with_trailing_values(
        finishes, round_ordering, "finish_position", window_size, "recent"
    )
    position_sum = aggregate("recent", lit(0).cast("bigint"), lambda acc, x: acc + x)
    return windowed.select(
        *_DRIVER_KEY,
        "team",
        "round_no",
        "event",
        "finish_position",
        rounded_mean(position_sum, size("recent")).alias(
            f"rolling_{window_size}race_avg_position"
        ),
    )


def cumulative_points(races: DataFrame) -> DataFrame:
    """Return race points per round, driver and team, with the driver's running total across teams."""
    results = races.withColumnsRenamed(_REPORT_COLUMN_NAMES)
    round_points = results.groupBy(*RACE, "driver", "team").agg(
        F.sum("points").alias("round_points")
    )
    driver_window = Window.partitionBy(*_DRIVER_KEY).orderBy("round_no")
    running_totals = round_points.groupBy(*RACE, "driver").agg(
        F.sum(F.sum("round_points")).over(driver_window).alias("cumulative_points")
    )
    return join_group(round_points, running_totals, [*RACE, "driver"])


def driver_consistency(races: DataFrame, min_races: int = 5) -> DataFrame:
    """Rank drivers by rounded standard deviation of finish position, one row per driver and team."""
    position = col("finish_position")
    race_count = count("*")
    finish_stats = (
        _select_classified_results(races)
        .groupBy(*_DRIVER_KEY, "team")
        .agg(
            race_count.alias("races_completed"),
            rounded_mean(F.sum(position), race_count).alias("avg_finish"),
            rounded_stddev(position).alias("finish_stddev"),
        )
        .where(col("races_completed") >= min_races)
    )
    return with_rank(finish_stats, SEASON_KEY, ["finish_stddev"], "consistency_rank")


def compute_qualifying_race_delta(races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Return the places each driver gained between qualifying and the finish.

    `grid_position` is the qualifying position, before any grid penalty.
    """
    qualifying_positions = _select_classified_results(qualifying).select(
        *RACE, "driver", col("finish_position").alias("grid_position")
    )
    return (
        _select_classified_results(races)
        .drop("grid_position")
        .join(qualifying_positions, [*RACE, "driver"])
        .select(*RACE, "event", "driver", "team", "grid_position", "finish_position")
        .withColumn("places_gained", col("grid_position") - col("finish_position"))
    )


def compute_recent_team_points(races: DataFrame, num_rounds: int) -> DataFrame:
    """Sum each team's `recent_points` over the season's last `num_rounds` round numbers."""
    round_points = races.groupBy(*RACE, "team_name").agg(
        F.sum("points").alias("points")
    )
    # Referencing `points` keeps both `round_points` subplans identical, so Spark computes it once.
    latest_round = F.max(struct("round_no", "points")).round_no
    return (
        join_group(
            round_points,
            round_points.groupBy(*SEASON_KEY).agg(latest_round.alias("latest_round")),
            SEASON_KEY,
        )
        .where(col("round_no") > col("latest_round") - num_rounds)
        .groupBy(*SEASON_KEY, col("team_name").alias("team"))
        .agg(F.sum("points").alias("recent_points"))
    )


def constructor_momentum(
    constructor_standings: DataFrame, races: DataFrame, num_rounds: int = 3
) -> DataFrame:
    """Return each team's standing with its recent race points.

    The join key is the exact team name. Teams without recent results get null rather than zero,
    so that a name mismatch is not mistaken for poor form.
    """
    teams = constructor_standings.withColumnRenamed("constructor_name", "team")
    recent_points = when(col("team").isNotNull(), col("recent_points"))
    return join_group(
        teams,
        compute_recent_team_points(races, num_rounds),
        [*SEASON_KEY, "team"],
        "left",
    ).select(
        *SEASON_KEY,
        "constructor_id",
        "team",
        col("position_no").alias("season_position"),
        col("points").alias("season_points"),
        recent_points.alias(f"points_last_{num_rounds}_rounds"),
    )
