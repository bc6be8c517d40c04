"""Driver and team performance statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from lapwise.functions.numbers import null_to_zero, positive_or_null, sum_or_zero
from lapwise.functions.racing import is_podium, is_win
from lapwise.keys import RACE, RACE_CAR_KEY, SEASON_KEY, SessionKind
from lapwise.operators.crowding import find_skew_predicate
from lapwise.operators.joins import join_group
from lapwise.operators.pairs import pairs_within
from lapwise.operators.picks import drop_null_rows
from lapwise.operators.windows import WindowOrdering, block_of, sum_of, with_preceding
from lapwise.plans.results import deduplicate_results
from lapwise.plans.schedule import attach_event

# Maps each output column to its `status` value in the results source.
OUTCOMES = {
    "finished": "Finished",
    "lapped": "Lapped",
    "retired": "Retired",
    "not_started": "Did not start",
}

_SEGMENTS = ("q1_ms", "q2_ms", "q3_ms")
_SEASONS_PER_SLICE = 65_536


def compute_teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Count qualifying and race head-to-head wins for each pair of teammates.

    Cars are paired per session, so drivers who were on a team at different times generate no pairs.
    """
    session_kinds = {"quali": SessionKind.QUALIFYING, "race": SessionKind.RACE}
    required_columns = ("team_name", "position_no")
    classified = drop_null_rows(
        deduplicate_results(results, list(session_kinds.values()), *required_columns),
        *required_columns,
    )
    teammate_pairs = pairs_within(
        classified, [*RACE, "kind", "team_name"], "driver_number"
    )
    position_a = col("a.position_no")
    position_b = col("b.position_no")
    outcomes = {
        "duels": lit(True),
        "wins_a": position_a < position_b,
        "wins_b": position_a > position_b,
    }
    driver_columns = (
        col(f"{side}.driver_number").alias(f"driver_{side}") for side in ("a", "b")
    )
    return teammate_pairs.groupBy(*SEASON_KEY, "team_name", *driver_columns).agg(
        *(
            count_if((col("kind") == kind) & outcome).alias(f"{label}_{name}")
            for label, kind in session_kinds.items()
            for name, outcome in outcomes.items()
        )
    )


def compute_qualifying_gaps(results: DataFrame) -> DataFrame:
    """Return each driver's gap to the fastest time in their last timed qualifying segment."""
    segment_times = deduplicate_results(
        results, [SessionKind.QUALIFYING], *_SEGMENTS
    ).withColumns({name: positive_or_null(col(name)) for name in _SEGMENTS})
    fastest_times = segment_times.groupBy(*RACE).agg(
        array(*map(F.min, _SEGMENTS)).alias("fastest")
    )
    last_segment = greatest(
        *(
            when(col(name).isNotNull(), number)
            for number, name in enumerate(_SEGMENTS, 1)
        )
    )
    driver_time = get(array(*_SEGMENTS), col("segment") - 1)
    best_time = get("fastest", col("segment") - 1)
    timed_results = drop_null_rows(
        segment_times.withColumn("segment", last_segment), "segment"
    )
    return join_group(timed_results, fastest_times, RACE).select(
        *RACE_CAR_KEY,
        "segment",
        driver_time.alias("time_ms"),
        (driver_time - best_time).alias("gap_ms"),
        (100.0 * (driver_time - best_time) / best_time).alias("gap_percent"),
    )


def compute_team_reliability(results: DataFrame) -> DataFrame:
    """Count each team's race entries by status and compute its finish rate (finishes / starts)."""
    status = col("status")
    status_counts = (
        deduplicate_results(results, [SessionKind.RACE], "team_name", "status")
        .groupBy(*SEASON_KEY, "team_name")
        .agg(
            count("*").alias("entries"),
            *(
                count_if(status == value).alias(name)
                for name, value in OUTCOMES.items()
            ),
            (count("*") - count_if(status.isin(*OUTCOMES.values()))).alias("other"),
        )
    )
    finishes = col("finished") + col("lapped")
    starts = col("entries") - col("not_started")
    return status_counts.withColumn("finish_rate", try_divide(finishes, starts))


def driver_careers(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each driver's career totals across all series and their longest scoring streak."""
    results_with_id = drop_null_rows(results, "driver_id")
    races = attach_event(
        deduplicate_results(
            results_with_id, [SessionKind.RACE], "driver_id", "position_no", "points"
        ),
        schedule,
        "series_id",
        "event_date",
    )
    career_totals = races.groupBy("driver_id").agg(
        count("*").alias("entries"),
        count_distinct("season_id").alias("seasons"),
        count_distinct("series_id").alias("series"),
        count_if(is_win(col("position_no"))).alias("wins"),
        count_if(is_podium(col("position_no"))).alias("podiums"),
        sum_or_zero("points").alias("points"),
        F.min("event_date").alias("first_race"),
        F.max("event_date").alias("last_race"),
    )

    # Gaps and islands: races in a streak share the same count of preceding non-scoring races.
    has_points = null_to_zero("points") > 0
    date_ordering = WindowOrdering(
        keys=["driver_id"],
        order=["event_date", *RACE_CAR_KEY],
        slices=[col("event_date"), block_of("season_id", _SEASONS_PER_SLICE)],
        crowded=find_skew_predicate(results_with_id, ["driver_id"]),
    )
    streaks = (
        with_preceding(races, date_ordering, blanks=sum_of((~has_points).cast("int")))
        .groupBy("driver_id", "blanks")
        .agg(count_if(has_points).alias("streak"))
        .groupBy("driver_id")
        .agg(F.max("streak").alias("longest_scoring_streak"))
    )
    return career_totals.join(streaks, "driver_id")
