"""Lap time and podium models, trained on earlier years and applied to later ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    when,
)

from lapwise.analytics.conditions import join_laps_with_weather
from lapwise.functions.numbers import clamp, positive_or_null
from lapwise.functions.racing import WET_COMPOUNDS, is_clean_lap, is_podium
from lapwise.keys import RACE, RACE_CAR_KEY, RACE_CAR_LAP_KEY, SEASON_KEY, SessionKind
from lapwise.models.linear import BINOMIAL, GAUSSIAN, fit_linear
from lapwise.models.tyre_features import is_compound, tyre_features
from lapwise.operators.joins import join_group
from lapwise.operators.picks import drop_null_rows
from lapwise.plans.results import deduplicate_results
from lapwise.plans.schedule import attach_event
from lapwise.storage import materialize

# Range of a clean race lap time as a multiple of the qualifying time. Labels are clamped to it so
# that outliers such as spins cannot distort the fit, and predictions so that they stay plausible.
PACE_RANGE = (0.9, 1.3)
PRIOR_PACE = 1.04
PRIOR_PODIUM_RATE = 0.15


def _lap_features() -> dict[str, Column]:
    rain = col("rainfall")
    return {
        **tyre_features(),
        **{f"rain_on_{name}": is_compound(name) & rain for name in WET_COMPOUNDS},
        "rain": rain,
        "track_temp": col("track_temp"),
        "field_pace": col("field_q1_ms") / col("q1_ms"),
        "q2_pace": positive_or_null(col("q2_ms")) / col("q1_ms"),
        "q3_pace": positive_or_null(col("q3_ms")) / col("q1_ms"),
    }


def predict_lap_times(
    laps: DataFrame,
    results: DataFrame,
    weather: DataFrame,
    schedule: DataFrame,
    last_training_year: int,
) -> DataFrame:
    """Return `predicted_ms` for each clean lap after `last_training_year` by a car with a Q1 time.

    The label is the lap time divided by the car's Q1 time, which normalises for circuit and car.
    The remaining variation is attributed to tyres, fuel and weather.
    """
    clean_laps = laps.where(is_clean_lap(col("is_accurate"), col("lap_time_ms")))
    qualifying = deduplicate_results(
        results.where(col("q1_ms") > 0),
        [SessionKind.QUALIFYING],
        "q1_ms",
        "q2_ms",
        "q3_ms",
    )
    field_averages = qualifying.groupBy(*RACE).agg(avg("q1_ms").alias("field_q1_ms"))
    cars = join_group(
        qualifying, attach_event(field_averages, schedule, "season_year"), RACE
    )
    examples = join_laps_with_weather(
        clean_laps, weather, "lap_time_ms", "compound", "tyre_life"
    )
    examples = materialize(examples.join(cars, list(RACE_CAR_KEY)), "lap-examples")

    features = _lap_features()
    is_training = col("season_year") <= last_training_year
    pace = clamp(col("lap_time_ms") / col("q1_ms"), *PACE_RANGE)
    model = fit_linear(
        examples.where(is_training),
        features,
        pace,
        GAUSSIAN,
        penalty=1e-6,
        prior=PRIOR_PACE,
    )
    predicted = col("q1_ms") * clamp(model.predict(features), *PACE_RANGE)
    return examples.where(~is_training).select(
        *RACE_CAR_LAP_KEY, "lap_time_ms", predicted.alias("predicted_ms")
    )


def _build_pre_race_entries(results: DataFrame) -> DataFrame:
    """Return each classified race entry with its `podium` label and pre-race features."""
    starters = deduplicate_results(
        results, [SessionKind.RACE], "position_no", "grid_position"
    )
    qualifying = deduplicate_results(
        results, [SessionKind.QUALIFYING], "position_no"
    ).select(*RACE_CAR_KEY, col("position_no").alias("qualified"))
    # Open-entry races start in groups, so the last grid slot is more useful than the entry count.
    grid_sizes = starters.groupBy(*RACE).agg(F.max("grid_position").alias("last_slot"))
    prior_rounds = Window.partitionBy(*SEASON_KEY, "driver_number").orderBy("round_no")
    prior_rounds = prior_rounds.rowsBetween(Window.unboundedPreceding, -1)
    podium = is_podium(col("position_no"))
    entries = drop_null_rows(starters, "position_no").select(
        *RACE_CAR_KEY,
        "grid_position",
        podium.alias("podium"),
        count("*").over(prior_rounds).alias("earlier_races"),
        count_if(podium).over(prior_rounds).alias("earlier_podiums"),
        avg(positive_or_null(col("grid_position")))
        .over(prior_rounds)
        .alias("usual_slot"),
    )
    return join_group(
        entries.join(qualifying, list(RACE_CAR_KEY), "left"), grid_sizes, RACE
    )


def _podium_features() -> dict[str, Column]:
    grid = col("grid_position")
    last_slot = positive_or_null(col("last_slot"))
    slot = coalesce(
        when(grid == 0, last_slot + 1.0), positive_or_null(grid), col("qualified")
    )
    base_rate = least(3 / last_slot, lit(1.0))
    return {
        "slot": log(slot),
        "starts_on_podium": is_podium(slot),
        "qualified": log(coalesce("qualified", slot)),
        "field": log(last_slot),
        "usual_slot": log(coalesce("usual_slot", slot)),
        "podium_rate": (col("earlier_podiums") + 2 * base_rate)
        / (col("earlier_races") + 2),
    }


def predict_podiums(
    results: DataFrame, schedule: DataFrame, last_training_year: int
) -> DataFrame:
    """Predict the podium `probability` of each classified race entry after `last_training_year`.

    Uses logistic regression on grid position, qualifying and the season's earlier rounds.
    """
    examples = materialize(
        attach_event(_build_pre_race_entries(results), schedule, "season_year"),
        "podium-examples",
    )
    features = _podium_features()
    is_training = col("season_year") <= last_training_year
    model = fit_linear(
        examples.where(is_training),
        features,
        col("podium"),
        BINOMIAL,
        penalty=0.01,
        prior=PRIOR_PODIUM_RATE,
    )
    return examples.where(~is_training).select(
        *RACE_CAR_KEY, "podium", model.predict(features).alias("probability")
    )
