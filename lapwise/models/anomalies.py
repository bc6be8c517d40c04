"""Finding the laps that point to a driver error, car trouble or a timing fault.

A normal lap is learned in three layers, each from what the one before leaves unexplained:

1. The median time on that lap of the cars on the same kind of tyre, wet or dry. This absorbs
   safety cars, rain and fuel burn.
2. A regression on compound and tyre age, fitted over all sessions.
3. The car's own median offset in the session.

A lap's score is its distance from that expectation, in robust standard deviations. Its sectors are
scored as well, because a short moment stands out of one sector and drowns in the whole lap.

All but the regression stays within a session. So a session's laps are shuffled to one task and
measured there by windows. Only the laps of a crowded session are grouped and joined across tasks.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    lower,
    median,
    percentile_approx,
    struct,
    translate,
    trim,
    try_divide,
    upper,
    when,
)

from lapwise.functions.numbers import clamp, null_to_zero, positive_or_null
from lapwise.functions.racing import WET_COMPOUNDS
from lapwise.keys import SESSION_KEY, SESSION_CAR_KEY, SESSION_CAR_LAP_KEY
from lapwise.models.linear import GAUSSIAN, LinearModel, fit_linear
from lapwise.models.tyre_features import tyre_features
from lapwise.operators.crowding import find_skew_predicate, repartition_by_keys
from lapwise.operators.joins import join_group
from lapwise.operators.picks import latest_per_key
from lapwise.plans.feed_timing import (
    car_details,
    cars_with_laps,
    latest_per_lap,
    enrich_laps,
    enrich_laps_by_session,
    drop_null_lap_keys,
)
from lapwise.quality.validation import sectors_disagree
from lapwise.sources.schemas import FEED_DURATION_COLUMNS, FEED_SECTOR_COLUMNS
from lapwise.storage import Materializer, materialize, scratch_tables

# Scores from this one up are anomalies.
THRESHOLD = 6.0

_PEER_KEY = (*SESSION_KEY, "lap_number", "on_wets")
# Standing starts and wet laps scatter more than the rest, so each has a spread of its own.
_COMPARABLE_LAP_KEY = (*SESSION_KEY, "is_first_lap", "on_wets")
# It takes this many timed cars to set a pace.
_MIN_PEERS = 3
# Laps further than this from the field's pace, as a log ratio, teach the regression nothing.
_MAX_TYPICAL_GAP = 0.05
# No session is taken to be steadier than this, as a log ratio.
_MIN_SPREAD = 0.003
_MAD_TO_STDDEV = 1.4826
# A loss is a single moment if one sector holds this share of it.
_SINGLE_SECTOR_SHARE = 0.6
# A car has finished if it covers this share of the leading cars' laps.
_FINISH_DISTANCE_FRACTION = 0.9
# A session is a race to the flag if this share of its cars finish. In others, cars stop at will.
_FINISHING_CAR_FRACTION = 2 / 3

# The same for every version of a lap.
_CONTEXT_COLUMNS = ("stint", "compound", "tyre_life", "stopped")
_SECTOR_GAP_COLUMNS = tuple(f"{name}_gap" for name in FEED_SECTOR_COLUMNS)

# Aggregates by name, for each set of keys that laps are grouped by.
_GroupAggregates = Mapping[tuple[str, ...], Mapping[str, Column]]


def _add_stats_via_windows(laps: DataFrame, measures: _GroupAggregates) -> DataFrame:
    """Give each lap the measures of its groups, whose sessions lie in one task each."""
    for keys, values in measures.items():
        group = Window.partitionBy(*keys)
        laps = laps.withColumns(
            {name: value.over(group) for name, value in values.items()}
        )
    return laps


def _aggregate_by(
    laps: DataFrame, keys: tuple[str, ...], values: Mapping[str, Column]
) -> DataFrame:
    return laps.groupBy(*keys).agg(
        *(value.alias(name) for name, value in values.items())
    )


def _add_stats_via_joins(laps: DataFrame, measures: _GroupAggregates) -> DataFrame:
    """Give each lap the measures of its groups, which may be of any size."""
    measured = laps
    for keys, values in measures.items():
        # Once stored, the groups are known to be few before any lap is shuffled to meet them.
        groups = materialize(_aggregate_by(laps, keys, values), "lap-groups")
        measured = join_group(measured, groups, keys)
    return measured


def _lag_and_lead(value: Column) -> tuple[Column, Column]:
    by_lap = Window.partitionBy(*SESSION_CAR_KEY).orderBy("lap_number")
    return lag(value).over(by_lap), lead(value).over(by_lap)


def _with_tyre_and_stop_context(enriched: DataFrame) -> DataFrame:
    """Each version of a lap with its tyres, and whether the car `stopped` on it or just before."""
    stopped = col("stop").isNotNull() | col("previous_stop").isNotNull()
    columns = (
        "row_id",
        *SESSION_CAR_LAP_KEY,
        *FEED_DURATION_COLUMNS,
        *_CONTEXT_COLUMNS,
    )
    return enriched.withColumn("stopped", stopped).select(*columns)


def _current_laps_with_flags(versions: DataFrame) -> DataFrame:
    """Each current lap with its tyres, and whether it `pitted`, is `mistimed` or is `racing`."""
    laps = latest_per_key(
        versions, [*SESSION_CAR_LAP_KEY, *_CONTEXT_COLUMNS], FEED_DURATION_COLUMNS
    )
    # The feed misses stops, so a change of stint counts as one too.
    before, after = _lag_and_lead(col("stint"))
    changed_tyres = (before != col("stint")) | (after != col("stint"))
    flagged = laps.select(
        "row_id",
        *SESSION_CAR_LAP_KEY,
        *FEED_DURATION_COLUMNS,
        "compound",
        "tyre_life",
        upper("compound").isin(*WET_COMPOUNDS).alias("on_wets"),
        (col("stopped") | changed_tyres).eqNullSafe(True).alias("pitted"),
        ((col("lap_duration") <= 0) | sectors_disagree())
        .eqNullSafe(True)
        .alias("mistimed"),
    )
    return flagged.withColumn("racing", ~col("pitted") & ~col("mistimed"))


def _peer_pace_aggregates() -> dict[str, Column]:
    """The timed `cars` among peers and their `pace`, from a sketch of bounded size."""
    seconds = when(col("racing"), col("lap_duration"))
    return {"cars": F.count(seconds), "pace": percentile_approx(seconds, 0.5)}


def _field_pace_seconds(pace_once: Column) -> Column:
    """The pace of a lap's peers. `pace_once` has a value in only one row for each set of them.

    Too few peers take the pace of the largest set on their lap, or else that of the session.
    """
    settled = when(col("cars") >= _MIN_PEERS, struct("cars", "pace"))
    of_lap = F.max(settled).over(Window.partitionBy(*SESSION_KEY, "lap_number"))
    of_session = median(pace_once).over(Window.partitionBy(*SESSION_KEY))
    return coalesce(settled.pace, of_lap.pace, of_session).alias("field_seconds")


def _add_pace_via_windows(laps: DataFrame) -> DataFrame:
    timed = _add_stats_via_windows(
        laps,
        {_PEER_KEY: {**_peer_pace_aggregates(), "first_car": F.min("driver_number")}},
    )
    pace_once = when(col("driver_number") == col("first_car"), col("pace"))
    return timed.select(*laps.columns, _field_pace_seconds(pace_once))


def _add_pace_via_joins(laps: DataFrame, keep: Materializer) -> DataFrame:
    peers = _aggregate_by(laps, _PEER_KEY, _peer_pace_aggregates()).select(
        *_PEER_KEY, _field_pace_seconds(col("pace"))
    )
    return join_group(laps, keep(peers), _PEER_KEY)


def _gap_to_field() -> Column:
    return log(positive_or_null(col("lap_duration")) / col("field_seconds"))


def _fit_tyre_model(laps: DataFrame) -> LinearModel:
    usual = laps.where(col("racing") & (F.abs(_gap_to_field()) < _MAX_TYPICAL_GAP))
    return fit_linear(
        usual, tyre_features(), _gap_to_field(), GAUSSIAN, penalty=1e-6, prior=0.0
    )


def _compute_residuals(laps: DataFrame, tyres: LinearModel) -> DataFrame:
    """Each lap's `expected_seconds` and log `residual`, and where its time was lost."""
    racing = col("racing")
    seconds = positive_or_null(col("lap_duration"))
    gap, features = _gap_to_field(), tyre_features()

    def car_median(value: Column) -> Column:
        return median(when(racing, value)).over(Window.partitionBy(*SESSION_CAR_KEY))

    tyre_gap = col("tyre_gap")
    expected = col("expected_seconds")
    offset = null_to_zero(car_median(gap - tyre_gap))
    residual = log(seconds / expected)
    due = {
        name: expected * car_median(col(name) / seconds) for name in FEED_SECTOR_COLUMNS
    }
    losses = {name: col(name) - due[name] for name in FEED_SECTOR_COLUMNS}
    lost = seconds - expected
    # A safety car shifts time between sectors, so a sector's loss counts only as far as the lap's.
    moments = [
        when((loss > 0) & (lost > 0), try_divide(least(loss, lost), due[name]))
        for name, loss in losses.items()
    ]
    _, next_lap = _lag_and_lead(col("lap_number"))
    return (
        laps.withColumn(
            "tyre_gap",
            clamp(tyres.predict(features), -_MAX_TYPICAL_GAP, _MAX_TYPICAL_GAP),
        )
        .withColumn("expected_seconds", col("field_seconds") * exp(tyre_gap + offset))
        .select(
            "row_id",
            *SESSION_CAR_LAP_KEY,
            "lap_duration",
            "expected_seconds",
            "pitted",
            "mistimed",
            "racing",
            "on_wets",
            (col("lap_number") == 1).alias("is_first_lap"),
            next_lap.isNull().alias("is_last_lap"),
            residual.alias("residual"),
            greatest(*_lag_and_lead(when(racing, residual))).alias(
                "neighbour_residual"
            ),
            (greatest(*losses.values()) < _SINGLE_SECTOR_SHARE * lost).alias(
                "slow_all_round"
            ),
            *(
                try_divide(loss, due[name]).alias(f"{name}_gap")
                for name, loss in losses.items()
            ),
            greatest(*moments).alias("worst_moment"),
        )
    )


def _dispersion_aggregates() -> dict[str, Column]:
    """The number of `racing_laps`, and the usual size of each of their gaps."""
    sizes = {
        gap: when(col("racing"), F.abs(gap))
        for gap in ("residual", *_SECTOR_GAP_COLUMNS)
    }
    usual = {
        f"usual_{gap}": percentile_approx(size, 0.5) for gap, size in sizes.items()
    }
    return {"racing_laps": count_if("racing"), **usual}


def _max_spread(*gaps: str) -> Column:
    """How much like laps scatter in the least steady of some gaps."""
    deviations = (_MAD_TO_STDDEV * col(f"usual_{gap}") for gap in gaps)
    return when(col("racing_laps") > 0, greatest(*deviations, lit(_MIN_SPREAD)))


def _race_distance_aggregates() -> dict[str, Column]:
    """The laps `reached` by most cars and by the leading ones."""
    last_lap = when(col("is_last_lap"), col("lap_number"))
    return {"reached": percentile_approx(last_lap, [1 - _FINISHING_CAR_FRACTION, 0.9])}


def _min_laps_to_finish() -> Column:
    """The laps that it takes to finish, in a session that is a race to the flag."""
    by_most = col("reached")[0]
    to_finish = col("reached")[1] * _FINISH_DISTANCE_FRACTION
    return when(by_most >= to_finish, to_finish)


def _score_laps(
    laps: DataFrame, measure: Callable[[DataFrame, _GroupAggregates], DataFrame]
) -> DataFrame:
    """Each lap's `score` and `cause`, from its residuals and those of its session."""
    norms = {
        "spread": _max_spread("residual"),
        "sector_spread": _max_spread(*_SECTOR_GAP_COLUMNS),
        "finishing_laps": _min_laps_to_finish(),
    }
    residual = col("residual")
    spread = col("spread")
    signed = when(col("pitted") & (residual > 0), 0.0).otherwise(residual / spread)
    in_one_sector = col("racing") & ~col("slow_all_round")
    moment = when(in_one_sector, col("worst_moment") / col("sector_spread"))
    lasts = col("neighbour_residual") / spread >= THRESHOLD
    retires = col("is_last_lap") & (col("lap_number") < col("finishing_laps"))
    cause = (
        when(col("mistimed") | (signed <= -THRESHOLD), "timing_fault")
        .when(
            retires | ((signed >= THRESHOLD) & (lasts | col("slow_all_round"))),
            "car_trouble",
        )
        .when(greatest(signed, moment) >= THRESHOLD, "driver_error")
    )
    score = greatest(F.abs(signed), moment, when(col("mistimed") | retires, THRESHOLD))
    measured = measure(
        laps,
        {
            _COMPARABLE_LAP_KEY: _dispersion_aggregates(),
            SESSION_KEY: _race_distance_aggregates(),
        },
    )
    return measured.withColumns(norms).select(
        "row_id",
        *SESSION_CAR_LAP_KEY,
        "lap_duration",
        "expected_seconds",
        col("pitted").alias("is_pit_lap"),
        score.alias("score"),
        cause.alias("cause"),
    )


def lap_anomaly_scores(
    feed_laps: DataFrame, stints: DataFrame, pits: DataFrame
) -> DataFrame:
    """Score the current version of every lap, and name the likely `cause` of those that stand out.

    * `timing_fault`: the time is not positive, its sectors disagree, or it is implausibly fast.
    * `car_trouble`: it is slow and so is a lap next to it, or it is slow all the way round, or the
      car retires from a race on it.
    * `driver_error`: it alone is slow, and the time went in one sector.

    Laps through the pits may be as slow as they like. A lap without a time has no score, unless
    the car retires on it.
    """
    crowded = find_skew_predicate(feed_laps, SESSION_KEY)
    count = feed_laps.count()

    def by_session(laps: DataFrame) -> DataFrame:
        return repartition_by_keys(
            laps if crowded is None else laps.where(~crowded), SESSION_KEY, count
        )

    versions = drop_null_lap_keys(feed_laps)
    with scratch_tables(feed_laps.sparkSession, "anomalies") as keep:
        details = keep(car_details(stints, pits=pits, in_one_shuffle=True))
        enriched = enrich_laps_by_session(versions, details, by_session)
        paced = _add_pace_via_windows(
            _current_laps_with_flags(_with_tyre_and_stop_context(enriched))
        )
        if crowded is not None:
            crowds = versions.where(crowded)
            enriched = enrich_laps(
                crowds, cars_with_laps(crowds), details.where(crowded)
            )
            crowds = keep(
                _current_laps_with_flags(_with_tyre_and_stop_context(enriched))
            )
            paced = paced.unionByName(_add_pace_via_joins(crowds, keep))
        paced = materialize(paced, "paced-laps")

    tyres = _fit_tyre_model(paced)
    scores = _score_laps(
        _compute_residuals(by_session(paced), tyres), _add_stats_via_windows
    )
    if crowded is None:
        return scores
    crowds = materialize(
        _compute_residuals(paced.where(crowded), tyres), "lap-residuals"
    )
    return scores.unionByName(_score_laps(crowds, _add_stats_via_joins))


def recall_by_cause(scored: DataFrame, reports: DataFrame) -> DataFrame:
    """Hold `lap_anomaly_scores` against the officials' log, which the scores have not seen.

    A lap's last report counts. Laps without one are `unreported`, which does not make them normal,
    so their `flagged_share` is only an upper bound on false alarms.
    """
    cause = coalesce(translate(lower(trim("cause")), " ", "_"), lit("unstated"))
    reported = latest_per_lap(
        reports.withColumn("reported_cause", cause), "reported_cause"
    )
    return (
        scored.join(reported.drop("row_id"), list(SESSION_CAR_LAP_KEY), "left")
        .fillna({"reported_cause": "unreported"})
        .groupBy("reported_cause")
        .agg(
            F.count("*").alias("laps"),
            F.count("cause").alias("flagged"),
            count_if(col("cause") == col("reported_cause")).alias("same_cause"),
        )
        .withColumn("flagged_share", col("flagged") / col("laps"))
    )
