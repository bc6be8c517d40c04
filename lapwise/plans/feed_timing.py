"""Lap, stint and pit tables from the raw timing feed.

Driver codes, stints and pit stops are aggregated to one row per car and session before being
joined to the laps. This avoids join fan-out and shuffles the laps only once, by car, which
distributes even the largest session evenly. Laps already bucketed by car need no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    desc,
    expr,
    first,
    get,
    isnull,
    lit,
    max_by,
    nvl2,
    struct,
    try_element_at,
    zeroifnull,
)

from lapwise.functions.racing import (
    is_fresh_tyre,
    is_fully_timed,
    stint_length,
    tyre_life,
)
from lapwise.functions.times import elapsed_seconds, parse_utc
from lapwise.keys import (
    CAR_KEY_COLUMN,
    SESSION_KEY,
    SESSION_CAR_KEY,
    SESSION_CAR_LAP_KEY,
)
from lapwise.operators.crowding import colocate
from lapwise.operators.joins import join_group
from lapwise.operators.picks import drop_null_rows, first_per_key, latest_per_key
from lapwise.operators.unions import union_all, union_labelled
from lapwise.plans import timing_columns
from lapwise.plans.feed_calendar import attach_race
from lapwise.sources.schemas import FEED_DURATION_COLUMNS

SECONDS_COLUMNS = {
    "lap_duration": "lap_time_seconds",
    "duration_sector_1": "sector1_seconds",
    "duration_sector_2": "sector2_seconds",
    "duration_sector_3": "sector3_seconds",
}

_STINT_COLUMNS = (
    "row_id",
    "lap_start",
    "lap_end",
    "stint_number",
    "compound",
    "tyre_age_at_start",
)


def drop_null_lap_keys(df: DataFrame) -> DataFrame:
    """Drop lap or pit stop rows with a null `driver_number` or `lap_number`."""
    return drop_null_rows(df, "driver_number", "lap_number")


def latest_per_lap(df: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest `value_columns` per car and lap, even if a correction sets them to null."""
    return latest_per_key(drop_null_lap_keys(df), SESSION_CAR_LAP_KEY, value_columns)


def _filter_with_driver_code(drivers: DataFrame) -> DataFrame:
    return drop_null_rows(drivers, "driver_number").where(col("name_acronym") != "")


def driver_directory(drivers: DataFrame) -> DataFrame:
    """Return the latest non-empty driver code per car and session."""
    latest_code = max_by("name_acronym", "row_id").alias("driver")
    return _filter_with_driver_code(drivers).groupBy(*SESSION_CAR_KEY).agg(latest_code)


def attach_driver_code(facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Left join the `driver` code, which is null for cars not listed in the session."""
    return join_group(facts, driver_directory(drivers), SESSION_CAR_KEY, "left")


def _detail_list_sql(kind: str, value_sql: str) -> str:
    """Build SQL that filters the `details` array by `kind` and maps each `d` to `value_sql`."""
    return f"transform(filter(details, d -> d.kind = '{kind}'), d -> {value_sql})"


def car_details(
    stints: DataFrame,
    drivers: DataFrame | None = None,
    pits: DataFrame | None = None,
    in_one_shuffle: bool = False,
) -> DataFrame:
    """Collect `stints` and, if provided, the `driver` code and `stops` per car and session.

    Stints are in ingestion order. Rows are deduplicated first to keep the arrays small, retaining
    the first stint per lap range, the latest driver code and the latest stop per lap. With
    `in_one_shuffle`, deduplication and aggregation share a shuffle. This is faster for large
    feeds, but needs an extra pass to check for skew by car.
    """
    # A stint with a null driver_number must not match any lap, but can still indicate that its
    # session reports tyre ages.
    null_car_overrides = {
        "driver_number": zeroifnull("driver_number"),
        "lap_start": nvl2("driver_number", "lap_start", lit(None)),
    }
    dfs_by_kind = {
        "stint": stints.withColumns(null_car_overrides).select(
            *SESSION_CAR_KEY, *_STINT_COLUMNS
        )
    }
    stint_sql = f"struct({', '.join(f'd.{name} AS {name}' for name in _STINT_COLUMNS)})"
    select_exprs = [f"sort_array({_detail_list_sql('stint', stint_sql)}) AS stints"]
    if drivers is not None:
        dfs_by_kind["code"] = _filter_with_driver_code(drivers).select(
            *SESSION_CAR_KEY, "row_id", "name_acronym"
        )
        select_exprs.append(
            f"get({_detail_list_sql('code', 'd.name_acronym')}, 0) AS driver"
        )
    if pits is not None:
        stop_times = struct(
            parse_utc(col("pit_date")).alias("entered"), "lane_duration"
        )
        dfs_by_kind["stop"] = drop_null_lap_keys(pits).select(
            *SESSION_CAR_LAP_KEY, "row_id", stop_times.alias("times")
        )
        stop_entries_sql = _detail_list_sql(
            "stop", "struct(bigint(d.lap_number), d.times)"
        )
        select_exprs.append(f"map_from_entries({stop_entries_sql}) AS stops")

    unioned_df = drop_null_rows(union_labelled(dfs_by_kind, "kind"), *SESSION_KEY)
    if in_one_shuffle:
        unioned_df = colocate(unioned_df, SESSION_CAR_KEY)
    lap_columns = [name for name in unioned_df.columns if name.startswith("lap_")]
    dedup_key = [*SESSION_CAR_KEY, "kind", *lap_columns, isnull("tyre_age_at_start")]
    dedup_order = expr("CASE kind WHEN 'stint' THEN row_id END"), desc("row_id")
    details_agg = collect_list(
        struct(*unioned_df.drop(*SESSION_CAR_KEY).columns)
    ).alias("details")
    per_car_df = (
        first_per_key(unioned_df, dedup_key, *dedup_order)
        .groupBy(*SESSION_CAR_KEY)
        .agg(details_agg)
    )
    return per_car_df.selectExpr(*SESSION_CAR_KEY, *select_exprs)


def _with_tyre_age_flag(df: DataFrame, details: DataFrame) -> DataFrame:
    """Add `has_ages`, indicating whether any stint in the row's session has a tyre age."""
    has_tyre_age = expr("exists(stints, s -> s.tyre_age_at_start IS NOT NULL)")
    session_flags = details.groupBy(*SESSION_KEY).agg(
        bool_or(has_tyre_age).alias("has_ages")
    )
    return join_group(df, session_flags, SESSION_KEY, "left")


def _with_stint(facts: DataFrame) -> DataFrame:
    """Add the stint containing `lap_number` as `covering`, plus its `stint` number and `compound`.

    If stints overlap, the one ingested first takes precedence.
    """
    matching_stints = expr(
        "filter(stints, s -> s.lap_start <= lap_number AND lap_number <= s.lap_end)"
    )
    return facts.withColumn("covering", get(matching_stints, 0)).withColumns(
        {"stint": col("covering.stint_number"), "compound": col("covering.compound")}
    )


def cars_with_laps(laps: DataFrame) -> DataFrame:
    """Return the distinct session and car keys in `laps`, including null car numbers."""
    return laps.select(
        *SESSION_CAR_KEY, *{CAR_KEY_COLUMN}.intersection(laps.columns)
    ).distinct()


def best_lap_per_car(laps: DataFrame) -> DataFrame:
    """Return the fastest lap per car in `cars_with_laps`, or the first ingested if none is timed."""
    lap_times = laps.select(
        *cars_with_laps(laps).columns, "row_id", "lap_number", "lap_duration"
    )
    return first_per_key(
        lap_times, SESSION_CAR_KEY, asc_nulls_last("lap_duration"), "row_id"
    )


def _join_cars(laps: DataFrame, cars: DataFrame) -> DataFrame:
    if CAR_KEY_COLUMN in laps.columns:
        return laps.join(cars.drop(*SESSION_CAR_KEY), CAR_KEY_COLUMN)
    return join_group(laps, cars, SESSION_CAR_KEY)


def enrich_laps(
    laps: DataFrame,
    cars: DataFrame,
    details: DataFrame,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Enrich the laps of `cars` with `driver`, tyre and pit stop columns.

    `stop` is the pit stop at the end of the lap and `previous_stop` is the one on the lap before.
    Each has an `entered` timestamp and a `lane_duration`. Stops are looked up by lap number, so a
    missing out-lap does not shift its pit exit to a later lap. If `calendar` is provided, laps
    are filtered to its races and the race columns are added.
    """
    cars = cars.join(details, list(SESSION_CAR_KEY), "left")
    if calendar is None:
        cars = _with_tyre_age_flag(cars, details)
    else:
        cars = attach_race(cars, _with_tyre_age_flag(calendar, details))
    return _with_tyres_and_stops(_join_cars(laps, cars))


def enrich_laps_by_session(
    laps: DataFrame,
    details: DataFrame,
    repartition_by_session: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the tyre and pit stop columns of `enrich_laps`, reusing a required shuffle by session.

    Car details are unioned with the laps before `repartition_by_session`, avoiding a separate
    shuffle by car. `fresh_tyre` is omitted because it depends on the other cars in the session.
    """
    car_lookup = details.select(
        *SESSION_CAR_KEY, struct("stints", "stops").alias("_car")
    )
    unioned_df = repartition_by_session(union_all([laps, car_lookup]))
    car_struct = first("_car", ignorenulls=True).over(
        Window.partitionBy(*SESSION_CAR_KEY)
    )
    matched_df = unioned_df.withColumn("_own", car_struct).where(col("_car").isNull())
    matched_df = matched_df.select(
        *laps.columns, "_own.*", lit(None).cast("boolean").alias("has_ages")
    )
    return _with_tyres_and_stops(matched_df).drop("fresh_tyre")


def _with_tyres_and_stops(laps: DataFrame) -> DataFrame:
    """Derive each lap's tyre and pit stop columns from its car's `stints` and `stops`."""
    lap_number = col("lap_number").cast("bigint")
    stint = col("covering")
    derived_columns = {
        "stop": try_element_at("stops", lap_number),
        "previous_stop": try_element_at("stops", lap_number - 1),
        "tyre_life": tyre_life(stint.tyre_age_at_start, lap_number, stint.lap_start),
        "fresh_tyre": is_fresh_tyre(
            stint.isNotNull(), stint.tyre_age_at_start, col("has_ages")
        ),
    }
    return (
        _with_stint(laps)
        .withColumns(derived_columns)
        .drop("stints", "stops", "has_ages", "covering")
    )


def lap_table_columns(enriched_race_laps: DataFrame, *extra_columns: str) -> DataFrame:
    """Project enriched laps to the lap table schema. Requires `driver` and the race columns."""
    start_time = col("start_time")
    previous_stop = col("previous_stop")
    derived_columns = {
        "is_accurate": is_fully_timed(*map(col, FEED_DURATION_COLUMNS)),
        "pit_in_seconds": elapsed_seconds(col("stop.entered"), start_time),
        "pit_out_seconds": elapsed_seconds(previous_stop.entered, start_time)
        + previous_stop.lane_duration,
    }
    return (
        enriched_race_laps.withColumns(derived_columns)
        .withColumnsRenamed(SECONDS_COLUMNS)
        .select("row_id", *timing_columns.LAP_COLUMNS, *extra_columns)
    )


def lap_table(
    laps: DataFrame,
    details: DataFrame,
    calendar: DataFrame,
    best_laps: DataFrame | None = None,
) -> DataFrame:
    """Return one row per lap record for the races in `calendar`, including re-sent laps.

    Passing `best_laps` for all cars avoids a second scan of `laps` to find the distinct cars.
    """
    cars = cars_with_laps(laps if best_laps is None else best_laps)
    return lap_table_columns(enrich_laps(laps, cars, details, calendar))


def tyre_strategy(
    stints: DataFrame, drivers: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return all stint records for the races in `calendar`, including empty or overlapping ones."""
    column_renames = {
        "stint_number": "stint",
        "lap_start": "stint_start_lap",
        "lap_end": "stint_end_lap",
    }
    return (
        attach_driver_code(attach_race(stints, calendar), drivers)
        .withColumn("total_laps", stint_length(col("lap_start"), col("lap_end")))
        .withColumnsRenamed(column_renames)
        .select("row_id", *timing_columns.STINT_COLUMNS)
    )


def pit_stops(pits: DataFrame, details: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return all pit stop records for the races in `calendar`, with the in-lap's tyres."""
    stops = join_group(attach_race(pits, calendar), details, SESSION_CAR_KEY, "left")
    pit_in_seconds = elapsed_seconds(parse_utc(col("pit_date")), col("start_time"))
    return (
        _with_stint(stops)
        .withColumn("pit_in_seconds", pit_in_seconds)
        .withColumn("pit_out_seconds", col("pit_in_seconds") + col("lane_duration"))
        .select("row_id", *timing_columns.PIT_STOP_COLUMNS)
    )


def fastest_laps(laps: DataFrame, details: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the fastest lap per race and driver code, breaking ties by ingestion order.

    Each car's fastest lap is selected before any join, so only one lap per car is joined.
    """
    sort_columns = ("lap_duration", "row_id")
    fastest_per_car = first_per_key(
        drop_null_rows(laps, "driver_number", "lap_duration"),
        SESSION_CAR_KEY,
        *sort_columns,
    )
    laps_with_driver = drop_null_rows(
        fastest_per_car.join(details, list(SESSION_CAR_KEY)), "driver"
    )
    fastest_per_driver = first_per_key(
        laps_with_driver, [*SESSION_KEY, "driver"], *sort_columns
    )
    return (
        _with_stint(attach_race(fastest_per_driver, calendar))
        .withColumnsRenamed(SECONDS_COLUMNS)
        .select(*timing_columns.FASTEST_LAP_COLUMNS)
    )
