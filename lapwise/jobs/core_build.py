"""Build and publish the fourteen reporting tables from the results source."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from lapwise import storage
from lapwise.keys import RACE, SEASON_KEY
from lapwise.layouts import reporting
from lapwise.layouts.forms import Layout
from lapwise.operators.joins import join_group
from lapwise.operators.unions import retain_held_groups
from lapwise.plans import core_timing, results, schedule, standings
from lapwise.plans.combined import CORE_SOURCE
from lapwise.quality.completeness import load_report
from lapwise.session import JOB_ERRORS, error_summary, run_concurrently
from lapwise.sinks.folders import publish_csv
from lapwise.sources.deliveries import Deliveries, is_read_failure
from lapwise.sources.published import feed_seasons, read_published
from lapwise.sources.schemas import RESULTS_TABLES
from lapwise.sources.tables import filter_seasons, create_literal_df, table_path

log = logging.getLogger(__name__)

LOAD_REPORT_PATH = "_reports/load_report"
PROBLEMS_REPORT_PATH = "_reports/problems"


class BuildFailed(RuntimeError):
    """Raised when tables cannot be written for a reason other than a missing or corrupt source."""


@dataclass
class CoreBuildResult:
    """The outcome of a core build.

    Attributes:
        seasons: The seasons included in the build, or `None` for all.
        written: The number of rows written per table.
        problems: Error messages by source, file or table, also written to
            `<destination>/_reports/problems`. The races preserved for each unreadable file are
            listed in `<destination>/_reports/damage`.
        failed: The exception for each table that could not be written.
        missing_datasets: The number of result, lap and weather datasets missing for started
            rounds. They are listed in `<destination>/_reports/load_report`.
    """

    seasons: Sequence[int] | None
    written: dict[str, int] = field(default_factory=dict)
    problems: dict[str, str] = field(default_factory=dict)
    failed: dict[str, Exception] = field(default_factory=dict)
    missing_datasets: int = 0

    def report(self, name: str, problem: str) -> None:
        log.error("%s: %s", name, problem)
        self.problems[name] = problem

    def attempt(self, name: str, write_fn: Callable[[], None]) -> None:
        """Run `write_fn` and record its outcome, so that a failure does not stop the other tables."""
        try:
            write_fn()
            self.failed.pop(name, None)
            self.problems.pop(name, None)
        except JOB_ERRORS as error:
            self.report(name, error_summary(error))
            self.failed[name] = error

    def attempt_all(
        self,
        spark: SparkSession,
        write_fn: Callable[[Layout], None],
        layouts: Iterable[Layout],
    ) -> None:
        """Run `attempt` for several tables concurrently."""
        run_concurrently(
            spark,
            lambda layout: self.attempt(layout.name, lambda: write_fn(layout)),
            layouts,
        )


def plan_core_tables(
    sources: Mapping[str, DataFrame], as_of: datetime
) -> dict[Layout, DataFrame]:
    """Build lazy DataFrames for all fourteen tables from the five input tables, given by name."""
    event_schedule = sources["event_schedule"]
    official_standings = sources["standings"]
    session_results = sources["session_results"]
    laps = sources["session_laps"]
    rounds = schedule.started_rounds(event_schedule, as_of)
    race_results = results.race_results(session_results, rounds)
    constructor_standings = standings.constructor_standings_current(official_standings)
    return {
        reporting.LAPS: core_timing.lap_table(laps, rounds),
        reporting.TYRE_STRATEGY: core_timing.tyre_strategy(laps, rounds),
        reporting.PIT_STOPS: core_timing.pit_laps(laps, rounds),
        reporting.FASTEST_LAPS: core_timing.fastest_laps(laps, rounds),
        reporting.WEATHER: core_timing.weather_table(
            sources["session_weather"], rounds
        ),
        reporting.QUALIFYING_RESULTS: results.qualifying_results(
            session_results, rounds
        ),
        reporting.RACE_RESULTS: race_results,
        reporting.DRIVER_POINTS: results.driver_points_per_round(race_results),
        reporting.SEASON_SCHEDULE: schedule.season_schedule(event_schedule),
        reporting.DRIVER_MASTER: standings.driver_master(official_standings),
        reporting.CONSTRUCTOR_MASTER: standings.constructor_master(official_standings),
        reporting.DRIVER_STANDINGS: standings.driver_standings_current(
            official_standings
        ),
        reporting.CONSTRUCTOR_STANDINGS: constructor_standings,
        reporting.CONSTRUCTOR_POINTS: standings.constructor_points_breakdown(
            constructor_standings
        ),
    }


def _write_load_report(
    sources: Mapping[str, DataFrame], as_of: datetime, destination: str
) -> int:
    rounds = schedule.started_rounds(sources["event_schedule"], as_of)
    datasets = (
        sources[name] for name in ("session_results", "session_laps", "session_weather")
    )
    observation = Observation()
    report = load_report(rounds, *datasets).observe(
        observation, count_if("missing").alias("missing")
    )
    report.write.mode("overwrite").parquet(f"{destination}/{LOAD_REPORT_PATH}")
    return observation.get["missing"]


def _get_preserved_keys(layout: Layout, affected_keys: DataFrame) -> DataFrame:
    """Return the race keys (season keys for standings) whose published rows must be preserved."""
    source_table = col("table_name")
    if "round_no" not in layout.columns:
        return (
            affected_keys.where(source_table == "standings")
            .select(*SEASON_KEY)
            .dropna()
        )
    if layout is reporting.SEASON_SCHEDULE:
        affected_keys = affected_keys.where(source_table == "event_schedule")
    return affected_keys.select(*RACE).dropna()


def build_core(
    spark: SparkSession,
    data_dir: str,
    destination: str,
    as_of: datetime,
    seasons: Sequence[int] | None = None,
    before_timing: Callable[[], None] | None = None,
) -> CoreBuildResult:
    """Publish the reporting tables for `seasons` (default: all) at the `as_of` cutoff.

    A table's season partition is overwritten unless the build has no rows for it or the feed has
    already populated it. A failure in one source or file is reported and does not stop the rest.
    Missing sources and unreadable files are treated as empty. If an earlier build read a file that
    is now unreadable, every race in that file is preserved: all tables keep its published rows,
    regardless of any new data, until the file is readable again.

    If `before_timing` is given, the five timing tables are published only after it succeeds.

    Raises:
        BuildFailed: If a table could not be written. Raised after the other tables are done.
    """
    result = CoreBuildResult(seasons)
    for name in RESULTS_TABLES:
        if not storage.exists(spark, table_path(data_dir, name)):
            result.report(name, "the source is missing")
    deliveries = Deliveries(spark, data_dir, destination, CORE_SOURCE, RESULTS_TABLES)
    deliveries.record(deliveries.lost())

    def read_sources() -> dict[str, DataFrame]:
        return {
            name: filter_seasons(df, seasons)
            for name, df in deliveries.tables().items()
        }

    def publish_all(
        layouts: Iterable[Layout], materialize: storage.Materializer
    ) -> None:
        tables = plan_core_tables(read_sources(), as_of)
        affected_keys = materialize(deliveries.lost()) if deliveries.damaged else None

        def publish_table(layout: Layout) -> None:
            df = tables[layout]
            if affected_keys is not None:
                published = read_published(spark, destination, layout, seasons)
                df = materialize(
                    retain_held_groups(
                        _get_preserved_keys(layout, affected_keys), published, df
                    )
                )
            if layout in reporting.TIMING_TABLES:
                df = join_group(
                    df, feed_seasons(spark, destination, layout), SEASON_KEY, "anti"
                )
            result.written[layout.name] = publish_csv(df, layout, destination)

        result.attempt_all(spark, publish_table, layouts)

    def publish_with_retry(layouts: Sequence[Layout]) -> None:
        with storage.scratch_tables(spark, "held-races") as materialize:
            publish_all(layouts, materialize)
            if any(map(is_read_failure, result.failed.values())):
                deliveries.survey(trust_unchanged=False)
                deliveries.record(deliveries.lost())
                publish_all(layouts, materialize)

    def write_load_report() -> None:
        result.missing_datasets = _write_load_report(read_sources(), as_of, destination)

    def write_problems_report() -> None:
        result.problems |= deliveries.problems()
        problems_df = create_literal_df(
            spark, result.problems.items(), "table_name string, problem string"
        )
        problems_df.write.mode("overwrite").parquet(
            f"{destination}/{PROBLEMS_REPORT_PATH}"
        )

    deferred_layouts = reporting.TIMING_TABLES if before_timing else ()
    publish_with_retry(
        [layout for layout in reporting.ALL_TABLES if layout not in deferred_layouts]
    )
    try:
        if before_timing:
            before_timing()
            publish_with_retry(deferred_layouts)
    finally:
        result.attempt(LOAD_REPORT_PATH, write_load_report)
        result.attempt(PROBLEMS_REPORT_PATH, write_problems_report)
    if result.missing_datasets:
        log.warning(
            "Started rounds lack %d datasets; see %s.",
            result.missing_datasets,
            LOAD_REPORT_PATH,
        )
    if result.failed:
        raise BuildFailed(
            f"Could not write {', '.join(sorted(result.failed))}; see {PROBLEMS_REPORT_PATH}."
        )
    return result
