"""Run the jobs, streams and queries, by hand or from a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lapwise import storage
from lapwise.catalog import discover_queries
from lapwise.jobs.core_build import BuildFailed, build_core
from lapwise.jobs.feed_build import NoFinishedRace, build_feed, feeds_from_tables
from lapwise.jobs.flat_export import export_flat_files
from lapwise.jobs.lap_corrections import CorrectedLaps
from lapwise.jobs.mirror import FAILED, mirror_folder
from lapwise.jobs.publication_diff import OverlappingFolders, compare_publications
from lapwise.jobs.reports import MissingInput, publish_flat_reports, publish_reports
from lapwise.jobs.response_ingest import ingest_responses
from lapwise.jobs.season_archive import load_archive, register_archive
from lapwise.jobs.standings_history import StandingsHistory
from lapwise.jobs.weekly import weekly_refresh
from lapwise.plans.combined import season_ids_for_year
from lapwise.quality.validation import audit_responses, validate_laps
from lapwise.session import build_session
from lapwise.sinks.bucketed import BucketedLaps
from lapwise.sinks.database import (
    DEFAULT_CONNECTIONS,
    URL_SETTING,
    Database,
    LoadMismatch,
    UnusableAddress,
)
from lapwise.sources.csv_catalog import query_catalog
from lapwise.sources.flat_files import REJECTED, season_folders
from lapwise.sources.landed_json import feeds_from_payloads
from lapwise.sources.saved_responses import feeds_from_responses
from lapwise.sources.tables import (
    filter_seasons,
    read_table,
    read_table_if_present,
    read_tables,
)
from lapwise.streaming.lap_table import IncrementalLapTable
from lapwise.streaming.points import ChampionshipPoints
from lapwise.streaming.timing import (
    PaceWindows,
    PitLapMatch,
    SessionLeaderboard,
    TrackRuns,
)
from lapwise.streaming.timing_tables import IncrementalTimingTables
from lapwise.streaming.weather import WeatherIngest

log = logging.getLogger(__name__)

# A command returns true if it finished but met problems, which makes the exit status 1.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]

STREAMS = {
    "lap-table": IncrementalLapTable,
    "leaderboard": SessionLeaderboard,
    "pace-windows": PaceWindows,
    "pit-laps": PitLapMatch,
    "track-runs": TrackRuns,
    "points": ChampionshipPoints,
    "weather": WeatherIngest,
}
MERGED_TABLES = {"corrected-laps": CorrectedLaps, "standings-history": StandingsHistory}

# Errors whose message says it all.
_EXPECTED_ERRORS = (
    BuildFailed,
    LoadMismatch,
    MissingInput,
    NoFinishedRace,
    OverlappingFolders,
    UnusableAddress,
)


def _create_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    configured = os.environ.get("DATABASE_URL") or spark.conf.get(URL_SETTING, None)
    properties = dict(setting.partition("=")[::2] for setting in args.database_property)
    if args.jdbc_class:
        properties["driver"] = args.jdbc_class
    return Database(
        spark, args.database_url or configured, properties, args.connections
    )


def _resolve_seasons(
    spark: SparkSession, args: argparse.Namespace, sessions: DataFrame | None = None
) -> list[int] | None:
    """The seasons that `--seasons` and `--year` both allow, or `None` for all."""
    if args.year is None:
        return args.seasons
    if sessions is None:
        sessions = read_table_if_present(spark, args.data, "feed_sessions")
    schedule = read_table_if_present(spark, args.data, "event_schedule")
    chosen = filter_seasons(
        season_ids_for_year(schedule, sessions, args.year), args.seasons
    ).collect()
    if not chosen:
        raise MissingInput(f"There is no such season in {args.year}.")
    return sorted(season for (season,) in chosen)


def _resolve_season_folders(
    spark: SparkSession, args: argparse.Namespace
) -> dict[int, str]:
    return (
        season_folders(spark, args.tables)
        if args.season is None
        else {args.season: args.tables}
    )


def _require_store(spark: SparkSession, args: argparse.Namespace) -> None:
    if not storage.has_entries(spark, args.store):
        raise MissingInput(f"There is no stored table in {args.store}.")


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.show, truncate=False)


def weekly(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the core tables, then the feed tables, then mirror them to the database."""
    database = None if args.no_database else _create_database(spark, args)
    run = weekly_refresh(
        spark, args.data, args.out, database, args.as_of, _resolve_seasons(spark, args)
    )
    return bool(run.problems)


def core(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the fourteen reporting tables from the results source."""
    return bool(
        build_core(
            spark, args.data, args.out, args.as_of, _resolve_seasons(spark, args)
        ).problems
    )


def feed(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the five timing tables from the timing feed."""
    if not args.read_feeds and not args.bucketed_laps:
        seasons = _resolve_seasons(spark, args)
        return bool(
            build_feed(spark, args.data, args.out, args.as_of, seasons).problems
        )
    feeds = (args.read_feeds or feeds_from_tables)(spark, args.data)
    if args.bucketed_laps:
        feeds["feed_laps"] = BucketedLaps(spark, args.bucketed_laps).read()
    seasons = _resolve_seasons(spark, args, feeds["feed_sessions"])
    build_feed(spark, args.data, args.out, args.as_of, seasons, lambda *_: feeds)
    return False


def bucket_laps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery of feed laps to a table that is bucketed by session and car."""
    BucketedLaps(spark, args.out, args.buckets).add(
        read_table(spark, args.data, "feed_laps")
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in newly landed feed files, and publish the timing tables of the seasons they change."""
    tables = IncrementalTimingTables(spark, args.data, args.store)
    sessions = read_table(spark, args.data, "feed_sessions")
    tables.catch_up()
    tables.publish(sessions, args.out, args.as_of, _resolve_seasons(spark, args))


def ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a folder of saved feed responses into one typed table per endpoint."""
    return bool(ingest_responses(spark, args.data, args.out))


def mirror(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace a database table with each CSV table of a folder."""
    loads = mirror_folder(spark, args.tables, _create_database(spark, args))
    return any(load.outcome == FAILED for load in loads)


def reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the five season reports from the published tables."""
    publish_reports(spark, args.tables, args.out)


def flat_reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the five season reports from season folders of flat CSV files."""
    return bool(
        publish_flat_reports(
            spark, _resolve_season_folders(spark, args), args.out
        ).missing
    )


def flat_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the published tables as one ordered <season>/<table>.csv each."""
    if not export_flat_files(spark, args.tables, args.out, args.seasons).files:
        raise MissingInput(f"There are no such published tables in {args.tables}.")


def archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load season folders of flat CSV files into typed tables, and set unusable files aside."""
    files = load_archive(spark, _resolve_season_folders(spark, args), args.out)
    return not files.where(files.outcome == REJECTED).isEmpty()


def archive_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a file of SQL on the typed tables of an archive."""
    _require_store(spark, args)
    register_archive(spark, args.store)
    _save_or_show(spark.sql(args.file.read_text(encoding="utf-8")), args)


def diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the rows that were added and removed between two versions of the published tables."""
    compare_publications(spark, args.old, args.new, args.out)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the feed's laps and responses into accepted and quarantined rows."""
    validate_laps(
        *read_tables(spark, args.data, "feed_laps", "feed_sessions"), args.out
    )
    audit_responses(read_table(spark, args.data, "weather_responses"), args.out)


def merge_laps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a delivery of feed laps to the stored table of corrected laps."""
    CorrectedLaps(spark, args.out).apply(read_table(spark, args.data, "feed_laps"))


def merge_standings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add fetched standings to their stored history."""
    StandingsHistory(spark, args.out).merge(read_table(spark, args.data, "standings"))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a stored table up to date with the files that have landed."""
    STREAMS[args.stream](spark, args.data, args.out).start(
        args.every
    ).awaitTermination()


def publish_laps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish what the lap-table stream has stored as lap_by_lap_data."""
    _require_store(spark, args)
    sessions = filter_seasons(
        read_table(spark, args.data, "feed_sessions"), _resolve_seasons(spark, args)
    )
    meetings = read_table_if_present(spark, args.data, "feed_meetings")
    laps = IncrementalLapTable(spark, args.data, args.store)
    laps.publish(sessions, meetings, args.out, args.as_of)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read out the current rows of a table that a stream or a merge has stored."""
    _require_store(spark, args)
    if args.table in STREAMS:
        stored = STREAMS[args.table](spark, landing_dir="", store_dir=args.store)
    else:
        stored = MERGED_TABLES[args.table](spark, args.store)
    _save_or_show(stored.read(), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query by name on the input tables."""
    function = discover_queries()[args.query]
    takes_cutoff = "as_of" in inspect.signature(function).parameters
    _save_or_show(
        function(spark, args.data, **({"as_of": args.as_of} if takes_cutoff else {})),
        args,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a file of SQL on a folder of CSV tables."""
    text = args.file.read_text(encoding="utf-8")
    _save_or_show(query_catalog(spark, args.tables, text, args.seasons), args)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""

    def feed_format(read_feeds: Callable, description: str) -> dict:
        reader = {"dest": "read_feeds", "const": read_feeds}
        return {
            "action": "store_const",
            **reader,
            "help": f"--data holds {description}",
        }

    options = {
        "--data": {"required": True, "help": "folder of the input tables"},
        "--tables": {"required": True, "help": "folder of CSV tables"},
        "--out": {"required": True, "help": "folder to write to"},
        "--store": {
            "required": True,
            "help": "folder of a stream's or a merge's stored table",
        },
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(timezone.utc),
            "help": "ISO time up to which events count, UTC without an offset (default: now)",
        },
        "--seasons": {"type": int, "nargs": "+", "help": "season ids (default: all)"},
        "--year": {"type": int, "help": "only the seasons of this year"},
        "--season": {
            "type": int,
            "help": "--tables is itself the folder of this season",
        },
        "--database-url": {
            "help": "JDBC address or postgresql:// URI (default: $DATABASE_URL)"
        },
        "--database-property": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
        "--jdbc-class": {
            "help": "class of the JDBC library, if it was given with --jars"
        },
        "--connections": {
            "type": int,
            "default": DEFAULT_CONNECTIONS,
            "help": "how many tasks write to one database table (default: %(default)s)",
        },
        "--payloads": feed_format(
            feeds_from_payloads, "JSON Lines files of raw payloads"
        ),
        "--responses": feed_format(
            feeds_from_responses, "saved responses, one JSON array each"
        ),
        "--no-database": {"action": "store_true", "help": "publish the files only"},
        "--bucketed-laps": {"help": "take the laps from this table of bucket-laps"},
        "--buckets": {
            "type": int,
            "help": "of a new table (default: the shuffle partitions)",
        },
        "--old": {"required": True, "help": "folder of the earlier published tables"},
        "--new": {"required": True, "help": "folder of the later published tables"},
        "--every": {
            "help": "keep running and look for files this often, as in '30 seconds'"
        },
        "--save": {
            "help": "new folder to write the result to as Parquet, instead of showing it"
        },
        "--show": {"type": int, "default": 20, "help": "how many rows to show"},
        "stream": {"choices": STREAMS},
        "table": {"choices": STREAMS | MERGED_TABLES},
        "query": {
            "choices": discover_queries(),
            "metavar": "query",
            "help": "one of %(choices)s",
        },
        "file": {"type": Path},
    }
    database = "--database-url --database-property --jdbc-class --connections"
    period = "--as-of --seasons --year"
    commands: dict[Command, str] = {
        weekly: f"--data --out {period} {database} --no-database",
        core: f"--data --out {period}",
        feed: f"--data --out {period} --payloads --responses --bucketed-laps",
        bucket_laps: "--data --out --buckets",
        refresh: f"--data --store --out {period}",
        ingest: "--data --out",
        mirror: f"--tables {database}",
        reports: "--tables --out",
        flat_reports: "--tables --season --out",
        flat_export: "--tables --out --seasons",
        archive: "--tables --season --out",
        archive_sql: "file --store --save --show",
        diff: "--old --new --out",
        validate: "--data --out",
        merge_laps: "--data --out",
        merge_standings: "--data --out",
        stream: "stream --data --out --every",
        publish_laps: f"--data --store --out {period}",
        export: "table --store --save --show",
        query: "query --data --as-of --save --show",
        sql: "file --tables --seasons --save --show",
    }
    parser = argparse.ArgumentParser(prog="lapwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in names.split():
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lapwise").setLevel(logging.INFO)
    try:
        return int(bool(args.command(build_session(), args)))
    except _EXPECTED_ERRORS as reason:
        log.error("%s", reason)
        return 1
