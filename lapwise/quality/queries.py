"""Queries that build each data quality report directly from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lapwise.jobs.core_build import plan_core_tables
from lapwise.plans.queries import AS_OF, started_rounds
from lapwise.quality import key_audit, reconciliation, validation
from lapwise.sources.schemas import RESULTS_TABLES
from lapwise.sources.tables import read_table, read_tables
from lapwise.storage import new_scratch_path


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw response's validation status, quarantining invalid ones to a scratch path."""
    responses = read_table(spark, data_dir, "weather_responses")
    return validation.audit_responses(
        responses, new_scratch_path(spark, "response-audit")
    )


def feed_lap_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's laps by validation status.

    Accepted and quarantined rows are written to a scratch path.
    """
    tables = read_tables(spark, data_dir, "feed_laps", "feed_sessions")
    return validation.validate_laps(*tables, new_scratch_path(spark, "lap-validation"))


def round_number_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report mismatches between the feed's round numbers and the official ones."""
    tables = read_tables(spark, data_dir, "feed_sessions", "event_schedule")
    return reconciliation.reconcile_round_numbers(*tables, as_of)


def lap_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile laps between the two sources for races present in both."""
    table_names = ("feed_laps", "session_laps", "feed_sessions", "event_schedule")
    return reconciliation.reconcile_lap_sources(
        *read_tables(spark, data_dir, *table_names)
    )


def standings_points_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each driver's official points against their session results."""
    tables = read_tables(spark, data_dir, "standings", "session_results")
    return reconciliation.reconcile_standings_points(*tables)


def team_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each team name in the results to a team in the standings."""
    return reconciliation.match_team_names(
        *read_tables(spark, data_dir, "session_results", "standings")
    )


def reporting_key_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count duplicate keys and unknown drivers or teams per reporting table and season."""
    sources = {name: read_table(spark, data_dir, name) for name in RESULTS_TABLES}
    return key_audit.audit_keys(plan_core_tables(sources, as_of))
