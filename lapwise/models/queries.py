"""Entry points that fit and apply each model from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.models import anomalies, clusters, forecasts, skill
from lapwise.sources.tables import read_table, read_tables


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of drivers who are connected through teammates and so are comparable."""
    return skill.teammate_groups(read_table(spark, data_dir, "session_results"))


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's Elo rating from head-to-head race results against teammates."""
    return skill.elo_ratings(
        *read_tables(spark, data_dir, "session_results", "event_schedule")
    )


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose qualifying pace into driver effects and per-season team effects."""
    return skill.driver_team_effects(read_table(spark, data_dir, "session_results"))


def lap_time_model(
    spark: SparkSession, data_dir: str, last_training_year: int = 2024
) -> DataFrame:
    """Predict lap times for the clean laps after `last_training_year`."""
    table_names = (
        "session_laps",
        "session_results",
        "session_weather",
        "event_schedule",
    )
    return forecasts.predict_lap_times(
        *read_tables(spark, data_dir, *table_names), last_training_year
    )


def podium_model(
    spark: SparkSession, data_dir: str, last_training_year: int = 2025
) -> DataFrame:
    """Predict podium probabilities for the race entries after `last_training_year`."""
    tables = read_tables(spark, data_dir, "session_results", "event_schedule")
    return forecasts.predict_podiums(*tables, last_training_year)


def race_condition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group races into four clusters by weather."""
    return clusters.race_condition_clusters(
        read_table(spark, data_dir, "session_weather")
    )


def lap_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every feed lap, with the likely cause for outliers."""
    tables = read_tables(spark, data_dir, "feed_laps", "feed_stints", "feed_pits")
    return anomalies.lap_anomaly_scores(*tables)


def lap_anomaly_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of the anomaly scores against official incident reports, by cause."""
    reports = read_table(spark, data_dir, "incident_reports")
    return anomalies.recall_by_cause(lap_anomaly_scores(spark, data_dir), reports)
