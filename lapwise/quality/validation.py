"""Validate raw feed rows and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when

from lapwise.functions.payloads import (
    HTTP_NOT_FOUND,
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    array_elements,
    is_well_formed,
)
from lapwise.functions.racing import is_fully_timed
from lapwise.keys import SESSION_KEY, SESSION_CAR_LAP_KEY
from lapwise.operators.joins import join_group
from lapwise.plans.feed_timing import drop_null_lap_keys
from lapwise.sources.schemas import FEED_DURATION_COLUMNS, FEED_SECTOR_COLUMNS

OK = "ok"
EMPTY = "empty"

# Each of the three sector times is rounded to a millisecond, so their sum can differ from the
# lap time by this much.
SECTOR_TOLERANCE_SECONDS = 0.0015


def with_response_verdicts(responses: DataFrame) -> DataFrame:
    """Add a validation `verdict` and the count of usable `readings` to each raw response."""
    status = col("http_status")
    body = col("body")
    size = col("array_size")
    verdict = (
        when(status == HTTP_NOT_FOUND, "no_data")
        .when(status == HTTP_TOO_MANY_REQUESTS, "rate_limited")
        .when(~status.eqNullSafe(HTTP_OK), "failed")
        .when(size > 0, OK)
        .when(size == 0, EMPTY)
        .when(is_well_formed(body), "not_array")
        .otherwise("malformed")
    )
    element_count = when(status == HTTP_OK, array_size(array_elements(body)))
    return responses.withColumn("array_size", element_count).select(
        *responses.columns,
        verdict.alias("verdict"),
        coalesce(size, lit(0)).alias("readings"),
    )


def audit_responses(responses: DataFrame, destination: str) -> DataFrame:
    """Classify every response and flag each session's latest `ok` response as current.

    A single pass writes invalid responses with their bodies to `response_audit/outcome=quarantine`
    and the rest, without their bodies, to `response_audit/outcome=accepted`.
    """
    is_accepted = col("verdict").isin(OK, EMPTY)
    classified_df = with_response_verdicts(responses)
    classified_df = classified_df.withColumn("body", when(~is_accepted, col("body")))
    audit_df = _write_by_outcome(
        classified_df, is_accepted, f"{destination}/response_audit"
    )
    latest_ok = audit_df.where(col("verdict") == OK).groupBy(*SESSION_KEY)
    latest_ok = latest_ok.agg(F.max("row_id").alias("current_row_id"))
    return join_group(audit_df, latest_ok, SESSION_KEY, "left").select(
        "row_id",
        *SESSION_KEY,
        "verdict",
        "readings",
        col("row_id").eqNullSafe(col("current_row_id")).alias("is_current"),
    )


def sectors_disagree() -> Column:
    """Return whether a feed lap's sector sum differs from its lap time beyond the tolerance."""
    sector_sum = sum(map(col, FEED_SECTOR_COLUMNS))
    return F.abs(sector_sum - col("lap_duration")) > SECTOR_TOLERANCE_SECONDS


def with_lap_verdicts(feed_laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add a `verdict` to each lap row: the first validation check it fails, or `ok`."""
    duplicate_keys = (
        drop_null_lap_keys(feed_laps)
        .groupBy(*SESSION_CAR_LAP_KEY)
        .agg(F.max("row_id").alias("last_row_id"), count("*").alias("versions"))
        .where(col("versions") > 1)
    )
    known_sessions = sessions.select(*SESSION_KEY, lit(True).alias("is_listed"))
    verdict = (
        when(col("driver_number").isNull() | col("lap_number").isNull(), "no_key")
        .when(col("is_listed").isNull(), "unknown_session")
        .when(col("row_id") < col("last_row_id"), "superseded")
        .when(col("lap_duration") <= 0, "bad_time")
        .when(~is_fully_timed(*map(col, FEED_DURATION_COLUMNS)), "incomplete")
        .when(sectors_disagree(), "sector_mismatch")
        .otherwise(OK)
    )
    joined_df = feed_laps.join(known_sessions, list(SESSION_KEY), "left")
    return join_group(joined_df, duplicate_keys, SESSION_CAR_LAP_KEY, "left").select(
        *feed_laps.columns, verdict.alias("verdict")
    )


def validate_laps(
    feed_laps: DataFrame, sessions: DataFrame, destination: str
) -> DataFrame:
    """Split laps into accepted and quarantined rows, and count rows by session and verdict.

    A single pass writes `validated_laps/outcome=accepted` and `validated_laps/outcome=quarantine`,
    so every row lands in exactly one partition.
    """
    validated_df = _write_by_outcome(
        with_lap_verdicts(feed_laps, sessions),
        col("verdict") == OK,
        f"{destination}/validated_laps",
    )
    return validated_df.groupBy(*SESSION_KEY, "verdict").agg(
        count("*").alias("row_count")
    )


def _write_by_outcome(df: DataFrame, is_accepted: Column, path: str) -> DataFrame:
    output_df = df.withColumn(
        "outcome", when(is_accepted, "accepted").otherwise("quarantine")
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("outcome").parquet(path)
    return df.sparkSession.read.schema(output_df.schema).parquet(path)
