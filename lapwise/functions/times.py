"""Instants and durations. Nothing here depends on the session's time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, rint, unix_micros, when

MICROS_PER_SECOND = 1_000_000

_ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_WITH_OFFSET_PATTERN = _ISO_DATETIME_PATTERN + r"(Z|[+-]\d{2}:\d{2})\z"
_ISO_WITHOUT_OFFSET_PATTERN = _ISO_DATETIME_PATTERN + r"\z"


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. A `moment` without a zone is taken as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def parse_utc(text: Column) -> Column:
    """Read ISO text as an instant: UTC when it has no offset, null when it is unreadable.

    The shape is checked first because a bare cast would also accept `2025` or `12:30`.
    """
    zoned = when(text.rlike(_ISO_WITH_OFFSET_PATTERN), text).when(
        text.rlike(_ISO_WITHOUT_OFFSET_PATTERN), concat(text, lit("Z"))
    )
    return zoned.try_cast("timestamp_ltz")


def elapsed_micros(moment: Column, start: Column) -> Column:
    """Microseconds from `start` to `moment`, negative if `moment` comes first."""
    return unix_micros(moment) - unix_micros(start)


def elapsed_seconds(moment: Column, start: Column) -> Column:
    """Seconds from `start` to `moment`, negative if `moment` comes first."""
    return elapsed_micros(moment, start) / MICROS_PER_SECOND


def seconds_to_millis(seconds: Column) -> Column:
    """Round seconds to whole milliseconds; null if they do not fit."""
    return F.round(seconds * 1000).try_cast("bigint")


def seconds_to_micros(seconds: Column) -> Column:
    """Round seconds to whole microseconds; null if they do not fit."""
    return rint(seconds * MICROS_PER_SECOND).try_cast("bigint")


def add_seconds_columns(rows: DataFrame, *stems: str) -> DataFrame:
    """Add `<stem>_seconds` for each `<stem>_ms` column. Absent columns are passed over."""
    present = [stem for stem in stems if f"{stem}_ms" in rows.columns]
    return rows.withColumns(
        {f"{stem}_seconds": col(f"{stem}_ms") / 1000 for stem in present}
    )
