"""Tests for the publishing jobs: reruns, restarts, and missing or corrupt inputs."""

import csv
import json
import logging
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lapwise.jobs import queries
from lapwise.jobs.core_build import LOAD_REPORT_PATH, build_core
from lapwise.jobs.lap_corrections import CorrectedLaps
from lapwise.jobs.standings_history import StandingsHistory
from lapwise.layouts import reporting
from lapwise.plans import queries as tables
from lapwise.quality.validation import audit_responses, validate_laps
from lapwise.sources.tables import read_table, read_tables
from tests.support import (
    land_rows,
    make_records,
    records_read,
    collect_sorted,
    table,
    utc,
)

NOW = utc(2026, 6, 8)
RACE_TIMES = {"date_start": "2026-06-07T13:00:00Z", "date_end": "2026-06-07T15:00:00Z"}


def read_csv_lines(output_dir: Path, table_name: str, season: int) -> list[str]:
    (path,) = output_dir.glob(f"{table_name}/season_id={season}/*.csv")
    return path.read_text().splitlines()


@pytest.fixture
def sources(spark, tmp_path):
    """Write two single-race seasons, with feed data for the second and no weather or standings."""
    data_dir = tmp_path / "in"
    for season in (1, 2):
        race = {"season_id": season, "round_no": 1}
        car = {**race, "driver_number": 7, "landed_at": NOW}
        lap = {
            "driver": "AAA",
            "lap_number": 1,
            "stint": 1,
            "compound": "SOFT",
            "fresh_tyre": True,
        }
        event = {"event_name": "GP", "session1_utc": utc(2026, 6, 5)}
        land_rows(data_dir, "event_schedule", [{**race, **event}])
        land_rows(
            data_dir,
            "session_results",
            [{**car, "kind": "R", "position_no": 1, "points": 25.0}],
        )
        land_rows(
            data_dir,
            "session_laps",
            [{**car, **lap, "lap_time_ms": 80_500, "pit_in_ms": 80_000}],
        )
    session = {"session_key": 9, "season_id": 2, "session_name": "Race"}
    land_rows(data_dir, "feed_sessions", [{**session, **RACE_TIMES}])
    laps = make_records(
        "row_id lap_number", (1, 1), (2, 2), session_key=9, driver_number=7
    )
    land_rows(data_dir, "feed_laps", laps)
    return data_dir


def test_core_build_reports_missing_datasets_and_publishes_available_data(
    spark, sources, tmp_path
):
    # Synthetic input file that is deliberately not valid Parquet.
    (corrupt_file := sources / "session_laps.parquet" / "round-2.parquet").write_text(
        "torn in transit"
    )
    result = build_core(spark, str(sources), str(tmp_path), NOW, seasons=[1])

    assert set(result.problems) == {
        "standings",
        "session_weather",
        f"file:{corrupt_file}",
    }
    missing_df = spark.read.parquet(str(tmp_path / LOAD_REPORT_PATH)).where("missing")
    assert collect_sorted(missing_df, "season_id dataset") == [
        (1, "qualifying"),
        (1, "weather"),
    ]
    assert result.missing_datasets == 2
    assert not list(tmp_path.glob("*/season_id=2"))
    assert read_csv_lines(tmp_path, "lap_by_lap_data", 1) == [
        ",".join(reporting.LAPS.headers),
        "AAA,7,1.0,0 days 00:01:20.500000,1.0,SOFT,,True,,,,,,0 days 00:01:20,1,GP,80.5,,,,80.0,",
    ]


def test_every_lap_is_either_accepted_or_quarantined_unchanged(
    spark, odd_data, tmp_path
):
    laps_df, sessions_df = read_tables(spark, odd_data, "feed_laps", "feed_sessions")
    validate_laps(laps_df, sessions_df, str(tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/validated_laps/outcome={outcome}")
        for outcome in ("accepted", "quarantine")
    )
    assert set(collect_sorted(accepted_df, "verdict")) == {("ok",)}
    assert len(set(collect_sorted(quarantine_df, "verdict")) - {("ok",)}) == 6
    assert collect_sorted(
        accepted_df.union(quarantine_df).drop("verdict")
    ) == collect_sorted(laps_df)


def test_invalid_responses_are_quarantined_with_their_bodies(spark, odd_data, tmp_path):
    responses_df = read_table(spark, odd_data, "weather_responses")
    invalid_df = audit_responses(responses_df, str(tmp_path)).where(
        "verdict NOT IN ('ok', 'empty')"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/response_audit/outcome=quarantine")
    expected_df = invalid_df.join(responses_df, "row_id")
    assert collect_sorted(quarantine_df, "row_id verdict body") == collect_sorted(
        expected_df, "row_id verdict body"
    )


def test_lap_corrections_are_idempotent_and_order_independent(spark, tmp_path):
    def make_batch(*row_ids):
        versions = {
            1: (1, 80.0),
            2: (1, 81.0),
            3: (1, None),
            4: (2, 82.0),
            5: (None, 83.0),
        }
        rows = [(row_id, *versions[row_id], utc(2026, 6, row_id)) for row_id in row_ids]
        columns = "row_id lap_number lap_duration landed_at"
        return table(spark, "feed_laps", columns, *rows, session_key=9, driver_number=7)

    for row_ids in [(2, 5), (2, 3, 4), (1, 2), (1, 2, 3, 4, 5)]:
        CorrectedLaps(spark, str(tmp_path)).apply(make_batch(*row_ids))
    laps_df = CorrectedLaps(spark, str(tmp_path)).read()
    assert collect_sorted(
        laps_df, "lap_number row_id lap_duration versions first_landed_at"
    ) == [
        (1, 3, None, 3, utc(2026, 6, 1)),
        (2, 4, 82.0, 1, utc(2026, 6, 4)),
    ]


def test_standings_history_has_one_version_per_change(spark, tmp_path):
    points_by_day = {1: None, 2: None, 3: 25.0, 5: 25.0, 6: None}
    snapshots = [(utc(2026, 6, day), points) for day, points in points_by_day.items()]
    random.Random(8).shuffle(snapshots)
    standings_df = table(
        spark,
        "standings",
        "fetched_at points",
        *snapshots,
        season_id=1,
        kind="driver",
        entrant_id="a",
    )
    before_cutoff = col("fetched_at") < utc(2026, 6, 4)
    history = StandingsHistory(spark, str(tmp_path))
    for batch_filter in (before_cutoff, ~before_cutoff, before_cutoff):
        history.merge(standings_df.where(batch_filter))
    assert collect_sorted(history.read(), "valid_from valid_to points snapshots") == [
        (utc(2026, 6, 1), utc(2026, 6, 3), None, 2),
        (utc(2026, 6, 3), utc(2026, 6, 6), 25.0, 2),
        (utc(2026, 6, 6), None, None, 1),
    ]


def test_standings_merge_prunes_history_by_season_and_logs_stale_snapshots(
    spark, tmp_path, caplog
):
    def make_snapshots(seasons, day):
        rows = [(season, str(entrant)) for season in seasons for entrant in range(20)]
        defaults = {"kind": "driver", "fetched_at": utc(2026, 6, day)}
        return table(spark, "standings", "season_id entrant_id", *rows, **defaults)

    history = StandingsHistory(spark, str(tmp_path))
    history.merge(make_snapshots(range(0, 20_000, 200), day=8))
    with records_read(spark) as get_read_count:
        history.merge(make_snapshots([200], day=1))
    assert 0 < get_read_count() < history.read().count() / 4
    assert "20 standings rows are older" in caplog.text
