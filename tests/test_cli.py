"""Tests for the command-line interface."""

import pytest

from lapwise.cli import main
from tests.support import land_rows, make_records, collect_sorted, utc

pytestmark = pytest.mark.usefixtures("spark")


def test_query_parses_as_of_as_utc(spark, tmp_path):
    rounds = make_records(
        "round_no session1_utc", (1, utc(2026, 3, 6, 1)), (2, utc(2026, 3, 6, 2))
    )
    land_rows(tmp_path, "event_schedule", rounds)
    output_path = str(tmp_path / "result")
    arguments = [
        "--data",
        str(tmp_path),
        "--as-of",
        "2026-03-06T01:30",
        "--save",
        output_path,
    ]
    assert main(["query", "started_rounds", *arguments]) == 0
    assert collect_sorted(spark.read.parquet(output_path), "round_no") == [(1,)]


def test_weekly_job_requires_database_url(tmp_path, small_data, monkeypatch):
    monkeypatch.delenv("DATABASE_URL", raising=False)
    assert main(["weekly", "--data", small_data, "--out", str(tmp_path)]) == 1
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("address", ["nonsense", "jdbc:unheard-of://db.example/racing"])
def test_weekly_job_fails_fast_on_invalid_database_url(tmp_path, small_data, address):
    arguments = [
        "--data",
        small_data,
        "--out",
        str(tmp_path),
        "--database-url",
        address,
    ]
    assert (
        main(["weekly", *arguments, "--connections", "2", "--database-property", "a=b"])
        == 1
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("command", ["reports", "flat-reports"])
def test_reports_fail_on_missing_input_dir_and_preserve_existing_output(
    tmp_path, command
):
    existing_report = tmp_path / "cumulative_points" / "season_id=1" / "old.csv"
    existing_report.parent.mkdir(parents=True)
    existing_report.write_text("round_no\n1\n")
    assert (
        main([command, "--tables", str(tmp_path / "typo"), "--out", str(tmp_path)]) == 1
    )
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [existing_report]


def test_year_filter_uses_schedule_and_falls_back_to_feed(tmp_path):
    land_rows(
        tmp_path,
        "event_schedule",
        make_records("season_id season_year", (1, 2025), (2, 2026)),
    )
    times = {"date_start": "2026-01-04T13:00:00", "date_end": "2026-01-04T15:00:00"}
    keys = [(season, season) for season in (1, 2, 3)]
    races = make_records("season_id session_key", *keys, session_name="Race", **times)
    land_rows(tmp_path, "feed_sessions", races)
    land_rows(tmp_path, "feed_laps", make_records("row_id session_key", *keys))
    arguments = [
        "feed",
        "--data",
        str(tmp_path),
        "--out",
        str(tmp_path),
        "--as-of",
        "2026-02-01",
    ]
    assert main([*arguments, "--year", "1999"]) == 1
    assert main([*arguments, "--year", "2026"]) == 0
    partitions = sorted(
        path.name for path in tmp_path.glob("lap_by_lap_data/season_id=*")
    )
    assert partitions == ["season_id=2", "season_id=3"]


@pytest.mark.parametrize(
    "job, name",
    [(["stream", "leaderboard"], "leaderboard"), (["merge-laps"], "corrected-laps")],
)
def test_export_excludes_superseded_versions(spark, tmp_path, job, name):
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "saved")
    assert main(["export", name, "--store", store_path]) == 1
    lap = {"session_key": 9, "driver_number": 7, "lap_number": 1}
    for row_id in (1, 2):
        land_rows(tmp_path, "feed_laps", [{**lap, "row_id": row_id}])
        assert main([*job, "--data", str(tmp_path), "--out", store_path]) == 0
    assert main(["export", name, "--store", store_path, "--save", output_path]) == 0
    assert collect_sorted(
        spark.read.parquet(output_path), "session_key driver_number"
    ) == [(9, 7)]


def test_feed_build_fails_without_finished_races(tmp_path, small_data):
    arguments = ["--data", small_data, "--out", str(tmp_path), "--as-of", "1999-01-01"]
    assert main(["feed", *arguments]) == 1


def test_sql_command_prints_result(tmp_path, capsys):
    (tmp_path / "scores.csv").write_text("Points\n25\n18\n")
    (tmp_path / "total.sql").write_text('SELECT sum("Points") FROM scores')
    assert main(["sql", str(tmp_path / "total.sql"), "--tables", str(tmp_path)]) == 0
    assert "43" in capsys.readouterr().out
