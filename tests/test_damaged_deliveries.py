"""Tests for builds with corrupt input files. All files are synthetic and corrupted deliberately."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapwise import storage, task_files
from lapwise.sources.inventory import list_files
from tests.support import land_rows, make_records, collect_sorted, utc

NOW = utc(2026, 6, 30)


def make_core_laps(round_no, driver, count=3):
    laps = [(lap,) for lap in range(1, count + 1)]
    return make_records(
        "lap_number", *laps, season_id=1, round_no=round_no, driver=driver
    )


def make_race_session(session_key, day, season=1):
    times = {
        "date_start": f"2026-06-{day:02}T13:00:00Z",
        "date_end": f"2026-06-{day:02}T15:00:00Z",
    }
    return {
        "session_key": session_key,
        "season_id": season,
        "session_name": "Race",
        **times,
    }


def feed_laps(*rows):
    return make_records("session_key lap_number", *rows, driver_number=7)


def delivery_path(data_dir, table_name, file_index):
    return data_dir / f"{table_name}.parquet" / f"delivery-{file_index}.parquet"


def corrupt_preserving_metadata(path, offset=0):
    """Overwrite bytes in place, preserving the file's size and modification time."""
    original_stat = path.stat()
    with path.open("r+b") as file:
        file.seek(offset)
        file.write(b"\xff" * (original_stat.st_size if offset == 0 else 30))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def data(tmp_path):
    data_dir = tmp_path / "in 100% é+"
    rounds = make_records(
        "round_no", (1,), (2,), season_id=1, session1_utc=utc(2026, 6, 5)
    )
    land_rows(data_dir, "event_schedule", rounds)
    return data_dir


@pytest.mark.parametrize("on_executors", [True, False])
def test_list_files_includes_empty_and_nested_files(
    spark, tmp_path, monkeypatch, on_executors
):
    monkeypatch.setattr(task_files, "can_open", lambda _: on_executors)
    for name, text in {
        "a/b/deep é": "abc",
        "a/blank": "",
        "a/_hidden/x": "x",
        "lone": "x",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    with storage.scratch_tables(spark, "trial") as materialize:
        files_df = list_files(
            spark, {n: str(tmp_path / n) for n in ("a", "lone", "absent")}, materialize
        )
        assert collect_sorted(files_df, "root path size address") == [
            ("a", "b/deep é", 3, f"file:{tmp_path}/a/b/deep é"),
            ("a", "blank", 0, f"file:{tmp_path}/a/blank"),
            ("lone", "", 1, f"file:{tmp_path}/lone"),
        ]
        assert "blank" not in files_df._jdf.queryExecution().toString()
