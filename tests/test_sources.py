"""Tests for reading input tables, landed JSON files and CSV directories."""

import json
import os

import pytest
from lapwise.sources.tables import (
    MAX_FILE_AGE_SETTING,
    read_table,
    read_table_if_present,
    stream_table,
)
from tests.support import land_rows, make_records, collect_sorted, settings


def test_nan_is_read_as_null(spark, tmp_path):
    land_rows(
        tmp_path, "session_weather", make_records("air_temp", (float("nan"),), (20.5,))
    )
    weather = read_table(spark, str(tmp_path), "session_weather")
    assert collect_sorted(weather, "air_temp") == [(None,), (20.5,)]


def test_missing_table_is_read_as_empty_with_expected_schema(
    spark, tmp_path, small_data
):
    df = read_table_if_present(spark, str(tmp_path), "standings")
    assert df.dtypes == read_table(spark, small_data, "standings").dtypes
    assert df.isEmpty()


@pytest.mark.parametrize(
    "limit, taken", [({}, [1, 2, 3]), ({MAX_FILE_AGE_SETTING: "60d"}, [1, 3])]
)
def test_stream_skips_backdated_files_only_when_max_file_age_is_set(
    spark, tmp_path, limit, taken
):
    with settings(spark, limit):
        laps = stream_table(spark, str(tmp_path), "feed_laps")
    output_path = str(tmp_path / "stored")
    query = laps.writeStream.start(
        output_path, checkpointLocation=str(tmp_path / "progress")
    )
    try:
        for row_id, epoch_day in ((1, 20_000), (2, 19_900), (3, 19_990)):
            land_rows(
                tmp_path / f"fetch-{row_id}",
                "feed_laps",
                make_records("row_id", (row_id,)),
            )
            (staged_file,) = tmp_path.glob(f"fetch-{row_id}/*/*")
            os.utime(staged_file, (epoch_day * 86_400,) * 2)
            os.link(staged_file, tmp_path / "feed_laps.parquet" / f"{row_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(spark.read.parquet(output_path), "row_id") == [
        (row_id,) for row_id in taken
    ]


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "odd names.csv").write_text(
        "Id,Note.Text,Local,Won\r\n"
        '1,"a, ""b""\nc\\",2026-03-06 12:30:00+11:00,True\r\n'
        "2, ,,\r\n"
        "3,,,False\r\n",
        newline="",
    )
    for season, points in ((1, "25.0\n18.0"), (2, "12.5")):
        (tmp_path / "scores" / f"season_id={season}").mkdir(parents=True)
        (tmp_path / "scores" / f"season_id={season}" / "part.csv").write_text(
            f"Points\n{points}\n"
        )
    (tmp_path / "no_rows.csv").write_text("a,b\n")
    (tmp_path / "nothing.csv").touch()
    (tmp_path / "notes.txt").write_text("a\n1\n")
    return str(tmp_path)
