"""Tests for state table lookups in the streaming join of pit stops and laps."""

from lapwise.sinks.versioned import AppendOnlyTable
from lapwise.streaming.timing import PitLapMatch
from tests.support import land_rows, make_records, collect_sorted, utc


def test_skips_lookups_for_laps_without_pit_stops(spark, tmp_path, monkeypatch):
    start = utc(2026, 6, 7, 13)
    constants = {"session_key": 9, "driver_number": 7, "landed_at": start}
    laps = make_records(
        "row_id lap_number", *((n, n) for n in range(60)), date_start=start, **constants
    )
    pit_stops = make_records(
        "row_id lap_number", (1, 30), pit_date=start.isoformat(), **constants
    )
    land_rows(tmp_path / "landing", "feed_laps", laps)
    land_rows(tmp_path / "landing", "feed_pits", pit_stops)
    original_read = AppendOnlyTable.read
    key_counts = []

    def read_spy(table, only=None):
        key_counts.append(0 if only is None else only.count())
        return original_read(table, only)

    monkeypatch.setattr(AppendOnlyTable, "read", read_spy)
    stream = PitLapMatch(spark, str(tmp_path / "landing"), str(tmp_path / "store"))
    stream.catch_up()
    assert collect_sorted(stream.read(), "pit_row_id lap_row_id") == [(1, 30)]
    assert max(key_counts) == 1
