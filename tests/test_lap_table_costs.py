"""Tests for read costs and edge cases when refreshing the incremental lap table."""

from itertools import product

from lapwise.streaming.lap_table import IncrementalLapTable
from tests.support import land_rows, make_records, records_read, collect_sorted, utc

LAP_COLUMNS = "row_id session_key driver_number lap_number"
MONDAY = utc(2026, 6, 8)
MONTH_LATER = utc(2026, 7, 6)


def make_refreshed_stream(spark, data_dir):
    stream = IncrementalLapTable(spark, str(data_dir), str(data_dir / "store"))
    stream.catch_up()
    return stream


def test_refresh_does_not_rescan_laps_for_each_feed(spark, tmp_path):
    def write_feed(name, columns, *key_ranges, **defaults):
        rows = [(row_id, *key) for row_id, key in enumerate(product(*key_ranges))]
        land_rows(
            tmp_path, name, make_records(columns, *rows, landed_at=MONDAY, **defaults)
        )
        return len(rows)

    car_key_ranges = (range(40), range(20))
    car_columns = "row_id session_key driver_number"
    lap_count = write_feed("feed_laps", LAP_COLUMNS, *car_key_ranges, range(1, 51))
    write_feed("feed_pits", LAP_COLUMNS, *car_key_ranges, [25])
    write_feed("feed_drivers", car_columns, *car_key_ranges, name_acronym="AAA")
    write_feed(
        "feed_stints",
        car_columns,
        *car_key_ranges,
        lap_start=1,
        lap_end=50,
        compound="SOFT",
    )
    with records_read(spark) as get_read_count:
        stream = make_refreshed_stream(spark, tmp_path)
    assert collect_sorted(stream.read().groupBy("driver", "compound").count()) == [
        ("AAA", "SOFT", lap_count)
    ]
    # The landed and stored laps are each scanned twice: once for their keys and once in full.
    assert lap_count < get_read_count() < 5 * lap_count


def test_late_data_enriches_duplicates_and_rows_with_null_keys_or_timestamps(
    spark, tmp_path
):
    laps = [(1, 9, 7, 1), (1, 9, 7, 1), (1, 9, 7, 2), (2, 9, None, 1), (3, None, 7, 1)]
    land_rows(tmp_path, "feed_laps", make_records(LAP_COLUMNS, *laps, landed_at=MONDAY))
    land_rows(tmp_path, "feed_laps", make_records(LAP_COLUMNS, (4, 8, 7, None)))
    make_refreshed_stream(spark, tmp_path)
    land_rows(tmp_path, "feed_laps", [])
    make_refreshed_stream(spark, tmp_path)

    def make_late_duplicates(**values):
        rows = [(1, 8), (2, 9), (3, None)] * 2
        defaults = {"driver_number": 7, "landed_at": MONTH_LATER}
        return make_records("row_id session_key", *rows, **defaults, **values)

    land_rows(tmp_path, "feed_drivers", make_late_duplicates(name_acronym="AAA"))
    land_rows(
        tmp_path,
        "feed_stints",
        make_late_duplicates(lap_start=1, lap_end=1, compound="SOFT"),
    )
    land_rows(
        tmp_path, "feed_pits", make_late_duplicates(lap_number=1, lane_duration=20.0)
    )
    result_df = make_refreshed_stream(spark, tmp_path).read()
    assert collect_sorted(
        result_df, f"{LAP_COLUMNS} driver compound stop.lane_duration"
    ) == [
        (1, 9, 7, 1, "AAA", "SOFT", 20.0),
        (1, 9, 7, 2, "AAA", None, None),
        (2, 9, None, 1, None, None, None),
        (4, 8, 7, None, "AAA", None, None),
    ]
