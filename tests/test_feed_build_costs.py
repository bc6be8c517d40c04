"""Tests for the read and shuffle costs of building the feed tables."""

import pytest
from lapwise.operators.crowding import SKEW_THRESHOLD_SETTING
from lapwise.plans.feed_timing import car_details, fastest_laps, lap_table, pit_stops
from tests.support import settings, table, utc


def count_shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_car_details_uses_one_shuffle_unless_skewed(spark):
    def make_feed_df(name, columns, *values):
        return table(
            spark, name, f"row_id driver_number {columns}", *values, session_key=9
        )

    feed_dfs = (
        make_feed_df(
            "feed_stints",
            "lap_start lap_end",
            (1, 7, 1, 5),
            (2, 7, 1, 5),
            (3, None, 1, 2),
        ),
        make_feed_df(
            "feed_drivers", "name_acronym", (1, 7, "OLD"), (2, 7, "NEW"), (3, 8, "TWO")
        ),
        make_feed_df(
            "feed_pits", "lap_number lane_duration", (1, 7, 5, 20.0), (2, 7, 5, 21.0)
        ),
    )
    single_shuffle_df = car_details(*feed_dfs, in_one_shuffle=True)
    with settings(spark, {SKEW_THRESHOLD_SETTING: "3"}):
        skew_fallback_df = car_details(*feed_dfs, in_one_shuffle=True)
    assert (count_shuffles(single_shuffle_df), count_shuffles(skew_fallback_df)) == (
        1,
        2,
    )
    expected = car_details(*feed_dfs).orderBy("driver_number").collect()
    assert [row.driver for row in expected] == [None, "NEW", "TWO"]
    for details_df in (single_shuffle_df, skew_fallback_df):
        assert details_df.orderBy("driver_number").collect() == expected
