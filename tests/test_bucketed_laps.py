"""Tests that bucketing laps by car produces the same lap table without shuffling the laps."""

import re

from lapwise.plans import feed_timing, queries
from lapwise.plans.feed_calendar import race_calendar
from lapwise.sinks.bucketed import BucketedLaps
from lapwise.sources.tables import read_table, read_tables
from tests.support import collect_sorted, settings


def test_overlapping_batches_build_lap_table_without_shuffling_laps(
    spark, odd_data, tmp_path
):
    laps_df = read_table(spark, odd_data, "feed_laps")
    path = str(tmp_path / "the team's laps")
    BucketedLaps(spark, path, buckets=5).add(laps_df.where("row_id % 3 < 2"))
    BucketedLaps(spark, path, buckets=7).add(laps_df.where("row_id % 3 > 0"))
    detail_dfs = read_tables(
        spark, odd_data, "feed_stints", "feed_drivers", "feed_pits"
    )
    calendar_dfs = read_tables(spark, odd_data, "feed_sessions", "feed_meetings")
    lookup_dfs = feed_timing.car_details(*detail_dfs), race_calendar(
        *calendar_dfs, queries.AS_OF
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = feed_timing.lap_table(BucketedLaps(spark, path).read(), *lookup_dfs)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert collect_sorted(result_df) == collect_sorted(
            queries.feed_lap_table(spark, odd_data)
        )
    plan_above_scan, _, lap_scan = plan.partition("FileScan")
    assert re.match(".*lap_duration.*Bucketed: true.* 5 out of 5", lap_scan)
    assert "Exchange" not in plan_above_scan
