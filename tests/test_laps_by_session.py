"""Tests for enriching laps with tyre and pit stop data in a single shuffle by session."""

from lapwise.plans import feed_timing
from lapwise.sources.tables import read_tables
from tests.support import collect_sorted


def test_enrich_laps_by_session_avoids_shuffle_by_car(spark, odd_data, tmp_path):
    laps_df, stints_df, pits_df = read_tables(
        spark, odd_data, "feed_laps", "feed_stints", "feed_pits"
    )
    feed_timing.car_details(stints_df, pits=pits_df).write.parquet(
        str(tmp_path / "details")
    )
    details_df = spark.read.parquet(str(tmp_path / "details"))

    actual_df = feed_timing.enrich_laps_by_session(
        laps_df, details_df, lambda df: df.repartition("session_key")
    )
    assert (
        actual_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    expected_df = feed_timing.enrich_laps(
        laps_df, feed_timing.cars_with_laps(laps_df), details_df
    )
    assert collect_sorted(actual_df) == collect_sorted(
        expected_df, " ".join(actual_df.columns)
    )
    assert actual_df.where("stop IS NOT NULL AND tyre_life IS NOT NULL").count()
