"""Tests for lap anomaly scoring: window functions per session, or joins for skewed sessions."""

import random

from lapwise.models.anomalies import lap_anomaly_scores
from lapwise.operators.crowding import SKEW_THRESHOLD_SETTING
from lapwise.sources.schemas import FEED_DURATION_COLUMNS
from tests.support import assert_same_rows, collect_sorted, settings, table


def test_scoring_uses_one_shuffle_and_matches_skew_fallback(spark):
    rng, laps = random.Random(1), []
    for session_key, num_drivers in ((1, 8), (2, 2), (None, 4)):
        for driver_number in range(num_drivers):
            for lap in [1, *range(1, 12 - driver_number)]:
                sectors = [round(rng.gauss(30, 0.2), 3) for _ in range(3)]
                laps.append(
                    (len(laps), session_key, driver_number, lap, sum(sectors), *sectors)
                )
    columns = (
        f"row_id session_key driver_number lap_number {' '.join(FEED_DURATION_COLUMNS)}"
    )
    detail_dfs = table(spark, "feed_stints"), table(spark, "feed_pits")
    feed_dfs = table(spark, "feed_laps", columns, *laps), *detail_dfs

    scores_df = lap_anomaly_scores(*feed_dfs)
    assert (
        scores_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    with settings(spark, {SKEW_THRESHOLD_SETTING: "30"}):
        assert_same_rows(
            collect_sorted(lap_anomaly_scores(*feed_dfs)), collect_sorted(scores_df)
        )
