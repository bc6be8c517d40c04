"""Tests for the models against brute-force reference implementations and holdout seasons."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from lapwise.models import anomalies, clusters, forecasts, queries
from lapwise.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted,
    fetch_sql_rows,
    table,
)

DISTINCT_RESULTS_SQL = "(SELECT DISTINCT * FROM session_results)"


def test_teammate_groups_are_connected_components(spark, any_data):
    group_by_driver = {}
    for team, drivers in fetch_sql_rows(
        """SELECT team_name, list(driver_id) FROM session_results
        WHERE kind = 'R' AND driver_id IS NOT NULL GROUP BY season_id, round_no, team_name""",
        any_data,
    ):
        for teammates in (
            [drivers] if team is not None else [[driver] for driver in drivers]
        ):
            merged = set().union(
                *(group_by_driver.get(driver, {driver}) for driver in teammates)
            )
            group_by_driver.update(dict.fromkeys(merged, merged))
    expected = [
        (driver, min(group), len(group)) for driver, group in group_by_driver.items()
    ]
    assert_same_rows(collect_sorted(queries.teammate_groups(spark, any_data)), expected)


def test_elo_ratings_update_monthly(spark, any_data):
    matchups = fetch_sql_rows(
        f"""SELECT date_trunc('month', event_date), own.driver_id, other.driver_id,
                   sign(other.position_no - own.position_no) AS outcome
        FROM {DISTINCT_RESULTS_SQL} own JOIN {DISTINCT_RESULTS_SQL} other USING (season_id, round_no, kind, team_name)
        JOIN event_schedule USING (season_id, round_no)
        WHERE kind = 'R' AND own.driver_id <> other.driver_id AND outcome IS NOT NULL
          AND event_date IS NOT NULL
        ORDER BY 1""",
        any_data,
    )
    ratings = {driver: 1500.0 for _, driver, _, _ in matchups}
    for _, monthly_matchups in groupby(matchups, lambda matchup: matchup[0]):
        prior_ratings = dict(ratings)
        for _, own, other, outcome in monthly_matchups:
            expected_score = 1 / (
                1 + 10 ** ((prior_ratings[other] - prior_ratings[own]) / 400)
            )
            ratings[own] += 16 * ((1 + outcome) / 2 - expected_score)
    counts = Counter(driver for _, driver, _, _ in matchups)
    expected = [(driver, counts[driver], rating) for driver, rating in ratings.items()]
    assert_same_rows(
        collect_sorted(queries.driver_elo_ratings(spark, any_data)), expected
    )


def test_driver_and_team_effects_match_closed_form_ridge_solution(spark, any_data):
    laps = fetch_sql_rows(
        f"""SELECT driver_id, season_id, team_name,
                   100 * (q1_ms / avg(q1_ms) OVER (PARTITION BY season_id, round_no) - 1)
        FROM {DISTINCT_RESULTS_SQL}
        WHERE kind = 'Q' AND q1_ms > 0 AND driver_id IS NOT NULL AND team_name IS NOT NULL""",
        any_data,
    )
    effects = collect_sorted(queries.driver_team_effects(spark, any_data))
    column_index = {effect[:3]: i for i, effect in enumerate(effects)}
    design = np.zeros((len(laps), len(effects)))
    for row, (driver, season, team, _) in enumerate(laps):
        design[
            row,
            [column_index["driver", None, driver], column_index["team", season, team]],
        ] = 1
    gram = design.T @ design + 5 * np.eye(len(effects))
    expected = np.linalg.solve(gram, design.T @ [lap[-1] for lap in laps])
    assert [effect[3] for effect in effects] == list(design.sum(axis=0))
    assert [effect[4] for effect in effects] == pytest.approx(list(expected), abs=0.002)


def test_lap_time_model_outperforms_scaled_qualifying_baseline(spark, medium_data):
    ((holdout_count, baseline_mae),) = fetch_sql_rows(
        f"""WITH examples AS (
            SELECT season_year, lap_time_ms, q1_ms
            FROM (SELECT DISTINCT * FROM session_laps)
            JOIN {DISTINCT_RESULTS_SQL} USING (season_id, round_no, driver_number)
            JOIN event_schedule USING (season_id, round_no)
            WHERE is_accurate AND lap_time_ms > 0 AND kind = 'Q' AND q1_ms > 0)
        SELECT count(*), avg(abs(lap_time_ms - q1_ms * (
            SELECT avg(lap_time_ms / q1_ms) FROM examples WHERE season_year <= 2024)))
        FROM examples WHERE season_year > 2024""",
        medium_data,
    )
    predictions = collect_sorted(queries.lap_time_model(spark, medium_data))
    assert len(predictions) == holdout_count
    assert np.mean([abs(row[-2] - row[-1]) for row in predictions]) < 0.7 * baseline_mae
    assert collect_sorted(queries.lap_time_model(spark, medium_data)) == predictions


def test_lap_time_predictions_have_no_target_leakage(spark, odd_data):
    table_names = (
        "session_laps",
        "session_results",
        "session_weather",
        "event_schedule",
    )
    laps, *other_tables = read_tables(spark, odd_data, *table_names)
    lap_time = col("lap_time_ms")
    perturbed_time = when(col("season_id") > 7, lap_time * 2).otherwise(lap_time)
    perturbed = laps.withColumn("lap_time_ms", perturbed_time)
    before, after = (
        collect_sorted(
            forecasts.predict_lap_times(df, *other_tables, 2024).drop("lap_time_ms")
        )
        for df in (laps, perturbed)
    )
    assert before == after
    assert before and all(0 < row[-1] < 200_000 for row in before)


def test_podium_model_outperforms_base_rate(spark, medium_data):
    ((base_rate, holdout_count),) = fetch_sql_rows(
        f"""SELECT avg((position_no <= 3)::INT) FILTER (season_year <= 2025),
                   count(*) FILTER (season_year > 2025)
        FROM {DISTINCT_RESULTS_SQL} JOIN event_schedule USING (season_id, round_no)
        WHERE kind = 'R' AND position_no IS NOT NULL""",
        medium_data,
    )
    predictions = collect_sorted(queries.podium_model(spark, medium_data))
    podium, probability = np.array([row[-2:] for row in predictions]).T
    assert len(predictions) == holdout_count
    assert np.mean((probability - podium) ** 2) < 0.8 * np.mean(
        (base_rate - podium) ** 2
    )
    assert collect_sorted(queries.podium_model(spark, medium_data)) == predictions


def test_podium_predictions_have_no_target_or_future_round_leakage(spark, odd_data):
    results, schedule = read_tables(
        spark, odd_data, "session_results", "event_schedule"
    )
    is_future_race = (
        (col("season_id") > 8) & (col("round_no") >= 5) & (col("kind") == "R")
    )
    position = col("position_no")
    perturbed = results.withColumn(
        "position_no", when(is_future_race, 6 - position).otherwise(position)
    )
    before, after = (
        collect_sorted(
            forecasts.predict_podiums(df, schedule, 2025)
            .where("round_no <= 5")
            .drop("podium")
        )
        for df in (results, perturbed)
    )
    assert before == after
    assert before and all(0 <= row[-1] <= 1 for row in before)


def test_models_predict_with_empty_training_set(spark, odd_data):
    lap_times = collect_sorted(
        queries.lap_time_model(spark, odd_data, 1999), "predicted_ms"
    )
    probabilities = collect_sorted(
        queries.podium_model(spark, odd_data, 1999), "probability"
    )
    assert lap_times and all(lap_time > 0 for (lap_time,) in lap_times)
    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )


def test_weather_clusters_are_compact_and_deterministic(spark, medium_data):
    races = collect_sorted(queries.race_condition_clusters(spark, medium_data))
    points, labels = np.array([row[2:6] for row in races]), np.array(
        [row[6] for row in races]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert squared_distances[range(len(races)), labels].sum() <= 0.6 * (points**2).sum()
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert collect_sorted(queries.race_condition_clusters(spark, medium_data)) == races


def test_clustering_is_unaffected_by_constant_features_and_partitioning(spark):
    rng = random.Random(4)
    centroids = [(air, track) for air in (5.0, 35.0) for track in (10.0, 50.0)]
    races = [
        (n, *(value + rng.random() for value in centroids[n % 4])) for n in range(40)
    ]
    constants = {"season_id": 1, "time_ms": 0, "humidity": 0.1, "wind_speed": 2.7}
    weather = table(
        spark, "session_weather", "round_no air_temp track_temp", *races, **constants
    )
    first, second = (
        collect_sorted(
            clusters.race_condition_clusters(weather.repartition(n)),
            "round_no cluster_no",
        )
        for n in (1, 7)
    )
    assert first == second
    assert (
        len({(n % 4, label) for n, label in first})
        == len({label for _, label in first})
        == 4
    )


def test_recall_uses_latest_report_per_lap(spark):
    causes = ["driver_error", "timing_fault", None, None, "car_trouble", None]
    scored = make_df(
        spark,
        "session_key bigint, driver_number bigint, lap_number int, cause string",
        [(9, 7, lap, cause) for lap, cause in enumerate(causes, 1)],
    )
    incidents = [
        (1, 1, "car trouble"),
        (2, 1, "DRIVER ERROR"),
        (3, 2, "driver error"),
        (4, 3, None),
    ]
    incidents += [(5, None, "timing fault"), (6, 99, "timing fault")]
    reports = table(
        spark,
        "incident_reports",
        "row_id lap_number cause",
        *incidents,
        session_key=9,
        driver_number=7,
    )
    assert collect_sorted(anomalies.recall_by_cause(scored, reports)) == [
        ("driver_error", 2, 2, 1, 1.0),
        ("unreported", 3, 1, 0, 1 / 3),
        ("unstated", 1, 0, 0, 0.0),
    ]


def test_clustering_handles_identical_races_and_missing_features(spark):
    weather = table(
        spark,
        "session_weather",
        "round_no time_ms air_temp",
        *[(1, 0, 10.0), (1, 0, 10.0), (1, 1, 30.0), (2, 0, 20.0), (3, 0, None)],
        season_id=1,
        track_temp=0.1,
        humidity=0.1,
        wind_speed=0.1,
    )
    clustered = clusters.race_condition_clusters(weather)
    assert collect_sorted(clustered, "round_no air_temp cluster_no") == [
        (1, 20.0, 0),
        (2, 20.0, 0),
    ]


def test_detects_injected_anomalies_without_false_positives(spark):
    # Synthetic race: a safety car on laps 8 and 9, one pit stop per car, seven injected anomalies.
    rng = random.Random(7)
    injected = {
        (1, 5): ("driver_error", (0, 7, 0)),
        (2, 24): ("car_trouble", (6, 0, 0)),
        (2, 25): ("car_trouble", (3, 3, 3)),
        (3, 4): ("timing_fault", (0, -20, 0)),
        (4, 6): ("timing_fault", (0, 0, 0)),
        # The sector loss is too small to detect from the total lap time.
        (7, 20): ("driver_error", (1.3, 0, 0)),
        # Normal pace, but the car retires after this lap.
        (8, 18): ("car_trouble", (0, 0, 0)),
    }
    laps, stints, pits = [], [], []
    for car in range(1, 13):
        pit_lap = 10 + car // 2
        stints += [
            (car, car, 1, "SOFT", 1, pit_lap),
            (-car, car, 2, "HARD", pit_lap + 1, 25),
        ]
        pits += [(car, car, pit_lap)] if car != 5 else []
        for lap in range(1, 19 if car == 8 else 26):
            pace = (
                30
                + car / 10
                + (0.04 * lap if lap <= pit_lap else 0.3)
                + 12 * (lap in (8, 9))
            )
            losses = injected.get(
                (car, lap), (None, (15 * (lap == pit_lap + 1), 0, 6 * (lap == pit_lap)))
            )
            sectors = [round(pace + rng.gauss(0, 0.1) + loss, 3) for loss in losses[1]]
            timing_error = 0.3 if (car, lap) == (4, 6) else 0
            laps.append((len(laps), car, lap, sum(sectors) + timing_error, *sectors))
    laps.append((len(laps), 6, 26, None, None, None, None))

    duration_cols = "lap_duration duration_sector_1 duration_sector_2 duration_sector_3"
    stint_cols = "stint_number compound lap_start lap_end"
    scored = anomalies.lap_anomaly_scores(
        table(
            spark,
            "feed_laps",
            f"row_id driver_number lap_number {duration_cols}",
            *laps,
            session_key=1,
        ),
        table(
            spark,
            "feed_stints",
            f"row_id driver_number {stint_cols}",
            *stints,
            session_key=1,
        ),
        table(
            spark, "feed_pits", "row_id driver_number lap_number", *pits, session_key=1
        ),
    )
    rows = collect_sorted(scored, "driver_number lap_number score cause")
    assert len(rows) == len(laps)
    assert {row[:2]: row[3] for row in rows if row[3]} == {
        key: injected[key][0] for key in injected
    }
    assert {row[:2] for row in rows if (row[2] or 0) >= anomalies.THRESHOLD} == set(
        injected
    )
    assert [row[:2] for row in rows if row[2] is None] == [(6, 26)]


@pytest.mark.parametrize(
    "lengths, retired", [([20] * 5 + [7], [(5, 7)]), ([5, 8, 12, 20], [])]
)
def test_flags_retirements_only_when_most_cars_finish(spark, lengths, retired):
    laps = [
        (100 * car + n, car, n + 1)
        for car, lap_count in enumerate(lengths)
        for n in range(lap_count)
    ]
    constants = {"session_key": 1, "lap_duration": 90.0}
    feed_laps = table(
        spark, "feed_laps", "row_id driver_number lap_number", *laps, **constants
    )
    empty_tables = table(spark, "feed_stints"), table(spark, "feed_pits")
    flagged = anomalies.lap_anomaly_scores(feed_laps, *empty_tables).where(
        "cause IS NOT NULL"
    )
    assert collect_sorted(flagged, "driver_number lap_number") == retired
