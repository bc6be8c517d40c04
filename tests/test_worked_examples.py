"""Test queries on small sample datasets against manually calculated results."""

from datetime import date

import pytest

from lapwise.catalog import discover_queries
from lapwise.sources.schemas import TABLES
from tests.support import land_rows, make_records, collect_sorted, utc

QUERIES = discover_queries()
RACE = {"season_id": 1, "round_no": 1}
CAR = {"session_key": 9, "driver_number": 7}
A = {"driver_number": 7, "driver_id": "a"}
OLD, NEW = utc(2026, 6, 1), utc(2026, 6, 8)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on rows keyed by table name. Omitted tables are empty."""

    def run_query(query_name, columns="*", **tables):
        for table_name in TABLES:
            land_rows(tmp_path / query_name, table_name, tables.get(table_name, []))
        return collect_sorted(
            QUERIES[query_name](spark, str(tmp_path / query_name)), columns
        )

    return run_query


def make_laps(columns, *rows, **common_fields):
    return make_records(
        f"driver_number lap_number {columns}", *rows, **RACE, **common_fields
    )


def make_standings(columns, *rows, kind="driver", **common_fields):
    return make_records(
        f"entrant_id fetched_at {columns}",
        *rows,
        season_id=1,
        kind=kind,
        **common_fields,
    )


# Car 1 misses round 2, car 3 joins in round 4, round 3 has no results and one row is duplicated.
SEASON_RESULTS = make_records(
    "round_no kind driver_number position_no points",
    (1, "R", 1, 1, 10.0),
    (1, "R", 1, 1, 10.0),
    (1, "R", 2, 2, 6.0),
    (2, "S", 2, 1, 4.0),
    (2, "Q", 3, 1, None),
    (4, "R", 1, 3, None),
    (4, "R", 2, 1, 10.0),
    (4, "R", 3, 1, 10.0),
    season_id=1,
)


def test_championship_table_carries_forward_absent_drivers_and_breaks_ties_by_race_wins(
    ask,
):
    columns = "round_no driver_number points wins standing gap_to_leader places_moved"
    assert ask(
        "championship_table_by_round", columns, session_results=SEASON_RESULTS
    ) == [
        (1, 1, 10.0, 1, 1, 0.0, None),
        (1, 2, 6.0, 0, 2, 4.0, None),
        (2, 1, 10.0, 1, 1, 0.0, 0),
        (2, 2, 10.0, 0, 2, 0.0, 0),
        (4, 1, 10.0, 1, 2, 10.0, -1),
        (4, 2, 20.0, 1, 1, 0.0, 1),
        (4, 3, 10.0, 1, 2, 10.0, None),
    ]


def test_leader_keeps_lead_when_tied_on_points_with_more_wins(ask):
    assert ask("championship_lead_spells", session_results=SEASON_RESULTS) == [
        (1, 1, 2, 1, 2, 10.0),
        (1, 4, 4, 2, 1, 20.0),
    ]


def test_driver_who_can_tie_leader_is_in_contention(ask):
    drivers = [("a", NEW, 100.0), ("b", NEW, 42.0), ("c", NEW, None), ("d", OLD, 500.0)]
    rounds = [(2, "conventional"), (3, None), (4, "sprint_qualifying"), (5, "testing")]
    assert ask(
        "title_contenders",
        standings=make_standings("points", *drivers, after_round=2),
        event_schedule=make_records("round_no event_format", *rounds, season_id=1),
    ) == [
        (1, "a", 100.0, 2, 158.0, True),
        (1, "b", 42.0, 2, 100.0, True),
        (1, "c", 0.0, 2, 58.0, False),
    ]


def test_points_rollup_distinguishes_null_team_from_subtotal(ask):
    result_rows = [
        ("A", 1, 1, 15.0),
        ("A", 1, 1, 15.0),
        ("A", 2, 2, 5.0),
        (None, 3, 3, None),
    ]
    results = make_records(
        "team_name driver_number position_no points", *result_rows, kind="R", **RACE
    )
    assert ask("points_rollup", session_results=results) == [
        ("all", None, None, None, 3, 1, 20.0, None),
        ("driver", 1, None, 3, 1, 0, 0.0, None),
        ("driver", 1, "A", 1, 1, 1, 15.0, 0.75),
        ("driver", 1, "A", 2, 1, 0, 5.0, 0.25),
        ("season", 1, None, None, 3, 1, 20.0, 1.0),
        ("team", 1, None, None, 1, 0, 0.0, 0.0),
        ("team", 1, "A", None, 2, 1, 20.0, 1.0),
    ]


def test_scoring_streak_spans_series_in_date_order(ask):
    event_days = [(1, 1, 1), (2, 1, 2), (1, 2, 3), (2, 2, 4), (1, 3, None)]
    events = [
        (season, season, round_no, day and date(2026, 6, day))
        for season, round_no, day in event_days
    ]
    result_rows = [
        (1, 1, 1, 25.0),
        (2, 1, 12, None),
        (1, 2, 3, 15.0),
        (2, 2, 4, 12.0),
        (1, 3, 1, 25.0),
    ]
    assert ask(
        "driver_careers",
        event_schedule=make_records("season_id series_id round_no event_date", *events),
        session_results=make_records(
            "season_id round_no position_no points", *result_rows, kind="R", **A
        ),
    ) == [("a", 4, 2, 2, 1, 2, 52.0, date(2026, 6, 1), date(2026, 6, 4), 2)]


def test_lap_chart_breaks_ties_by_lower_driver_number_and_skips_null_end_times(ask):
    rows = [
        (1, 1, 0, 100),
        (2, 1, 0, 100),
        (3, 1, 0, None),
        (1, 2, 100, 105),
        (2, 2, 100, 90),
    ]
    columns = "lap_number driver_number running_position gap_to_leader_ms interval_ms places_gained"
    laps = make_laps("lap_start_ms lap_time_ms", *rows, (3, 2, 110, 90), rows[0])
    assert ask("race_lap_chart", columns, session_laps=laps) == [
        (1, 1, 1, 0, None, None),
        (1, 2, 2, 0, 0, None),
        (2, 1, 3, 15, 5, -2),
        (2, 2, 1, 0, None, 1),
        (2, 3, 2, 10, 10, None),
    ]


def test_undercut_requires_rival_pit_stop_one_to_three_laps_later(ask):
    # Car 2 runs 5 ms behind, pits on lap 3 and is then 7 ms ahead. The race ends on lap 6, except
    # where car 1 pits on lap 7. Each round number equals the lap on which car 1 pits.
    rows = [
        (
            rival_pit_lap,
            car,
            lap,
            100 * lap + (car - 1) * (5 if lap < 3 else -7),
            {pit_lap: 1}.get(lap),
        )
        for rival_pit_lap in (2, 3, 4, 6, 7)
        for car, pit_lap in ((1, rival_pit_lap), (2, 3))
        for lap in range(1, max(rival_pit_lap, 6) + 1)
    ]
    columns = "round_no driver_number lap_number lap_start_ms pit_in_ms"
    laps = make_records(columns, *rows, season_id=1, lap_time_ms=100)
    assert ask("undercut_attempts", session_laps=laps) == [
        (1, 4, 2, 3, 1, 4, 5, -7, True),
        (1, 6, 2, 3, 1, 6, 5, None, None),
    ]


def test_pit_time_loss_does_not_substitute_later_lap_for_missing_out_lap(ask):
    laps = make_laps(
        "lap_time_ms is_accurate pit_in_ms pit_out_ms compound",
        (7, 1, 80, True, None, None, "SOFT"),
        (7, 2, 90, False, 165, None, "SOFT"),
        (7, 3, 100, False, None, 187, "HARD"),
        (7, 4, 83, True, None, None, "HARD"),
        (7, 5, 95, False, 440, None, "HARD"),
        (7, 7, 99, False, None, 560, "WET"),
    )
    assert ask("pit_time_loss", session_laps=laps) == [
        (1, 1, 7, 2, 22, "SOFT", "HARD", 27.0),
        (1, 1, 7, 5, None, "HARD", None, None),
    ]


def test_lap_without_valid_times_ends_slow_period(ask):
    lap_times = [80] * 6 + [100, 120, 160, 0, 101]
    laps = make_laps(
        "lap_time_ms",
        *((7, lap, lap_time) for lap, lap_time in enumerate(lap_times, 1)),
    )
    assert ask("slow_periods", session_laps=laps) == [
        (1, 1, 8, 9, 2.0),
        (1, 1, 11, 11, 101 / 80),
    ]


def test_rain_period_ends_only_on_dry_reading(ask):
    readings = [
        (10, True),
        (10, True),
        (20, None),
        (900, True),
        (910, False),
        (920, True),
    ]
    lap_rows = [
        (7, 1, 9, "WET"),
        (7, 2, 10, "WET"),
        (7, 3, 900, "wet"),
        (7, 4, 901, "WET"),
    ]
    assert ask(
        "rain_spells",
        session_weather=make_records("time_ms rainfall", *readings, **RACE),
        session_laps=make_laps("lap_start_ms compound", *lap_rows, lap_rows[1]),
    ) == [(1, 1, 10, 900, 2, 2, 1), (1, 1, 920, 920, 1, 0, 0)]


def test_tyre_degradation_requires_three_distinct_tyre_ages(ask):
    laps = make_laps(
        "stint tyre_life lap_time_ms is_accurate",
        *[(7, 1, 1, 1, 800, True), (7, 2, 1, 2, 830, True), (7, 3, 1, 3, 830, True)]
        * 2,
        (7, 4, 1, 4, 999, False),
        *[(7, 5, 2, 1, 800, True), (7, 6, 2, 1, 810, True), (7, 7, 2, 2, 820, True)],
        compound="SOFT",
    )
    assert ask("tyre_degradation", session_laps=laps) == [
        (1, 1, 7, 1, "SOFT", 3, 820.0, 15.0)
    ]


def test_pit_ranking_baseline_includes_stops_without_team(ask):
    stops = [
        (1, 1, 99.0),
        (2, 1, 20.0),
        (3, 2, 20.0004),
        (4, 3, 24.0),
        (5, 4, 30.0),
        (6, 5, 0.0),
    ]
    teams = [
        (1, 1, "Old"),
        (2, 1, "A"),
        (3, 1, None),
        (4, 2, "B"),
        (5, 3, "C"),
        (6, 5, "D"),
    ]
    assert ask(
        "team_pit_ranking",
        feed_pits=make_records(
            "row_id driver_number lane_duration", *stops, session_key=9, lap_number=5
        ),
        feed_drivers=make_records(
            "row_id driver_number team_name", *teams, session_key=9
        ),
        feed_sessions=make_records(
            "session_key season_id session_name", (9, 1, "RACE")
        ),
    ) == [
        (1, "A", 1, 20000, -2000.0, 1),
        (1, "B", 1, 20000, -2000.0, 1),
        (1, "C", 1, 24000, 2000.0, 3),
    ]


CALENDAR_TABLES = {
    "event_schedule": make_records(
        "round_no session5_utc", (1, OLD), (2, NEW), (3, NEW), season_id=1
    ),
    "feed_sessions": make_records(
        "session_key date_start is_cancelled",
        (9, "2026-06-01T00:00:00", True),
        (8, "2026-06-08T02:00:00+02:00", None),
        (7, "soon", False),
        season_id=1,
        session_name="Race",
        date_end="2026-06-09T00:00:00",
    ),
}


def test_cancelled_race_shifts_later_feed_round_numbers(ask):
    rounds = ask("round_number_reconciliation", **CALENDAR_TABLES)
    assert rounds == [(7, 1, 2, None, None), (8, 1, 1, 2, 1)]


def test_lap_times_match_within_half_a_millisecond_or_when_both_null(ask):
    feed_rows = [
        (1, 1, 70.0),
        (2, 1, 80.0004),
        (3, 2, None),
        (4, 3, 80.001),
        (5, 4, None),
        (6, 6, 80.0),
    ]
    core_rows = [
        (7, 1, 80_000),
        (7, 1, 80_000),
        (7, 2, None),
        (7, 3, 80_000),
        (7, 4, 80_000),
        (7, 5, 1),
    ]
    assert ask(
        "lap_source_reconciliation",
        feed_laps=make_records("row_id lap_number lap_duration", *feed_rows, **CAR),
        session_laps=make_laps("lap_time_ms", *core_rows),
        **CALENDAR_TABLES,
    ) == [(9, 1, 1, 2, 2, 1, 1)]


def test_points_reconciliation_excludes_rounds_after_standings_snapshot(ask):
    result_rows = [
        (1, "R", 25.0),
        (1, "R", 25.0),
        (2, "S", 8.0),
        (2, "R", None),
        (3, "R", 18.0),
    ]
    standings_rows = [("a", NEW, 30.0), ("a", OLD, 1.0), ("b", NEW, None)]
    assert ask(
        "standings_points_reconciliation",
        standings=make_standings("points", *standings_rows, after_round=2),
        session_results=make_records(
            "round_no kind points", *result_rows, season_id=1, **A
        ),
    ) == [(1, "a", 2, 30.0, 25.0, 8.0, -3.0), (1, "b", 2, None, 0.0, 0.0, None)]


@pytest.mark.parametrize(
    "kind, other", [("driver", "constructor"), ("constructor", "driver")]
)
def test_dimensions_keep_latest_record_per_entrant_and_standings_keep_latest_snapshot(
    ask, kind, other
):
    rows = [("a", OLD, "X"), ("a", NEW, None), ("A", OLD, " y ")]
    standings = make_standings("nationality", *rows, kind=kind)
    standings += make_standings("", ("z", utc(2026, 7, 1)), kind=other)
    columns = f"{kind}_id nationality"
    assert ask(f"{kind}_master", columns, standings=standings) == [
        ("A", " y "),
        ("a", None),
    ]
    assert ask(f"{kind}_standings_current", columns, standings=standings) == [
        ("a", None)
    ]


def test_driver_constructors_are_split_into_parallel_arrays(ask):
    teams = [{"id": "y", "name": None}, {"id": "x", "name": "X"}]
    standings = make_standings(
        "constructors", ("a", NEW, teams), ("b", NEW, []), ("c", NEW, None)
    )
    columns = "driver_id constructor_ids constructor_names"
    assert ask("driver_standings_current", columns, standings=standings) == [
        ("a", ["y", "x"], [None, "X"]),
        ("b", [], []),
        ("c", None, None),
    ]


STARTED_EVENT_ROWS = make_records("event_name session1_utc", ("GP", OLD), **RACE)


def test_race_facts_keep_driver_without_laps_and_count_unclassified_best_lap(ask):
    result_rows = [
        ("R", 1, 1, 25.0),
        ("R", 1, 1, 25.0),
        ("Q", 1, 4, None),
        ("S", 1, 2, 7.0),
    ]
    result_rows.append(("R", 2, 2, None))
    lap_rows = [
        (1, 1, 0, None, None),
        (1, 2, 82, 160, "SOFT"),
        (1, 3, 81, None, "HARD"),
    ]
    lap_rows.append((3, 1, 79, None, None))
    readings = [
        (1, 30.0, False),
        (1, 30.0, False),
        (2, 33.0, None),
        (3, float("nan"), False),
    ]
    assert ask(
        "driver_race_facts",
        "driver_number quali_position sprint_points laps pit_stops best_lap_ms best_lap_gap_ms"
        " start_compound track_temp wet",
        event_schedule=STARTED_EVENT_ROWS,
        session_results=make_records(
            "kind driver_number position_no points", *result_rows, **RACE
        ),
        session_laps=make_laps(
            "lap_time_ms pit_in_ms compound", *lap_rows, lap_rows[1]
        ),
        session_weather=make_records("time_ms track_temp rainfall", *readings, **RACE),
    ) == [(1, 4, 7.0, 3, 1, 81, 2, "SOFT", 31.5, False), (2, *[None] * 7, 31.5, False)]


def test_key_audit_counts_duplicate_codes_and_unmatched_teams(ask):
    result_rows = [
        (1, "AAA", "Team"),
        (2, "AAA", "Team "),
        (3, None, None),
        (4, "", "TEAM"),
    ]
    standings = make_standings("driver_code", ("a", NEW, "AAA"), ("b", NEW, "AAA"))
    standings += make_standings(
        "constructor_name", ("t", NEW, "Team"), kind="constructor"
    )
    audit = ask(
        "reporting_key_audit",
        event_schedule=STARTED_EVENT_ROWS,
        standings=standings,
        session_results=make_records(
            "driver_number abbreviation team_name", *result_rows, kind="R", **RACE
        ),
    )
    assert ("complete_race_results", 1, 4, 1, 1, 1, 2) in audit
    assert ("driver_master", 1, 2, 0, 1, 0, 0) in audit
    assert len(audit) == 8
