"""Synthetic input tables covering the edge cases the sources allow.

Values are drawn from low-cardinality domains, so ties, overlaps and duplicates are common, and
nullable columns are often null. The malformed JSON and unparseable dates are synthetic test data.
"""

import json
import random
from datetime import date, timedelta, timezone

from tests.support import utc

SEASONS = (7, 8, 9_000_000_000)
ROUNDS = (0, 1, 2, 3, 5, 6, 7, 9)
DRIVER_NUMBERS = (1, 2, 3, 4, 5, 70_000, 5_000_000_000)
DRIVER_CODES = ("AAA", "BBB", "CCC", "DDD", "aaa", " ", "")
TEAMS = (
    "Apex",
    "APEX",
    "Apex ",
    "Apax",
    'Bo "B", Ltd',
    "O'Neil\\",
    "車隊 🏁",
    "a'b\"c",
    "x\ny",
)
COMPOUNDS = ("SOFT", "HARD", "WET", "INTERMEDIATE", "soft")
INVALID_RESPONSE_BODIES = (
    "",
    " ",
    "[]",
    " [\n] ",
    '{"date": null}',
    '[{"rainfall": 1}',
    "<html>",
    "7",
    "[1] 2",
)


class _RandomDataGenerator(random.Random):
    def maybe(self, value, missing=0.1):
        return None if self.random() < missing else value

    def pick(self, *values, missing=0.1):
        return self.maybe(self.choice(values), missing)

    def monday(self):
        return utc(2026, 5, 4) + timedelta(weeks=self.randrange(8))

    def iso(self, timestamp):
        if self.random() < 0.1:
            return self.choice([None, "", "pending", "2026-13-41T10:00:00Z"])
        localized = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([330, -240])))
        )
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.choice([localized.isoformat(), naive_iso, f"{naive_iso}Z"])

    def with_repeats(self, rows):
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))

    def delivered(self, rows):
        """Shuffle the rows and assign each a `row_id` and an uncorrelated `landed_at`."""
        shuffled = enumerate(self.sample(rows, len(rows)), 1)
        return [
            {**row, "row_id": n * 70_001, "landed_at": self.monday()}
            for n, row in shuffled
        ]


def _race_start(season, round_no):
    if round_no == ROUNDS[-1]:
        return utc(2026, 8, 30, 13)
    return utc(2024 + SEASONS.index(season), 6, 1, 13) + timedelta(weeks=round_no)


def _race_keys():
    return [(season, round_no) for season in SEASONS for round_no in ROUNDS]


def _session_key(season, round_no):
    return season * 100 + 50 - round_no


def _generate_schedule(rng):
    return [
        {
            "season_id": season,
            "round_no": round_no,
            "series_id": season % 2,
            "season_year": 2024 + SEASONS.index(season),
            "venue": rng.pick("Ring", "ring", "Park"),
            "official_event_name": rng.pick(*TEAMS),
            "event_date": rng.maybe(_race_start(season, round_no).date()),
            "event_name": rng.pick("Spring, Cup", "Finale"),
            "event_format": rng.pick(
                *["conventional"] * 6, "sprint_qualifying", "testing"
            ),
            "session1_utc": rng.maybe(
                _race_start(season, round_no) + timedelta(hours=season % 3)
            ),
            "session5_utc": rng.maybe(
                _race_start(season, rng.choice([round_no] * 5 + [1]))
            ),
        }
        for season, round_no in _race_keys()
        if rng.random() < 0.95
    ]


def _generate_results(rng):
    return rng.with_repeats(
        [
            {
                "season_id": season,
                "round_no": round_no,
                "kind": kind,
                "driver_number": driver_number,
                "driver_id": rng.pick(
                    *[f"person{driver_idx + season % 3}"] * 9, "Émile"
                ),
                "abbreviation": rng.pick(*[DRIVER_CODES[driver_idx]] * 9, "AAA"),
                "full_name": rng.pick(*TEAMS, ""),
                "team_name": rng.pick(*[TEAMS[driver_idx // 3 * 2]] * 30, *TEAMS),
                "position_no": rng.pick(1, 2, 3, 4, 5),
                "grid_position": rng.pick(0, 1, 2, 3),
                "points": rng.pick(0.0, 0.0, 12.5, 25.0, float("nan")),
                "status": rng.pick(
                    "Finished", "Lapped", "Retired", "Did not start", "finished"
                ),
                "time_ms": rng.pick(0, 80_000, 80_500, -1_500, 90_061_001),
                **{
                    f"q{n}_ms": rng.pick(0, 70_000, 70_001, 71_500, missing=0.3)
                    for n in "123"
                },
                "landed_at": rng.monday(),
            }
            for season, round_no in _race_keys()
            for kind in rng.choice(["QR", "QR", "QRS", "QRS", "R", "S"])
            for driver_idx, driver_number in enumerate(DRIVER_NUMBERS)
            if rng.random() < 0.9
        ]
    )


def _generate_laps(rng):
    return rng.with_repeats(
        [
            {
                "season_id": season,
                "round_no": round_no,
                "driver_number": driver_number,
                "lap_number": lap,
                "driver": rng.pick(*DRIVER_CODES),
                "lap_start_ms": rng.maybe(lap * 75_000 + rng.randrange(4) * 100, 0.05),
                "lap_time_ms": rng.pick(
                    *[
                        (150_000 if lap in (4, 5, 9) else 75_000) + 100 * n
                        for n in range(6)
                    ],
                    0,
                    -1,
                ),
                "sector1_ms": rng.pick(25_000, 25_001),
                "stint": rng.maybe(1 + lap // 8),
                "compound": rng.pick(*[COMPOUNDS[lap // 8]] * 20, *COMPOUNDS),
                "tyre_life": rng.pick(lap, lap, 3),
                "fresh_tyre": rng.pick(True, False),
                "is_accurate": rng.pick(True, True, True, True, False),
                "pit_in_ms": rng.maybe(lap * 75_000 + 70_000, 0.8),
                "pit_out_ms": rng.maybe(lap * 75_000 + 15_000, 0.85),
                "landed_at": rng.monday(),
            }
            for season, round_no in rng.sample(_race_keys(), 14)
            for driver_number in DRIVER_NUMBERS
            for lap in range(1, 13)
            if rng.random() < 0.93
        ]
    )


def _generate_weather(rng):
    measures = ("air_temp", "humidity", "pressure", "track_temp", "wind_speed")
    return rng.with_repeats(
        [
            {
                "season_id": season,
                "round_no": round_no,
                "time_ms": time_ms,
                **{
                    name: rng.pick(10.0, 20.5, 31.25, float("nan")) for name in measures
                },
                "rainfall": rng.pick(True, True, False),
                "wind_direction": rng.pick(0, 359),
                "landed_at": rng.monday(),
            }
            for season, round_no in rng.sample(_race_keys(), 18)
            for time_ms in rng.sample(
                range(-75_000, 1_000_000, 37_500), rng.choice([1, 3, 15])
            )
        ]
    )


def _generate_standings(rng):
    return [
        {
            "season_id": season,
            "kind": kind,
            "fetched_at": utc(2026, 5, 4)
            + timedelta(weeks=week, microseconds=week % 2),
            "entrant_id": f"person{entrant}",
            "after_round": week + rng.randrange(2),
            "position_no": rng.pick(1, 1, 1, 2),
            "points": rng.pick(25.0, 25.0, 25.0, 133.0, float("nan")),
            "wins": rng.pick(0),
            "constructor_name": rng.pick(*TEAMS),
            "driver_code": rng.pick(*DRIVER_CODES),
            "date_of_birth": rng.maybe(date(2000, 2, 29)),
            "constructors": rng.maybe(
                [
                    rng.maybe({"id": rng.pick("apex"), "name": rng.pick(*TEAMS, "")})
                    for _ in range(rng.randrange(3))
                ]
            ),
        }
        for season in SEASONS
        for kind in ("driver", "constructor")
        for week in rng.sample(range(7), 5)
        for entrant in rng.sample(range(8), 6)
    ]


def _generate_sessions(rng):
    return [
        {
            "session_key": _session_key(*race),
            "season_id": race[0],
            "meeting_key": rng.maybe(race[1]),
            "session_name": rng.pick(*["Race"] * 9, "RACE", "race", "Race ", "Sprint"),
            "date_start": rng.iso(_race_start(*race)),
            "date_end": rng.iso(_race_start(*race) + timedelta(hours=1 + race[0] % 3)),
            "is_cancelled": rng.pick(*[False] * 9, True, missing=0.3),
        }
        for race in rng.sample(_race_keys(), 22)
    ]


def _generate_per_car_rows(rng, max_rows_per_session, make_fields):
    return rng.delivered(
        [
            {
                "session_key": _session_key(*race),
                "driver_number": rng.pick(*DRIVER_NUMBERS[3:]),
                **make_fields(_race_start(*race)),
            }
            for race in rng.sample(_race_keys(), 20)
            for _ in range(rng.choice([1, max_rows_per_session, max_rows_per_session]))
        ]
    )


def _generate_feed_lap(rng, start):
    lap = rng.randrange(0, 9)
    return {
        "lap_number": rng.maybe(lap),
        "date_start": rng.maybe(start + timedelta(seconds=90 * lap)),
        "lap_duration": rng.pick(
            75.0, 75.0, 75.0, 75.001, 75.1, 0.0, -1.0, float("nan")
        ),
        **{
            f"duration_sector_{n}": rng.pick(*[25.0] * 9, 25.002, 0.0)
            for n in (1, 2, 3)
        },
    }


def _generate_stint(rng, _start):
    return {
        "stint_number": rng.pick(1, 2, 3),
        "compound": rng.pick(*COMPOUNDS),
        "lap_start": rng.pick(1, 1, 3, 6),
        "lap_end": rng.pick(0, 3, 5, 2_000_000_000),
        "tyre_age_at_start": rng.pick(0, 3, missing=0.6),
    }


def _generate_pit_stop(rng, start):
    lap = rng.randrange(0, 9)
    entry_time = start + timedelta(
        seconds=90 * lap + rng.choice([-1.5, 0, 70.25, 1800, 1800.001])
    )
    return {
        "lap_number": rng.maybe(lap),
        "pit_date": rng.iso(entry_time),
        "lane_duration": rng.pick(21.5, 21.501, 24.0, 0.0),
    }


def _generate_incident(rng):
    causes = ("driver error", "CAR TROUBLE", "timing fault", "under review")
    return {"lap_number": rng.pick(1, 2, 3), "cause": rng.pick(*causes)}


def _responses(rng):
    def make_reading(start):
        fields = {
            "date": rng.iso(
                start + timedelta(seconds=rng.choice([-90_000, -1.5, 0, 80.5]))
            ),
            "rainfall": rng.pick(0, 0.0, 1, 0.5),
            "track_temperature": rng.pick(30, 41.5, "warm", True, [1]),
            "wind_direction": rng.pick(359, 12.75, -0.75),
            "mast": {"name": "tower [2]"},
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.9}

    def make_body(start):
        valid = json.dumps(
            [make_reading(start) for _ in range(4)], indent=rng.choice([None, 1])
        )
        return rng.pick(*[valid] * 9, *INVALID_RESPONSE_BODIES)

    return rng.delivered(
        [
            {
                "session_key": _session_key(*race),
                "http_status": rng.pick(*[200] * 12, 404, 429, 500),
                "body": make_body(_race_start(*race)),
            }
            for race in _race_keys() * 4
        ]
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    meetings = [
        {
            "season_id": season,
            "meeting_key": rng.maybe(key),
            "meeting_name": rng.pick(*TEAMS, ""),
        }
        for season, key in rng.choices(_race_keys(), k=30)
    ]
    return {
        "event_schedule": _generate_schedule(rng),
        "session_results": _generate_results(rng),
        "session_laps": _generate_laps(rng),
        "session_weather": _generate_weather(rng),
        "standings": _generate_standings(rng),
        "feed_sessions": _generate_sessions(rng),
        "feed_meetings": rng.delivered(meetings),
        "feed_drivers": _generate_per_car_rows(
            rng,
            8,
            lambda _: {
                "name_acronym": rng.pick(*DRIVER_CODES),
                "team_name": rng.pick(*TEAMS),
            },
        ),
        "feed_stints": _generate_per_car_rows(
            rng, 12, lambda start: _generate_stint(rng, start)
        ),
        "feed_laps": _generate_per_car_rows(
            rng, 50, lambda start: _generate_feed_lap(rng, start)
        ),
        "feed_pits": _generate_per_car_rows(
            rng, 15, lambda start: _generate_pit_stop(rng, start)
        ),
        "weather_responses": _responses(rng),
        "incident_reports": _generate_per_car_rows(
            rng, 3, lambda _: _generate_incident(rng)
        ),
    }
