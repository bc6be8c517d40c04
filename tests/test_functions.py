"""Tests for column expressions against expected values computed in Python."""

import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, stdev

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapwise.functions import numbers, text_forms, times
from tests.support import make_df, collect_sorted, settings, utc


def apply(spark, column_fn, data_type, values):
    """Apply a column function to `values` and return the results in input order."""
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted(df.withColumn("value", column_fn(col("value"))))
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_iso_strings_parse_as_utc_in_any_session_time_zone(spark, zone):
    cases = {
        "2026-03-08T02:30:00": utc(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00.25Z": utc(2026, 3, 8, 2, 30, 0, 250_000),
        "2026-03-08T02:30:00+05:30": utc(2026, 3, 7, 21),
        "2026-02-30T02:30:00": None,
        "2026-03-08T02:30:00\n": None,
        "2026": None,
        "12:30": None,
        "now": None,
        "": None,
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(spark, times.parse_utc, "string", cases) == list(cases.values())


def test_timestamps_format_as_utc_in_any_session_time_zone(spark):
    timestamps = [utc(2026, 3, 8, 2, 30), utc(2026, 11, 1, 4, 0, 0, 120), None]
    formatted = ["2026-03-08 02:30:00", "2026-11-01 04:00:00.000120", None]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert (
            apply(spark, text_forms.instant_text, "timestamp", timestamps) == formatted
        )
        assert apply(spark, text_forms.parse_instant, "string", formatted) == timestamps


def test_add_seconds_columns_skips_missing_columns(spark):
    df = times.add_seconds_columns(
        make_df(spark, "q1_ms bigint", [(79_507,), (None,)]), "q1", "q2"
    )
    assert df.columns == ["q1_ms", "q1_seconds"]
    assert collect_sorted(df, "q1_seconds") == [(None,), (79.507,)]


def test_durations_match_pandas_format_and_round_trip(spark):
    rng = random.Random(1)
    micros = [
        0,
        1,
        -1,
        80_000_000,
        80_500_000,
        -1_500_000,
        86_400_000_000,
        -86_400_000_000,
    ]
    micros += [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(3, 16)
        for _ in "abc"
    ]
    formatted = [str(pd.Timedelta(microseconds=value)) for value in micros]
    assert apply(spark, text_forms.duration_text, "bigint", [*micros, None]) == [
        *formatted,
        None,
    ]
    assert apply(spark, text_forms.parse_duration, "string", formatted) == micros


def test_parse_duration_returns_null_for_invalid_input(spark):
    invalid = ["", "80.5", "0 days 1:20", "9" * 30 + " days 00:00:00", None]
    assert apply(spark, text_forms.parse_duration, "string", invalid) == [None] * len(
        invalid
    )


def test_numbers_use_plain_decimal_notation(spark):
    doubles = [25.0, 12.5, -0.1, 1e7, 1.25e-5, 1e21, None]
    formatted = [
        "25.0",
        "12.5",
        "-0.1",
        "10000000.0",
        "0.0000125",
        "1" + "0" * 21 + ".0",
        None,
    ]
    assert apply(spark, text_forms.decimal_text, "double", doubles) == formatted
    assert apply(spark, text_forms.whole_number_text, "int", [7, None]) == ["7.0", None]
    cases = {
        "7.0": 7,
        "7": 7,
        "-7.00": -7,
        "x": None,
        "7.9": None,
        "7e1": None,
        "9" * 12: None,
    }
    assert apply(spark, text_forms.parse_whole_number, "string", cases) == list(
        cases.values()
    )


def test_lists_match_python_repr_and_round_trip(spark):
    lists = [[], [""], ["a", "b, c"], ["O'Neil"], ['say "hi"'], ["'\"\\"]]
    lists += [["end\\", " 車隊 🏁 ", "']"]]
    formatted = list(map(repr, lists))
    assert apply(spark, text_forms.list_text, "array<string>", [*lists, None]) == [
        *formatted,
        None,
    ]
    assert apply(spark, text_forms.parse_list, "string", [*formatted, None]) == [
        *lists,
        None,
    ]


def test_list_round_trip_preserves_nulls_and_newlines(spark):
    def round_trip(array_col):
        return text_forms.parse_list(text_forms.list_text(array_col))

    lists = [["a", None, "null"], ["two\nlines\t\\n \\u0041"]]
    assert apply(spark, round_trip, "array<string>", lists) == lists


def test_mean_and_stddev_round_half_away_from_zero(spark):
    rng = random.Random(2)
    groups = [
        [1] * 39 + [2],
        [-1] * 39 + [-2],
        [0] * 63 + [1],
        [4, 3, 6, 6, 2, 2, 1, 5, 3, 4, 5],
    ]
    groups += [rng.choices(range(1, 23), k=rng.randrange(2, 25)) for _ in range(200)]
    df = make_df(
        spark, "n int, x int", [(n, x) for n, group in enumerate(groups) for x in group]
    )
    stats_df = df.groupBy("n").agg(
        numbers.rounded_mean(F.sum("x"), count("x")).alias("mean"),
        numbers.rounded_stddev(col("x")).alias("deviation"),
    )

    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert collect_sorted(stats_df) == [
        (
            n,
            round_half_up(mean(map(Decimal, group))),
            round_half_up(stdev(map(Decimal, group))),
        )
        for n, group in enumerate(groups)
    ]
