"""Tests for formatting and counting CSV records."""

from itertools import product

from pyspark.sql.functions import struct, to_csv

from lapwise.layouts.dialect import WRITE_OPTIONS
from lapwise.sinks.drafts import format_csv_line
from tests.support import make_df, collect_sorted


def test_format_csv_line_matches_to_csv_without_calling_it(spark):
    alphabet = "a,\"'\n\r\t\0\\# 車"
    values = [
        None,
        *(
            "".join(chars)
            for size in range(4)
            for chars in product(alphabet, repeat=size)
        ),
    ]
    df = make_df(spark, "a string, b string", [(value, value) for value in values])
    actual_df = df.select(format_csv_line(["a", "b"]).alias("line"))
    expected_df = df.select(to_csv(struct("a", "b"), WRITE_OPTIONS).alias("line"))
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert "to_csv" not in actual_df._jdf.queryExecution().analyzed().toString()
