"""Codecs and layouts that map typed columns to and from CSV, keeping reads and writes in sync."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, nullif, try_multiply

from lapwise.functions import text_forms
from lapwise.functions.times import MICROS_PER_SECOND, seconds_to_micros
from lapwise.keys import SEASON_KEY


class FieldCodec(NamedTuple):
    """Functions that serialize one type of value to text and parse it back.

    `stays_text` marks codecs with no portable database type. `is_bare` marks codecs whose output
    never needs quoting in a CSV file.
    """

    write: Callable[[Column], Column]
    read: Callable[[Column], Column]
    stays_text: bool = False
    is_bare: bool = False


_unquoted_codec = partial(FieldCodec, is_bare=True)


def _cast_codec(data_type: str) -> FieldCodec:
    return _unquoted_codec(
        lambda value: value.cast("string"), lambda text: text.try_cast(data_type)
    )


TEXT = FieldCodec(lambda value: value, lambda text: text)
NON_EMPTY_TEXT = FieldCodec(lambda value: nullif(value, lit("")), TEXT.read)
INT = _cast_codec("int")
BIGINT = _cast_codec("bigint")
DATE = _cast_codec("date")
INT_AS_FLOAT = _unquoted_codec(
    text_forms.whole_number_text, text_forms.parse_whole_number
)
DECIMAL = _unquoted_codec(text_forms.decimal_text, lambda text: text.try_cast("double"))
BOOLEAN = _unquoted_codec(text_forms.flag_text, lambda text: text.try_cast("boolean"))
TIMESTAMP = _unquoted_codec(text_forms.instant_text, text_forms.parse_instant)
LIST = FieldCodec(text_forms.list_text, text_forms.parse_list, stays_text=True)

# Numeric seconds at microsecond precision, which removes floating-point error from summed doubles.
SECONDS = _unquoted_codec(
    lambda seconds: text_forms.decimal_text(
        seconds_to_micros(seconds) / MICROS_PER_SECOND
    ),
    DECIMAL.read,
)

# Duration codecs, named after the unit of the typed column.
MICROS_DURATION = _unquoted_codec(
    text_forms.duration_text, text_forms.parse_duration, stays_text=True
)
MILLIS_DURATION = _unquoted_codec(
    lambda millis: text_forms.duration_text(try_multiply(millis, lit(1000))),
    lambda text: call_function("div", text_forms.parse_duration(text), lit(1000)),
    stays_text=True,
)
SECONDS_DURATION = _unquoted_codec(
    lambda seconds: text_forms.duration_text(seconds_to_micros(seconds)),
    lambda text: text_forms.parse_duration(text) / MICROS_PER_SECOND,
    stays_text=True,
)

_CODECS_BY_TYPE = {
    "string": TEXT,
    "int": INT,
    "bigint": BIGINT,
    "double": DECIMAL,
    "boolean": BOOLEAN,
    "date": DATE,
    "timestamp": TIMESTAMP,
    "array<string>": LIST,
}


class Layout:
    """The CSV schema of a named table, with each field given as (header, typed column, codec).

    `season_id` is the partition column, so it is stored in the directory name instead of a field.
    """

    def __init__(self, name: str, *fields: tuple[str, str, FieldCodec]):
        self.name = name
        self.fields = fields
        self.headers = [header for header, _, _ in fields]
        self.bare_headers = [header for header, _, codec in fields if codec.is_bare]
        self.columns = list(dict.fromkeys(column for _, column, _ in fields))

    @classmethod
    def of(cls, name: str, df: DataFrame) -> "Layout":
        """Infer a layout from `df`, using column names as headers and each type's default codec."""
        dtypes = df.drop(*SEASON_KEY).dtypes
        return cls(
            name,
            *(
                (column, column, _CODECS_BY_TYPE[data_type])
                for column, data_type in dtypes
            )
        )

    def headers_of(self, *columns: str) -> list[str]:
        """Return the headers `decode` reads for `columns`, skipping columns not in the layout."""
        header_by_column = {
            column: header for header, column, _ in self.fields if column in columns
        }
        return list(header_by_column.values())

    def encode(self, df: DataFrame) -> DataFrame:
        """Serialize typed rows to this layout's string columns, in order, after the season key."""
        encoded = (
            codec.write(col(column)).alias(header)
            for header, column, codec in self.fields
        )
        return df.select(*SEASON_KEY, *encoded)

    def for_database(self, records: DataFrame) -> DataFrame:
        """Parse CSV records into typed columns named by header. Durations and lists stay text."""
        decoded = (
            (TEXT if codec.stays_text else codec).read(col(header)).alias(header)
            for header, _, codec in self.fields
        )
        return records.select(*decoded, *SEASON_KEY)

    def decode(self, records: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Parse CSV records into typed columns, followed by `extra_columns`.

        Each column is read from the last of its fields present in `records`, and is null if none
        is present.
        """
        input_headers = set(records.columns)
        null_string = lit(None).cast("string")
        sources = {column: (null_string, codec) for _, column, codec in self.fields}
        for header, column, codec in self.fields:
            if header in input_headers:
                sources[column] = (col(header), codec)
        decoded = (
            codec.read(text).alias(column) for column, (text, codec) in sources.items()
        )
        return records.select(*SEASON_KEY, *decoded, *extra_columns)
