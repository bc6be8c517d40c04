"""Formatters and parsers for the values in published CSV files.

Nulls are preserved in both directions, and malformed text parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    pmod,
    regexp_replace,
    replace,
    rpad,
    split,
    struct,
    substring_index,
    to_csv,
    transform,
    translate,
    when,
)

from lapwise.functions.times import MICROS_PER_SECOND, parse_utc

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_DIGIT_PAIRS = " ".join(f"{number:02d}" for number in range(100))
_DURATION_PATTERN = r"^-?\d{1,8} days \+?\d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"
_WHOLE_NUMBER_PATTERN = r"^-?\d+(\.0+)?\z"

# Bracketed lists are parsed as JSON arrays, with these options allowing non-standard syntax.
_LIST_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _format_two_digits(number: Column) -> Column:
    """Format 0 to 99 as two digits. An array lookup is far cheaper than casting and padding."""
    return get(split(lit(_DIGIT_PAIRS), " "), number.cast("int"))


def duration_text(micros: Column) -> Column:
    """Format microseconds as `0 days 00:01:19.507000`, omitting the fraction if it is zero.

    The sign applies only to the days, so -1.5 seconds is `-1 days +23:59:58.500000`.
    """
    micros_of_day = pmod(micros, lit(_MICROS_PER_DAY))
    fraction = (
        _format_two_digits(_integer_divide(micros_of_day, unit) % 100)
        for unit in (10_000, 100, 1)
    )
    return concat(
        _integer_divide(micros - micros_of_day, _MICROS_PER_DAY).cast("string"),
        when(micros < 0, " days +").otherwise(" days "),
        _format_two_digits(_integer_divide(micros_of_day, _MICROS_PER_HOUR)),
        lit(":"),
        _format_two_digits(
            _integer_divide(micros_of_day % _MICROS_PER_HOUR, _MICROS_PER_MINUTE)
        ),
        lit(":"),
        _format_two_digits(
            _integer_divide(micros_of_day % _MICROS_PER_MINUTE, MICROS_PER_SECOND)
        ),
        when(micros_of_day % MICROS_PER_SECOND == 0, "").otherwise(
            concat(lit("."), *fraction)
        ),
    )


def parse_duration(text: Column) -> Column:
    """Parse the output of `duration_text` into microseconds."""
    days = when(text.rlike(_DURATION_PATTERN), substring_index(text, " ", 1)).try_cast(
        "bigint"
    )
    # Parse the time as one packed integer, HHMMSSffffff, which is cheaper than parsing four fields.
    digits = replace(replace(substring_index(text, " ", -1), lit(":")), lit("."))
    packed = rpad(replace(digits, lit("+")), 12, "0").try_cast("bigint")
    hours = _integer_divide(packed, 10**10)
    minutes = _integer_divide(packed, 10**8) % 100
    return (
        days * _MICROS_PER_DAY
        + hours * _MICROS_PER_HOUR
        + minutes * _MICROS_PER_MINUTE
        + packed % 10**8
    )


def whole_number_text(number: Column) -> Column:
    """Format an integer as `7.0`."""
    return concat(number.cast("string"), lit(".0"))


def parse_whole_number(text: Column) -> Column:
    """Parse `7.0` or `7` as an integer. A direct cast would reject the former."""
    return when(
        text.rlike(_WHOLE_NUMBER_PATTERN), substring_index(text, ".", 1)
    ).try_cast("int")


def decimal_text(number: Column) -> Column:
    """Format a double in its shortest form, with at least one decimal place and no exponent."""
    default_text = number.cast("string")
    fixed_point_text = regexp_replace(
        format_string("%.340f", number), r"(\.\d+?)0*$", "$1"
    )
    # Check the magnitude first to avoid a second string conversion for typical values.
    has_exponent = (
        (F.abs(number) < 0.01) | (F.abs(number) > 1e6)
    ) & default_text.contains("E")
    return when(has_exponent, fixed_point_text).otherwise(default_text)


def flag_text(flag: Column) -> Column:
    """Format a boolean as `True` or `False`."""
    return when(flag, "True").when(~flag, "False")


def instant_text(moment: Column) -> Column:
    """Format a timestamp in UTC as `2026-03-06 01:30:00`, with fractional seconds if non-zero."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    text = replace(to_csv(struct(moment), options), lit(".000000"))
    return when(moment.isNotNull(), text)


def parse_instant(text: Column) -> Column:
    """Parse the output of `instant_text` into a timestamp."""
    return parse_utc(translate(text, " ", "T"))


def _quote_item(item: Column) -> Column:
    quote_char = when(item.contains("'") & ~item.contains('"'), '"').otherwise("'")
    escaped = replace(item, lit("\\"), lit("\\\\"))
    escaped = replace(escaped, quote_char, concat(lit("\\"), quote_char))
    return coalesce(concat(quote_char, escaped, quote_char), lit("null"))


def list_text(items: Column) -> Column:
    """Format an array of strings as `['a', "o'b"]`.

    An item is double-quoted only if it contains an apostrophe and no double quote. A null item
    is written as an unquoted `null`, so that parallel lists stay aligned.
    """
    return concat(lit("["), array_join(transform(items, _quote_item), ", "), lit("]"))


def parse_list(text: Column) -> Column:
    """Parse the output of `list_text` into an array of strings."""
    return from_json(text, "array<string>", _LIST_JSON_OPTIONS)
