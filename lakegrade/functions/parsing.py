"""Strict parsing of source strings into typed values. Malformed values become null.

Spark's casts are too lenient on their own: they accept '2023-07' as a date and 'inf' or '1d' as numbers.
Each cast is therefore guarded by a regex that allows surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, signum, trim, try_to_date, when

from lakegrade.functions.exact import (
    decimal_digits,
    finite_or_null,
    significant_digits,
    to_cents,
)

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"^ *{_DATE_FRAGMENT} *\z"
_TIMESTAMP_PATTERN = rf"^ *{_DATE_FRAGMENT} \d\d:\d\d:\d\d(?:\.\d{{1,6}})? *\z"
_NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"^\d{1,18}+\z"
_MONEY_PATTERN = r"^\d{1,15}+(?:\.\d\d?+)?\z"


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a valid calendar date formatted as yyyy-MM-dd, or with the given datetime `pattern`."""
    if pattern is not None:
        return try_to_date(trim(text), pattern)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd HH:mm:ss with up to six fractional digits as UTC, regardless of the session time zone."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        concat(trim(text), lit("Z")).try_cast("timestamp"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return finite_or_null(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def parse_cents(text: Column) -> Column:
    """Parse a number to two decimal places, rounding half-even on all input digits rather than the nearest double."""
    already_rounded = when(text.rlike(_MONEY_PATTERN), text.try_cast("double"))
    return coalesce(already_rounded, when(text.rlike(_NUMBER_PATTERN), to_cents(text)))


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return 0 if it is null, malformed or overflows 64 bits."""
    double_value = text.try_cast("double")
    has_integer_part = text.rlike(_NUMBER_PATTERN) & (F.abs(double_value) >= 1)
    # The cast rounds to the nearest integer. The magnitude rounded up if its digits are not a prefix of the input's.
    rounded = text.try_cast("decimal(20,0)")
    is_rounded_up = ~significant_digits(text).startswith(decimal_digits(rounded))
    truncated = when(
        has_integer_part,
        rounded.try_cast("long")
        - (is_rounded_up.cast("int") * signum(double_value)).cast("long"),
    )
    return coalesce(
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")), truncated, lit(0)
    )
