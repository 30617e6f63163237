"""Null-safe validity flags. A null input evaluates to false, never null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index


def is_true(condition: Column) -> Column:
    """Check that the condition is true, treating null as false."""
    return coalesce(condition, lit(False))


def is_email(text: Column) -> Column:
    """Check that the text contains an '@', with a '.' somewhere after the last '@'."""
    return is_true(text.contains("@") & substring_index(text, "@", -1).contains("."))


def is_between(date_col: Column, start: date, end: date) -> Column:
    """Check that the date is between `start` and `end`, inclusive."""
    return is_true(date_col.between(start, end))


def is_positive(amount: Column) -> Column:
    """Check that the amount is greater than zero."""
    return is_true(amount > 0)


def is_ordered(start: Column, end: Column, *, strict: bool = False) -> Column:
    """Check that `end >= start`, or that `end > start` if `strict` is set."""
    return is_true(end > start if strict else end >= start)


def is_in(value: Column, accepted_values: Sequence[str]) -> Column:
    """Check that the value is in `accepted_values`."""
    return is_true(value.isin(*accepted_values))


def marks_defect(flag: str) -> Column:
    """Check whether the named silver flag indicates a defect. Only the duplicate flag does so when true."""
    return col(flag) if flag == "_is_duplicate" else ~col(flag)
