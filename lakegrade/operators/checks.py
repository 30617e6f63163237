"""Quality checks, and how their failures are counted per entity.

A check says what is wrong; it knows nothing of thresholds. All checks that need no shuffle share one scan of a table.
Each uniqueness or foreign-key check adds a scan of its key column alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lit,
    shiftright,
    try_divide,
)

from lakegrade.concurrency import summarize_error
from lakegrade.domains import SOURCE_ENTITY_COLUMN
from lakegrade.functions.chance import bernoulli
from lakegrade.functions.dates import age_hours, to_utc, to_utc_date
from lakegrade.functions.flags import is_true, is_in
from lakegrade.operators.frames import unpivot_columns, union_all
from lakegrade.operators.integrity import count_duplicate_keys, count_orphans


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Fails every row for which `fails` is true. A null condition passes."""

    fails: Column


@dataclass(frozen=True, eq=False)
class TableCheck:
    """Judges an entity's rows together; `failures` is an aggregate expression."""

    failures: Column


@dataclass(frozen=True)
class UniqueCheck:
    """Fails rows whose `key` repeats within their entity.

    Failures are counted in pairs, that is half of all such rows, or with `surplus` as the copies beyond the first.
    """

    key: str
    nulls_repeat: bool = False
    surplus: bool = False


@dataclass(frozen=True, eq=False)
class ForeignKeyCheck:
    """Fails rows whose `key` is null or has no row in `parents` within the same entity."""

    key: str
    parents: DataFrame


@dataclass(frozen=True)
class InvalidCheck:
    """Stands for a check that cannot run, so that it is reported instead of stopping the others."""

    why: str


Check = RowCheck | TableCheck | UniqueCheck | ForeignKeyCheck | InvalidCheck


def not_null(column: str) -> RowCheck:
    """The value must be there."""
    return RowCheck(col(column).isNull())


def contains(column: str, part: str) -> RowCheck:
    """A value that is there must hold `part`."""
    return RowCheck(~col(column).contains(part))


def matches(column: str, pattern: str) -> RowCheck:
    """A value that is there must match the regular expression as a whole, as a national id does."""
    return RowCheck(~col(column).rlike(rf"\A(?:{pattern})\z"))


def within_dates(column: str, first: date, last: date) -> RowCheck:
    """A date that is there must lie from `first` to `last`."""
    return RowCheck(~col(column).between(first, last))


def not_equal_to(column: str, value: str) -> RowCheck:
    """Counts the rows with a value whose rate is being watched."""
    return RowCheck(col(column) == value)


def equals_column(column: str, expected: str) -> RowCheck:
    """The value must equal that of the column `expected`. A null fails."""
    return RowCheck(~is_true(col(column) == col(expected)))


def in_order(earlier: str, later: str, *, strict: bool = False) -> RowCheck:
    """Where both are there, `later` must not come before `earlier`; if `strict`, it must come after."""
    return RowCheck(col(later) <= col(earlier) if strict else col(later) < col(earlier))


def greater_than(column: str, floor: float) -> RowCheck:
    """A number that is there must exceed `floor`."""
    return RowCheck(col(column) <= floor)


def at_most(column: str, ceiling: float) -> RowCheck:
    """A number that is there must not exceed `ceiling`."""
    return RowCheck(col(column) > ceiling)


def one_of(
    column: str, accepted: Sequence[str], *, null_fails: bool = True
) -> RowCheck:
    """The value must come from a list."""
    return RowCheck(
        ~is_in(col(column), accepted) if null_fails else ~col(column).isin(*accepted)
    )


def fresh(
    column: str, as_of: datetime, days: int, *, by_calendar: bool = False
) -> TableCheck:
    """One failure if the newest time is more than `days` whole days old, or that many dates back `by_calendar`."""
    newest = F.max(column)
    if by_calendar:
        age = datediff(lit(to_utc(as_of).date()), to_utc_date(newest))
    else:
        age = F.floor(age_hours(newest, as_of) / 24)
    return TableCheck(is_true(age > days).cast("long"))


def count_failures(
    rows: DataFrame, checks: Mapping[str, Check], by: str = SOURCE_ENTITY_COLUMN
) -> DataFrame:
    """One row per entity and check: `entity`, `check_name`, `rows_total`, `rows_failed` and `error`.

    A check that does not fit the table has a null `rows_failed` and the reason in `error`.
    """
    try:
        return _count_failures(rows, checks, by)
    except AnalysisException:
        return _count_failures(
            rows,
            {name: _validate_check(rows, check, by) for name, check in checks.items()},
            by,
        )


def estimate_failures(
    rows: DataFrame,
    checks: Mapping[str, Check],
    fraction: float,
    seed: int,
    by: str = SOURCE_ENTITY_COLUMN,
) -> DataFrame:
    """Estimate the failure rates of the row checks from a sample. Rows outside it are counted but never cleansed."""
    failures = {
        name: check.fails
        for name, check in checks.items()
        if isinstance(check, RowCheck)
    }
    sample = rows.filter(bernoulli(col("row_id"), fraction, seed, "preview")).groupBy(
        by
    )
    failed = [count_if(fails).alias(name) for name, fails in failures.items()]
    sampled = sample.agg(count("*").alias("sample_rows"), *failed)
    counts = (
        rows.groupBy(by)
        .agg(count("*").alias("rows_total"))
        .join(sampled, by, "left")
        .fillna(0)
    )
    per_check = unpivot_columns(
        "check_name", {name: {"sample_failed": col(name)} for name in failures}
    )
    return counts.select("*", per_check).select(
        col(by).alias("entity"),
        "check_name",
        "rows_total",
        "sample_rows",
        "sample_failed",
        try_divide(100 * col("sample_failed"), "sample_rows").alias("estimated_pct"),
    )


def _validate_check(rows: DataFrame, check: Check, by: str) -> Check:
    try:
        _count_failures(rows, {"trial": check}, by)
    except AnalysisException as error:
        return InvalidCheck(summarize_error(error))
    return check


def _count_failures(rows: DataFrame, checks: Mapping[str, Check], by: str) -> DataFrame:
    keyed = {
        name: check
        for name, check in checks.items()
        if isinstance(check, UniqueCheck | ForeignKeyCheck)
    }
    shared = {name: check for name, check in checks.items() if name not in keyed}
    parts = [
        _count_key_check_failures(rows, name, check, by)
        for name, check in keyed.items()
    ]
    if shared or not parts:
        parts.append(_count_row_check_failures(rows, shared, by))
    return union_all(parts).select(
        col(by).alias("entity"), "check_name", "rows_total", "rows_failed", "error"
    )


def _count_row_check_failures(
    rows: DataFrame, checks: Mapping[str, Check], by: str
) -> DataFrame:
    if not checks:
        return _count_row_check_failures(rows.limit(0), {"": InvalidCheck("")}, by)
    no_error = lit(None).cast("string")
    results = {}
    for name, check in checks.items():
        if isinstance(check, InvalidCheck):
            results[name] = {
                "rows_failed": lit(None).cast("long"),
                "error": lit(check.why),
            }
        else:
            failures = (
                count_if(check.fails)
                if isinstance(check, RowCheck)
                else check.failures.cast("long")
            )
            results[name] = {"rows_failed": failures, "error": no_error}
    return rows.groupBy(by).agg(
        count("*").alias("rows_total"), unpivot_columns("check_name", results)
    )


def _count_key_check_failures(
    rows: DataFrame, name: str, check: UniqueCheck | ForeignKeyCheck, by: str
) -> DataFrame:
    if isinstance(check, ForeignKeyCheck):
        counted = count_orphans({name: rows}, check.parents, check.key, by)
        failed = col("rows_failed")
    else:
        counted = count_duplicate_keys(
            rows, check.key, by, nulls_repeat=check.nulls_repeat
        )
        failed = (
            col("surplus_rows")
            if check.surplus
            else count_duplicate_pairs(col("repeated_rows"))
        )
    no_error = lit(None).cast("string").alias("error")
    return counted.select(
        by,
        lit(name).alias("check_name"),
        "rows_total",
        failed.alias("rows_failed"),
        no_error,
    )


def count_duplicate_pairs(repeated_rows: Column) -> Column:
    """Half the number of rows that share their key, rounded down."""
    return shiftright(repeated_rows, 1)
