"""Inject defects into a table at a known rate to verify that the quality rules detect them.

Sampling and injection are separate steps: sampling adds a boolean flag column, which the injection functions read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    replace,
    struct,
    try_element_at,
    when,
)

from lakegrade.functions.chance import deterministic_uuid, uniform
from lakegrade.functions.flags import is_true
from lakegrade.operators.frames import broadcast_if_small, unpivot_columns
from lakegrade.operators.ranking import get_values_at_ranks
from lakegrade.operators.skew import join_null_safe

_BUCKETS = 8192


@dataclass(frozen=True, eq=False)
class SampleQuota:
    """Sample size per group: `rate` times the eligible row count, rounded, with a minimum of `at_least`."""

    rate: float
    rounding: Callable[[Column], Column] = floor
    at_least: int = 0
    eligible: Column | None = None

    def __post_init__(self) -> None:
        if not 0 < self.rate <= 1:
            raise ValueError(f"a rate lies above 0 and up to 1, not at {self.rate}")

    def of(self, row_count: Column) -> Column:
        """Return the sample size for `row_count` eligible rows, capped at `row_count`."""
        sample_size = self.rounding(row_count * Decimal(str(self.rate))).cast("long")
        return least(greatest(sample_size, lit(self.at_least)), row_count)


def flag_exact_sample(
    df: DataFrame,
    quotas: Mapping[str, SampleQuota],
    group_col: str,
    seed: int,
    identity: str = "row_id",
) -> DataFrame:
    """For each named quota, flag an exact-size random sample of every group, without replacement.

    Adds the boolean column `<name>` and the group's sample size as `n_<name>`. Each row gets a random sort key derived
    from `identity`, and the lowest keys are sampled. Only each group's cutoff is joined back, to avoid shuffling `df`.
    """
    sort_keys = {
        name: struct(uniform(col(identity), seed, name).alias("draw"), identity)
        for name in quotas
    }
    eligible = {
        name: lit(True) if quota.eligible is None else quota.eligible
        for name, quota in quotas.items()
    }

    # A large group's cutoff is close to the sampling rate, so random values above twice the rate can share one bucket.
    quota_columns = {
        name: {
            "_lot": sort_keys[name],
            "_eligible": eligible[name],
            "_coarse": least(
                floor(sort_keys[name]["draw"] / (2 * quota.rate) * _BUCKETS),
                lit(_BUCKETS),
            ),
        }
        for name, quota in quotas.items()
    }
    candidates = df.select(group_col, unpivot_columns("_quota", quota_columns)).filter(
        "_eligible"
    )
    sample_size = coalesce(
        *[
            when(col("_quota") == name, q.of(col("group_size")))
            for name, q in quotas.items()
        ]
    )
    quota_cutoffs = get_values_at_ranks(
        candidates,
        [group_col, "_quota"],
        col("_lot"),
        col("_coarse"),
        {"last": sample_size},
    )
    group_cutoffs = quota_cutoffs.groupBy(group_col).agg(
        map_from_entries(collect_list(struct("_quota", struct("rank", "value")))).alias(
            "_last"
        )
    )

    columns = {}
    for name in quotas:
        cutoff = try_element_at("_last", lit(name))
        columns[name] = is_true(eligible[name] & (sort_keys[name] <= cutoff["value"]))
        columns[f"n_{name}"] = coalesce(cutoff["rank"], lit(0))
    return (
        join_null_safe(df, broadcast_if_small(group_cutoffs), [group_col], "left")
        .withColumns(columns)
        .drop("_last")
    )


def nullify_column(df: DataFrame, flag_col: str, column: str) -> DataFrame:
    """Set `column` to null in the flagged rows."""
    return overwrite(df, flag_col, column, None)


def overwrite(df: DataFrame, flag_col: str, column: str, value: object) -> DataFrame:
    """Set `column` to a literal or an expression in the flagged rows."""
    return df.withColumn(column, when(col(flag_col), value).otherwise(col(column)))


def remove_text(df: DataFrame, flag_col: str, column: str, substring: str) -> DataFrame:
    """Remove every occurrence of `substring` from `column` in the flagged rows."""
    return overwrite(df, flag_col, column, replace(column, lit(substring)))


def make_negative(df: DataFrame, flag_col: str, columns: Sequence[str]) -> DataFrame:
    """Make the values of `columns` negative in the flagged rows. Zeros are unchanged."""
    for column in columns:
        df = overwrite(df, flag_col, column, 0 - F.abs(column))
    return df


def invert_dates(
    df: DataFrame, flag_col: str, start_col: str, end_col: str, days: int
) -> DataFrame:
    """Set `end_col` to `days` days before `start_col` in the flagged rows."""
    return overwrite(df, flag_col, end_col, date_sub(start_col, days))


def add_copies(
    df: DataFrame, flag_col: str, key: str, seed: int, identity: str = "row_id"
) -> DataFrame:
    """Duplicate the flagged rows in a single scan, giving each copy a new `key` and marking it with `is_copy`."""
    copy_flags = when(col(flag_col), lit([False, True])).otherwise(lit([False]))
    with_copies = df.withColumn("is_copy", explode(copy_flags))
    return overwrite(
        with_copies, "is_copy", key, deterministic_uuid(col(identity), seed, flag_col)
    )
