"""Window operations over long histories, with task size bounded by time buckets rather than the total run count.

Entities and checks have low cardinality, so a window partitioned only by those keys would not scale. Instead, each
history is split into daily buckets and processed per bucket, and only the boundary rows are shuffled again by key.
A check that runs just a few times a day has only boundary rows, so its short history still ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from lakegrade.functions.dates import DAY, floor_time


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    bucket_duration: timedelta = DAY,
) -> DataFrame:
    """Add the window columns from `build_columns`, which may look back at most `reach` rows within a key.

    `order_by` must start with a timestamp column and have no ties within a key.
    """
    bucket_window = Window.partitionBy("_span", *keys).orderBy(*order_by)
    bucketed_df = df.withColumn(
        "_span", _time_bucket_id(keys, order_by[0], bucket_duration)
    ).withColumns(
        {
            "_is_head": row_number().over(bucket_window) <= reach,
            "_is_tail": lead(lit(True), reach).over(bucket_window).isNull(),
        }
    )
    non_head_df = bucketed_df.withColumns(build_columns(bucket_window)).filter(
        ~col("_is_head")
    )
    boundary_df = bucketed_df.filter(col("_is_head") | col("_is_tail"))
    head_df = boundary_df.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter("_is_head")
    return non_head_df.unionByName(head_df).drop("_span", "_is_head", "_is_tail")


def find_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    bucket_duration: timedelta = DAY,
) -> DataFrame:
    """Return one row per maximal streak of consecutive rows that satisfy `condition` (gaps and islands).

    Each row contains the keys, the streak's `length`, and the `order_by` values of its `first`, `last` and `next` rows.
    `next` is null for an ongoing streak. `order_by` must start with a timestamp column and have no ties within a key.
    """
    sort_key = struct(*order_by)
    row_segments_df = df.select(
        *keys,
        _time_bucket_id(keys, order_by[0], bucket_duration).alias("_span"),
        when(condition, 1).otherwise(0).cast("long").alias("length"),
        when(condition, sort_key).alias("first"),
        when(condition, sort_key).alias("last"),
        when(condition, None).otherwise(sort_key).alias("next"),
    )
    bucket_segments_df = _merge_streak_segments(row_segments_df, ["_span", *keys])
    is_complete = (col("_ended_before") > 0) & col("next").isNotNull()
    merged_df = _merge_streak_segments(bucket_segments_df.filter(~is_complete), keys)
    streaks_df = (
        bucket_segments_df.filter(is_complete).drop("_span").unionByName(merged_df)
    )
    return streaks_df.filter(col("length") > 0).drop("_ended_before")


def _time_bucket_id(
    keys: Sequence[str], timestamp_col: str, bucket_duration: timedelta
) -> Column:
    """Return a time bucket ID that is unique within a key and rarely collides across keys, which speeds up sorting."""
    return unix_micros(floor_time(col(timestamp_col), bucket_duration)).bitwiseXOR(
        xxhash64(*keys)
    )


def _merge_streak_segments(
    segments_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge each open segment with the following segments, up to and including the first closed one."""
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(coalesce("first", "next"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments_df.withColumn("_ended_before", count("next").over(preceding_window))
        .groupBy(*partition_cols, "_ended_before")
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("next").alias("next"),
        )
    )
