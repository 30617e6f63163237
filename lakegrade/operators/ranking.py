"""Compute exact ranks within arbitrarily large groups, without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from lakegrade.operators.frames import broadcast_if_small, unpivot_columns
from lakegrade.operators.skew import join_null_safe
from lakegrade.workspace import checkpoint_dataframe

ROWS_PER_SORT = 1_000_000


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    ranks: Mapping[str, Column],
) -> DataFrame:
    """Find the values at the given ascending ranks in each group, returning the keys, `label`, `rank` and `value`.

    `ranks` maps labels to 1-based ranks, as expressions over the keys and `group_size`; out-of-range ranks produce
    no row. `bucket` must be a non-decreasing binning of the value. A histogram over the buckets locates the bucket
    containing each rank, and a second pass sorts only the distinct values in that bucket.
    """
    bucketed_df = df.select(*keys, value.alias("value"), bucket.alias("_bucket"))
    window = Window.partitionBy(*keys)
    histogram = bucketed_df.groupBy(*keys, "_bucket").count()
    target_buckets = (
        histogram.withColumns(
            {
                "_before": _count_preceding_rows(window.orderBy("_bucket")),
                "group_size": F.sum("count").over(window),
            }
        )
        .select(
            "*",
            unpivot_columns(
                "label",
                {label: {"rank": rank.cast("long")} for label, rank in ranks.items()},
            ),
        )
        .withColumn("_offset", col("rank") - col("_before"))
        .filter(col("_offset").between(1, col("count")))
        .select(*keys, "_bucket", "label", "rank", "_offset")
    )
    candidates = join_null_safe(
        bucketed_df, broadcast_if_small(target_buckets), [*keys, "_bucket"]
    )
    counts = candidates.groupBy(*keys, "label", "rank", "_offset", "value").count()
    cumulative_df = counts.withColumn(
        "_before",
        _count_preceding_rows(Window.partitionBy(*keys, "label").orderBy("value")),
    )
    matched_df = cumulative_df.filter(
        (col("_offset") - col("_before")).between(1, col("count"))
    )
    return matched_df.select(*keys, "label", "rank", "value")


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    output_col: str,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which must have no ties.

    Inputs larger than `rows_per_sort` are range-partitioned, numbered per partition, then offset by the number of
    rows the group has in earlier partitions.
    """
    df = checkpoint_dataframe(df)
    num_partitions = ceil(df.count() / rows_per_sort)
    if num_partitions <= 1:
        return df.withColumn(
            output_col,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    counts = partitioned_df.groupBy(*keys, "_range").count()
    offsets = counts.withColumn(
        "_before", _count_preceding_rows(Window.partitionBy(*keys).orderBy("_range"))
    ).drop("count")
    local_ranks = partitioned_df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys, "_range").orderBy(*order_by)),
    )
    global_ranks = join_null_safe(local_ranks, offsets, [*keys, "_range"]).withColumn(
        output_col, col("_before") + col(output_col)
    )
    return global_ranks.drop("_range", "_before")


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window) - col("count")
