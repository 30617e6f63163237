"""Joins and per-group operations that keep partitions balanced under data skew.

A window or a plain join sends all rows for a key to one task. These operators aggregate first, benefiting from Spark's
partial aggregation before the shuffle, then join the result back on a unique or salted key.

Spark sorts fastest when the leading key has high cardinality, so key lists here start with an ID, not the entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    desc_nulls_last,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lakegrade.operators.frames import alias_columns
from lakegrade.workspace import checkpoint_dataframe

SALT = "_salt"
TILE_SIZE = 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_salt(df: DataFrame, identity: str) -> Column:
    """Hash the `identity` column into a salt with enough values to spread one key across all shuffle partitions."""
    return pmod(F.hash(identity), lit(max(64, get_shuffle_partitions(df))))


def with_salt(df: DataFrame, identity: str) -> DataFrame:
    """Add a salt column derived from the `identity` column."""
    return df.withColumn(SALT, compute_salt(df, identity))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], identity: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. A group's result is replicated only for the salts in that group."""
    salted_df = with_salt(df, identity)
    aggregated_df = salted_df.groupBy(*keys).agg(
        *alias_columns(aggregates), collect_set(SALT).alias(SALT)
    )
    return join_null_safe(
        salted_df, aggregated_df.withColumn(SALT, explode(SALT)), [*keys, SALT]
    ).drop(SALT)


def apply_per_distinct_value(
    df: DataFrame,
    value_col: str,
    identity: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an expensive `transform` once per distinct value and join the results back to every row.

    `transform` receives the distinct values and adds columns. It must preserve its input columns.
    """
    salted_df = with_salt(df, identity)
    results_df = transform(
        salted_df.groupBy(value_col).agg(collect_set(SALT).alias(SALT))
    )
    return join_null_safe(
        salted_df, results_df.withColumn(SALT, explode(SALT)), [value_col, SALT]
    ).drop(SALT)


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, identity: str
) -> DataFrame:
    """Left-join a lookup table of any size to a DataFrame that may be skewed on `join_key`."""
    return apply_per_distinct_value(
        df,
        join_key,
        identity,
        lambda keys: join_null_safe(keys, lookup_df, [join_key], "left"),
    )


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, side: int = TILE_SIZE
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed on `join_key`.

    Each input's rows for a key are hashed into buckets of about `side` rows, and each bucket pair is joined separately.
    """
    inputs = {"_left": left_df, "_right": right_df}
    combined = [
        df.select(join_key, struct(*df.drop(join_key).columns).alias(name))
        for name, df in inputs.items()
    ]
    combined = (
        combined[0]
        .unionByName(combined[1], allowMissingColumns=True)
        .withColumn("_lot", xxhash64(*inputs))
    )
    bucket_counts = {f"{name}_strip": ceil(count(name) / side) for name in inputs}
    counted_df = with_group_aggregates(combined, [join_key], "_lot", **bucket_counts)
    matched_df = checkpoint_dataframe(
        counted_df.filter("_left_strip > 0 AND _right_strip > 0")
    )

    def replicate_to_tiles(this_side: str, other_side: str) -> DataFrame:
        bucket = pmod("_lot", f"{this_side}_strip").alias(f"{this_side}_strip")
        other_buckets = explode(sequence(lit(0), col(f"{other_side}_strip") - 1)).alias(
            f"{other_side}_strip"
        )
        return matched_df.dropna(subset=this_side).select(
            join_key, this_side, bucket, other_buckets
        )

    return (
        replicate_to_tiles("_left", "_right")
        .join(replicate_to_tiles("_right", "_left"), [join_key, *bucket_counts])
        .select(join_key, "_left.*", "_right.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with the row number in `_place`.

    Spark applies the limit within each input partition before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= limit)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest record for each key, ordering by `version_cols` descending with nulls last."""
    return top_n_per_group(
        df, keys, [desc_nulls_last(column) for column in version_cols], 1
    ).drop("_place")
