"""Uniqueness and referential integrity checks: duplicate keys and orphan rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    posexplode,
    when,
)

from lakegrade.domains import SOURCE_ENTITY_COLUMN
from lakegrade.functions.text import strip
from lakegrade.operators.frames import union_all
from lakegrade.operators.skew import with_group_aggregates
from lakegrade.workspace import checkpoint_dataframe


def count_duplicate_keys(
    df: DataFrame,
    key: str,
    group_col: str = SOURCE_ENTITY_COLUMN,
    *,
    nulls_repeat: bool = True,
) -> DataFrame:
    """Count duplicates per entity: `rows_total`, `repeated_keys`, `repeated_rows`, `surplus_rows` and `largest_group`.

    Counts are partially aggregated before the shuffle, so a hot key only shuffles one row per task.
    """
    row_count = col("_copies")
    is_duplicate = (row_count > 1) & (col(key).isNotNull() | lit(nulls_repeat))
    key_counts = df.groupBy(group_col, key).agg(count("*").alias("_copies"))
    totals = key_counts.groupBy(group_col).agg(
        F.sum(row_count).alias("rows_total"),
        count_if(is_duplicate).alias("repeated_keys"),
        F.sum(when(is_duplicate, row_count).otherwise(0)).alias("repeated_rows"),
        F.max(row_count).alias("largest_group"),
    )
    return totals.withColumn(
        "surplus_rows", col("repeated_rows") - col("repeated_keys")
    )


def count_orphans(
    children: Mapping[str, DataFrame],
    parents: DataFrame,
    key: str,
    group_col: str = SOURCE_ENTITY_COLUMN,
) -> DataFrame:
    """Return `rows_total`, the orphan count (`rows_failed`) and `null_keys` per entity and child table (`domain`).

    Parents and children are unioned and aggregated instead of joined, so hot keys and duplicate parents add no work.
    """
    child_names = list(children)
    combined = union_all(
        df.select(group_col, key, lit(i).alias("_side"))
        for i, df in enumerate([*children.values(), parents])
    )
    per_key = combined.groupBy(group_col, key).agg(
        bool_or((col("_side") == len(child_names)) & col(key).isNotNull()).alias(
            "_has_parent"
        ),
        array(*[count_if(col("_side") == i) for i in range(len(child_names))]).alias(
            "_counts"
        ),
    )
    counts = per_key.select(
        group_col, key, "_has_parent", posexplode("_counts").alias("_side", "_rows")
    ).filter("_rows > 0")
    return counts.groupBy(
        group_col, lit(child_names)[col("_side")].alias("domain")
    ).agg(
        F.sum("_rows").alias("rows_total"),
        F.sum(when(col("_has_parent"), 0).otherwise(col("_rows"))).alias("rows_failed"),
        F.sum(when(col(key).isNull(), col("_rows")).otherwise(0)).alias("null_keys"),
    )


def flag_orphans(
    children: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    id_col: str = "row_id",
) -> DataFrame:
    """Flag child rows that have a null in any of `keys` or no matching parent."""
    parent_keys = parents.select(*keys).dropna().withColumn("_is_parent", lit(True))
    combined = children.withColumn("_is_parent", lit(False)).unionByName(
        parent_keys, allowMissingColumns=True
    )
    flagged = with_group_aggregates(
        combined, keys, id_col, **{flag_col: ~bool_or("_is_parent")}
    )
    return flagged.filter(~col("_is_parent")).drop("_is_parent")


def explain_orphans(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    group_col: str = SOURCE_ENTITY_COLUMN,
) -> DataFrame:
    """Return the child rows that have no parent in their entity, each with the most likely `cause`.

    The cause is 'no_id' if the key is null; 'untidy_id' if a parent in the same entity matches after trimming and
    lowercasing; 'other_entity' if only a parent in another entity matches; and 'unknown_id' otherwise.
    """
    normalised_key = lower(strip(col(key)))
    orphans = (
        flag_orphans(children, parents, [key, group_col], "_orphan")
        .filter("_orphan")
        .withColumn("_tidy", normalised_key)
    )
    normalised_parents = parents.withColumn("_tidy", normalised_key)
    flagged = flag_orphans(
        checkpoint_dataframe(orphans),
        normalised_parents,
        ["_tidy", group_col],
        "_not_here",
    )
    flagged = flag_orphans(
        checkpoint_dataframe(flagged), normalised_parents, ["_tidy"], "_nowhere"
    )
    cause = (
        when(isnull(key), "no_id")
        .when(~col("_not_here"), "untidy_id")
        .when(~col("_nowhere"), "other_entity")
        .otherwise("unknown_id")
    )
    return flagged.select(*children.columns, cause.alias("cause"))
