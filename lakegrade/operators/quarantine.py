"""Annotate each row with the quality checks it fails."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from lakegrade.domains import SOURCE_ENTITY_COLUMN
from lakegrade.operators.checks import Check, ForeignKeyCheck, RowCheck, UniqueCheck
from lakegrade.operators.duplicates import flag_all_duplicates
from lakegrade.operators.integrity import flag_orphans


def with_failed_checks(
    df: DataFrame, checks: Mapping[str, Check], group_col: str = SOURCE_ENTITY_COLUMN
) -> DataFrame:
    """Add `failed_checks`, the sorted names of the checks that the row fails.

    All rows with a duplicate key fail a uniqueness check, including the first. Table-level checks are ignored.
    """
    fail_conditions, temp_cols = {}, []
    for name, check in sorted(checks.items()):
        flag_col = f"_fails_{len(temp_cols)}"
        if isinstance(check, RowCheck):
            fail_conditions[name] = check.fails
        elif isinstance(check, UniqueCheck):
            df = flag_all_duplicates(df, [group_col, check.key], flag_col)
            fail_conditions[name] = col(flag_col) & (
                col(check.key).isNotNull() | lit(check.nulls_repeat)
            )
            temp_cols.append(flag_col)
        elif isinstance(check, ForeignKeyCheck):
            df = flag_orphans(df, check.parents, [group_col, check.key], flag_col)
            fail_conditions[name] = col(flag_col)
            temp_cols.append(flag_col)
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in fail_conditions.items()])
    )
    return df.withColumn("failed_checks", failed_checks.cast("array<string>")).drop(
        *temp_cols
    )
