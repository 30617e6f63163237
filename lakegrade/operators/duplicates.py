"""Flag rows with duplicate keys. Nulls compare as equal, and heavily skewed keys are supported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def flag_duplicates_except_first(
    df: DataFrame, keys: Sequence[str], flag_col: str, id_col: str = "row_id"
) -> DataFrame:
    """Flag all rows for each key except the one with the lowest `id_col`, which must be unique and non-null."""
    first_ids = df.groupBy(*keys).agg(F.min(id_col).alias("_spared"))
    return _flag_all_except(df, first_ids, flag_col, id_col)


def flag_all_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str, id_col: str = "row_id"
) -> DataFrame:
    """Flag every row whose key occurs more than once, including the first occurrence."""
    key_counts = df.groupBy(*keys).agg(
        F.min(id_col).alias("_spared"), count("*").alias("_copies")
    )
    return _flag_all_except(
        df, key_counts.filter(col("_copies") == 1), flag_col, id_col
    )


def _flag_all_except(
    df: DataFrame, excluded_ids: DataFrame, flag_col: str, id_col: str
) -> DataFrame:
    # The join key is the unique row ID, so it cannot be skewed. `distinct` reuses the join's shuffle and tells the
    # optimizer that the join cannot fan out, so it can be eliminated from queries that never read the flag.
    joined = df.join(
        excluded_ids.select("_spared").distinct(), col(id_col) == col("_spared"), "left"
    )
    return joined.withColumn(flag_col, col("_spared").isNull()).drop("_spared")
