"""DataFrame helpers for unions, reshaping, and size-checked collects and broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONFIG_ROWS = 10_000
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    label_col: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that unpivots a wide row into one row per label, with the label in `label_col`."""
    structs = [
        struct(
            lit(label).alias(label_col),
            *[expr.alias(name) for name, expr in columns.items()],
        )
        for label, columns in columns_by_label.items()
    ]
    return inline(array(*structs))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [expr.alias(name) for name, expr in columns.items()]


def parse_schema(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    spark_schema = parse_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_small_table(
    df: DataFrame, description: str, max_rows: int = MAX_CONFIG_ROWS
) -> list[Row]:
    """Collect a config table, such as rules or keywords, to the driver. Raise ValueError if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow lookup table if it is within the size limits; otherwise return it as is for a shuffle join.

    The rows collected for the size check are reused for the broadcast, so a small table is only computed once.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))
