"""Read and write plain Parquet tables, most of them partitioned by entity.

Data is never repartitioned by entity before a write because of skew: one entity may hold most of the rows. Each task
writes its rows directly to the matching entity partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from lakegrade.domains import SOURCE_ENTITY_COLUMN, Domain
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.frames import create_literal_df
from lakegrade.sources import folders


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist.

    The explicit schema prevents partition values such as `run_id=00000017` from being inferred as numbers.
    """
    if not folders.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folders.literal(path))


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitions(
    df: DataFrame, path: str, *partition_cols: str, keep_others: bool = False
) -> None:
    """Overwrite a partitioned table. With `keep_others`, overwrite only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.partitionBy(*partition_cols).parquet(path)


def store_by_entity(
    silver_df: DataFrame, path: str, *, keep_others: bool = False
) -> DataFrame:
    """Write silver rows partitioned by entity and read the table back.

    With `keep_others`, the partitions of entities that have no rows in `silver_df` are left untouched.
    """
    write_partitions(silver_df, path, SOURCE_ENTITY_COLUMN, keep_others=keep_others)
    return read_by_entity(silver_df.sparkSession, path, silver_df.schema)


def read_by_entity(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table partitioned by entity, in schema column order. Filters on the entity use partition pruning."""
    # Spark writes an empty string to the null partition. The entity is never null, so restore the empty string.
    df = read_parquet(spark, path, schema).withColumn(
        SOURCE_ENTITY_COLUMN, coalesce(SOURCE_ENTITY_COLUMN, lit(""))
    )
    return df.select(*schema.names)


def read_silver(spark: SparkSession, silver_dir: str, domain: Domain) -> DataFrame:
    """Read a domain's silver table. Return an empty DataFrame if the domain has no deliveries."""
    schema = to_silver(
        create_literal_df(spark, [], domain.bronze_schema), domain, datetime(2000, 1, 1)
    ).schema
    return read_by_entity(spark, f"{silver_dir}/{domain.name}", schema)
