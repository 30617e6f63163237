"""CSV I/O for exchanging data with other tools: exported reports and bronze tables in the delivery layout.

Values round-trip losslessly. Null is written as an empty field, and an empty string as a pair of quotes.
"""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakegrade.domains import Domain
from lakegrade.operators.frames import create_literal_df
from lakegrade.sources import folders
from lakegrade.workspace import ScratchDirectory

# UTF-8 with a header. Quotes are doubled inside quoted fields, and backslash is not an escape character.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
RECORDS_PER_FILE = 500_000

# Spark's partition directory prefix for an entity, and its placeholder for an empty partition value.
ENTITY_PREFIX = "source_entity="
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_report(df: DataFrame, path: str) -> None:
    """Overwrite the CSV report at `path`."""
    _csv_writer(df).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV report from a file or directory. Return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return csv_reader(spark, schema).csv(folders.literal(path), enforceSchema=False)


def write_deliveries(
    bronze_df: DataFrame, root: str, domain: Domain, *, keep_others: bool = True
) -> None:
    """Export bronze rows to `source_entity=<entity>/domain=<domain>` partitions, which Spark can overwrite.

    With `keep_others`, only matching partitions are overwritten; otherwise everything under `root` is.
    """
    writer = _csv_writer(bronze_df.withColumn("domain", lit(domain.name))).partitionBy(
        "source_entity", "domain"
    )
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static").csv(
        root
    )


def stage_deliveries(
    bronze_df: DataFrame, domain: Domain, scratch: ScratchDirectory
) -> str:
    """Stage bronze rows in a new directory with the `<entity>/<domain>` delivery layout and return its path.

    An entity whose name is not a valid directory name keeps Spark's escaped partition directory name.
    """
    spark = bronze_df.sparkSession
    partitioned_path = scratch.new_path()
    root = scratch.new_path()
    _csv_writer(bronze_df).partitionBy("source_entity").csv(partitioned_path)
    for partition_dir in folders.glob_paths(
        spark, partitioned_path, f"{ENTITY_PREFIX}*"
    ):
        escaped_name = partition_dir.rpartition("/")[2]
        entity = unquote(escaped_name.removeprefix(ENTITY_PREFIX))
        is_invalid = re.search(
            rf"[/:\x00-\x1f]|\A(\.\.?\Z|{ENTITY_PREFIX}|{HIVE_DEFAULT_PARTITION})",
            entity,
        )
        folders.move(
            spark,
            partition_dir,
            f"{root}/{escaped_name if is_invalid else entity}/{domain.name}",
        )
    return root


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for this CSV dialect. A random `nullValue` ensures only unquoted empty fields become null."""
    return spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
