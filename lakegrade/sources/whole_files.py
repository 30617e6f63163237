"""Read small text files as one row per file, including hidden files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, substr

from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.skew import get_shuffle_partitions
from lakegrade.sources import folders

_FILE_SCHEMA = "modificationTime timestamp, content binary"
_ARROW_FILE_TYPE = pa.struct(
    {"modificationTime": pa.timestamp("us", "UTC"), "content": pa.binary()}
)


def read_whole_files(
    spark: SparkSession,
    root: str,
    input_paths: Sequence[str],
    suffix: str,
    exclude_df: DataFrame | None = None,
) -> DataFrame:
    """Read the files ending in `suffix` from the `input_paths` directories, non-recursively.

    Returns `path` (relative to `root`), `modified_at` and UTF-8 `text`. Files whose `path` is in `exclude_df` are not
    opened.
    """
    relative_path = substr(
        "path", lit(len(folders.qualify_path(spark, root).rstrip("/")) + 2)
    ).alias("path")
    hidden_paths = [
        file
        for folder in input_paths
        for file in folders.glob_paths(spark, folder, f"{{{suffix},[._]*{suffix}}}")
    ]
    if exclude_df is not None:
        listing_df = (
            _scan(spark, input_paths, suffix)
            .select("path")
            .union(create_literal_df(spark, zip(hidden_paths), "path string"))
        )
        # Only paths are collected to the driver, and fewer than Spark's own file listing already holds.
        new_paths = (
            listing_df.select(col("path").alias("address"), relative_path)
            .join(exclude_df, "path", "left_anti")
            .toArrow()["address"]
        )
        input_paths, hidden_paths = sorted(
            set(new_paths.to_pylist()) - set(hidden_paths)
        ), sorted(set(new_paths.to_pylist()) & set(hidden_paths))

    files_df = _scan(spark, input_paths, suffix)
    if hidden_paths:
        # Spark's readers ignore file names starting with '_' or '.', so read those files directly in a UDF.
        hidden_df = create_literal_df(
            spark, zip(hidden_paths), "path string"
        ).repartition(get_shuffle_partitions(files_df), "path")
        files_df = files_df.union(
            hidden_df.select(
                "path", arrow_udf(_read_files, _FILE_SCHEMA)("path").alias("_")
            ).select("path", "_.*")
        )
    text = make_valid_utf8(col("content").cast("string")).alias("text")
    return files_df.select(
        relative_path, col("modificationTime").alias("modified_at"), text
    )


def _scan(spark: SparkSession, paths: Sequence[str], suffix: str) -> DataFrame:
    if not paths:
        return create_literal_df(spark, [], f"path string, {_FILE_SCHEMA}")
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    return reader.load([*map(folders.literal, paths)]).select(
        "path", "modificationTime", "content"
    )


def _read_files(addresses: pa.Array) -> pa.Array:
    files = []
    for uri in addresses.to_pylist():
        filesystem, path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
        )
        with filesystem.open_input_file(path) as file:
            files.append((filesystem.get_file_info(path).mtime, file.read()))
    return pa.array(files, _ARROW_FILE_TYPE)
