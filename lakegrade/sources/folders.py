"""Directory listing and marker file helpers. They use the Hadoop FileSystem API to support any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths under `folder` that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_path_class(spark)(source), target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file, overwriting any existing content."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, decompressing it if its extension matches a compression codec."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = (
        None
        if path.endswith(".csv")
        else codec_factory(fs.getConf()).getCodec(hadoop_path)
    )
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(count)
        )


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the `path`, `length` and `modificationTime` of files in `paths` without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([*map(literal, paths)]).drop("content")


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata hash that changes when a file at or under `paths` is added, removed or modified."""
    return str(
        list_files(spark, paths).agg(bit_xor(xxhash64("*"))).first()[0]
        if paths
        else None
    )


def get_row_group_sizes(table: DataFrame, max_files: int) -> list[int] | None:
    """Return the uncompressed byte size of each row group in a Parquet scan, or None if it exceeds `max_files`."""
    spark = table.sparkSession
    files = table._jdf.inputFiles()
    sizes = []
    if len(files) > max_files:
        return None
    parquet_reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    for file in files:
        hadoop_path = _path_class(spark)(getattr(spark._jvm, "java.net.URI")(file))
        footer = parquet_reader.readFooter(
            spark._jsc.hadoopConfiguration(), hadoop_path
        )
        sizes += [
            row_group.getTotalByteSize() for row_group in footer.getBlocks().toArray()
        ]
    return sizes


def _path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
