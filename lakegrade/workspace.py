"""Working directories on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from lakegrade.sources import folders


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="lakegrade-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for use when the caller specifies no output location."""
    return f"{get_shared_root(spark)}/lakegrade/{prefix}-{uuid.uuid4().hex[:12]}"


def get_table_path(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    """Return the output path for a table, using a subdirectory so that `output_dir` itself is never overwritten."""
    return (
        f"{output_dir}/{table_name}"
        if output_dir
        else new_output_path(spark, table_name)
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and return the checkpointed DataFrame."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


class ScratchDirectory:
    """A temporary directory for a job's intermediate results, deleted when the `with` block exits.

    Iterative jobs write here instead of checkpointing: Spark knows the actual size of a written table, whereas a
    checkpoint inherits a size estimate that each subsequent join multiplies.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_output_path(spark, prefix)

    def __enter__(self) -> ScratchDirectory:
        folders.make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *error: object) -> None:
        fs, path = folders.get_fs_and_path(self._spark, self._folder)
        fs.delete(path, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex[:12]}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back. The result is only valid inside the `with` block."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(folders.literal(path))
