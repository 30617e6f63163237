"""A Parquet table that can be overwritten while it is being read, without a transactional table format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakegrade.operators.frames import parse_schema, create_literal_df
from lakegrade.sources import folders


class DoubleBufferedTable:
    """A single-writer table with atomic overwrites.

    Data alternates between two directories. `replace` writes to the inactive one and then commits it with a version
    marker, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = parse_schema(schema)

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable until the second subsequent overwrite."""
        if version := self._version():
            return self.spark.read.schema(self.schema).parquet(
                folders.literal(self._folder(version))
            )
        return create_literal_df(self.spark, [], self.schema)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        version = self._version() + 1
        df.select(*self.schema.names).write.mode("overwrite").parquet(
            self._folder(version)
        )
        folders.write_note(self.spark, f"{self._folder(version)}/_version-{version}")

    def _version(self) -> int:
        version_markers = folders.glob_paths(self.spark, self.path, "*/_version-*")
        return max(
            (int(marker.rpartition("-")[2]) for marker in version_markers), default=0
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"
