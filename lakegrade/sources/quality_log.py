"""Storage for data quality check results: the current run's log and the history of all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegrade.sources.live_table import DoubleBufferedTable
from lakegrade.sources.parquet import read_parquet, write_partitions
from lakegrade.sources.tables import LOG_COLUMNS, LOG_SCHEMA


def open_current_log(spark: SparkSession, path: str) -> DoubleBufferedTable:
    """Open the log table that each run overwrites. An interrupted write leaves the previous run intact."""
    return DoubleBufferedTable(spark, path, LOG_SCHEMA)


class LogHistory:
    """Quality log history across all runs.

    Each appended run has its own partition, so a retry overwrites only that partition. Imported history is stored
    unpartitioned to avoid creating small files for every past run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._imported = DoubleBufferedTable(spark, f"{path}/imported", LOG_SCHEMA)
        self._appended = f"{path}/appended"

    def import_runs(self, log_df: DataFrame) -> None:
        """Import the runs of an existing log, overwriting any previous import."""
        self._imported.replace(log_df)

    def append(self, runs_df: DataFrame) -> None:
        """Append one or more runs, replacing any existing rows with the same `run_id`."""
        write_partitions(
            runs_df.select(*LOG_COLUMNS), self._appended, "run_id", keep_others=True
        )

    def read(self) -> DataFrame:
        """Return the full history with the twelve log columns."""
        appended_df = read_parquet(self.spark, self._appended, LOG_SCHEMA)
        imported_df = self._imported.read().join(
            appended_df.select("run_id").distinct(), "run_id", "left_anti"
        )
        return imported_df.unionByName(appended_df)
