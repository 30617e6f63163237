"""Shared streaming utilities: a landing directory file source, and a handle to start a job and read its output."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakegrade.operators.frames import alias_columns
from lakegrade.sources import folders
from lakegrade.sources.keyed_table import KeyedTable

IS_ARRIVAL = "_is_arrival"


@dataclass(frozen=True)
class StreamJob:
    """Named streaming queries that maintain the tables under `output`. `read` returns the main table."""

    output: str
    writers: Mapping[str, DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger: object) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, with an optional trigger such as `processingTime="1 minute"`."""
        writers = {
            name: writer.trigger(**trigger) if trigger else writer
            for name, writer in self.writers.items()
        }
        return [
            writer.start(checkpointLocation=f"{self.output}/progress/{name}")
            for name, writer in writers.items()
        ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files from a landing directory and its subdirectories, using an explicit schema."""
    folders.make_folder(spark, landing_dir)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def build_append_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataStreamWriter:
    """Build a writer that appends to Spark's file sink, whose metadata log provides exactly-once semantics."""
    return (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )


def build_update_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch's new and updated rows and its batch ID."""
    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def build_upsert_writer(totals_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts the groups of a streaming aggregation updated by each micro-batch.

    The values are running totals rather than deltas, so replays are idempotent.
    """
    return build_update_writer(
        totals_df, lambda batch, _: table.upsert(batch, from_stream=True)
    )


def with_key_totals(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Union each micro-batch's rows, flagged `_is_arrival`, with the running totals for their keys.

    This lets a batch be checked against all earlier ones at a cost that depends only on the batch: the totals use a
    built-in aggregation, which partially aggregates hot keys before the shuffle and reads state only for the batch's
    keys.
    """
    totals_df = (
        stream_df.groupBy(*keys)
        .agg(*alias_columns(aggregates))
        .withColumn(IS_ARRIVAL, lit(False))
    )
    return stream_df.withColumn(IS_ARRIVAL, lit(True)).unionByName(
        totals_df, allowMissingColumns=True
    )
