"""Readers for the tables in a corpus directory, each stored as `<name>.parquet` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegrade.sources.tables import repartition_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from `data_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_scan(read_corpus_table(spark, data_dir, "documents"))
