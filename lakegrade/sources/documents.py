"""Load the knowledge base's Markdown documents from a directory or a DataFrame of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from lakegrade.sources.whole_files import read_whole_files


def read_markdown(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `.md` file directly in `folder`, including `_index.md`, as `source`, `modified_at` and `text`."""
    return read_whole_files(spark, folder, [folder], ".md").withColumnRenamed(
        "path", "source"
    )


def filter_markdown_files(files_df: DataFrame) -> DataFrame:
    """Keep the rows whose `source` ends in `.md`."""
    return files_df.filter(col("source").endswith(".md"))


def normalise_line_endings(docs_df: DataFrame) -> DataFrame:
    """Convert CRLF and CR line endings to LF, so paragraph splitting does not depend on the editor used."""
    line_feed = lit("\n")
    return docs_df.withColumn(
        "text", replace(replace("text", lit("\r\n"), line_feed), lit("\r"), line_feed)
    )
