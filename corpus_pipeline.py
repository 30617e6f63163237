"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing the labels and the
benchmark. All stages but the last preserve the input columns, including any extra ones. The cheap filter runs first.
Boilerplate is removed before deduplication because it masks duplicates and makes unrelated pages look similar.

Every stage processes texts without truncation and returns an empty result for empty input. Any column may be null.
Duplicate rows are processed identically until the third stage deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from lakegrade.llm.boilerplate import drop_boilerplate
from lakegrade.llm.decontamination import drop_contaminated
from lakegrade.llm.jobs import PACKING_VOCABULARY, training_labels
from lakegrade.llm.near_duplicates import drop_near_duplicates
from lakegrade.llm.packing import tokenize_and_chunk, estimate_group_count, pack
from lakegrade.llm.quality_classifier import drop_low_quality, fit_quality_model
from lakegrade.llm.tables import read_corpus_table, read_documents
from lakegrade.llm.tokenizing import resolve_vocabulary_path
from lakegrade.workspace import new_output_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop low-scoring documents. Keep all if there are no labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, update `n_chars`, and drop documents containing only boilerplate.

    Documents whose text was already null or blank pass through unchanged.
    """
    cleaned_df = drop_boilerplate(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    )
    is_unchanged = col("lines_dropped") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the lowest ID.

    Documents without words are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, even if paraphrased. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack every row, returning each chunk's token `ids`, sequence and offset.

    A null text produces only the end-of-text token.
    """
    return pack(
        tokenize_and_chunk(docs, resolve_vocabulary_path(PACKING_VOCABULARY)),
        estimate_group_count(docs),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on a corpus directory, writing each result under its stage name in a new `output` directory."""
    docs = read_documents(spark, sf_dir)
    output_dir = output or new_output_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
