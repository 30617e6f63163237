"""Jobs that run each operator on its full table in a corpus directory and return a result small enough to audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)

from lakegrade.llm.boilerplate import drop_boilerplate
from lakegrade.llm.decontamination import find_leaks
from lakegrade.llm.language_id import fit_language_filters, identify_languages
from lakegrade.llm.near_duplicates import near_duplicate_groups
from lakegrade.llm.neighbour_graph import NeighbourGraph
from lakegrade.llm.packing import tokenize_and_chunk, estimate_group_count, pack
from lakegrade.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    label_by_patterns,
)
from lakegrade.llm.personal_patterns import PII_KINDS
from lakegrade.llm.quality_classifier import MIN_SCORE, fit_quality_model
from lakegrade.llm.resemblance import Resemblance
from lakegrade.llm.sharding import assign_shards, jump_hash
from lakegrade.llm.tables import read_corpus_table, read_documents
from lakegrade.llm.texts import null_to_empty
from lakegrade.llm.token_shards import read_token_shards, write_token_shards
from lakegrade.llm.tokenizing import resolve_vocabulary_path
from lakegrade.workspace import get_table_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
STORAGE_VOCABULARY = "word_bpe_49k.json"


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, plus counts and a digest of the pattern matches only."""
    docs = read_documents(spark, data_dir)
    tagged = find_personal_data(docs, fit_tagger(label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return tagged.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contamination flag for each document and the benchmark item with the highest overlap, if any."""
    leaks = find_leaks(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    top_leaks = leaks.groupBy("doc_id").agg(
        F.max(struct("overlap", "answer_found", "item_id")).alias("leak")
    )
    joined = read_corpus_table(spark, data_dir, "documents").join(
        top_leaks, "doc_id", "left"
    )
    return joined.select(
        "doc_id",
        col("leak").isNotNull().alias("contaminated"),
        "leak.item_id",
        "leak.overlap",
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the `k` nearest neighbours, excluding itself, of each embedding whose id is divisible by `every`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourGraph.build(vectors).search(
        vectors.filter(col("vec_id") % every == 0), k
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the 20% of labels that are `held_out`."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, holding out 20% for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned to with one more shard."""
    size = (octet_length(null_to_empty("text")).cast("long") + 1).alias("size")
    checksum = crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", size, checksum, lit("key").alias("law")
    )
    return assign_shards(docs, shards).withColumn(
        "grown_shard", jump_hash(col("doc_id"), shards + 1)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% Jaccard threshold on three-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), Resemblance(shingle_words=3, percent=85)
    )


def packing_layout(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum instead of token ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir),
        vocabulary or resolve_vocabulary_path(PACKING_VOCABULARY),
    )
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(
        digests, estimate_group_count(read_corpus_table(spark, data_dir, "documents"))
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and return each one's offset and checksum."""
    output_dir = get_table_path(spark, output, "token_shards")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_shards(
        docs, output_dir, vocabulary or resolve_vocabulary_path(STORAGE_VOCABULARY)
    )
    return read_token_shards(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting the filters without the 25% of documents that are `held_out`."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    filters = fit_language_filters(docs.filter(~col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines repeated across its source, and the number of lines dropped."""
    return drop_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "lines_dropped"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
