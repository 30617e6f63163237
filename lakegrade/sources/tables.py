"""Input tables in a data directory, each stored as `<name>.parquet` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakegrade.domains import DOMAINS, Domain
from lakegrade.operators.frames import parse_schema
from lakegrade.sources import folders

LOG_SCHEMA = (
    "run_id string, executed_at timestamp, entity string, domain string, check_level string, check_name string, "
    "check_category string, description string, rows_total bigint, rows_failed bigint, failed_pct double, status string"
)
LOG_COLUMNS = tuple(field.split()[0] for field in LOG_SCHEMA.split(", "))

SCHEMAS = {
    **{f"bronze_{domain.name}": domain.bronze_schema for domain in DOMAINS},
    "claim_files": "path string, delivered_at timestamp, content string",
    "quality_log": LOG_SCHEMA,
    "kb_documents": "source string, modified_at timestamp, text string",
    "questions": "question_id bigint, asked_at timestamp, question string, router_reply string",
    "model_replies": "question_id bigint, sql_reply string, chat_reply string, chat_error string",
    "entities": (
        "entity string, name string, country string, currency string, locale string, timezone string, list_order bigint"
    ),
    "fx_rates": "currency string, rate double",
    "quality_rules": (
        "check_name string, domain string, check_level string, entity string, category string, description string, "
        "sql_text string, warn_threshold double, fail_threshold double"
    ),
    "router_keywords": "keyword string, list_name string",
    "token_vectors": "token string, vector array<float>",
}

_FEW_FILES_THRESHOLD = 4
_MIN_BYTES_PER_TASK = 2**20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table, applying `repartition_scan` if `spread` is set.

    The explicit schema avoids a schema inference job.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_scan(df) if spread else df


def repartition_scan(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a Parquet scan ahead of work that costs more per row than a shuffle.

    Row groups are not splittable, so a table with very few of them would leave most cores idle. Only such tables are
    repartitioned, by their key (the first column).
    """
    row_group_sizes = folders.get_row_group_sizes(df, _FEW_FILES_THRESHOLD)
    if not row_group_sizes:
        return df
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        sum(row_group_sizes) // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 2 * len(row_group_sizes)
        else df
    )


def read_bronze(
    spark: SparkSession, data_dir: str, domain: Domain, *, spread: bool = False
) -> DataFrame:
    """Read a domain's raw, untyped rows for all entities."""
    return read_table(spark, data_dir, f"bronze_{domain.name}", spread=spread)


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Overwrite a table in a data directory, conforming the rows to its declared schema."""
    df.to(parse_schema(SCHEMAS[name])).write.mode("overwrite").parquet(
        f"{data_dir}/{name}.parquet"
    )
