"""Shared job inputs: silver data and configuration from a data directory, plus the default as-of time and seed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lakegrade.concurrency import map_concurrently_to_dict
from lakegrade.domains import DOMAINS, Domain
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.embedding import TokenVectorEncoder
from lakegrade.operators.routing import Keywords, load_keywords
from lakegrade.operators.rules import Rule, rules_from
from lakegrade.sources.tables import read_bronze, read_table

# Jobs never read the system clock or generate random IDs, so a rerun with the same arguments returns the same rows.
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)
RUN_ID = "RUN00001"
SEED = 42


def silver_of(
    spark: SparkSession,
    data_dir: str,
    domain: Domain,
    as_of: datetime = AS_OF,
    *,
    spread: bool = True,
) -> DataFrame:
    """Return a lazy silver view of a domain's bronze table. Only the columns a job uses are read and cleansed.

    Jobs that do very little cleansing do not benefit from `spread`; see `read_table`.
    """
    return to_silver(read_bronze(spark, data_dir, domain, spread=spread), domain, as_of)


def load_all_silver(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, *, spread: bool = True
) -> dict[Domain, DataFrame]:
    """Return the silver views of all three domains, keyed by domain. See `silver_of`."""
    return map_concurrently_to_dict(
        spark,
        DOMAINS,
        lambda domain: silver_of(spark, data_dir, domain, as_of, spread=spread),
    )


def read_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Read the configured data quality rules."""
    return rules_from(read_table(spark, data_dir, "quality_rules"))


def load_word_encoder(spark: SparkSession, data_dir: str) -> TokenVectorEncoder:
    """Build an encoder with weights from the `token_vectors` table."""
    return TokenVectorEncoder(read_table(spark, data_dir, "token_vectors"))


def read_keywords(spark: SparkSession, data_dir: str) -> Keywords:
    """Read the router keywords from the data directory."""
    return load_keywords(read_table(spark, data_dir, "router_keywords"))
