"""Data profiling jobs that help choose quality rules and thresholds for the deliveries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from lakegrade.concurrency import map_concurrently
from lakegrade.domains import (
    CLAIMS,
    SOURCE_ENTITY_COLUMN,
    DOMAINS,
    EXTREME_CLAIM_EUR,
    POLICIES,
    Domain,
)
from lakegrade.operators import profiling
from lakegrade.operators.checks import estimate_failures
from lakegrade.operators.frames import union_all
from lakegrade.operators.rules import standard_checks
from lakegrade.plans.inputs import AS_OF, SEED, load_all_silver, silver_of
from lakegrade.sources.tables import read_bronze, read_table

PERCENTILES = (1, 50, 90, 99)


def flag_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the rows marked invalid by each silver quality flag, per entity and domain."""
    return _profile_all_domains(
        spark, partial(silver_of, spark, data_dir, as_of=as_of), profiling.flag_counts
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's completeness per entity and the number of values that cleansing set to null."""
    return _profile_all_domains(
        spark,
        partial(read_bronze, spark, data_dir, spread=True),
        profiling.completeness,
    )


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats of unparseable values per entity, so they can be fixed at the source."""
    return _profile_all_domains(
        spark, partial(read_bronze, spark, data_dir, spread=True), profiling.lost_values
    )


def freshness_sla(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each entity and domain against the one-day and seven-day freshness SLAs, including missing deliveries."""
    return profiling.compute_freshness(
        load_all_silver(spark, data_dir, as_of),
        read_table(spark, data_dir, "entities"),
        as_of,
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw value in the categorical columns."""
    return profiling.frequencies(
        {domain: read_bronze(spark, data_dir, domain) for domain in DOMAINS}
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's row count, exact distinct counts and mean amount."""
    return _profile_all_domains(
        spark, partial(silver_of, spark, data_dir), profiling.overview
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column, per entity and overall. Overall rows have a null entity."""

    def estimate_cardinality(bronze_df: DataFrame, domain: Domain) -> DataFrame:
        counts_df = profiling.estimate_distinct_counts(
            bronze_df, domain.columns, "source_entity"
        )
        return counts_df.withColumnRenamed("source_entity", "entity").select(
            lit(domain.name).alias("domain"), "*"
        )

    return _profile_all_domains(
        spark, partial(read_bronze, spark, data_dir), estimate_cardinality
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of claim amounts and premiums, per entity and product."""
    amounts_df = union_all(
        silver_of(spark, data_dir, domain).select(
            lit(domain.name).alias("domain"),
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            "product_type",
            col(domain.amount_eur).alias("amount_eur"),
        )
        for domain in (CLAIMS, POLICIES)
    )
    return profiling.estimate_quantiles(
        amounts_df, ["domain", "entity", "product_type"], "amount_eur", PERCENTILES
    )


def sampled_quality_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate the failure rates of the row-level policy rules from a sample of each entity's rows."""
    policies_df = silver_of(spark, data_dir, POLICIES, spread=False)
    return estimate_failures(
        policies_df, standard_checks(POLICIES, AS_OF), fraction, seed
    )


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims above the upper IQR bound for their product and claim type, which a fixed threshold could miss."""
    claims_df = silver_of(spark, data_dir, CLAIMS).select(
        "row_id",
        col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
        "product_type",
        upper("claim_type").alias("claim_type"),
        "claim_amount_eur",
    )
    outliers_df = profiling.find_upper_iqr_outliers(
        claims_df, ["product_type", "claim_type"], "claim_amount_eur"
    )
    exceeds_fixed_limit = col("claim_amount_eur") > EXTREME_CLAIM_EUR
    return outliers_df.withColumnRenamed("ceiling", "ceiling_eur").withColumn(
        "above_fixed_limit", exceeds_fixed_limit
    )


def _profile_all_domains(
    spark: SparkSession,
    read: Callable[[Domain], DataFrame],
    profile: Callable[[DataFrame, Domain], DataFrame],
) -> DataFrame:
    return union_all(
        map_concurrently(spark, lambda domain: profile(read(domain), domain), DOMAINS)
    )
