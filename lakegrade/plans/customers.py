"""Identity resolution jobs that link customer records belonging to the same person."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakegrade.domains import CLAIMS, CUSTOMER, POLICIES
from lakegrade.operators.identity import (
    build_golden_records,
    assign_master_ids,
    build_single_customer_view,
    resolve_identities,
)
from lakegrade.operators.similar_names import find_similar_name_pairs
from lakegrade.plans.inputs import AS_OF, load_all_silver, silver_of


def near_duplicate_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find likely duplicates that the exact-match flag misses because names differ in spelling or case."""
    return find_similar_name_pairs(silver_of(spark, data_dir, CUSTOMER, as_of))


def customer_master_id(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Assign one master id to all records transitively linked by id, email, phone, or name and birth date."""
    return assign_master_ids(
        resolve_identities(silver_of(spark, data_dir, CUSTOMER, as_of))
    )


def customer_360(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate policy and claim totals for each master customer across all entities."""
    silver = load_all_silver(spark, data_dir, as_of)
    return build_single_customer_view(
        resolve_identities(silver[CUSTOMER]), silver[POLICIES], silver[CLAIMS]
    )


def golden_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build one golden record per master customer from their latest valid name, birth date, email and address."""
    customers = silver_of(spark, data_dir, CUSTOMER, as_of)
    return build_golden_records(resolve_identities(customers), customers)
