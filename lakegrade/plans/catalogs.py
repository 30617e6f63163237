"""Jobs that publish the data product catalog and the data quality rule catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakegrade.operators.catalogs import build_product_catalog, build_rule_catalog
from lakegrade.operators.rules import rules_from
from lakegrade.plans.inputs import AS_OF, load_all_silver, read_rules
from lakegrade.sources import folders
from lakegrade.sources.parquet import store
from lakegrade.sources.settings import STANDARD_RULES_FILE, load_rules
from lakegrade.sources.tables import read_table
from lakegrade.workspace import get_table_path


def data_product_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish a catalog with one data product per entity and domain. The stored table also lists each one's columns."""
    entities = read_table(spark, data_dir, "entities")
    log = read_table(spark, data_dir, "quality_log")
    catalog = build_product_catalog(
        load_all_silver(spark, data_dir, as_of, spread=False), entities, log, as_of
    )
    return store(catalog, get_table_path(spark, output, "data_product_catalog")).drop(
        "columns"
    )


def rule_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Publish a catalog of active and inactive rules. The stored table also has their SQL and any validation errors.

    Rules are loaded from `rules_file` if given, otherwise from `data_dir`, falling back to the standard rule set.
    """
    if rules_file is None and folders.exists(
        spark, f"{data_dir}/quality_rules.parquet"
    ):
        rules = read_rules(spark, data_dir)
    else:
        rules = rules_from(load_rules(spark, rules_file or STANDARD_RULES_FILE))
    catalog = build_rule_catalog(
        rules, read_table(spark, data_dir, "quality_log"), AS_OF
    )
    return store(catalog, get_table_path(spark, output, "rule_catalog")).drop(
        "description", "sql_text", "sql_fault"
    )
