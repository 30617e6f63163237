"""Gold layer jobs: KPI tables, the group dashboard, currency conversion and the SQL warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from lakegrade.concurrency import map_concurrently, run_concurrently
from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, DOMAINS, POLICIES
from lakegrade.operators import kpis
from lakegrade.operators.currency import reconcile_amounts, to_euros
from lakegrade.operators.frames import union_all
from lakegrade.operators.scores import latest_run
from lakegrade.plans import stages
from lakegrade.plans.inputs import AS_OF, load_all_silver, silver_of
from lakegrade.plans.medallion import LakePaths
from lakegrade.plans.views import QUALITY_VIEWS
from lakegrade.sources.csv_folders import write_report
from lakegrade.sources.tables import read_bronze, read_table
from lakegrade.sources.warehouse import Warehouse, to_export_types
from lakegrade.workspace import new_output_path


def customer_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute customer counts, identity verification and segment breakdowns, premiums and email quality per entity."""
    return kpis.customer_figures(silver_of(spark, data_dir, CUSTOMER, as_of))


def claims_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim counts, status breakdown, amounts and date quality per entity."""
    return kpis.claim_figures(silver_of(spark, data_dir, CLAIMS))


def policies_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute policy counts, status and product breakdowns, premiums and premium quality per entity."""
    return kpis.policy_figures(silver_of(spark, data_dir, POLICIES))


def group_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each entity's score from the latest quality run with its customer, claim and policy KPIs."""
    kpi_dfs = map_concurrently(
        spark,
        lambda job: job(spark, data_dir),
        (customer_kpis, claims_kpis, policies_kpis),
    )
    return kpis.dashboard(read_table(spark, data_dir, "quality_log"), *kpi_dfs)


def gold_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the four gold tables in the warehouse, and summarise the stored dashboard."""
    warehouse = LakePaths(output or new_output_path(spark, "lake")).warehouse(spark)
    stages.build_gold(
        spark,
        warehouse,
        load_all_silver(spark, data_dir, as_of),
        read_table(spark, data_dir, "quality_log"),
    )
    return kpis.summarise_dashboard(warehouse.table(stages.DASHBOARD_TABLE))


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load bronze, silver and the quality log into a warehouse, create its views, and return the resulting row counts."""
    lake = LakePaths(output or new_output_path(spark, "lake"))
    warehouse = warehouse or lake.warehouse(spark)
    write_report(read_table(spark, data_dir, "quality_log"), lake.report)
    bronze = {domain: read_bronze(spark, data_dir, domain) for domain in DOMAINS}
    stages.load_warehouse(
        spark, warehouse, bronze, load_all_silver(spark, data_dir, as_of), lake.report
    )

    def count_by_entity(layer: str, relation: str, entity_col: str) -> DataFrame:
        counts = warehouse.table(f"{layer}_{relation}").groupBy(entity_col).count()
        return counts.select(
            lit(layer), lit(relation), coalesce(entity_col, lit("")), "count"
        )

    def count_rows(relation: str) -> DataFrame:
        return warehouse.table(relation).agg(
            lit("gold"), lit(relation), lit(None), count("*")
        )

    domain_names = [domain.name for domain in DOMAINS]
    counts = [
        *[count_by_entity("bronze", name, "source_entity") for name in domain_names],
        *[
            count_by_entity("silver", name, SOURCE_ENTITY_COLUMN)
            for name in domain_names
        ],
        *map(
            count_rows,
            [
                stages.LOG_TABLE,
                *[f"v_{name}_all" for name in domain_names],
                *QUALITY_VIEWS,
            ],
        ),
    ]
    return union_all(df.toDF("layer", "relation", "entity", "nb_rows") for df in counts)


def warehouse_export_types(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cast the silver policies to warehouse-compatible export types."""
    return to_export_types(silver_of(spark, data_dir, POLICIES, as_of))


def log_read_fallback(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate an outage: count checks by entity and status with the warehouse up, down, and down with no CSV report."""
    lake = LakePaths(output or new_output_path(spark, "lake"))
    missing_lake = LakePaths(new_output_path(spark, "missing"))
    log = read_table(spark, data_dir, "quality_log")
    warehouse = lake.warehouse(spark)
    warehouse.connect()
    run_concurrently(
        spark,
        lambda: warehouse.replace_table(stages.LOG_TABLE, log),
        lambda: write_report(latest_run(log), lake.report),
    )

    def summarise_checks(checks: DataFrame) -> DataFrame:
        return checks.groupBy("entity", "status").agg(
            count("*").alias("nb_checks"),
            F.sum("rows_failed").alias("total_rows_failed"),
            F.max("executed_at").alias("last_run_at"),
        )

    def run_scenario(scenario: str, source: Warehouse, report_path: str) -> DataFrame:
        result, served_from = stages.query_log(
            spark, summarise_checks, source, report_path
        )
        label_cols = (
            lit(scenario).alias("situation"),
            "entity",
            "status",
            lit(served_from).alias("served_from"),
        )
        return result.select(
            *label_cols, "nb_checks", "total_rows_failed", "last_run_at"
        )

    return union_all(
        [
            run_scenario("online", warehouse, lake.report),
            run_scenario("offline", missing_lake.warehouse(spark), lake.report),
            run_scenario("bare", missing_lake.warehouse(spark), missing_lake.report),
        ]
    )


def fx_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the local currency amounts in all three domains to euros at the configured exchange rates."""
    columns = (
        "domain",
        "row_id",
        "currency",
        "amount",
        "rate",
        "rate_known",
        "amount_eur",
    )
    return _load_amounts_in_euros(spark, data_dir).select(*columns)


def fx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source euro amounts against the configured exchange rates.

    Report the frequency and size of mismatches per entity, domain and currency.
    """
    return reconcile_amounts(
        _load_amounts_in_euros(spark, data_dir),
        ["entity", "domain", "currency"],
        "delivered_eur",
    )


def _load_amounts_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    amounts = union_all(
        df.select(
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            lit(domain.name).alias("domain"),
            "row_id",
            "currency",
            col(domain.amount).alias("amount"),
            col(domain.amount_eur).alias("delivered_eur"),
        )
        for domain, df in load_all_silver(spark, data_dir).items()
    )
    return to_euros(amounts, read_table(spark, data_dir, "fx_rates"))
