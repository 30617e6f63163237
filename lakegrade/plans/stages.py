"""The four pipeline stages from CSV deliveries to gold tables. Each overwrites its own output, so it is safe to rerun."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakegrade.concurrency import (
    SPARK_ERRORS,
    run_all_steps,
    map_concurrently_to_dict,
    summarize_error,
    run_concurrently,
)
from lakegrade.domains import (
    CLAIMS,
    CUSTOMER,
    SOURCE_ENTITY_COLUMN,
    DOMAINS,
    POLICIES,
    Domain,
)
from lakegrade.functions.parsing import parse_timestamp
from lakegrade.operators import kpis
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.rules import (
    Rule,
    to_quality_log,
    has_standard_check,
    run_suite,
)
from lakegrade.operators.sql_rules import run_sql_rules
from lakegrade.plans.views import (
    GROUPED_COLUMNS,
    QUALITY_VIEWS,
    build_all_entities_view,
)
from lakegrade.sources import folders
from lakegrade.sources.csv_folders import read_report, write_report
from lakegrade.sources.deliveries import DeliverySource
from lakegrade.sources.parquet import store_by_entity
from lakegrade.sources.quality_log import open_current_log
from lakegrade.sources.tables import LOG_SCHEMA
from lakegrade.sources.warehouse import Warehouse, to_export_types
from lakegrade.workspace import checkpoint_dataframe

LOG_TABLE = "data_quality_log"
DASHBOARD_TABLE = "group_dashboard"
KPI_TABLES = {
    "customer_kpis": (CUSTOMER, kpis.customer_figures),
    "claims_kpis": (CLAIMS, kpis.claim_figures),
    "policies_kpis": (POLICIES, kpis.policy_figures),
}

logger = logging.getLogger(__name__)


class IncompleteStageError(RuntimeError):
    """Raised when some of a stage's tables or views failed to build. All others were built successfully."""

    def __init__(self, failures: Mapping[str, str]):
        super().__init__(
            "; ".join(f"{name}: {reason}" for name, reason in failures.items())
        )
        self.failures = dict(failures)


def cleanse_deliveries(
    spark: SparkSession,
    deliveries: DeliverySource,
    bronze_dir: str,
    silver_dir: str,
    as_of: datetime,
) -> dict[Domain, DataFrame]:
    """Parse each domain's files into `<bronze_dir>/<domain>`, build silver from that, and return the silver tables."""

    def cleanse_domain(domain: Domain) -> DataFrame:
        bronze_df = deliveries.take_in(spark, domain, f"{bronze_dir}/{domain.name}")
        return build_silver(spark, {domain: bronze_df}, silver_dir, as_of)[domain]

    return map_concurrently_to_dict(spark, DOMAINS, cleanse_domain)


def build_silver(
    spark: SparkSession,
    bronze: Mapping[Domain, DataFrame],
    silver_dir: str,
    as_of: datetime,
) -> dict[Domain, DataFrame]:
    """Cleanse each domain into `<silver_dir>/<domain>`, partitioned by entity, and return the stored tables."""

    def build_table(domain: Domain) -> DataFrame:
        return store_by_entity(
            to_silver(bronze[domain], domain, as_of), f"{silver_dir}/{domain.name}"
        )

    return map_concurrently_to_dict(spark, bronze, build_table)


def check_silver(
    silver: Mapping[Domain, DataFrame],
    rules: Sequence[Rule],
    entities: DataFrame,
    log_dir: str,
    report_dir: str,
    *,
    as_of: datetime,
    run_id: str,
    use_rule_sql: bool = False,
) -> DataFrame:
    """Run the rules, overwrite the log with the results, export the CSV report and return the stored log.

    By default, a group-wide rule without a standard check is reported as ERROR and a local rule is skipped. With
    `use_rule_sql`, both are run from their SQL text.
    """
    sql_rules = [
        rule for rule in rules if use_rule_sql and not has_standard_check(rule, as_of)
    ]
    results_df = run_suite(
        silver,
        [rule for rule in rules if rule not in sql_rules],
        entities,
        as_of,
        run_id,
    )
    if sql_rules:
        results_df = results_df.unionByName(
            to_quality_log(
                run_sql_rules(silver, sql_rules, entities, as_of), as_of, run_id
            )
        )
    log = open_current_log(entities.sparkSession, log_dir)
    log.replace(results_df.hint("rebalance"))
    stored_df = log.read()
    write_report(stored_df, report_dir)
    return stored_df


def load_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    bronze: Mapping[Domain, DataFrame],
    silver: Mapping[Domain, DataFrame],
    report_dir: str,
) -> None:
    """Overwrite the bronze, silver and log tables, cast to export types, and create the six group-wide views."""
    warehouse.connect()
    table_specs = [
        *[
            (f"bronze_{domain.name}", df, "source_entity")
            for domain, df in bronze.items()
        ],
        *[
            (f"silver_{domain.name}", df, SOURCE_ENTITY_COLUMN)
            for domain, df in silver.items()
        ],
        (LOG_TABLE, read_report(spark, report_dir, LOG_SCHEMA), None),
    ]

    def load_table(name: str, df: DataFrame, partition_column: str | None) -> None:
        grouped_columns = GROUPED_COLUMNS if name == LOG_TABLE else ()
        warehouse.replace_table(
            name,
            to_export_types(df, keep=partition_column),
            partition_column,
            grouped_columns,
        )

    views = QUALITY_VIEWS | dict(
        build_all_entities_view(domain.name, df.columns)
        for domain, df in silver.items()
    )
    # Drop the views first: many databases cannot drop a table that has dependent views.
    run_all_steps(spark, {name: partial(warehouse.drop_view, name) for name in views})
    run_concurrently(spark, *[partial(load_table, *spec) for spec in table_specs])
    if failures := run_all_steps(
        spark,
        {
            name: partial(warehouse.create_view, name, sql)
            for name, sql in views.items()
        },
    ):
        raise IncompleteStageError(failures)


def publish_log(warehouse: Warehouse, results_df: DataFrame) -> str | None:
    """Atomically overwrite the warehouse log with a run's results. Errors are logged and returned, not raised."""

    def publish() -> None:
        uses_export_types = ("executed_at", "string") in warehouse.table(
            LOG_TABLE
        ).dtypes
        warehouse.replace_rows(
            LOG_TABLE, to_export_types(results_df) if uses_export_types else results_df
        )

    return run_all_steps(results_df.sparkSession, {LOG_TABLE: publish}).get(LOG_TABLE)


def build_gold(
    spark: SparkSession,
    warehouse: Warehouse,
    silver: Mapping[Domain, DataFrame],
    log: DataFrame,
) -> None:
    """Overwrite the three KPI tables, then rebuild the dashboard from them. One failure does not stop the rest."""
    warehouse.connect()

    def build_kpis(name: str) -> None:
        domain, compute_kpis = KPI_TABLES[name]
        warehouse.replace_table(name, compute_kpis(silver[domain]))

    def build_dashboard() -> None:
        warehouse.replace_table(
            DASHBOARD_TABLE, kpis.dashboard(log, *map(warehouse.table, KPI_TABLES))
        )

    failures = run_all_steps(
        spark, {name: partial(build_kpis, name) for name in KPI_TABLES}
    )
    if failures := failures | run_all_steps(spark, {DASHBOARD_TABLE: build_dashboard}):
        raise IncompleteStageError(failures)


def query_log(
    spark: SparkSession,
    query: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    report_dir: str,
) -> tuple[DataFrame, str]:
    """Query the warehouse log, falling back to the CSV report, or to an empty log if there is no report.

    Returns the result and its source: 'warehouse', 'report' or 'nowhere'. The warehouse result is materialized
    eagerly, since the connection can also fail while rows are being read.
    """
    try:
        log = warehouse.table(LOG_TABLE)
        if ("executed_at", "string") in log.dtypes:
            log = log.withColumn("executed_at", parse_timestamp(col("executed_at")))
        return checkpoint_dataframe(query(log)), "warehouse"
    except SPARK_ERRORS as error:
        logger.warning(
            "the warehouse did not answer, so the report is used: %s",
            summarize_error(error),
        )
    source = "report" if folders.exists(spark, report_dir) else "nowhere"
    return query(read_report(spark, report_dir, LOG_SCHEMA)), source
