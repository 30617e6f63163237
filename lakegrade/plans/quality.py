"""Data quality jobs that validate the silver layer and maintain the quality log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, size, when

from lakegrade.concurrency import (
    map_concurrently,
    map_concurrently_to_dict,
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
from lakegrade.operators.coverage import count_uncovered, match_policies
from lakegrade.operators.frames import union_all
from lakegrade.operators.integrity import (
    explain_orphans,
    count_duplicate_keys,
    count_orphans,
)
from lakegrade.operators.quarantine import with_failed_checks
from lakegrade.operators.rules import (
    GRADE_COLUMNS,
    GROUP_LEVELS,
    LOCAL_LEVEL,
    grade_table,
    has_standard_check,
    run_suite,
    standard_checks,
    grade_failure_rate,
    with_expected_country,
)
from lakegrade.operators.sql_rules import run_sql_rules
from lakegrade.plans.inputs import AS_OF, RUN_ID, load_all_silver, read_rules, silver_of
from lakegrade.plans.medallion import LakePaths
from lakegrade.plans.stages import build_silver, check_silver, publish_log
from lakegrade.sources import folders
from lakegrade.sources.parquet import read_parquet, read_silver, store, write_partitions
from lakegrade.sources.quality_log import LogHistory
from lakegrade.sources.tables import read_bronze, read_table
from lakegrade.sources.warehouse import Warehouse
from lakegrade.workspace import (
    ScratchDirectory,
    checkpoint_dataframe,
    new_output_path,
    get_table_path,
)

# Failure rates above which the uniqueness and foreign key checks fail. Any other nonzero rate is a warning.
MAX_SURPLUS_SHARE = 0.001
MAX_ORPHAN_SHARE = 0.01


def quality_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str = RUN_ID,
    warehouse: Warehouse | None = None,
    silver_dir: str | None = None,
) -> DataFrame:
    """Write silver, run all group-wide rules on it, overwrite the log with the results and export the CSV report.

    If `warehouse` is given, the run is also published to its log. A publish failure is logged and loses no data.
    On a retry, pass the earlier run's `silver_dir` to validate those tables without cleansing the deliveries again.
    """
    lake = LakePaths(output or new_output_path(spark, "lake"))
    if silver_dir is None:
        silver = _build_silver_tables(spark, data_dir, lake.silver, as_of)
    else:
        silver = _read_silver_tables(spark, silver_dir)
    rules = read_rules(spark, data_dir)
    entities = read_table(spark, data_dir, "entities")
    log = check_silver(
        silver, rules, entities, lake.log, lake.report, as_of=as_of, run_id=run_id
    )
    if warehouse:
        publish_log(warehouse, log)
    return log


def quality_customer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the eight standard customer rules for each entity."""
    return _grade_standard_rules(spark, data_dir, CUSTOMER, as_of)


def quality_claims(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the six standard claim rules for each entity."""
    return _grade_standard_rules(spark, data_dir, CLAIMS, as_of)


def quality_policies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Evaluate the six standard policy rules for each entity."""
    return _grade_standard_rules(spark, data_dir, POLICIES, as_of)


def log_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
    run_id: str = RUN_ID,
    attempts: int = 2,
) -> DataFrame:
    """Import the historical log, append a new run and summarize all runs. The append is idempotent across `attempts`."""
    history = LogHistory(spark, output or new_output_path(spark, "log-history"))

    def append_run() -> None:
        silver = load_all_silver(spark, data_dir, as_of)
        entities = read_table(spark, data_dir, "entities")
        results_df = checkpoint_dataframe(
            run_suite(
                silver, read_rules(spark, data_dir), entities, as_of, run_id
            ).hint("rebalance")
        )
        for _ in range(attempts):
            history.append(results_df)

    run_concurrently(
        spark,
        lambda: history.import_runs(read_table(spark, data_dir, "quality_log")),
        append_run,
    )
    return (
        history.read()
        .groupBy("run_id")
        .agg(
            count("*").alias("nb_rows"),
            count_if(col("status") == "FAIL").alias("nb_fail"),
            F.min("executed_at").alias("first_at"),
            F.max("executed_at").alias("last_at"),
        )
    )


def declared_sql_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run each group-wide rule's SQL for every entity. The stored results also include any execution errors."""
    return _grade_sql_rules(
        spark,
        data_dir,
        GROUP_LEVELS,
        get_table_path(spark, output, "declared_rule_results"),
        as_of,
    )


def entity_local_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run each local rule's SQL for its own entity. The stored results also include any execution errors."""
    return _grade_sql_rules(
        spark,
        data_dir,
        [LOCAL_LEVEL],
        get_table_path(spark, output, "local_rule_results"),
        as_of,
    )


def rule_sql_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find rules whose documented SQL and standard check report different failed row counts.

    The `finding` is 'different_count', or 'broken_sql' with an `error` and a null count. Rules without SQL are skipped.
    """
    rules = [
        rule for rule in read_rules(spark, data_dir) if has_standard_check(rule, as_of)
    ]
    rules = [rule for rule in rules if (rule.sql_text or "").strip()]
    join_keys = ["entity", "domain", "check_name", "rows_total"]
    entities = read_table(spark, data_dir, "entities")
    with ScratchDirectory(spark, "silver") as scratch:
        silver = _build_silver_tables(spark, data_dir, scratch.new_path(), as_of)
        check_results_df = run_suite(silver, rules, entities, as_of, RUN_ID).selectExpr(
            *join_keys, "rows_failed AS failed_by_check", "status AS status_by_check"
        )
        sql_results_df = run_sql_rules(silver, rules, entities, as_of).selectExpr(
            *join_keys,
            "nullif(rows_failed, -1) AS failed_by_sql",
            "status AS status_by_sql",
            "error",
        )
        mismatches_df = checkpoint_dataframe(
            check_results_df.join(sql_results_df, join_keys).filter(
                "failed_by_check IS DISTINCT FROM failed_by_sql"
            )
        )
    return mismatches_df.withColumn(
        "finding", when(isnull("error"), "different_count").otherwise("broken_sql")
    )


def check_unique_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a duplicate ID per entity and domain, excluding first occurrences. Null IDs form one group."""
    return union_all(
        count_duplicate_keys(df, domain.key).select(
            col(SOURCE_ENTITY_COLUMN).alias("entity"),
            lit(domain.name).alias("domain"),
            "rows_total",
            "repeated_keys",
            col("surplus_rows").alias("rows_failed"),
            "largest_group",
        )
        for domain, df in load_all_silver(spark, data_dir, spread=False).items()
    ).withColumn("status", _status_for_threshold(MAX_SURPLUS_SHARE))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity, the claims and policies with no matching customer in that entity."""
    silver = load_all_silver(spark, data_dir, spread=False)
    child_tables = {domain.name: silver[domain] for domain in (CLAIMS, POLICIES)}
    orphan_counts_df = count_orphans(child_tables, silver[CUSTOMER], "customer_id")
    return orphan_counts_df.withColumnRenamed(
        SOURCE_ENTITY_COLUMN, "entity"
    ).withColumn("status", _status_for_threshold(MAX_ORPHAN_SHARE))


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims and policies with no matching customer in their entity, each with the most likely cause."""
    silver = load_all_silver(spark, data_dir, spread=False)
    child_df = union_all(
        silver[domain].select(
            lit(domain.name).alias("domain"),
            "row_id",
            SOURCE_ENTITY_COLUMN,
            col(domain.key).alias("record_id"),
            "customer_id",
        )
        for domain in (CLAIMS, POLICIES)
    )
    return explain_orphans(child_df, silver[CUSTOMER], "customer_id").withColumnRenamed(
        SOURCE_ENTITY_COLUMN, "source_entity"
    )


def check_active_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per entity, the claims that had no policy in force on their incident date."""
    return count_uncovered(
        silver_of(spark, data_dir, CLAIMS), silver_of(spark, data_dir, POLICIES)
    )


def claim_policy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each claim to a policy in force on its incident date, or report why it is unmatched."""
    return match_policies(
        silver_of(spark, data_dir, CLAIMS), silver_of(spark, data_dir, POLICIES)
    )


def failed_rows_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List the rows that violate a standard rule, along with their failed checks.

    Each domain's full rows are written in a single pass, partitioned into `<domain>/verdict=quarantined` and
    `verdict=clean`.
    """
    output = output or new_output_path(spark, "quarantine")

    def quarantine_failed_rows(domain: Domain) -> DataFrame:
        df = _load_check_input(spark, data_dir, domain, as_of)
        checked_df = with_failed_checks(df, standard_checks(domain, as_of)).drop(
            "_expected_country"
        )
        verdict = when(size("failed_checks") > 0, "quarantined").otherwise("clean")
        write_partitions(
            checked_df.withColumn("verdict", verdict),
            f"{output}/{domain.name}",
            "verdict",
        )
        return read_parquet(
            spark, f"{output}/{domain.name}/verdict=quarantined", checked_df.schema
        ).select(
            lit(domain.name).alias("domain"),
            "row_id",
            col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
            col(domain.key).alias("record_id"),
            "failed_checks",
        )

    return union_all(map_concurrently(spark, quarantine_failed_rows, DOMAINS))


def _build_silver_tables(
    spark: SparkSession, data_dir: str, silver_dir: str, as_of: datetime
) -> dict[Domain, DataFrame]:
    bronze = {
        domain: read_bronze(spark, data_dir, domain, spread=True) for domain in DOMAINS
    }
    return build_silver(spark, bronze, silver_dir, as_of)


def _read_silver_tables(
    spark: SparkSession, silver_dir: str
) -> dict[Domain, DataFrame]:
    # A missing or partially written table would return too few rows, and its check results would overwrite a valid log.
    if not all(
        folders.exists(spark, f"{silver_dir}/{domain.name}/_SUCCESS")
        for domain in DOMAINS
    ):
        raise FileNotFoundError(f"there are no complete silver tables in {silver_dir}")
    return map_concurrently_to_dict(
        spark, DOMAINS, lambda domain: read_silver(spark, silver_dir, domain)
    )


def _load_check_input(
    spark: SparkSession, data_dir: str, domain: Domain, as_of: datetime
) -> DataFrame:
    silver_df = silver_of(spark, data_dir, domain, as_of)
    return (
        with_expected_country(silver_df, read_table(spark, data_dir, "entities"))
        if domain == CUSTOMER
        else silver_df
    )


def _grade_standard_rules(
    spark: SparkSession, data_dir: str, domain: Domain, as_of: datetime
) -> DataFrame:
    df = _load_check_input(spark, data_dir, domain, as_of)
    return grade_table(df, standard_checks(domain, as_of), read_rules(spark, data_dir))


def _grade_sql_rules(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str],
    path: str,
    as_of: datetime,
) -> DataFrame:
    rules = [rule for rule in read_rules(spark, data_dir) if rule.check_level in levels]
    with ScratchDirectory(spark, "silver") as scratch:
        silver = _build_silver_tables(spark, data_dir, scratch.new_path(), as_of)
        graded_df = run_sql_rules(
            silver, rules, read_table(spark, data_dir, "entities"), as_of
        )
    results_df = graded_df.select(
        "entity", "domain", "check_name", "check_category", *GRADE_COLUMNS, "error"
    )
    return store(results_df.coalesce(1), path).drop("error")


def _status_for_threshold(fail_threshold: float) -> Column:
    return grade_failure_rate(
        col("rows_failed"), col("rows_total"), 0.0, fail_threshold
    )
