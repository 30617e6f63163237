"""Build the data product and quality rule catalogs published by data stewards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from lakegrade.domains import (
    CLAIMS,
    CUSTOMER,
    SOURCE_ENTITY_COLUMN,
    DOMAINS,
    POLICIES,
    Domain,
)
from lakegrade.operators.cleansing import to_silver
from lakegrade.operators.frames import create_literal_df, union_all
from lakegrade.operators.profiling import (
    COMPLETENESS_TARGET_PCT,
    FRESHNESS_TIERS,
    compute_freshness,
)
from lakegrade.operators.readiness import compute_domain_readiness
from lakegrade.operators.rules import Rule, with_rule_details
from lakegrade.operators.scores import status_counts
from lakegrade.operators.skew import get_latest_records
from lakegrade.operators.sql_rules import get_sql_validation_errors

# Columns covered by each product's completeness SLA.
MANDATORY_COLUMNS = {
    CUSTOMER: ("customer_id", "email"),
    CLAIMS: ("claim_id",),
    POLICIES: ("policy_id",),
}

_PRODUCT_KEY = ["entity", "domain"]


def build_product_catalog(
    silver: Mapping[Domain, DataFrame],
    entities: DataFrame,
    log_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per entity and domain with row count, freshness, completeness, readiness, SLA status and schema.

    Scores come from each product's own latest run, so a product skipped by the most recent run keeps its earlier ones.
    """
    runs = log_df.groupBy(*_PRODUCT_KEY, "run_id").agg(
        F.max("executed_at").alias("run_at"), *status_counts(["FAIL"])
    )
    latest_runs = get_latest_records(runs, _PRODUCT_KEY, ["run_at", "run_id"])
    scores = latest_runs.join(
        compute_domain_readiness(log_df), [*_PRODUCT_KEY, "run_id"], "left"
    )
    completeness = union_all(
        _min_completeness(df, domain) for domain, df in silver.items()
    )
    schemas = [(domain.name, df.dtypes) for domain, df in silver.items()]
    columns = create_literal_df(
        log_df.sparkSession,
        schemas,
        "domain string, columns array<struct<name string, type string>>",
    )

    products = (
        compute_freshness(silver, entities, as_of)
        .join(completeness, _PRODUCT_KEY, "left")
        .join(scores, _PRODUCT_KEY, "left")
    )
    is_fresh = col("tier").isin(*dict(FRESHNESS_TIERS))
    is_complete = 100 * col("filled") > COMPLETENESS_TARGET_PCT * col("rows_total")
    return products.join(columns, "domain").select(
        *_PRODUCT_KEY,
        *("rows_total", "newest_at", "tier"),
        (100 * col("filled") / col("rows_total")).alias("mandatory_completeness_pct"),
        *("run_id", "nb_fail", "ai_readiness_score", "band"),
        (is_fresh & is_complete).alias("meets_sla"),
        "columns",
    )


def build_rule_catalog(
    rules: Sequence[Rule], log_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each configured or logged check with its `state`, run statistics, `sql_state` and any `sql_fault`."""
    spark = log_df.sparkSession
    empty_tables = {
        domain: to_silver(
            create_literal_df(spark, [], domain.bronze_schema), domain, as_of
        )
        for domain in DOMAINS
    }
    sql_results = [
        (rule.check_name, rule.sql_text, *_validate_rule_sql(rule, error))
        for rule, error in zip(
            rules, get_sql_validation_errors(empty_tables, rules, as_of)
        )
    ]
    validation_df = create_literal_df(
        spark,
        sql_results,
        "check_name string, sql_text string, sql_state string, sql_fault string",
    )
    run_stats = log_df.groupBy("check_name").agg(
        count_distinct("run_id").alias("nb_runs"),
        *status_counts(["FAIL", "ERROR"]),
        F.max("executed_at").alias("last_run_at"),
    )
    state = (
        when(isnull("sql_state"), "retired")
        .when(isnull("nb_runs"), "unused")
        .otherwise("active")
    )
    return (
        with_rule_details(validation_df, rules)
        .join(run_stats, "check_name", "full")
        .select(
            "check_name",
            state.alias("state"),
            *(
                "domain",
                "check_level",
                "check_category",
                "warn_threshold",
                "fail_threshold",
                "sql_state",
            ),
            *[
                coalesce(name, lit(0)).alias(name)
                for name in ("nb_runs", "nb_fail", "nb_error")
            ],
            *("last_run_at", "description", "sql_text", "sql_fault"),
        )
    )


def _min_completeness(silver: DataFrame, domain: Domain) -> DataFrame:
    min_non_null_count = array_min(array(*map(count, MANDATORY_COLUMNS[domain])))
    return (
        silver.groupBy(SOURCE_ENTITY_COLUMN)
        .agg(lit(domain.name), min_non_null_count)
        .toDF(*_PRODUCT_KEY, "filled")
    )


def _validate_rule_sql(rule: Rule, error: str | None) -> tuple[str, str | None]:
    if not (rule.sql_text or "").strip():
        return "absent", None
    return "invalid" if error else "valid", error
