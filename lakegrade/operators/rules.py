"""Run and grade data quality rules. Each rule maps a check to a domain, a level and warn/fail thresholds."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    try_divide,
    when,
)

from lakegrade.concurrency import map_concurrently
from lakegrade.domains import (
    CLAIM_STATUSES,
    CLAIMS,
    CUSTOMER,
    SOURCE_ENTITY_COLUMN,
    DOMAINS,
    MIN_BIRTH_DATE,
    EXTREME_CLAIM_EUR,
    PRODUCT_TYPES,
    Domain,
)
from lakegrade.functions.dates import to_utc, timestamp_literal
from lakegrade.functions.exact import HALF_EVEN, percentage
from lakegrade.operators import checks
from lakegrade.operators.checks import InvalidCheck, Check, UniqueCheck, count_failures
from lakegrade.operators.frames import (
    broadcast_if_small,
    collect_small_table,
    create_literal_df,
    union_all,
)

GROUP_LEVELS = ("group_mandatory", "domain_specific")
LOCAL_LEVEL = "entity_local"

# Description prefix in the quality log for rules that could not run.
ERROR_PREFIX = "ERREUR: "

GRADE_COLUMNS = ("rows_total", "rows_failed", "failed_pct", "status")

_RULE_SCHEMA = (
    "check_name string, domain string, check_level string, only_entity string, check_category string, "
    "description string, sql_text string, warn_threshold double, fail_threshold double"
)


@dataclass(frozen=True)
class Rule:
    """A configured data quality rule. Thresholds are the failure rates above which it warns or fails."""

    check_name: str
    domain: str
    check_level: str = "domain_specific"
    entity: str | None = None
    category: str = "Unknown"
    description: str = ""
    sql_text: str | None = None
    warn_threshold: float = 0.0
    fail_threshold: float = 0.05


def rules_from(rules_df: DataFrame) -> list[Rule]:
    """Load rules from a `quality_rules` table, using the defaults for null fields."""
    rows = collect_small_table(
        rules_df.select(*[field.name for field in fields(Rule)]), "rules"
    )
    if duplicates := [
        name
        for name, count in Counter(row.check_name for row in rows).items()
        if count > 1
    ]:
        raise ValueError(f"more than one rule is named {', '.join(duplicates)}")
    return [
        Rule(
            **{name: value for name, value in row.asDict().items() if value is not None}
        )
        for row in rows
    ]


@lru_cache(maxsize=32)
def standard_checks(domain: Domain, as_of: datetime) -> Mapping[str, Check]:
    """Return the standard checks for a domain's silver table, keyed by rule name."""
    if domain == CUSTOMER:
        return {
            "customer_completeness_id": checks.not_null("customer_id"),
            "customer_completeness_email": checks.not_null("email"),
            "customer_uniqueness_id": UniqueCheck("customer_id", nulls_repeat=True),
            "customer_freshness": checks.fresh("_ingested_at", as_of, days=7),
            "customer_email_format": checks.contains("email", "@"),
            "customer_dob_range": checks.within_dates(
                "date_of_birth", MIN_BIRTH_DATE, to_utc(as_of).date()
            ),
            "customer_kyc_expired": checks.not_equal_to("kyc_status", "EXPIRED"),
            "customer_country_coherence": checks.equals_column(
                "country", "_expected_country"
            ),
        }
    if domain == CLAIMS:
        return {
            "claims_completeness_id": checks.not_null("claim_id"),
            "claims_uniqueness_id": UniqueCheck("claim_id"),
            "claims_date_coherence": checks.in_order(
                "incident_date", "declaration_date"
            ),
            "claims_amount_positive": checks.greater_than("claim_amount", 0),
            "claims_amount_extreme": checks.at_most(
                "claim_amount_eur", EXTREME_CLAIM_EUR
            ),
            "claims_status_valid": checks.one_of("status", CLAIM_STATUSES),
        }
    return {
        "policies_completeness_id": checks.not_null("policy_id"),
        "policies_uniqueness_id": UniqueCheck("policy_id"),
        "policies_premium_positive": checks.greater_than("annual_premium", 0),
        "policies_date_coherence": checks.in_order(
            "start_date", "end_date", strict=True
        ),
        "policies_product_type_valid": checks.one_of("product_type", PRODUCT_TYPES),
        "policies_active_customer": checks.not_null("customer_id"),
    }


def has_standard_check(rule: Rule, as_of: datetime) -> bool:
    """Return whether the rule is group-wide and refers to one of its domain's standard checks."""
    checks_by_domain = {
        domain.name: standard_checks(domain, as_of) for domain in DOMAINS
    }
    return rule.check_level in GROUP_LEVELS and rule.check_name in checks_by_domain.get(
        rule.domain, ()
    )


def with_expected_country(silver_df: DataFrame, entities_df: DataFrame) -> DataFrame:
    """Add `_expected_country`: the source entity's country, or '' if the entity is not listed."""
    countries_df = entities_df.select(
        col("entity").alias(SOURCE_ENTITY_COLUMN),
        col("country").alias("_expected_country"),
    )
    joined_df = silver_df.join(
        broadcast_if_small(countries_df), SOURCE_ENTITY_COLUMN, "left"
    )
    return joined_df.withColumn(
        "_expected_country", coalesce("_expected_country", lit(""))
    )


def grade_failure_rate(
    failed: Column,
    total: Column,
    warn_threshold: Column | float,
    fail_threshold: Column | float,
) -> Column:
    """Map the unrounded failure rate to a status. Thresholds must be strictly exceeded; zero rows gives a rate of 0."""
    failure_rate = coalesce(try_divide(failed, total), lit(0.0))
    status = (
        when(failure_rate > fail_threshold, "FAIL")
        .when(failure_rate > warn_threshold, "WARN")
        .otherwise("PASS")
    )
    return when((failed >= 0) & (total >= 0), status).otherwise("ERROR")


def with_rule_details(
    results_df: DataFrame, rules: Sequence[Rule], how: str = "inner"
) -> DataFrame:
    """Join rule metadata to results on `check_name`. Rules are size-limited configuration, so they are broadcast."""
    details_df = create_literal_df(
        results_df.sparkSession, map(astuple, rules), _RULE_SCHEMA
    ).drop("sql_text", "only_entity")
    return results_df.join(broadcast(details_df), "check_name", how)


def grade(counts_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add rule metadata, `failed_pct` and `status`. A null failure count gives ERROR, with failure metrics of -1."""
    failed = col("rows_failed")
    total = col("rows_total")
    failed_pct = when(failed.isNull(), -1.0).otherwise(
        coalesce(percentage(failed, total, 4, HALF_EVEN), lit(0.0))
    )
    return with_rule_details(counts_df, rules).withColumns(
        {
            "failed_pct": failed_pct,
            "status": grade_failure_rate(
                failed, total, col("warn_threshold"), col("fail_threshold")
            ),
            "rows_failed": coalesce(failed, lit(-1)),
        }
    )


def grade_table(
    df: DataFrame,
    available_checks: Mapping[str, Check],
    rules: Sequence[Rule],
    by: str = SOURCE_ENTITY_COLUMN,
) -> DataFrame:
    """Grade any table using the available checks that have a matching rule. `by` is the entity column."""
    selected_checks = {
        rule.check_name: available_checks[rule.check_name]
        for rule in rules
        if rule.check_name in available_checks
    }
    return grade(count_failures(df, selected_checks, by), rules).select(
        "entity", "check_name", *GRADE_COLUMNS
    )


def run_suite(
    silver: Mapping[Domain, DataFrame],
    rules: Sequence[Rule],
    entities_df: DataFrame,
    as_of: datetime,
    run_id: str,
    extra_checks: Mapping[str, Check] | None = None,
) -> DataFrame:
    """Run each group-wide rule for every entity with rows in its domain and return quality log rows.

    Checks are looked up by rule name, first in `extra_checks` and then in the domain's standard checks. A rule whose
    check is missing or incompatible with the table is logged as ERROR; the other rules still run.
    """

    def run_domain_checks(domain: Domain) -> DataFrame:
        available_checks = {**standard_checks(domain, as_of), **(extra_checks or {})}
        selected_checks = {
            rule.check_name: available_checks.get(rule.check_name)
            or InvalidCheck(f"no check is named {rule.check_name}")
            for rule in rules
            if rule.domain == domain.name and rule.check_level in GROUP_LEVELS
        }
        df = (
            with_expected_country(silver[domain], entities_df)
            if domain == CUSTOMER
            else silver[domain]
        )
        return count_failures(df, selected_checks)

    count_dfs = map_concurrently(entities_df.sparkSession, run_domain_checks, silver)
    return to_quality_log(grade(union_all(count_dfs), rules), as_of, run_id)


def to_quality_log(graded_df: DataFrame, as_of: datetime, run_id: str) -> DataFrame:
    """Convert one run's graded results to the quality log schema."""
    return graded_df.select(
        lit(run_id).alias("run_id"),
        timestamp_literal(as_of).alias("executed_at"),
        "entity",
        "domain",
        "check_level",
        "check_name",
        "check_category",
        coalesce(concat(lit(ERROR_PREFIX), "error"), "description").alias(
            "description"
        ),
        *GRADE_COLUMNS,
    )
