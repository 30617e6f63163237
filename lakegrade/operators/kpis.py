"""Business KPIs per entity, computed over all silver rows (including invalid ones) by each row's `entity` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lakegrade.functions.exact import HALF_AWAY, money_mean, money_sum, percentage
from lakegrade.operators.scores import latest_run, score


def customer_figures(customers: DataFrame) -> DataFrame:
    """Aggregate customer KPIs per entity: counts, KYC and segment breakdowns, contracts, premiums and email quality."""
    premium = col("annual_premium_eur")
    valid_email = col("email_is_valid")
    return customers.groupBy("entity").agg(
        count("*").alias("total_customers"),
        count_if(valid_email).alias("valid_emails"),
        count_if(~valid_email).alias("invalid_emails"),
        count_if("dob_is_valid").alias("valid_dob"),
        count_if("_is_duplicate").alias("duplicates"),
        *_count_by_code("kyc", "kyc_status", ["VERIFIED", "EXPIRED", "PENDING"]),
        *_count_by_code("seg", "segment", ["INDIVIDUAL", "PROFESSIONAL", "CORPORATE"]),
        money_mean(col("nb_active_contracts")).alias("avg_contracts"),
        money_sum(premium).alias("total_premium_eur"),
        money_mean(premium).alias("avg_premium_eur"),
        _percentage_where(valid_email).alias("email_quality_pct"),
        _percentage_where(col("kyc_status") == "VERIFIED").alias("kyc_verified_pct"),
    )


def claim_figures(claims: DataFrame) -> DataFrame:
    """Aggregate claim KPIs per entity: counts, status breakdown, amounts and date quality."""
    amount = col("claim_amount_eur")
    return claims.groupBy("entity").agg(
        count("*").alias("total_claims"),
        count_if("amount_is_valid").alias("valid_amounts"),
        count_if("dates_are_coherent").alias("coherent_dates"),
        count_if("status_is_valid").alias("valid_statuses"),
        *_count_by_code(
            "status", "status", ["OPEN", "CLOSED", "PAID", "REJECTED", "IN_REVIEW"]
        ),
        money_sum(amount).alias("total_claims_eur"),
        money_mean(amount).alias("avg_claim_eur"),
        F.max(amount).alias("max_claim_eur"),
        _percentage_where(col("dates_are_coherent")).alias("date_quality_pct"),
    )


def policy_figures(policies: DataFrame) -> DataFrame:
    """Aggregate policy KPIs per entity: counts, status and product breakdowns, premiums and premium quality."""
    premium = col("annual_premium_eur")
    return policies.groupBy("entity").agg(
        count("*").alias("total_policies"),
        count_if("premium_is_valid").alias("valid_premiums"),
        count_if("dates_are_coherent").alias("coherent_dates"),
        count_if("product_is_valid").alias("valid_products"),
        *_count_by_code(
            "status", "status", ["ACTIVE", "EXPIRED", "CANCELLED", "SUSPENDED"]
        ),
        *_count_by_code(
            "product", "product_type", ["AUTO", "HOME", "HEALTH", "LIFE", "TRAVEL"]
        ),
        money_sum(premium).alias("total_premium_eur"),
        money_mean(premium).alias("avg_premium_eur"),
        _percentage_where(col("premium_is_valid")).alias("premium_quality_pct"),
    )


def dashboard(
    quality_log: DataFrame, customers: DataFrame, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Join each entity's quality score from the latest run with its customer, claim and policy KPIs."""
    kpi_dfs = (
        customers.selectExpr(
            "entity",
            "total_customers",
            "email_quality_pct",
            "kyc_verified_pct",
            "total_premium_eur AS customer_premium_eur",
        ),
        claims.selectExpr(
            "entity",
            "total_claims",
            "total_claims_eur",
            "avg_claim_eur",
            "date_quality_pct AS claims_date_quality_pct",
        ),
        policies.selectExpr(
            "entity",
            "total_policies",
            "status_active AS active_policies",
            "total_premium_eur AS policies_premium_eur",
            "premium_quality_pct",
        ),
    )
    dashboard_df = score(latest_run(quality_log), ["entity"]).withColumnRenamed(
        "score_pct", "quality_score_pct"
    )
    for kpi_df in kpi_dfs:
        dashboard_df = dashboard_df.join(kpi_df, "entity", "left")
    columns = [name for kpi_df in kpi_dfs for name in kpi_df.columns[1:]]
    return dashboard_df.select(
        "entity",
        *columns,
        "nb_pass",
        "nb_warn",
        "nb_fail",
        "quality_score_pct",
        "global_status",
    )


def summarise_dashboard(dashboard_df: DataFrame) -> DataFrame:
    """Select the record counts, quality score and status from the dashboard, ordered by entity."""
    columns = (
        "entity",
        "total_customers",
        "total_claims",
        "total_policies",
        "quality_score_pct",
        "global_status",
    )
    return dashboard_df.select(*columns).orderBy("entity")


def _count_by_code(prefix: str, column: str, codes: Sequence[str]) -> list[Column]:
    return [
        count_if(col(column) == code).alias(f"{prefix}_{code.lower()}")
        for code in codes
    ]


def _percentage_where(condition: Column) -> Column:
    return percentage(count_if(condition), count("*"), 2, HALF_AWAY)
