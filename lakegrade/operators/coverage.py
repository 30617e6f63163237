"""Match claims to the policies in force on their incident dates.

A single corporate customer can account for a large share of both policies and claims, so a join on the customer would
explode. A sweep-line algorithm over the dates gives the same result with work linear in the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from lakegrade.domains import SOURCE_ENTITY_COLUMN
from lakegrade.operators.frames import alias_columns
from lakegrade.operators.skew import SALT, join_null_safe, with_salt

# A policy can only cover claims that match it on these columns.
POLICY_JOIN_KEYS = ("customer_id", "product_type", SOURCE_ENTITY_COLUMN)


def count_uncovered(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Count uncovered silver claims per entity, and how many of them are unverifiable because of missing fields."""
    daily_coverage = find_covering_periods(
        claims.select(*POLICY_JOIN_KEYS, "incident_date"),
        _to_policy_periods(policies),
        POLICY_JOIN_KEYS,
        "incident_date",
    )
    outcome = _outcome()
    claim_count = col("n_probes")
    return daily_coverage.groupBy(col(SOURCE_ENTITY_COLUMN).alias("entity")).agg(
        F.sum(claim_count).alias("rows_total"),
        F.sum(when(outcome != "covered", claim_count).otherwise(0)).alias(
            "rows_failed"
        ),
        F.sum(when(outcome == "unverifiable", claim_count).otherwise(0)).alias(
            "rows_unverifiable"
        ),
    )


def match_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Match each silver claim to the covering policy with the latest end date, breaking ties by lowest `row_id`.

    For unmatched claims, `outcome` gives the reason. Of the policies started by the incident date, only the one with
    the latest end date needs tracking: if any of them covers that date, it does too.
    """
    rank = struct("end", bitwise_not("row_id").alias("earliness"), "policy_id")
    salted_claims = with_salt(
        claims.select("row_id", "claim_id", *POLICY_JOIN_KEYS, "incident_date"),
        "row_id",
    )
    periods = _to_policy_periods(policies).withColumn("rank", rank)
    daily_coverage = find_covering_periods(
        salted_claims.drop("row_id", "claim_id"),
        periods,
        POLICY_JOIN_KEYS,
        "incident_date",
        salts=collect_set(SALT),
    )
    salted_coverage = daily_coverage.select(
        *POLICY_JOIN_KEYS,
        "incident_date",
        _outcome().alias("outcome"),
        "n_covering",
        "best",
        explode("salts").alias(SALT),
    )
    is_covered = col("outcome") == "covered"
    return join_null_safe(
        salted_claims, salted_coverage, [*POLICY_JOIN_KEYS, "incident_date", SALT]
    ).select(
        "row_id",
        col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
        "claim_id",
        "outcome",
        when(is_covered, col("n_covering")).otherwise(0).alias("n_covering"),
        when(is_covered, bitwise_not("best.earliness")).alias("policy_row_id"),
        when(is_covered, col("best.policy_id")).alias("policy_id"),
    )


def find_covering_periods(
    probes: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    date_col: str,
    **aggregates: Column,
) -> DataFrame:
    """Compute period coverage for each distinct (keys, date) in `probes` without a range join.

    `periods` has the keys and the inclusive bounds `start` and `end`. Each period emits a +1 event on its start date
    and a -1 event the day after its end date. Events and probes are pre-aggregated by date, so the running total for
    a key reads at most one row per calendar day, however many rows the key has.

    The result has the keys, the date, the `aggregates` over that date's probes, `n_probes`, `n_covering` and
    `has_periods`. If `periods` has a `rank` column, `best` is the maximum rank of the periods started by that date.
    """
    has_rank = "rank" in periods.columns
    is_valid = col("start") <= col("end")
    delta = col("_step")
    rank = col("rank") if has_rank else lit(None).cast("int")
    events = periods.withColumn(
        "_step", explode(when(is_valid, lit([1, -1])).otherwise(lit([0])))
    ).select(
        *keys,
        when(delta > 0, col("start"))
        .when(delta < 0, date_add("end", 1))
        .alias(date_col),
        delta,
        when(delta > 0, rank).alias("_rank"),
    )
    daily_totals = (
        probes.unionByName(events, allowMissingColumns=True)
        .groupBy(*keys, date_col)
        .agg(
            F.sum(delta).alias("_change"),
            count(delta).alias("_periods"),
            F.max("_rank").alias("_rank"),
            count_if(delta.isNull()).alias("n_probes"),
            *alias_columns(aggregates),
        )
    )
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_coverage = daily_totals.withColumns(
        {
            "n_covering": coalesce(F.sum("_change").over(running_window), lit(0)),
            "best": F.max("_rank").over(running_window),
            "has_periods": F.sum("_periods").over(full_window) > 0,
        }
    )
    return daily_coverage.filter(col("n_probes") > 0).drop(
        "_change", "_periods", "_rank"
    )


def _to_policy_periods(policies: DataFrame) -> DataFrame:
    return policies.withColumnsRenamed({"start_date": "start", "end_date": "end"})


def _outcome() -> Column:
    return (
        when(
            isnull("customer_id") | isnull("product_type") | isnull("incident_date"),
            "unverifiable",
        )
        .when(~col("has_periods"), "no_policy")
        .when(col("n_covering") == 0, "outside_term")
        .otherwise("covered")
    )
