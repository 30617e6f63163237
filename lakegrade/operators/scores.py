"""Build scorecards from the quality log. Duplicate rows and ERROR rows are included in the counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    row_number,
    when,
)

from lakegrade.functions.exact import HALF_AWAY, HALF_EVEN, percentage

GRADES = ("PASS", "WARN", "FAIL")


def status_counts(statuses: Sequence[str] = GRADES) -> list[Column]:
    """Return one row count aggregate per status, aliased as `nb_pass`, `nb_warn` and so on."""
    return [
        count_if(col("status") == status).alias(f"nb_{status.lower()}")
        for status in statuses
    ]


def latest_run(log_df: DataFrame) -> DataFrame:
    """Return all rows of the run with the latest `executed_at`, breaking ties by highest `run_id`."""
    latest_run_df = (
        log_df.orderBy(desc("executed_at"), desc("run_id")).limit(1).select("run_id")
    )
    return log_df.join(broadcast(latest_run_df), "run_id", "left_semi")


def score(
    log_df: DataFrame, keys: Sequence[str], *, errors_fail: bool = False
) -> DataFrame:
    """Compute the status counts, pass rate and worst grade for each group.

    An ERROR lowers the score but only affects `global_status` if `errors_fail` is set.
    """
    return log_df.groupBy(*keys).agg(
        count("*").alias("total_checks"),
        *status_counts(),
        percentage(_count_with_status("PASS"), count("*"), 2, HALF_AWAY).alias(
            "score_pct"
        ),
        _worst_grade(errors_fail).alias("global_status"),
    )


def summarise(log_df: DataFrame) -> DataFrame:
    """Aggregate check counts, failure metrics and last run time by entity, domain, level, category and status."""
    return log_df.groupBy(
        "entity", "domain", "check_level", "check_category", "status"
    ).agg(
        count("*").alias("nb_checks"),
        F.sum("rows_failed").alias("total_rows_failed"),
        avg("failed_pct").alias("avg_failed_pct"),
        F.max("executed_at").alias("last_run_at"),
    )


def pivot_statuses(log_df: DataFrame) -> DataFrame:
    """Pivot status counts into one zero-filled column per status for each run, entity and domain."""
    return log_df.groupBy("run_id", "entity", "domain").agg(
        *status_counts((*GRADES, "ERROR"))
    )


def compute_run_metrics(log_df: DataFrame) -> DataFrame:
    """Compute each run's pass rate, blockers (`nb_fail`), worst grade and simple readiness (WARN is weighted 0.5)."""
    total = count("*")
    return log_df.groupBy("run_id").agg(
        F.max("executed_at").alias("run_at"),
        total.alias("total_checks"),
        *status_counts(),
        percentage(_count_with_status("PASS"), total, 1, HALF_EVEN).alias("pass_rate"),
        percentage(
            2 * _count_with_status("PASS") + _count_with_status("WARN"),
            2 * total,
            1,
            HALF_EVEN,
        ).alias("readiness_simple"),
        _worst_grade().alias("global_status"),
    )


def compute_status_breakdown(log_df: DataFrame) -> DataFrame:
    """Compute status counts and percentages by run and entity, plus a total row per run flagged by `is_total`."""
    return log_df.groupingSets(
        [["run_id", "entity"], ["run_id"]], "run_id", "entity"
    ).agg(
        (grouping("entity") == 1).alias("is_total"),
        count("*").alias("total_checks"),
        *status_counts(),
        *[
            percentage(_count_with_status(grade), count("*"), 1, HALF_EVEN).alias(
                f"{grade.lower()}_pct"
            )
            for grade in GRADES
        ],
    )


def get_top_failures(log_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top `limit` FAIL rows, ranked by failure rate. A per-partition top-N avoids sorting the whole log."""
    tiebreakers = ("entity", "domain", "check_name", "check_category", "description")
    order_by = [desc_nulls_last("failed_pct"), *map(asc_nulls_last, tiebreakers)]
    top_failures_df = (
        log_df.filter(col("status") == "FAIL").orderBy(*order_by).limit(limit)
    )
    position = (
        row_number()
        .over(Window.partitionBy("status").orderBy(*order_by))
        .alias("position")
    )
    return top_failures_df.select(
        position,
        "entity",
        "domain",
        "status",
        "check_name",
        "check_category",
        "failed_pct",
        "description",
    )


def _count_with_status(*statuses: str) -> Column:
    return count_if(col("status").isin(*statuses))


def _worst_grade(errors_fail: bool = False) -> Column:
    blocker_count = (
        _count_with_status("FAIL", "ERROR")
        if errors_fail
        else _count_with_status("FAIL")
    )
    return (
        when(blocker_count > 0, "FAIL")
        .when(_count_with_status("WARN") > 0, "WARN")
        .otherwise("PASS")
    )
