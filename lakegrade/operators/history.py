"""Historical analysis of the quality log: score trends, status changes, failure episodes and failure rate spikes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakegrade.functions.exact import HALF_AWAY, money_difference, percentage
from lakegrade.operators.rules import Rule, grade_failure_rate, with_rule_details
from lakegrade.operators.scores import GRADES, status_counts
from lakegrade.operators.sequences import with_lookback_columns, find_streaks

CHECK_KEY = ("entity", "domain", "check_name")
RUN_ORDER = ("executed_at", "run_id")


def compute_score_trend(log: DataFrame) -> DataFrame:
    """Compute each entity's score per run and the change from its previous run."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_run_id": lag("run_id").over(window),
            "_previous_pct": lag("score_pct").over(window),
        }

    run_counts = log.groupBy("entity", "run_id").agg(
        F.max("executed_at").alias("run_at"),
        count("*").alias("total_checks"),
        *status_counts(["PASS"]),
    )
    scores = run_counts.withColumns(
        {
            "run_at": F.max("run_at").over(Window.partitionBy("run_id")),
            "score_pct": percentage(col("nb_pass"), col("total_checks"), 2, HALF_AWAY),
        }
    )
    with_previous = with_lookback_columns(
        scores, ["entity"], ["run_at", "run_id"], 1, build_lag_columns
    )
    score_change = money_difference(col("score_pct"), col("_previous_pct"))
    return with_previous.withColumn("score_change", score_change).drop("_previous_pct")


def detect_status_changes(log: DataFrame) -> DataFrame:
    """Return the results whose status changed since the check's previous run, with the `direction` of the change."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_run_id": lag("run_id").over(window),
            "previous_status": lag("status").over(window),
        }

    def get_severity(status_col: str) -> Column:
        return nullif(array_position(lit(list(GRADES)), col(status_col)), lit(0))

    with_previous = with_lookback_columns(
        _deduplicate_run_results(log, "status"),
        CHECK_KEY,
        RUN_ORDER,
        1,
        build_lag_columns,
    )
    severity_change = get_severity("status") - get_severity("previous_status")
    direction = (
        when(severity_change > 0, "worse")
        .when(severity_change < 0, "better")
        .otherwise("unknown")
    )
    return with_previous.filter(col("status") != col("previous_status")).withColumn(
        "direction", direction
    )


def find_failure_episodes(log: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive FAIL results. An ERROR neither extends nor ends a streak."""
    graded_results = _deduplicate_run_results(log, "status").filter(
        col("status").isin(*GRADES)
    )
    return find_streaks(
        graded_results, CHECK_KEY, RUN_ORDER, col("status") == "FAIL"
    ).select(
        *CHECK_KEY,
        col("first.run_id").alias("first_run_id"),
        col("first.executed_at").alias("started_at"),
        col("last.executed_at").alias("last_failed_at"),
        col("length").alias("nb_runs"),
        col("next.executed_at").alias("resolved_at"),
    )


def detect_failure_rate_spikes(
    log: DataFrame, lookback: int = 30, factor: float = 2, margin_pct: float = 0.1
) -> DataFrame:
    """Return the results whose failure rate exceeds the baseline by both `factor` and `margin_pct`.

    The baseline is the lower median of the check's previous `lookback` results.
    """

    def collect_recent_rates(window: WindowSpec) -> dict[str, Column]:
        return {
            "_recent": collect_list("failed_pct").over(
                window.rowsBetween(-lookback, -1)
            )
        }

    failure_rates = _deduplicate_run_results(
        log.filter(col("failed_pct").between(0, 100)), "failed_pct"
    )
    lower_median = get(sort_array("_recent"), shiftright(size("_recent") - 1, 1))
    with_baseline = with_lookback_columns(
        failure_rates, CHECK_KEY, RUN_ORDER, lookback, collect_recent_rates
    ).withColumns({"baseline_pct": lower_median, "nb_history": size("_recent")})
    rate = col("failed_pct").cast("decimal(27,24)")
    baseline = col("baseline_pct").cast("decimal(27,24)")
    is_spike = (rate > baseline * Decimal(str(factor))) & (
        rate > baseline + Decimal(str(margin_pct))
    )
    return with_baseline.filter(is_spike).drop("_recent")


def regrade(log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count past results by logged status and status under the current rules (RETIRED if the rule no longer exists)."""
    past_results = log.select(
        "entity",
        "check_name",
        "rows_total",
        "rows_failed",
        col("status").alias("logged_status"),
    )
    warn_threshold = col("warn_threshold")
    fail_threshold = col("fail_threshold")
    new_status = when(fail_threshold.isNull(), "RETIRED").otherwise(
        grade_failure_rate(
            col("rows_failed"), col("rows_total"), warn_threshold, fail_threshold
        )
    )
    return (
        with_rule_details(past_results, rules, "left")
        .groupBy(
            "entity", "check_name", "logged_status", new_status.alias("new_status")
        )
        .agg(count("*").alias("nb_checks"))
    )


def get_latest_statuses(log: DataFrame) -> DataFrame:
    """Return the latest result of every logged check and when it last passed. `log` may be a streaming DataFrame."""
    latest = log.groupBy(*CHECK_KEY).agg(
        F.max(struct(*RUN_ORDER, "status", "failed_pct")).alias("newest"),
        F.max(when(col("status") == "PASS", col("executed_at"))).alias("last_pass_at"),
    )
    return latest.select(
        *CHECK_KEY,
        "newest.run_id",
        "newest.executed_at",
        "newest.status",
        "newest.failed_pct",
        "last_pass_at",
    )


def _deduplicate_run_results(log: DataFrame, value_col: str) -> DataFrame:
    """Keep the latest attempt per check and run, breaking ties by the greatest `value_col`."""
    keys = (*CHECK_KEY, "run_id")
    # This is a sort-based aggregation; a leading hash avoids comparing long strings that mostly share a prefix.
    latest = log.groupBy(xxhash64(*keys), *keys).agg(
        F.max(struct("executed_at", value_col)).alias("last")
    )
    return latest.select(*keys, "last.*")
