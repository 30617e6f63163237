"""Reporting jobs over the quality log: scorecards, readiness and trends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakegrade.operators import history, scores
from lakegrade.operators.readiness import (
    DIMENSION_WEIGHTS,
    compute_domain_readiness,
    compute_readiness_gains,
    compute_group_readiness,
)
from lakegrade.plans.inputs import read_rules
from lakegrade.sources.csv_folders import read_report, write_report
from lakegrade.sources.tables import read_table
from lakegrade.workspace import get_table_path


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the most recent quality run."""
    return scores.latest_run(_read_quality_log(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full log by entity, domain, level, dimension and status."""
    return scores.summarise(_read_quality_log(spark, data_dir))


def score_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's pass rate and worst status across all runs."""
    return scores.score(_read_quality_log(spark, data_dir), ["entity"])


def score_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate per entity and domain across all runs."""
    return scores.score(_read_quality_log(spark, data_dir), ["entity", "domain"]).drop(
        "global_status"
    )


def status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's results on status, with one row per entity and domain."""
    return scores.pivot_statuses(_read_quality_log(spark, data_dir))


def run_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's pass rate, blockers, simple readiness score and overall status."""
    return scores.compute_run_metrics(_read_quality_log(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's status counts and percentages, per entity and overall."""
    return scores.compute_status_breakdown(_read_quality_log(spark, data_dir))


def worst_checks(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the failed checks with the highest failure rates."""
    return scores.get_top_failures(_read_quality_log(spark, data_dir), top)


def readiness_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights: Mapping[str, float] = DIMENSION_WEIGHTS,
) -> DataFrame:
    """Compute the AI readiness score and band per run, entity and domain, and export them as a CSV report."""
    path = get_table_path(spark, output, "readiness_report")
    report_df = compute_domain_readiness(_read_quality_log(spark, data_dir), weights)
    write_report(report_df, path)
    return read_report(spark, path, report_df.schema)


def readiness_group(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = DIMENSION_WEIGHTS
) -> DataFrame:
    """Compute the group-wide readiness score for each run."""
    return compute_group_readiness(_read_quality_log(spark, data_dir), weights)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's score trend across runs."""
    return history.compute_score_trend(_read_quality_log(spark, data_dir))


def status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every check regression and recovery between runs."""
    return history.detect_status_changes(_read_quality_log(spark, data_dir))


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each check's periods of consecutive failures, with their length and recovery time."""
    return history.find_failure_episodes(_read_quality_log(spark, data_dir))


def remediation_priorities(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = DIMENSION_WEIGHTS
) -> DataFrame:
    """Report the readiness impact and failure duration of each non-passing check in the latest run, to prioritize fixes."""
    log = _read_quality_log(spark, data_dir)
    unresolved_df = history.find_failure_episodes(log).filter("resolved_at IS NULL")
    durations_df = unresolved_df.selectExpr(
        *history.CHECK_KEY, "started_at AS failing_since", "nb_runs AS nb_failed_runs"
    )
    gains_df = compute_readiness_gains(scores.latest_run(log), weights).drop("run_id")
    return gains_df.join(durations_df, list(history.CHECK_KEY), "left").fillna(
        {"nb_failed_runs": 0}
    )


def regrade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate all historical results against the current thresholds."""
    return history.regrade(
        _read_quality_log(spark, data_dir), read_rules(spark, data_dir)
    )


def check_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose failure rate spikes above the check's recent baseline, regardless of its thresholds."""
    return history.detect_failure_rate_spikes(_read_quality_log(spark, data_dir))


def _read_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_log")
