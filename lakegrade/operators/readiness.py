"""Score AI readiness from 0 to 100: how suitable each entity's domain data is for model training and serving."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

# Weight of each quality dimension. Missing and duplicate records harm a model the most.
DIMENSION_WEIGHTS = {
    "Completeness": 30.0,
    "Uniqueness": 20.0,
    "Freshness": 12.5,
    "BusinessLogic": 12.5,
    "Range": 12.5,
    "Referential": 12.5,
}

# Readiness bands as (name, minimum score).
BANDS = (("AI-Ready", 90), ("Mostly Ready", 75), ("Needs Work", 60), ("Not Ready", 0))


def compute_domain_readiness(
    quality_log: DataFrame, weights: Mapping[str, float] = DIMENSION_WEIGHTS
) -> DataFrame:
    """Score each run, entity and domain as the weighted mean of its checked dimensions, and assign a band."""
    scores = _aggregate_scores(
        quality_log.filter(col("check_category").isin(*weights)), weights
    )
    return scores.drop("_points", "_checks").withColumn(
        "band", score_to_band(col("ai_readiness_score"))
    )


def compute_group_readiness(
    quality_log: DataFrame, weights: Mapping[str, float] = DIMENSION_WEIGHTS
) -> DataFrame:
    """Average the domain scores per run, falling back to mean points per check if no weighted dimension was checked."""
    weighted_score = avg("ai_readiness_score")
    group_score = coalesce(weighted_score, F.sum("_points") / F.sum("_checks"))
    return (
        _aggregate_scores(quality_log, weights)
        .groupBy("run_id")
        .agg(
            count("ai_readiness_score").alias("nb_scores"),
            bround(_round_off_float_error(group_score), 1).alias("group_score"),
            when(weighted_score.isNull(), "simple")
            .otherwise("weighted")
            .alias("method"),
        )
    )


def compute_readiness_gains(
    quality_log: DataFrame, weights: Mapping[str, float] = DIMENSION_WEIGHTS
) -> DataFrame:
    """Compute `readiness_gain`, how much fixing each non-passing check would add to its run, entity and domain's score.

    A score and the gains of its checks sum to 100. Checks outside the weighted dimensions have a gain of 0.
    """
    keys = ("run_id", "entity", "domain")
    weight = coalesce(
        *[when(col("check_category") == name, value) for name, value in weights.items()]
    )
    checks = quality_log.groupBy(*keys, "check_name", "check_category").agg(
        count("*").alias("_results"), F.sum(100 - _status_points()).alias("_missed")
    )
    dimension_window = Window.partitionBy(*keys, "check_category")
    # Split each dimension's weight across its checks, so summing over all checks counts each dimension once.
    weighted_df = checks.withColumns(
        {
            "_lost": weight * col("_missed") / F.sum("_results").over(dimension_window),
            "_weight": weight / count("*").over(dimension_window),
        }
    )
    gain = coalesce(
        col("_lost") / F.sum("_weight").over(Window.partitionBy(*keys)), lit(0.0)
    )
    gains = weighted_df.withColumn("readiness_gain", gain).filter("_missed > 0")
    return gains.select(*keys, "check_name", "check_category", "readiness_gain")


def score_to_band(score: Column) -> Column:
    """Map a score to the name of its readiness band."""
    return coalesce(
        *[
            when(_round_off_float_error(score) >= min_score, name)
            for name, min_score in BANDS
        ]
    )


def _aggregate_scores(
    quality_log: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Compute scores per run, entity and domain in a single aggregation, with one conditional mean per dimension."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every dimension needs a positive weight")
    points = _status_points()
    means = [
        (avg(when(col("check_category") == name, points)), weight)
        for name, weight in weights.items()
    ]
    weighted_sum = sum(coalesce(mean * weight, lit(0.0)) for mean, weight in means)
    total_weight = sum(
        when(mean.isNull(), 0.0).otherwise(weight) for mean, weight in means
    )
    return quality_log.groupBy("run_id", "entity", "domain").agg(
        sum(mean.isNotNull().cast("long") for mean, _ in means).alias("nb_dimensions"),
        try_divide(weighted_sum, total_weight).alias("ai_readiness_score"),
        F.sum(points).alias("_points"),
        count("*").alias("_checks"),
    )


def _status_points() -> Column:
    return (
        when(col("status") == "PASS", 100)
        .when(col("status") == "WARN", 50)
        .otherwise(0)
    )


def _round_off_float_error(score: Column) -> Column:
    """Round to six decimal places so floating-point error does not affect band assignment or later rounding."""
    return bround(score, 6)
