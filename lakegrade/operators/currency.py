"""Convert local currency amounts to euros and reconcile them with the euro amounts reported by entities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from lakegrade.functions.exact import money_difference, money_product, money_sum
from lakegrade.operators.frames import broadcast_if_small


def to_euros(df: DataFrame, rates: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Add `rate`, `rate_known` and `amount_eur` by exact match on `currency`. Unknown currencies default to rate 1."""
    joined = df.join(
        broadcast_if_small(rates.select("currency", "rate")), "currency", "left"
    )
    with_rates = joined.withColumns(
        {"rate_known": col("rate").isNotNull(), "rate": coalesce("rate", lit(1.0))}
    )
    return with_rates.withColumn(
        "amount_eur", money_product(col(amount_col), col("rate"))
    )


def reconcile_amounts(
    converted: DataFrame,
    keys: Sequence[str],
    reported_col: str,
    tolerance: float = 0.01,
) -> DataFrame:
    """Per group, count and sum the differences between `reported_col` and `amount_eur` that are outside `tolerance`."""
    difference = col("_gap")
    mismatch = when(F.abs(difference) > tolerance, difference)
    return (
        converted.withColumn(
            "_gap", money_difference(col(reported_col), col("amount_eur"))
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("rows_total"),
            count(difference).alias("rows_compared"),
            count(mismatch).alias("rows_mismatched"),
            coalesce(money_sum(mismatch), lit(0.0)).alias("net_gap_eur"),
        )
    )
