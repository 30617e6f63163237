"""Helpers for upserting versioned records into a table that holds the latest version of each key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, percentile_approx, struct

from lakegrade.operators.frames import broadcast_if_small
from lakegrade.operators.skew import get_latest_records


def get_rows_to_upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest source row for each key that is missing from the target or has an older version there.

    Replayed or stale batches are therefore no-ops. Only the key and version columns of `target_df` are read, and they
    are not shuffled when the batch is small.
    """
    matched = target_df.join(
        broadcast_if_small(source_df.select(*keys).distinct()), list(keys), "left_semi"
    )
    target_versions = matched.select(*keys, struct(*version_cols).alias("_held"))
    joined = get_latest_records(source_df, keys, version_cols).join(
        target_versions, list(keys), "left"
    )
    return joined.filter(isnull("_held") | (struct(*version_cols) > col("_held"))).drop(
        "_held"
    )


def compute_batch_boundaries(
    df: DataFrame, split_col: Column, num_batches: int
) -> list[int]:
    """Return the approximate quantiles of numeric `split_col` that divide `df` into `num_batches` similar-sized parts."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    return (
        df.agg(percentile_approx(split_col, quantiles, 100)).first()[0]
        or [0] * num_batches
    )[:-1]


def split_into_batches(
    df: DataFrame, split_col: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    """Split `df` into consecutive ranges at the ascending `boundaries`. `split_col` must not be null."""
    if not boundaries:
        return [df]
    middle_batches = [
        df.filter((split_col > low) & (split_col <= high))
        for low, high in pairwise(boundaries)
    ]
    return [
        df.filter(split_col <= boundaries[0]),
        *middle_batches,
        df.filter(split_col > boundaries[-1]),
    ]
