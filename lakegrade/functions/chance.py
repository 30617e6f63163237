"""Deterministic random values derived from a row key, independent of partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    md5,
    regexp_replace,
    shiftrightunsigned,
    xxhash64,
)


def uniform(row_key: Column, seed: int, salt: str) -> Column:
    """Return a uniform value in [0, 1) for each row. Different salts give independent samples."""
    return shiftrightunsigned(xxhash64(lit(f"{seed}/{salt}"), row_key), 11) / float(
        2**53
    )


def bernoulli(row_key: Column, probability: float, seed: int, salt: str) -> Column:
    """Return true with the given probability, independently for each row."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies from 0 to 1, not at {probability}")
    return uniform(row_key, seed, salt) < probability


def deterministic_uuid(row_key: Column, seed: int, salt: str) -> Column:
    """Generate a 128-bit ID in UUID format that is stable across runs."""
    digest = md5(concat(lit(f"{seed}/{salt}/"), row_key.cast("string")))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
