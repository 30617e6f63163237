"""Fuzzy name matching for customers with the same date of birth.

Each name is split into three segments. Two edits leave at least one segment intact and shift it by at most two
positions, so a join on segments avoids comparing all pairs within a birth date (Li, Deng, Wang and Feng, 2011). A tiled
join handles skew from common segments. Each candidate pair is verified by the edit distance of the full names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    struct,
    substring,
    xxhash64,
)

from lakegrade.domains import SOURCE_ENTITY_COLUMN, MIN_BIRTH_DATE
from lakegrade.operators.skew import SALT, TILE_SIZE, tiled_join, with_salt
from lakegrade.workspace import checkpoint_dataframe

MAX_EDITS = 2

_SEGMENTS = MAX_EDITS + 1
_BLOCKING_KEYS = ("date_of_birth", SOURCE_ENTITY_COLUMN)


def find_similar_name_pairs(
    customers_df: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find silver customer pairs with the same entity and birth date whose names are within two edits, ignoring case.

    Rows without a full name or a plausible birth date are excluded. Exact duplicates are handled by the duplicate flag.
    """
    has_valid_dob = col("dob_is_valid") & (col("date_of_birth") != MIN_BIRTH_DATE)
    eligible_df = customers_df.filter(
        has_valid_dob & (col("first_name") != "") & (col("last_name") != "")
    )
    salted_df = with_salt(
        eligible_df.select(
            "row_id",
            *_BLOCKING_KEYS,
            struct("first_name", "last_name").alias("spelling"),
        ),
        "row_id",
    )
    salted_df = checkpoint_dataframe(salted_df)
    spellings_df = salted_df.groupBy(*_BLOCKING_KEYS, "spelling").agg(
        F.min("row_id").alias("number"),
        count("*").alias("rows"),
        collect_set(SALT).alias("salts"),
    )

    # Join the less frequent spelling first, so the larger fan-out of the frequent one is distributed across its salts.
    pairs_df = _match_similar_spellings(checkpoint_dataframe(spellings_df), tile_size)
    for side in ("rarer", "commoner"):
        exploded_df = pairs_df.select(
            "*", f"{side}.spelling", explode(f"{side}.salts").alias(SALT)
        ).drop(side)
        pairs_df = (
            exploded_df.join(salted_df, [*_BLOCKING_KEYS, "spelling", SALT])
            .withColumnRenamed("row_id", side)
            .drop("spelling", SALT)
        )
    return pairs_df.select(
        least("rarer", "commoner").alias("row_id_a"),
        greatest("rarer", "commoner").alias("row_id_b"),
        col(SOURCE_ENTITY_COLUMN).alias("source_entity"),
        "date_of_birth",
        "distance",
    )


def _match_similar_spellings(spellings_df: DataFrame, tile_size: int) -> DataFrame:
    names_df = spellings_df.withColumn(
        "name", lower(concat_ws(" ", "spelling.first_name", "spelling.last_name"))
    )
    index_signatures = [_segment_hash(segment) for segment in range(_SEGMENTS)]
    # Limit the shifts to probe: at least one intact segment has no more edits than segments on each side of it.
    probe_signatures = [
        _segment_hash(segment, length_diff, shift)
        for segment in range(_SEGMENTS)
        for length_diff in range(MAX_EDITS + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= MAX_EDITS - segment
    ]
    index_df, probe_df = (
        names_df.select(
            explode(array_distinct(array(*signatures))), "number", "name"
        ).toDF("signature", *columns)
        for signatures, columns in (
            (index_signatures, ("a", "name_a")),
            (probe_signatures, ("b", "name_b")),
        )
    )
    candidates_df = tiled_join(index_df, probe_df, "signature", tile_size).filter(
        "length(name_a) < length(name_b) OR a < b"
    )
    distances_df = candidates_df.select(
        "a", "b", levenshtein("name_a", "name_b", MAX_EDITS).alias("distance")
    )

    lookup_df = spellings_df.select(
        "number", struct("rows", "number", "spelling", "salts"), *_BLOCKING_KEYS
    )
    pairs_df = (
        distances_df.filter("distance >= 0")
        .distinct()
        .join(lookup_df.toDF("a", "one", *_BLOCKING_KEYS), "a")
    )
    return pairs_df.join(
        lookup_df.toDF("b", "other", *_BLOCKING_KEYS), ["b", *_BLOCKING_KEYS]
    ).select(
        *_BLOCKING_KEYS,
        least("one", "other").alias("rarer"),
        greatest("one", "other").alias("commoner"),
        "distance",
    )


def _segment_hash(segment: int, length_diff: int = 0, shift: int = 0) -> Column:
    """Hash a segment of `name`, using the boundaries of a name `length_diff` characters shorter, offset by `shift`."""
    length = F.length("name") - length_diff
    start, end = (
        floor(length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    return xxhash64(
        *_BLOCKING_KEYS,
        length,
        lit(segment),
        substring("name", start + shift + 1, end - start),
    )
