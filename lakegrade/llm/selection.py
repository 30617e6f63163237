"""Filter documents by a table of ids, shuffling only the documents that might match.

The ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. A document whose bit is
unset cannot match. Only the rest go through an exact join, so a saturated bitmap affects performance, not correctness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

BITMAP_WORDS = 2**20


def joined_by_id(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join `docs` on `doc_id` with a materialised `table` that covers a minority of the documents."""
    return (
        _flag_possible_matches(docs, table)
        .filter("maybe")
        .select("row.*")
        .join(table, "doc_id")
    )


def exclude_doc_ids(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is null or not in the materialised `table`, with their columns unchanged."""
    flagged = _flag_possible_matches(docs, table)
    excluded_ids = table.select(col("doc_id").alias("unwanted"))
    false_positives = flagged.filter("maybe").join(
        excluded_ids, col("row.doc_id") == col("unwanted"), "left_anti"
    )
    return flagged.filter(~col("maybe")).unionByName(false_positives).select("row.*")


def _flag_possible_matches(docs: DataFrame, table: DataFrame) -> DataFrame:
    bitmap = (
        table.select(*_bitmap_position())
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )
    probed = docs.select(struct("*").alias("row"), *_bitmap_position()).join(
        broadcast(bitmap), "word", "left"
    )
    return probed.select(
        "row", (coalesce("bits", lit(0)).bitwiseAND(col("bit")) != 0).alias("maybe")
    )


def _bitmap_position() -> tuple[Column, Column]:
    id_hash = xxhash64(col("doc_id").cast("long"))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(id_hash, 58).cast("int")
    )
    return pmod(id_hash, lit(BITMAP_WORDS)).alias("word"), bit_mask.alias("bit")
