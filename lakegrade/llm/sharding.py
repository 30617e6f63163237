"""Sharding by jump consistent hashing (Lamping and Veach, 2014), in built-in functions only.

A key's shard depends on nothing but the key and the number of shards, so there is no table to keep. When a shard is
appended to `n` others, it takes one row in `n + 1`, and no row moves between the old ones.

Texts are not read, so they may be null, empty or very long. Null keys share a shard. Repeated rows get the same shard
and neighbouring slots. Other columns pass through, except `shard` and `slot`, which are replaced. An empty table gives
no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    left,
    lit,
    md5,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# The multiplier of the published algorithm's 64-bit congruential generator.
MULTIPLIER = 2862933555777941757
# A key jumps about ln(shards) times, 22 for the most shards that there can be. More jumps have a chance below 1e-50.
_MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1
_BUCKET_DIGITS = 3


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of a 64-bit key: bit for bit that of the published algorithm. A null key counts as 0."""
    if not 0 < shards < 2**31:
        raise ValueError("the number of shards must be positive and below 2**31")

    def state(high: Column, low: Column, shard: Column, ahead: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            ahead.alias("ahead"),
        )

    def jump(now: Column, _: Column) -> Column:
        high, low = _next_random(now["high"], now["low"])
        ahead = floor((now["ahead"] + 1) * (float(2**31) / (shiftright(high, 1) + 1)))
        return when(
            now["ahead"] < shards, state(high, low, now["ahead"], ahead)
        ).otherwise(now)

    seed = coalesce(key.cast("long"), lit(0))
    zero = lit(0).cast("long")
    first = state(
        shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_32_MASK), zero, zero
    )
    steps = sequence(lit(1), lit(min(shards, _MAX_JUMPS)))
    return aggregate(steps, first, jump, lambda last: last["shard"].cast("int"))


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """One step of the generator on 32-bit halves. With the multiplier's low half signed, no product overflows."""
    factor_high = (MULTIPLIER + 2**31) >> 32
    factor_low = MULTIPLIER - (factor_high << 32)
    product = low * factor_low + 1
    upper = (
        (high * factor_low).bitwiseAND(_LOW_32_MASK)
        + low * factor_high
        + shiftright(product, 32)
    )
    return upper.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard`, decided by its `key`, and its `slot` there, which counts from 0 without gaps.

    A key that is no whole number is hashed first, and null keys share a shard. Slots follow the MD5 digest of `doc_id`,
    a shuffled order that is the same on every run. Rows that share an id, or have none, each get a slot of their own.
    No task numbers a whole shard: the digest's first digits cut it into buckets, whose sizes give their offsets.
    """
    number = (
        col(key)
        if isinstance(docs.schema[key].dataType, IntegralType)
        else xxhash64(key)
    )
    digest = md5(coalesce(col("doc_id").cast("string"), lit("")))
    placed = docs.drop("shard", "slot").select(
        struct("*").alias("row"),
        jump_hash(number, shards).alias("shard"),
        digest.alias("digest"),
        left(digest, lit(_BUCKET_DIGITS)).alias("bucket"),
    )
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - col(
        "count"
    )
    offsets = (
        placed.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", before.alias("before"))
    )
    order = Window.partitionBy("bucket", "shard").orderBy(
        "digest", xxhash64(col("row").cast("string"))
    )
    slot = col("before") + row_number().over(order) - 1
    return placed.join(offsets, ["bucket", "shard"]).select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Store assigned rows in a new `folder`, one subfolder per shard, with files that follow the order of the slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
