"""Tests for jump consistent hashing and slot assignment within shards."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from lakegrade.llm.jobs import shard_assignment
from lakegrade.llm.sharding import MULTIPLIER, assign_shards, jump_hash, write_shards
from lakegrade.llm.statements import SHARD_ASSIGNMENT_SQL
from lakegrade.operators.frames import create_literal_df
from tests.llm.support import run_corpus_sql
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    shard_slots = collect_sorted_tuples(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]


@pytest.mark.parametrize("shards", [1, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_64_bit_reference(spark, shards):
    rng = Random(shards)
    keys = sorted(
        [
            0,
            1,
            -1,
            2**63 - 1,
            -(2**63),
            *(rng.getrandbits(64) - 2**63 for _ in range(500)),
        ]
    )
    keys_df = create_literal_df(spark, zip(keys), "key long")
    assert collect_sorted_tuples(
        keys_df.select("key", jump_hash(col("key"), shards))
    ) == [(key, reference_jump_hash(key, shards)) for key in keys]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    assignments_df = spark.range(34_000).select(
        jump_hash(col("id"), 16).alias("old"), jump_hash(col("id"), 17).alias("new")
    )
    assert collect_sorted_tuples(
        assignments_df.filter("old != new").select("new").distinct()
    ) == [(16,)]
    assert all(
        1850 < size < 2150
        for _, size in collect_sorted_tuples(assignments_df.groupBy("new").count())
    )
    with pytest.raises(ValueError):
        jump_hash(col("id"), 0)


def test_job_matches_reference_sql_without_python_udfs(spark, samples):
    result_df = shard_assignment(spark, str(samples / "sf0.001"))
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(result_df))
    assert_same_rows(
        result_df, run_corpus_sql(str(samples / "sf0.001"), SHARD_ASSIGNMENT_SQL)
    )


@pytest.mark.parametrize("key", ["doc_id", "source"])
def test_assigns_slot_to_every_edge_case_row(odd_docs, key):
    sharded_df = assign_shards(odd_docs, 3, key)
    assert_contiguous_slots(sharded_df)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs.drop("shard", "slot"))
    assert (
        sharded_df.select(key, "shard").distinct().count()
        == odd_docs.select(key).distinct().count()
    )


def test_writes_contiguous_slots_with_skewed_key(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS source"
    )
    write_shards(assign_shards(docs_df, 4, "source"), f"{tmp_path}/shards")
    assert_contiguous_slots(spark.read.parquet(f"{tmp_path}/shards"))
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
