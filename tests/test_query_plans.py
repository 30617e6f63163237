"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from lakegrade.domains import CLAIMS, CUSTOMER, POLICIES
from lakegrade.jobs import JOBS
from lakegrade.operators.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    create_literal_df,
)
from lakegrade.operators.identity import build_identity_edges
from lakegrade.operators.skew import (
    tiled_join,
    apply_per_distinct_value,
    with_group_aggregates,
)
from lakegrade.operators.vector_index import build_vector_index
from lakegrade.operators.vector_search import find_nearest_neighbours
from lakegrade.plans.inputs import silver_of
from lakegrade.sources.keyed_table import KeyedTable
from lakegrade.sources.tables import read_table
from lakegrade.sources.warehouse import to_export_types
from tests.support import get_executed_plan, collect_sorted_tuples


@pytest.fixture
def shuffling(spark):
    """Disable automatic broadcast joins and AQE (including partition coalescing) to mimic large-table plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("domain", [CLAIMS, POLICIES], ids=lambda domain: domain.name)
def test_cleansing_has_no_shuffle_or_python_udf(spark, sample_dir, domain):
    assert not re.search(
        "Exchange|Python", get_executed_plan(silver_of(spark, sample_dir, domain))
    )


def test_widest_cleansing_codegen_stays_under_jit_method_size_limit(
    spark, sample_dir, shuffling, capsys
):
    to_export_types(silver_of(spark, sample_dir, CUSTOMER)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_duplicate_flag_is_pruned_when_not_selected(spark, sample_dir):
    customers_df = silver_of(spark, sample_dir, CUSTOMER)
    plan = get_executed_plan(customers_df.select("email_is_valid"))
    assert "Exchange" not in plan and "ReadSchema: struct<email:string>" in plan
    assert "Window" not in get_executed_plan(customers_df)


def test_only_large_tables_with_few_row_groups_are_repartitioned(spark, samples):
    small_df, large_df = (
        read_table(spark, str(samples / sf), "bronze_policies", spread=True)
        for sf in ("sf0.001", "sf0.1")
    )
    assert "Exchange" not in get_executed_plan(small_df)
    assert ("Exchange" in get_executed_plan(large_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )


def test_row_checks_share_one_scan(spark, sample_dir):
    plan = get_executed_plan(JOBS["quality_claims"](spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert "ReadSchema: struct<source_entity:string,claim_id:string>" in plan


@pytest.mark.parametrize(
    "name",
    ["check_foreign_key", "check_active_period", "failure_episodes", "freshness_sla"],
)
def test_job_plan_has_no_join(spark, sample_dir, name):
    assert "Join" not in get_executed_plan(JOBS[name](spark, sample_dir))


def test_vector_search_uses_cogroup_instead_of_cross_join(spark):
    vectors_df = spark.range(50).selectExpr(
        "id AS question_id", "string(id) AS id", "array(float(id), 1F) AS embedding"
    )
    plan = get_executed_plan(
        find_nearest_neighbours(vectors_df, build_vector_index(vectors_df), k=4)
    )
    assert "FlatMapCoGroupsInArrow" in plan and not re.search(
        "NestedLoop|Cartesian", plan
    )


def test_documents_are_chunked_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_executed_plan(JOBS["chunk_documents"](spark, sample_dir))
    assert plan.count("array_join") == 1 and not re.search("Exchange|Python", plan)


def test_placeholder_identifier_groups_are_limited_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        build_identity_edges(silver_of(spark, sample_dir, CUSTOMER))
    )
    assert plan.count("Exchange") == 1 and re.search(
        "WindowGroupLimit .* Partial", plan
    )


def test_skewed_key_is_distributed_across_partitions(spark, shuffling):
    skewed_df = spark.range(40_000).selectExpr("id", "if(id % 4 > 0, null, id) AS key")
    aggregated_df = with_group_aggregates(skewed_df, ["key"], "id", size=count("*"))
    enriched_df = apply_per_distinct_value(
        skewed_df,
        "key",
        "id",
        lambda keys_df: keys_df.withColumn("twice", 2 * col("key")),
    )
    for result_df in (aggregated_df, enriched_df):
        partition_sizes = [
            size
            for (size,) in collect_sorted_tuples(
                result_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
        assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000
    assert collect_sorted_tuples(aggregated_df.groupBy("size").count()) == [
        (1, 10_000),
        (30_000, 30_000),
    ]


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, shuffling):
    left_df, right_df = (
        spark.range(400).selectExpr("if(id < 300, -1, id) AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key", side=30)
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert (
        sum(partition_sizes) == joined_df.distinct().count() == 90_100
        and max(partition_sizes) < 25_000
    )


def test_read_after_small_upsert_does_not_shuffle_base_rows(spark, shuffling, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(1000))
    table.upsert(spark.range(990, 1010))
    plan = get_executed_plan(table.read())
    assert (
        re.search("BroadcastHashJoin .* LeftAnti", plan)
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_changes_over_broadcast_limit_are_not_collected(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"], buckets=1)
    table.replace(
        create_literal_df(
            spark, [(None, 0), (-1, 0), (-1, 0), (1, 0), (2, 0)], table.schema
        )
    )
    large_df = spark.range(MAX_BROADCAST_ROWS + 1)
    table.upsert(
        large_df.selectExpr("nullif(id, 0) AS id", "1 AS value", "id = 1 AS _deleted")
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(large_df),
            "toArrow",
            Mock(side_effect=AssertionError("their number is known")),
        )
        current_df = table.read()
    assert collect_sorted_tuples(current_df.filter("id IS NULL OR id < 3")) == [
        (None, 1),
        (-1, 0),
        (-1, 0),
        (2, 1),
    ]
    assert current_df.count() == MAX_BROADCAST_ROWS + 2


def test_only_tables_within_row_limit_are_broadcast(spark, shuffling):
    for row_count, is_broadcast in ((10, True), (11, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(row_count), max_rows=10), "id"
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
        assert joined_df.count() == row_count
