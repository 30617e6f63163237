"""Tests for the end-to-end medallion pipeline, restarts and warehouse backends."""

from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql.functions import raise_error

from lakegrade.concurrency import SPARK_ERRORS
from lakegrade.domains import CLAIMS
from lakegrade.plans import gold, quality, reporting, stages
from lakegrade.plans.inputs import AS_OF, RUN_ID, load_all_silver
from lakegrade.plans.medallion import LakePaths, medallion_run, run_medallion
from lakegrade.sources.csv_folders import write_deliveries, write_report
from lakegrade.sources.tables import read_table
from lakegrade.sources.warehouse import JdbcWarehouse, to_export_types
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_log_df,
    get_expected_rows,
    collect_sorted_tuples,
)

STAGE_FUNCTIONS = ("cleanse_deliveries", "check_silver", "load_warehouse", "build_gold")


@pytest.fixture
def embedded_database(spark, tmp_path):
    """Return a warehouse backed by Derby, which ships with Spark. It runs in the test JVM and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return JdbcWarehouse(spark, url, max_connections=2)


@pytest.mark.parametrize(("start_at", "rows"), [(None, 5), ("warehouse", 2)])
def test_restart_does_not_mix_old_and_new_deliveries(
    spark, awkward_dir, tmp_path, monkeypatch, start_at, rows
):
    def run_pipeline(claim_count, **options):
        write_deliveries(
            make_bronze_df(spark, CLAIMS, [{}] * claim_count), f"{tmp_path}/in", CLAIMS
        )
        paths = (f"{tmp_path}/in", f"{tmp_path}/out")
        entities_df = read_table(spark, awkward_dir, "entities")
        run_medallion(
            spark, *paths, [], entities_df, as_of=AS_OF, run_id=RUN_ID, **options
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stages, "load_warehouse", Mock(side_effect=InterruptedError))
        run_pipeline(2)
    run_pipeline(5, start_at=start_at)
    warehouse = LakePaths(f"{tmp_path}/out").warehouse(spark)
    assert [
        warehouse.table(f"{layer}_claims").count() for layer in ("bronze", "silver")
    ] == [rows, rows]


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_warehouse_load_is_idempotent(spark, samples, tmp_path, kind, request):
    data_dir = str(samples / "sf0.001")
    warehouse = (
        request.getfixturevalue("embedded_database")
        if kind == "jdbc"
        else LakePaths(str(tmp_path)).warehouse(spark)
    )
    for _ in range(2):
        counts_df = gold.warehouse_load(
            spark, data_dir, str(tmp_path), warehouse=warehouse
        )
    assert_same_rows(counts_df, get_expected_rows(data_dir, "warehouse_load"))
    jobs_by_view = {
        "v_policies_all": gold.warehouse_export_types,
        "v_quality_summary": reporting.quality_summary,
        "v_quality_score_by_entity": reporting.score_by_entity,
        "v_quality_score_by_domain": reporting.score_by_domain,
    }
    for view, job in jobs_by_view.items():
        assert_same_rows(warehouse.table(view), to_export_types(job(spark, data_dir)))


def test_jdbc_replace_rows_and_append(spark, embedded_database):
    embedded_database.replace_table("numbers", spark.range(3))
    embedded_database.create_view("large", "SELECT `id` FROM {numbers} WHERE `id` > 5")
    embedded_database.replace_rows("numbers", spark.range(5, 7))
    embedded_database.append("numbers", spark.range(9, 10))
    assert collect_sorted_tuples(embedded_database.query("SELECT * FROM large")) == [
        (6,),
        (9,),
    ]


def test_jdbc_rejects_oversized_key_instead_of_truncating(spark, embedded_database):
    with pytest.raises(SPARK_ERRORS, match="longer than 1000"):
        embedded_database.replace_table(
            "checks", make_log_df(spark, [{"entity": "e" * 1001}]), keys=["entity"]
        )


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_publish_log_is_atomic(spark, tmp_path, kind, request):
    lake_paths = LakePaths(str(tmp_path))
    entity_prefix = "e" * (1000 if kind == "catalog" else 1)
    warehouse = (
        request.getfixturevalue("embedded_database")
        if kind == "jdbc"
        else lake_paths.warehouse(spark)
    )
    write_report(make_log_df(spark, [{"entity": "old"}] * 2), lake_paths.report)
    stages.load_warehouse(spark, warehouse, {}, {}, lake_paths.report)
    original_dtypes = warehouse.table(stages.LOG_TABLE).dtypes
    expected_rows = [("old", 2)]

    for entities in (["new"], [f"{entity_prefix}1", f"{entity_prefix}2"], ["last"]):
        log_df = make_log_df(spark, [{"entity": entity} for entity in entities])
        failing_df = log_df.unionByName(
            spark.range(1).select(raise_error("stop").cast("string").alias("entity")),
            True,
        )
        assert stages.publish_log(warehouse, failing_df)
        assert (
            collect_sorted_tuples(
                warehouse.table("v_quality_score_by_entity"), "entity", "total_checks"
            )
            == expected_rows
        )
        assert stages.publish_log(warehouse, log_df) is None
        expected_rows = [(entity, 1) for entity in entities]
        assert (
            collect_sorted_tuples(
                warehouse.table("v_quality_score_by_entity"), "entity", "total_checks"
            )
            == expected_rows
        )
    assert warehouse.table(stages.LOG_TABLE).dtypes == original_dtypes
    if kind == "catalog":
        assert collect_sorted_tuples(
            lake_paths.warehouse(spark, "in_a_later_application").table(
                stages.LOG_TABLE
            ),
            "entity",
        ) == [("last",)]


def test_unreachable_warehouse_fails_fast_and_queries_fall_back_to_report(
    spark, awkward_dir, tmp_path
):
    unreachable_warehouse = JdbcWarehouse(spark, "jdbc:nowhere:quality")
    with pytest.raises(SPARK_ERRORS):
        gold.warehouse_load(
            spark, awkward_dir, str(tmp_path), warehouse=unreachable_warehouse
        )
    log_df, log_source = stages.query_log(
        spark, lambda df: df, unreachable_warehouse, LakePaths(str(tmp_path)).report
    )
    assert log_source == "report"
    assert_same_rows(log_df, read_table(spark, awkward_dir, "quality_log"))


def test_failed_gold_table_does_not_block_other_tables(spark, awkward_dir, tmp_path):
    warehouse = LakePaths(str(tmp_path)).warehouse(spark)
    silver_dfs = load_all_silver(spark, awkward_dir)
    silver_dfs[CLAIMS] = silver_dfs[CLAIMS].drop("status")
    with pytest.raises(stages.IncompleteStageError) as exc_info:
        stages.build_gold(
            spark, warehouse, silver_dfs, read_table(spark, awkward_dir, "quality_log")
        )
    assert set(exc_info.value.failures) == {"claims_kpis", "group_dashboard"}
    assert_same_rows(
        warehouse.table("policies_kpis"),
        get_expected_rows(awkward_dir, "policies_kpis"),
    )


def test_failed_view_does_not_block_other_views(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(stages.QUALITY_VIEWS, "v_quality_summary", "SELECT nothing")
    warehouse = LakePaths(str(tmp_path)).warehouse(spark)
    with pytest.raises(stages.IncompleteStageError) as exc_info:
        stages.load_warehouse(spark, warehouse, {}, {}, f"{tmp_path}/no_report")
    assert set(exc_info.value.failures) == {"v_quality_summary"}
    assert warehouse.table("v_quality_score_by_domain").isEmpty()
