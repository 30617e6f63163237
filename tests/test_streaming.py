"""Tests for streaming jobs, which must tolerate stopping after a micro-batch is written but before it is committed."""

import json
from functools import partial
from unittest.mock import Mock

import pytest

from lakegrade.domains import CUSTOMER, POLICIES
from lakegrade.plans.inputs import AS_OF
from lakegrade.sources import keyed_table
from lakegrade.sources.tables import read_table
from lakegrade.streaming import records
from lakegrade.streaming.job import StreamJob, read_landing_stream, build_upsert_writer
from lakegrade.streaming.replays import replay
from tests.support import assert_same_rows, make_bronze_df, collect_sorted_tuples


def test_output_is_independent_of_batch_boundaries_and_null_ids_are_quarantined(
    spark, awkward_dir, tmp_path
):
    job_factory = partial(records.keep_current_versions, domain=POLICIES, as_of=AS_OF)
    single_batch_df = replay(
        spark, awkward_dir, ["bronze_policies"], job_factory, batches=1
    )
    assert_same_rows(
        replay(
            spark,
            awkward_dir,
            ["bronze_policies"],
            job_factory,
            str(tmp_path),
            batches=4,
        ),
        single_batch_df,
    )
    null_id_df = read_table(spark, awkward_dir, "bronze_policies").filter(
        "policy_id IS NULL"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/without_id"), "row_id"
    ) == collect_sorted_tuples(null_id_df, "row_id")


def test_upserted_batches_are_not_read_back(spark, tmp_path, monkeypatch):
    stream_df = read_landing_stream(spark, f"{tmp_path}/in", POLICIES.bronze_schema)
    job = records.keep_current_versions(stream_df, POLICIES, f"{tmp_path}/out", AS_OF)
    monkeypatch.setattr(
        keyed_table, "read_parquet", read_spy := Mock(wraps=keyed_table.read_parquet)
    )
    # The second batch contains only a null policy_id, so it has no rows to upsert.
    for batch in (
        [(1, "a"), (1, "a"), (2, ""), (3, None)],
        [(4, None)],
        [(5, "a"), (6, "b")],
    ):
        rows = [
            {"row_id": row_id, "policy_id": policy_id} for row_id, policy_id in batch
        ]
        make_bronze_df(spark, POLICIES, rows).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        job.catch_up()

    assert not read_spy.called
    assert collect_sorted_tuples(job.read(), "policy_id", "row_id", "n_versions") == [
        ("", 2, 1),
        ("a", 5, 3),
        ("b", 6, 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/without_id"), "row_id"
    ) == [(3,), (4,)]


def test_stream_records_exact_bucket_sizes_and_keeps_session_serialisable(
    spark, tmp_path
):
    input_df = spark.range(5000).selectExpr("id", "if(id < 300, id, null) AS owner")
    input_df.write.parquet(f"{tmp_path}/in")
    path = f"{tmp_path}/table"
    table = keyed_table.KeyedTable(
        spark, path, input_df.schema, ["id", "owner"], bucket_by=["owner"], buckets=48
    )
    writer = build_upsert_writer(
        read_landing_stream(spark, f"{tmp_path}/in", input_df.schema), table
    )
    StreamJob(str(tmp_path), {"table": writer}, table.read).catch_up()

    layers = json.loads((tmp_path / "table" / "_layers-1").read_text())["layers"]
    manifest_sizes = sorted((bucket, size) for bucket, [(_, size)] in layers)
    assert manifest_sizes == collect_sorted_tuples(
        spark.read.parquet(path).groupBy("_bucket").count()
    )
    assert_same_rows(table.read(), input_df)
    assert spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize(
        spark._jsparkSession
    )


def test_orphan_records_are_updated_while_stream_runs(spark, tmp_path):
    streams = [
        read_landing_stream(spark, f"{tmp_path}/{domain.name}", domain.bronze_schema)
        for domain in (POLICIES, CUSTOMER)
    ]
    job = records.track_orphans(*streams, POLICIES, f"{tmp_path}/out")
    [query] = job.start()

    def ingest_and_get_orphan_ids(domain, customer_id_by_row):
        rows = [
            {"row_id": row_id, "customer_id": customer_id}
            for row_id, customer_id in customer_id_by_row.items()
        ]
        make_bronze_df(spark, domain, rows).write.mode("append").parquet(
            f"{tmp_path}/{domain.name}"
        )
        for _ in range(2):
            query.processAllAvailable()
        return [row_id for (row_id,) in collect_sorted_tuples(job.read(), "row_id")]

    try:
        assert ingest_and_get_orphan_ids(
            POLICIES, {1: "a", 2: "a", 3: "b", 4: None}
        ) == [1, 2, 3, 4]
        assert ingest_and_get_orphan_ids(CUSTOMER, {1: "a", 2: "c", 3: None}) == [3, 4]
        assert ingest_and_get_orphan_ids(POLICIES, {5: "c", 6: "C"}) == [3, 4, 6]
    finally:
        query.stop()
