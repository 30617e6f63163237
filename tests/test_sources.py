"""Round-trip tests for files and persisted tables. The edge-case field values are synthetic."""

import csv
import io
from contextlib import nullcontext
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakegrade.concurrency import SPARK_ERRORS
from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, POLICIES
from lakegrade.operators.frames import collect_small_table, create_literal_df
from lakegrade.operators.rules import Rule, rules_from, standard_checks
from lakegrade.plans import ingestion
from lakegrade.plans.inputs import AS_OF
from lakegrade.sources import folders, raw_files, settings
from lakegrade.sources.keyed_table import KeyedTable
from lakegrade.sources.live_table import DoubleBufferedTable
from lakegrade.sources.parquet import read_silver, store_by_entity
from lakegrade.sources.quality_log import LogHistory
from lakegrade.sources.tables import read_table
from lakegrade.workspace import ScratchDirectory, new_output_path
from tests.support import (
    assert_same_rows,
    make_silver_df,
    get_data_file_mtimes,
    make_log_df,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
)

CELL_STRATEGY = st.text(alphabet="ab é😀,\"\\\r\n\t#'", max_size=8)


def test_export_overwrites_previous_export_and_preserves_other_files(
    spark, sample_dir, awkward_dir, tmp_path
):
    (tmp_path / "unrelated.txt").touch()
    ingestion.bronze_csv_export(spark, sample_dir, str(tmp_path))
    second_export_df = ingestion.bronze_csv_export(spark, awkward_dir, str(tmp_path))
    assert (
        second_export_df.count()
        == read_table(spark, awkward_dir, "bronze_customer").count()
    )
    assert (tmp_path / "unrelated.txt").exists()


@given(
    st.lists(st.lists(CELL_STRATEGY, min_size=1, max_size=4), min_size=10),
    st.sampled_from(["\n", "\r\n", "\r\n\n"]),
)
def test_raw_csv_round_trip(spark, rows, line_terminator):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["z", "y", "other"], *rows]
    )
    files_df = create_literal_df(
        spark,
        [("north/a.csv", "\ufeff" + buffer.getvalue())],
        "path string, content string",
    )
    records_df = raw_files.split_records(files_df)

    numbered_rows = list(enumerate(rows, start=1))
    expected = [
        (record_no, None, [*row, ""][1] or None, row[0] or None)
        for record_no, row in numbered_rows
        if len(row) <= 3
    ]
    assert (
        collect_sorted_tuples(
            raw_files.parse_valid_records(records_df, ["x", "y", "z"]),
            "record_no",
            "x",
            "y",
            "z",
        )
        == expected
    )
    assert collect_sorted_tuples(
        raw_files.get_overlong_records(records_df), "record_no"
    ) == [(n,) for n, row in numbered_rows if len(row) > 3]


def test_csv_parsing_tolerates_large_field_and_malformed_file(spark, tmp_path):
    large_field = 'a "b",\r\n' * 100_000
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "long.csv").write_bytes(
        b'x\n"' + large_field.replace('"', '""').encode() + b'"'
    )
    (tmp_path / "north" / "broken.csv").write_text('x\n"never closed\nnext')
    parsed_df = raw_files.parse_valid_records(
        raw_files.split_records(raw_files.read_files(spark, str(tmp_path))), ["x"]
    )
    assert collect_sorted_tuples(
        parsed_df.filter("path = 'north/long.csv'"), "source_entity", "x"
    ) == [("north", large_field)]


def test_overlong_records_are_quarantined(spark, sample_dir, tmp_path):
    valid_df = ingestion.claim_files_scan(spark, sample_dir, str(tmp_path))
    audit_totals = (
        ingestion.claim_files_audit(spark, sample_dir)
        .agg(F.sum("n_records"), F.sum("n_long"))
        .first()
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/overlong_records")
    assert quarantined_df.count() == audit_totals[1] > 0
    record_keys_df = valid_df.select("path", "record_no").union(
        quarantined_df.select("path", "record_no")
    )
    assert record_keys_df.distinct().count() == audit_totals[0]


def test_overwriting_one_entity_preserves_other_partitions(spark, tmp_path):
    path = tmp_path / "claims"
    initial_rows = [{"claim_id": "old"}, {"claim_id": "kept", "source_entity": "007"}]
    store_by_entity(make_silver_df(spark, CLAIMS, initial_rows), str(path))
    mtimes_before = get_data_file_mtimes(path / f"{SOURCE_ENTITY_COLUMN}=007")
    for _ in range(2):
        store_by_entity(
            make_silver_df(spark, CLAIMS, [{"claim_id": "new"}]),
            str(path),
            keep_others=True,
        )

    stored_df = read_silver(spark, str(tmp_path), CLAIMS)
    assert collect_sorted_tuples(stored_df, SOURCE_ENTITY_COLUMN, "claim_id") == [
        ("007", "kept"),
        ("north", "new"),
    ]
    assert (
        get_data_file_mtimes(path / f"{SOURCE_ENTITY_COLUMN}=007")
        == mtimes_before
        != {}
    )
    assert "PartitionFilters: []" not in get_executed_plan(
        stored_df.filter(col(SOURCE_ENTITY_COLUMN) == "007")
    )
    assert read_silver(spark, str(tmp_path), CUSTOMER).isEmpty()


@pytest.mark.parametrize("keyed", [False, True])
def test_failed_write_preserves_existing_rows(spark, tmp_path, keyed):
    table_args = (spark, str(tmp_path), "id bigint")
    table = (
        KeyedTable(*table_args, ["id"]) if keyed else DoubleBufferedTable(*table_args)
    )
    table.replace(spark.range(2))
    failing_df = spark.range(10, 20).selectExpr(
        "if(id < 19, id, raise_error('stop')) AS id"
    )
    for write in (table.replace, table.upsert) if keyed else (table.replace,):
        with pytest.raises(SPARK_ERRORS):
            write(failing_df)
        assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    table.replace(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(5,)]


def test_batch_with_truncated_manifest_is_never_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(2))
    table.upsert(spark.range(100))
    folders.write_note(spark, f"{tmp_path}/_layers-0", '{"version": "000000000002-')
    table.upsert(spark.range(7, 8))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (7,)]


def test_small_upserts_do_not_rewrite_base_files_or_other_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    table.replace(spark.range(2000).withColumn("value", lit(-1)))
    mtimes_before = get_data_file_mtimes(tmp_path)
    for step in range(18):
        table.upsert(
            create_literal_df(
                spark,
                [(min(step, 1), step, step == 0)],
                "id bigint, value int, _deleted boolean",
            )
        )
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()
    assert (
        len(
            {
                file.split("/")[-2]
                for file in get_data_file_mtimes(tmp_path).keys() - mtimes_before
            }
        )
        <= 2
    )
    assert collect_sorted_tuples(table.read().filter("id < 3")) == [(1, 17), (2, -1)]
    assert 0 < table.read(around=spark.range(1, 2)).count() < 400


def test_upserts_match_dict_semantics_across_compactions(spark, tmp_path):
    expected_state = {}
    for step in range(8):
        keys = (None, "a", "bb", "ccc")[step % 2 :: 1 + step % 3]
        changes = [(key, step, (step + len(key or "")) % 3 == 0) for key in keys]
        table = KeyedTable(
            spark,
            str(tmp_path),
            "key string, value int",
            ["key"],
            buckets=2 + step,
            max_batches=3,
        )
        table.upsert(
            create_literal_df(spark, changes, "key string, value int, _deleted boolean")
        )
        expected_state |= {
            key: None if deleted else value for key, value, deleted in changes
        }
        assert set(collect_sorted_tuples(table.read())) == {
            (key, value) for key, value in expected_state.items() if value is not None
        }
        assert table.read().count() == sum(
            value is not None for value in expected_state.values()
        )


def test_claims_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    expected = collect_dicts(
        ingestion.claims_upsert(spark, awkward_dir, str(tmp_path), batches=3)
    )
    schema = spark.read.parquet(f"{tmp_path}/without_id/batch=0").schema
    current_table = KeyedTable(
        spark, f"{tmp_path}/current", schema, ingestion.CLAIM_KEY
    )
    rows_before_replay = collect_dicts(current_table.read())
    oldest_files_df = read_table(spark, awkward_dir, "claim_files").filter(
        "delivered_at < timestamp '2024-01-05'"
    )
    ingestion.merge_claim_files(
        current_table, oldest_files_df, f"{tmp_path}/replayed", AS_OF
    )

    assert_same_rows(current_table.read(), rows_before_replay)
    assert_same_rows(ingestion.claims_upsert(spark, awkward_dir, batches=1), expected)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/without_id").select("claim_id").distinct()
    ) == [(None,)]


def test_appending_existing_run_replaces_only_that_run(spark, tmp_path):
    history = LogHistory(spark, str(tmp_path))
    history.import_runs(
        make_log_df(spark, [{"run_id": "0001"}, {"run_id": "0002"}, {"run_id": "0002"}])
    )
    history.append(make_log_df(spark, [{"run_id": "0003"}]))
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        history.append(make_log_df(spark, [{"run_id": "0002", "status": "FAIL"}]))
    assert collect_sorted_tuples(history.read(), "run_id", "status") == [
        ("0001", "PASS"),
        ("0002", "FAIL"),
        ("0003", "PASS"),
    ]
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


def test_loads_settings_from_yaml(spark, tmp_path):
    (tmp_path / "group.yaml").write_text(
        "entities:\n  south: {country: Sud}\n  north: {size: 3}\nfx_rates: {EUR: 1}\n"
    )
    (tmp_path / "rules.yaml").write_text(
        "claims: {entity_local: [{name: mine, entity: north, fail_threshold: 1}]}"
    )
    entities_df = settings.load_entities(spark, tmp_path / "group.yaml")
    assert collect_sorted_tuples(entities_df, "list_order", "entity", "country") == [
        (1, "south", "Sud"),
        (2, "north", None),
    ]
    assert collect_sorted_tuples(
        settings.load_fx_rates(spark, tmp_path / "group.yaml")
    ) == [("EUR", 1.0)]
    rules = rules_from(settings.load_rules(spark, tmp_path / "rules.yaml"))
    assert rules == [
        Rule("mine", "claims", "entity_local", "north", fail_threshold=1.0)
    ]


def test_default_rules_cover_all_standard_checks(spark):
    declared_checks = {
        (rule.domain, rule.check_name)
        for rule in rules_from(settings.load_rules(spark))
    }
    assert declared_checks == {
        (d.name, name)
        for d in (CUSTOMER, CLAIMS, POLICIES)
        for name in standard_checks(d, AS_OF)
    }
    assert len(declared_checks) == 20


def test_duplicate_rule_names_are_rejected(spark):
    with pytest.raises(ValueError, match="customer_freshness"):
        rules_from(settings.load_rules(spark).union(settings.load_rules(spark)))


def test_oversized_settings_are_rejected_instead_of_truncated(spark):
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_small_table(spark.range(4), "rules", max_rows=3)


def test_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_output_path(spark, "work")
    second_path = new_output_path(spark, "work")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir", ""))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchDirectory(spark, "work") as scratch:
        [file] = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with (
        nullcontext()
        if master == "local[2]"
        else pytest.raises(RuntimeError, match="spark.checkpoint.dir")
    ):
        new_output_path(session, "work")
