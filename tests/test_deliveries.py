"""Tests for ingesting entity deliveries. All files, including the malformed ones, are synthetic."""

import gzip
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakegrade.domains import CLAIMS, CUSTOMER, SOURCE_ENTITY_COLUMN, POLICIES
from lakegrade.plans.inputs import AS_OF
from lakegrade.sources import folders
from lakegrade.sources.csv_folders import stage_deliveries, write_deliveries
from lakegrade.sources.deliveries import DeliverySource, read_overlong_records
from lakegrade.sources.intake import Intake
from lakegrade.sources.raw_files import NULL_MARKERS
from lakegrade.workspace import ScratchDirectory
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    get_data_file_mtimes,
    collect_sorted_tuples,
)

CELL_STRATEGY = st.text(alphabet="ab é😀,\"\\\r\n\t#'", max_size=8)


def write_delivery_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    return str(root)


def ingest_policies(spark, tmp_path, files, **options):
    source = DeliverySource(
        write_delivery_files(tmp_path / "in", files),
        numbered=False,
        null_markers=NULL_MARKERS,
        **options,
    )
    return source.take_in(spark, POLICIES, f"{tmp_path}/bronze")


@given(st.lists(st.none() | CELL_STRATEGY, min_size=30, max_size=60), st.booleans())
def test_delivery_round_trip_preserves_values(spark, cells, use_plain_folders):
    entities = ["", "a/b", ".hidden", "x y+z%20", "..", "source_entity=a%2F", "c:"]
    rows = [
        {
            "source_entity": entities[index % 7],
            "claim_id": cell,
            "description": cell,
            "_ingested_at": cell,
        }
        for index, cell in enumerate([*cells, "\0"])
    ]
    bronze_df = make_bronze_df(spark, CLAIMS, rows).coalesce(1)
    with ScratchDirectory(spark, "deliveries") as scratch:
        if use_plain_folders:
            root = stage_deliveries(bronze_df, CLAIMS, scratch)
            assert folders.exists(spark, f"{root}/x y+z%20/claims")
        else:
            write_deliveries(bronze_df, root := scratch.new_path(), CLAIMS)
        assert_same_rows(
            DeliverySource(root).take_in(spark, CLAIMS, scratch.new_path()), bronze_df
        )


def test_source_entity_matches_folder_name(spark, tmp_path):
    header = ",".join(POLICIES.columns)
    files = {
        "_emea/policies.csv": f"{header}\r\np1,NA\r\np2,007\r\n",
        "south sea/policies/week1.csv": f"\ufeff{header}\np3,c\n",
        "a%20b/policies/week1.csv.gz": f"{header}\np4,c\n",
        ".dot+/policies.csv": f"{header}\np5,c\n",
        "silent/policies.csv": "",
    }
    rows = collect_sorted_tuples(
        ingest_policies(spark, tmp_path, files),
        "policy_id",
        "source_entity",
        "customer_id",
        "row_id",
    )
    assert [row[1] for row in rows] == ["_emea", "_emea", "south sea", "a%20b", ".dot+"]
    assert [row[2] for row in rows] == [None, "007", "c", "c", "c"]
    assert rows[0][3] < rows[1][3] != rows[2][3]
    assert (
        DeliverySource(f"{tmp_path}/in")
        .take_in(spark, CLAIMS, f"{tmp_path}/claims")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="_late.csv"):
        ingest_policies(spark, tmp_path, {"north/policies/_late.csv": header})


@pytest.mark.parametrize("line_breaks", [True, False])
def test_columns_load_by_name_and_overlong_records_are_reported(
    spark, tmp_path, caplog, line_breaks
):
    extra_columns = ",".join(f"extra{index}" for index in range(700))
    files = {
        "north/policies.csv": 'currency,broker,annual_premium,policy_id\nEUR,b,"1,5",p1\nEUR,b,12,5,p2\nGBP\n,,,p3,\n',
        "south/policies.csv": f"\n{extra_columns},policy_id\n{',' * 700}p4\n",
    }
    bronze_df = ingest_policies(spark, tmp_path, files, line_breaks=line_breaks)
    expected = [(None, None, "GBP"), ("p1", "1,5", "EUR"), ("p4", None, None)]
    assert (
        collect_sorted_tuples(bronze_df, "policy_id", "annual_premium", "currency")
        == expected
    )
    assert bronze_df.select("row_id").distinct().count() == 3
    rejected_df = read_overlong_records(spark, f"{tmp_path}/bronze", POLICIES)
    assert collect_sorted_tuples(rejected_df, "source_entity", "record") == [
        ("north", ",,,p3,"),
        ("north", "EUR,b,12,5,p2"),
    ]
    assert "2 overlong policies records" in caplog.text


def test_rejects_all_overlong_records_in_large_file(spark, tmp_path):
    multiline_field = '"a ""long"",\r\nnote' + " and more" * 9 + '"'
    records = [
        f"whole,{multiline_field},EUR",
        f"overlong,{multiline_field},12,5",
        f"short,{multiline_field}",
    ]
    content = "\r\n".join(["policy_id,status,currency", *records * 15_000])
    bronze_df = ingest_policies(spark, tmp_path, {"north/policies.csv": content})
    counts = collect_sorted_tuples(bronze_df.groupBy("policy_id", "currency").count())
    assert counts == [("short", None, 15_000), ("whole", "EUR", 15_000)]
    assert (
        collect_sorted_tuples(
            read_overlong_records(spark, f"{tmp_path}/bronze", POLICIES), "record"
        )
        == [(records[1],)] * 15_000
    )


def test_file_without_multiline_fields_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    content = "policy_id\n" + "".join(f"{index:09}\n" for index in range(50_000))
    bronze_df = ingest_policies(
        session, tmp_path, {"north/policies.csv": content}, line_breaks=False
    )
    assert len(get_data_file_mtimes(tmp_path / "bronze")) >= 5
    assert [
        int(key) for _, key in collect_sorted_tuples(bronze_df, "row_id", "policy_id")
    ] == list(range(50_000))


def test_landing_files_are_loaded_exactly_once(spark, tmp_path, monkeypatch):
    intake = Intake(spark, f"{tmp_path}/out", CUSTOMER)
    valid_csv = "date_of_birth,shoe_size,email,annual_premium_eur\n1980-01-01,9,a@x.example,0.1\n"
    intake.load(
        write_delivery_files(
            tmp_path / "in",
            {"_emea/1.csv": f"{valid_csv},,,0.2\n1,2,3,4,5\n", "007/_empty.csv": ""},
        ),
        AS_OF,
    )
    initial_ledger = [
        ("007/_empty.csv", "007", 0, 0, 0, None, 1),
        ("_emea/1.csv", "_emea", 2, 1, 1, 0.3, 1),
    ]
    assert collect_sorted_tuples(intake.ledger()) == initial_ledger

    landing_dir = write_delivery_files(
        tmp_path / "in",
        {"_emea/1.csv": "changed,\nafter,loading", "007/2.csv": valid_csv},
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_note", Mock(side_effect=InterruptedError))
        intake.load(landing_dir, AS_OF)
    assert (collect_sorted_tuples(intake.ledger()), intake.silver().count()) == (
        initial_ledger,
        2,
    )
    for _ in range(2):
        intake.load(landing_dir, AS_OF)

    assert collect_sorted_tuples(intake.ledger()) == [
        ("007/2.csv", "007", 1, 0, 0, 0.1, 2),
        *initial_ledger,
    ]
    expected_rows = [
        ("007", "007/2.csv", 1),
        ("_emea", "_emea/1.csv", 1),
        ("_emea", "_emea/1.csv", 2),
    ]
    assert (
        collect_sorted_tuples(intake.bronze(), "source_entity", "path", "record_no")
        == expected_rows
    )
    assert (
        collect_sorted_tuples(
            intake.silver(), SOURCE_ENTITY_COLUMN, "path", "record_no"
        )
        == expected_rows
    )
    assert collect_sorted_tuples(intake.rejected(), "path", "record_no", "record") == [
        ("_emea/1.csv", 3, "1,2,3,4,5")
    ]
