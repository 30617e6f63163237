"""End-to-end tests for the CLI."""

import pytest
import yaml
from pyspark.sql.functions import col

from lakegrade import cli
from lakegrade.domains import DOMAINS, POLICIES
from lakegrade.jobs import JOBS
from lakegrade.sources.tables import read_table
from tests.support import collect_sorted_tuples


@pytest.fixture(autouse=True)
def files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    (tmp_path / "in" / "north").mkdir(parents=True)
    (tmp_path / "in" / "north" / "policies.csv").write_text(
        ",".join(POLICIES.columns)
        + "\np1,c1,north,auto,2020-01-01,2021-01-01,10,10,GBP,ACTIVE,ANNUAL,\n"
    )
    (tmp_path / "group.yaml").write_text(
        "entities: {north: {country: Nordland}}\nfx_rates: {GBP: 1.17}"
    )
    (tmp_path / "guide.md").write_text("Rules are graded.")


def test_chain_command_runs_pipeline(tmp_path, capsys):
    command = [
        "chain",
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        "--entities",
        f"{tmp_path}/group.yaml",
    ]
    command += ["--as-of", "2024-02-01", "--run-id", "00000001"]
    cli.main(command)
    assert "|north|NULL|NULL|1|100.0|PASS|" in capsys.readouterr().out.replace(" ", "")

    low_premium_sql = "SELECT count(*) FROM {table} WHERE annual_premium < 50"
    rules = {
        "domain_specific": [
            {"name": "policies_completeness_id"},
            {"name": "own", "sql": low_premium_sql, "fail_threshold": 1},
        ],
        "entity_local": [
            {"name": entity, "entity": entity, "sql": "SELECT 0"}
            for entity in ("north", "south")
        ],
    }
    (tmp_path / "rules.yaml").write_text(yaml.safe_dump({"policies": rules}))
    cli.main([*command, "--rules", f"{tmp_path}/rules.yaml", "--start-at", "quality"])
    assert "|north|NULL|NULL|1|66.67|WARN|" in capsys.readouterr().out.replace(" ", "")


def test_job_commands_list_and_run_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    cli.main(
        [
            "job",
            "freshness_sla",
            awkward_dir,
            "--as-of",
            "2024-01-24 12:00",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/result").filter(
        col("entity") == "north"
    )
    assert collect_sorted_tuples(result_df, "tier") == [("realtime",)] * len(DOMAINS)
    with pytest.raises(SystemExit, match="run_id"):
        cli.main(["job", "latest_run", awkward_dir, "--run-id", "1"])


def test_import_command_creates_job_input_tables(spark, tmp_path):
    data_dir = f"{tmp_path}/tables"
    source_args = [
        "--deliveries",
        f"{tmp_path}/in",
        "--claim-files",
        f"{tmp_path}/in",
        "--documents",
        str(tmp_path),
    ]
    cli.main(
        [
            "import",
            data_dir,
            *source_args,
            "--entities",
            f"{tmp_path}/group.yaml",
            "--rules",
        ]
    )
    with pytest.raises(SystemExit, match="does not exist"):
        cli.main(["import", data_dir, "--deliveries", f"{tmp_path}/mistyped"])

    assert collect_sorted_tuples(
        JOBS["fx_convert"](spark, data_dir), "domain", "amount_eur"
    ) == [("policies", 11.7)]
    assert (
        collect_sorted_tuples(JOBS["quality_policies"](spark, data_dir), "status")
        == [("PASS",)] * 6
    )
    assert (
        collect_sorted_tuples(JOBS["declared_sql_rules"](spark, data_dir), "status")
        == [("PASS",)] * 6
    )
    assert collect_sorted_tuples(JOBS["chunk_documents"](spark, data_dir), "id") == [
        ("guide__chunk_000",)
    ]
    assert collect_sorted_tuples(
        read_table(spark, data_dir, "claim_files"), "path"
    ) == [("north/policies.csv",)]


def test_intake_command_prints_ledger(tmp_path, capsys):
    cli.main(
        [
            "intake",
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            "--domain",
            "policies",
            "--as-of",
            "2024-02-01",
        ]
    )
    assert "|north/policies.csv|north|1|0|0|10.0|1|" in capsys.readouterr().out.replace(
        " ", ""
    )
