"""Tests for rules defined with custom SQL. The malicious statements are synthetic test inputs."""

import re
from unittest.mock import Mock

import duckdb
import pytest

from lakegrade import specifications
from lakegrade.domains import CLAIMS, CUSTOMER, DOMAINS
from lakegrade.operators import sql_rules
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.read_only_sql import (
    UnsafeQueryError,
    validate_query,
    temporary_views,
)
from lakegrade.operators.rules import Rule
from lakegrade.operators.sql_rules import RuleQueryBuilder, run_sql_rules
from lakegrade.plans import catalogs, quality
from lakegrade.plans.inputs import AS_OF, read_rules
from lakegrade.sources.parquet import store_by_entity
from lakegrade.sources.settings import load_rules
from tests.support import (
    make_silver_df,
    make_data_dir,
    make_log_df,
    get_executed_plan,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    utc,
)

SOUTH_ENTITY = "so'uth \\"
ERROR = (-1, -1)
ORPHAN_COUNT_SQL_PREFIX = "SELECT COUNT(*) FROM {table} p WHERE NOT EXISTS (SELECT 1 FROM {customer_table} AS c WHERE "

# Maps each SQL template to its expected failed-row counts for the (north, south) entities.
SQL_CASES = {
    "select count(1) from {table} where claim_id = '1' ;": (2, 0),
    "SELECT COUNT(*) FROM {table} WHERE claim_id = '1' -- note": (2, 0),
    "SELECT COUNT(*) FROM {table} WHERE claim_id = '1'; -- it's a note": (2, 0),
    "SELECT length('; -- b'); /* note */ ;": (6, 6),
    "SELECT count(*) FROM bystander": ERROR,
    "SELECT count(*) FROM range(1000000000000)": ERROR,
    "SELECT COUNT(*) FROM {table} WHERE description = '{expected_country}'": (1, 1),
    "SELECT COUNT(*) FROM {table} WHERE '<' || description = '<{expected_country}'": (
        1,
        1,
    ),
    "SELECT COUNT(*) FROM {table} WHERE CAST(_ingested_at AS DATE) = {today}": (1, 0),
    "SELECT COUNT(*) FROM {table} WHERE {table}.claim_id RLIKE '^x{1}$'": (0, 1),
    "SELECT COUNT(*) FROM {table} WHERE true GROUP BY description": (-1, 1),
    "SELECT COUNT(*) FROM {table} WHERE customer_id IN (SELECT customer_id FROM {customer_table})": (
        0,
        1,
    ),
    ORPHAN_COUNT_SQL_PREFIX + "c.customer_id = p.customer_id)": (2, 0),
    ORPHAN_COUNT_SQL_PREFIX + "c.customer_id = p.claim_id)": (2, 1),
    ORPHAN_COUNT_SQL_PREFIX + "c.customer_id = x.customer_id)": ERROR,
    "WITH mine AS (SELECT * FROM {table}) SELECT sum(1.0) FROM mine": (2, 1),
    "SELECT count(*) FROM (SELECT claim_id FROM {table} GROUP BY claim_id HAVING count(*) > 1) repeats": (
        1,
        0,
    ),
    "SELECT count(*) FROM (SELECT * FROM {table} t ORDER BY t.row_id LIMIT 1)": (1, 1),
    "SELECT count(*) FROM {table} HAVING count(*) > 1": (2, -1),
    "SELECT max(row_id) FROM {table} WHERE claim_id = 'x'": (-1, 3),
    "SELECT COUNT(*) FROM {table} WHERE claim_id IS NULL extra": ERROR,
    "SELECT COUNT(*) FROM {table} WHERE true) OR (true": ERROR,
    "SELECT COUNT(*) FROM {table} WHERE broker IS NULL": ERROR,
    "SELECT -1": ERROR,
    "SELECT 0.5": ERROR,
    "SELECT true": ERROR,
    "SELECT '1'": ERROR,
    "SELECT NULL": ERROR,
    "SELECT 1, 2": ERROR,
    "SELECT 1; DROP VIEW bystander": ERROR,
    "DROP VIEW bystander": ERROR,
    "WITH one AS (SELECT 1) INSERT INTO bystander SELECT * FROM one": ERROR,
    "SELECT length(reflect('java.lang.System', 'getProperty', 'user.name'))": ERROR,
    "SELECT count(*) FROM (SELECT TRANSFORM(claim_id) USING 'cat' FROM {table})": ERROR,
    None: ERROR,
}
ROW_ERROR_SQL_CASES = {
    "SELECT COUNT(*) FROM {table} WHERE CAST(claim_id AS INT) > 0": (2, -1)
}


@pytest.mark.parametrize("spoil_shared_scan", [False, True])
def test_errors_are_isolated_per_rule(spark, spoil_shared_scan):
    cases = SQL_CASES | ROW_ERROR_SQL_CASES if spoil_shared_scan else SQL_CASES
    spark.range(1).createOrReplaceTempView("bystander")
    claims = [
        {
            "claim_id": "1",
            "customer_id": "c",
            "description": "",
            "_ingested_at": "2024-02-01 00:30:00",
        },
        {"claim_id": "1"},
        {
            "claim_id": "x",
            "customer_id": "c",
            "description": "l'${île}",
            "source_entity": SOUTH_ENTITY,
        },
    ]
    silver_dfs = {
        CLAIMS: make_silver_df(spark, CLAIMS, claims),
        CUSTOMER: make_silver_df(
            spark, CUSTOMER, [{"customer_id": "c", "source_entity": SOUTH_ENTITY}]
        ),
    }
    entities_df = create_literal_df(
        spark, [(SOUTH_ENTITY, "l'${île}")], "entity string, country string"
    )
    results_df = run_sql_rules(
        silver_dfs,
        [Rule(str(sql), "claims", sql_text=sql) for sql in cases],
        entities_df,
        AS_OF,
    )

    rows = collect_sorted_tuples(
        results_df, "check_name", "entity", "rows_failed", "status", "error"
    )
    counts = {(name, entity): rows_failed for name, entity, rows_failed, _, _ in rows}
    assert {
        sql: (counts[str(sql), "north"], counts[str(sql), SOUTH_ENTITY])
        for sql in cases
    } == cases
    assert all(
        (status == "ERROR") == (rows_failed == -1) == bool(error)
        for _, _, rows_failed, status, error in rows
    )
    assert [table.name for table in spark.catalog.listTables()] == ["bystander"]
    spark.catalog.dropTempView("bystander")


@pytest.mark.parametrize(
    "job", [quality.declared_sql_rules, quality.entity_local_rules]
)
def test_results_match_per_entity_duckdb_queries(spark, data_dir, tmp_path, job):
    conn, entity_counts = duckdb.connect(), {}
    for domain in DOMAINS:
        conn.register(
            domain.name,
            run_sql(data_dir, specifications.build_query(f"silver_{domain.name}")),
        )
        entity_counts[domain.name] = conn.sql(
            f"SELECT _silver_entity, count(*) FROM {domain.name} GROUP BY 1"
        ).fetchall()
    countries = {
        row["entity"]: row["country"]
        for row in run_sql(data_dir, "FROM entities").to_pylist()
    }

    expected = []
    for rule in read_rules(spark, data_dir):
        is_local = rule.check_level == "entity_local"
        for entity, rows_total in entity_counts.get(rule.domain, []):
            if is_local != (job is quality.entity_local_rules) or (
                is_local and entity != rule.entity
            ):
                continue
            escaped_entity = entity.replace("'", "''")
            sql = (rule.sql_text or "no text").format(
                table=f"(FROM {rule.domain} WHERE _silver_entity = '{escaped_entity}')",
                customer_table=f"(FROM customer WHERE _silver_entity = '{escaped_entity}')",
                expected_country=countries.get(entity, "").replace("'", "''"),
                today="DATE '2024-02-01'",
            )
            try:
                [(rows_failed,)] = conn.sql(sql).fetchall()
                failure_rate = rows_failed / rows_total
                status = (
                    "FAIL"
                    if failure_rate > rule.fail_threshold
                    else "WARN" if failure_rate > rule.warn_threshold else "PASS"
                )
            except duckdb.Error:
                rows_failed, status = -1, "ERROR"
            expected.append(
                (
                    entity,
                    rule.check_name,
                    rule.category,
                    rows_total,
                    rows_failed,
                    status,
                )
            )

    results_df = job(spark, data_dir, str(tmp_path))
    columns = (
        "entity",
        "check_name",
        "check_category",
        "rows_total",
        "rows_failed",
        "status",
    )
    assert collect_sorted_tuples(results_df, *columns) == sorted(expected)
    errors = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/*_rule_results").filter("status = 'ERROR'"),
        "error",
    )
    assert errors and all(error for (error,) in errors)


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM VALUES (%s)",
        "SELECT transform(array(1), v -> CASE WHEN true THEN %s END)",
        "SELECT 1 FROM t GROUP BY GROUPING SETS ((%s))",
        "SELECT count(*) OVER w FROM t WINDOW w AS (PARTITION BY %s)",
        "WITH u AS (SELECT (SELECT count(*) OVER w FROM t WINDOW w AS (PARTITION BY %s))) SELECT * FROM u",
    ],
)
def test_nested_unsafe_expressions_are_rejected(spark, query):
    assert validate_query(spark, query % "1", ["t"]) == query % "1"
    for unsafe_expr in (
        "`Reflect`('java.lang.System', 'nanoTime')",
        "(SELECT max(x) FROM other.secrets)",
    ):
        with pytest.raises(UnsafeQueryError):
            validate_query(spark, query % unsafe_expr, ["t"])


def test_default_rules_have_no_drift_and_broken_sql_is_reported_separately(
    spark, awkward_dir, tmp_path
):
    rules = {rule["check_name"]: rule for rule in collect_dicts(load_rules(spark))}
    rules["claims_amount_positive"]["sql_text"] = None
    rules["claims_amount_extreme"]["sql_text"] = "SELECT count(* FROM {table}"
    drift_df = quality.rule_sql_drift(
        spark,
        make_data_dir(spark, tmp_path, like=awkward_dir, quality_rules=rules.values()),
    )
    findings = set(
        collect_sorted_tuples(drift_df, "check_name", "finding", "failed_by_sql")
    )
    assert findings == {("claims_amount_extreme", "broken_sql", None)}


def test_entity_local_rule_cannot_read_files(spark, sample_dir):
    sql = f"SELECT count(*) FROM parquet.`{sample_dir}/bronze_claims.parquet`"
    rules = [Rule("peek", "claims", "entity_local", "north", sql_text=sql)]
    entities_df = create_literal_df(spark, [], "entity string, country string")
    [row] = collect_dicts(
        run_sql_rules(
            {CLAIMS: make_silver_df(spark, CLAIMS, [{}])}, rules, entities_df, AS_OF
        )
    )
    assert row["status"] == "ERROR" and "may be read" in row["error"]


def test_only_erroring_rule_is_excluded_from_shared_scan(spark, monkeypatch):
    count_spy = Mock(wraps=sql_rules._count_by_entity)
    monkeypatch.setattr(sql_rules, "_count_by_entity", count_spy)
    predicates = ["int(claim_id) > 0", *[f"row_id > {i}" for i in range(5)]]
    rules = [
        Rule(
            predicate,
            "claims",
            sql_text=f"SELECT count(*) FROM {{table}} WHERE {predicate}",
        )
        for predicate in predicates
    ]
    entities_df = create_literal_df(spark, [], "entity string, country string")
    results_df = run_sql_rules(
        {CLAIMS: make_silver_df(spark, CLAIMS, [{"claim_id": "x"}])},
        rules,
        entities_df,
        AS_OF,
    )
    assert [
        rows_failed
        for _, rows_failed in collect_sorted_tuples(
            results_df, "check_name", "rows_failed"
        )
    ] == [-1, 1, 0, 0, 0, 0]
    assert [call.args[1] for call in count_spy.call_args_list] == rules[:1]


def test_single_entity_query_uses_partition_pruning(spark, tmp_path):
    stored_df = store_by_entity(
        make_silver_df(spark, CLAIMS, [{}, {"source_entity": "south"}]), str(tmp_path)
    )
    with temporary_views(spark, {"claims": stored_df}) as views:
        rule = Rule("any", "claims", sql_text="SELECT max(row_id) FROM {table}")
        plan = get_executed_plan(
            RuleQueryBuilder(spark, views, AS_OF.date()).for_entity(rule, "north", "")
        )
    assert re.search(r"PartitionFilters: \[[^\]]*= north", plan)


def test_rule_catalog_reports_usage_and_sql_validity(spark, tmp_path):
    sql_by_rule = {
        "sound": "SELECT max(int(claim_id)) FROM {table} WHERE status <> '{expected_country}'; -- fails only on rows",
        "blank": " \n",
        "no_column": "SELECT count(broker) FROM {table}",
        "other_table": "SELECT count(*) FROM claims",
        "text": "SELECT max(status) FROM {table}",
        "two_columns": "SELECT 1, 2",
        "writes": "DELETE FROM {table}",
    }
    rules = [
        {"check_name": name, "domain": "claims", "sql_text": sql}
        for name, sql in sql_by_rule.items()
    ]
    rules.append(
        {
            "check_name": "stray",
            "domain": "brokers",
            "sql_text": "SELECT 0",
            "fail_threshold": 0.5,
        }
    )
    log_rows = [
        *[{"check_name": "sound", "status": "FAIL"}] * 2,
        {
            "check_name": "sound",
            "status": "ERROR",
            "run_id": "r2",
            "executed_at": utc(2024, 1, 9),
        },
        {"check_name": "gone"},
    ]
    input_dir = make_data_dir(
        spark,
        tmp_path,
        quality_rules=rules,
        quality_log=collect_dicts(make_log_df(spark, log_rows)),
    )
    catalog_df = catalogs.rule_catalog(spark, input_dir, f"{tmp_path}/out")
    entries = {
        row[0]: row[1:] for row in collect_sorted_tuples(catalog_df.drop("check_level"))
    }

    assert entries.pop("sound") == (
        "active",
        "claims",
        "Unknown",
        0,
        0.05,
        "valid",
        2,
        2,
        1,
        utc(2024, 1, 9),
    )
    assert entries.pop("gone") == ("retired", *[None] * 5, 1, 0, 0, utc(2024, 1, 1))
    assert entries.pop("blank")[5] == "absent"
    assert entries["stray"] == (
        "unused",
        "brokers",
        "Unknown",
        0,
        0.5,
        "invalid",
        0,
        0,
        0,
        None,
    )
    invalid_rules_df = spark.read.parquet(f"{tmp_path}/out/rule_catalog").filter(
        "sql_fault IS NOT NULL"
    )
    assert collect_sorted_tuples(invalid_rules_df, "check_name", "sql_state") == [
        (name, "invalid") for name in entries
    ]


def test_rule_catalog_falls_back_to_valid_default_rules(spark, tmp_path):
    make_log_df(spark, []).write.parquet(f"{tmp_path}/quality_log.parquet")
    assert (
        collect_sorted_tuples(
            catalogs.rule_catalog(spark, str(tmp_path)), "state", "sql_state"
        )
        == [("unused", "valid")] * 20
    )
