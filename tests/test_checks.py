"""Tests for data quality checks, grading and the quality run."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import size

from lakegrade.domains import CLAIMS, CUSTOMER, DOMAINS, POLICIES
from lakegrade.operators import checks
from lakegrade.operators.checks import ForeignKeyCheck, UniqueCheck, count_failures
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.quarantine import with_failed_checks
from lakegrade.operators.rules import Rule, grade, grade_table, run_suite
from lakegrade.plans import quality
from lakegrade.plans.inputs import AS_OF, silver_of
from lakegrade.sources.csv_folders import read_report
from lakegrade.sources.tables import LOG_SCHEMA
from tests.support import (
    assert_same_rows,
    make_silver_df,
    get_data_file_mtimes,
    collect_sorted_tuples,
    values,
)


def failures(df, **named_checks):
    return dict(
        collect_sorted_tuples(
            count_failures(df, named_checks), "check_name", "rows_failed"
        )
    )


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        ("aaa", {"pairs": 1, "with_nulls": 1, "surplus": 2}),
        ("aaabbbc", {"pairs": 3, "with_nulls": 3, "surplus": 4}),
        ([None, None, "a"], {"pairs": 0, "with_nulls": 1, "surplus": 0}),
    ],
)
def test_unique_check_duplicate_counting_modes(spark, ids, expected):
    claims_df = make_silver_df(
        spark, CLAIMS, [{"claim_id": claim_id} for claim_id in ids]
    )
    modes = {
        "pairs": {},
        "with_nulls": {"nulls_repeat": True},
        "surplus": {"surplus": True},
    }
    assert (
        failures(
            claims_df,
            **{
                name: UniqueCheck("claim_id", **options)
                for name, options in modes.items()
            },
        )
        == expected
    )


@pytest.mark.parametrize(
    ("hours", "elapsed", "calendar"),
    [(168, 0, 0), (191, 0, 1), (192, 1, 1), (None, 0, 0)],
)
def test_freshness(spark, hours, elapsed, calendar):
    latest_ingested_at = hours and f"{AS_OF - timedelta(hours=hours):%Y-%m-%d %H:%M:%S}"
    failure_counts = failures(
        make_silver_df(
            spark,
            CLAIMS,
            [{"_ingested_at": latest_ingested_at}, {"_ingested_at": "pending"}],
        ),
        elapsed=checks.fresh("_ingested_at", AS_OF, 7),
        calendar=checks.fresh("_ingested_at", AS_OF, 7, by_calendar=True),
    )
    assert failure_counts == {"elapsed": elapsed, "calendar": calendar}


def test_null_handling_by_check_type(spark):
    failure_counts = failures(
        make_silver_df(spark, CLAIMS, [{}]),
        listed=checks.one_of("status", ["OPEN"]),
        same=checks.equals_column("entity", "currency"),
        listed_leniently=checks.one_of("status", ["OPEN"], null_fails=False),
        bounded=checks.greater_than("claim_amount", 0),
        ordered=checks.in_order("incident_date", "declaration_date"),
        formed=checks.matches("claim_id", r"\d+"),
    )
    assert {name for name, count in failure_counts.items() if count} == {
        "listed",
        "same",
    }


def test_foreign_key_failure_counts_match_flagged_rows(spark):
    customers_df = make_silver_df(
        spark,
        CUSTOMER,
        [{"customer_id": "a"}] * 2 + [{}, {"customer_id": "b", "source_entity": "x"}],
    )
    policies_df = make_silver_df(
        spark, POLICIES, [{"customer_id": key} for key in ("a", "a", "b", "A1", None)]
    )
    named_checks = {
        "holder": ForeignKeyCheck("customer_id", customers_df),
        "format": checks.matches("customer_id", "[a-z]"),
    }
    assert failures(policies_df, **named_checks) == {"holder": 3, "format": 1}
    failed_checks = values(
        with_failed_checks(policies_df, named_checks), "failed_checks"
    )
    assert failed_checks == [[], [], ["holder"], ["format", "holder"], ["holder"]]


def test_grade_table_supports_arbitrary_schemas(spark):
    orders_df = spark.range(10).selectExpr(
        "'west' AS region", "id AS order_id", "id AS buyer_id", "id + 1 AS price"
    )
    buyers_df = orders_df.filter("buyer_id > 0").select("region", "buyer_id")
    custom_checks = {
        "unique": UniqueCheck("order_id"),
        "bought": ForeignKeyCheck("buyer_id", buyers_df),
        "priced": checks.greater_than("price", 0),
    }
    graded_df = grade_table(
        orders_df,
        custom_checks,
        [Rule(name, "orders", fail_threshold=0.01) for name in custom_checks],
        by="region",
    )
    assert collect_sorted_tuples(graded_df, "check_name", "status") == [
        ("bought", "FAIL"),
        ("priced", "PASS"),
        ("unique", "PASS"),
    ]


def test_rule_fails_only_above_threshold(spark):
    counts = [
        ("rule", 100, 0),
        ("rule", 100, 1),
        ("rule", 100, 2),
        ("rule", 0, 0),
        ("rule", 7, None),
    ]
    counts_df = create_literal_df(
        spark, counts, "check_name string, rows_total bigint, rows_failed bigint"
    )
    graded_df = grade(counts_df, [Rule("rule", "claims", fail_threshold=0.01)])
    assert collect_sorted_tuples(
        graded_df, "rows_total", "rows_failed", "failed_pct", "status"
    ) == [
        (0, 0, 0.0, "PASS"),
        (7, -1, -1.0, "ERROR"),
        (100, 0, 0.0, "PASS"),
        (100, 1, 1.0, "WARN"),
        (100, 2, 2.0, "FAIL"),
    ]


def test_invalid_rules_are_logged_without_stopping_suite(spark):
    extra_checks = {
        "no_column": checks.not_null("broker"),
        "no_key": UniqueCheck("broker"),
        "own": checks.not_null("description"),
    }
    rules = [
        Rule(name, "claims")
        for name in (*extra_checks, "unheard_of", "claims_completeness_id")
    ]
    entities_df = create_literal_df(spark, [], "entity string, country string")
    log_df = run_suite(
        {CLAIMS: make_silver_df(spark, CLAIMS, [{"claim_id": "a"}])},
        rules,
        entities_df,
        AS_OF,
        "r",
        extra_checks,
    )
    assert collect_sorted_tuples(log_df, "check_name", "status", "rows_total") == [
        ("claims_completeness_id", "PASS", 1),
        ("no_column", "ERROR", 1),
        ("no_key", "ERROR", 1),
        ("own", "FAIL", 1),
        ("unheard_of", "ERROR", 1),
    ]
    error_message = dict(collect_sorted_tuples(log_df, "check_name", "description"))[
        "no_column"
    ]
    assert error_message.startswith("ERREUR: ") and "broker" in error_message


def test_quality_run_overwrites_log_and_report(spark, awkward_dir, tmp_path):
    quality.quality_run(spark, awkward_dir, str(tmp_path), run_id="00000001")
    log_df = quality.quality_run(spark, awkward_dir, str(tmp_path), run_id="00000002")
    assert collect_sorted_tuples(log_df.select("run_id").distinct()) == [("00000002",)]
    assert_same_rows(
        read_report(spark, f"{tmp_path}/quality_report", LOG_SCHEMA), log_df
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_retry_reuses_stored_silver(spark, tmp_path, request, tables):
    data_dir = request.getfixturevalue(tables)
    first_run_dir = tmp_path / "first"
    retry_dir = tmp_path / "retry"
    log_df = quality.quality_run(spark, data_dir, str(first_run_dir))
    mtimes = get_data_file_mtimes(first_run_dir)
    assert_same_rows(
        quality.quality_run(
            spark, data_dir, str(retry_dir), silver_dir=f"{first_run_dir}/silver"
        ),
        log_df,
    )
    assert_same_rows(
        read_report(spark, f"{retry_dir}/quality_report", LOG_SCHEMA), log_df
    )
    assert (
        not (retry_dir / "silver").exists()
        and get_data_file_mtimes(first_run_dir) == mtimes
    )

    (first_run_dir / "silver" / "claims" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="complete silver"):
        quality.quality_run(
            spark, data_dir, str(retry_dir), silver_dir=f"{first_run_dir}/silver"
        )


def test_quarantine_splits_silver_without_losing_rows(spark, sample_dir, tmp_path):
    quality.failed_rows_quarantine(spark, sample_dir, str(tmp_path))
    for domain in DOMAINS:
        silver_df = silver_of(spark, sample_dir, domain)
        stored_df = spark.read.parquet(f"{tmp_path}/{domain.name}")
        assert_same_rows(stored_df.select(*silver_df.columns), silver_df)
        assert set(stored_df.columns) - set(silver_df.columns) == {
            "failed_checks",
            "verdict",
        }
        verdicts_df = stored_df.select("verdict", size("failed_checks") > 0).distinct()
        assert collect_sorted_tuples(verdicts_df) == [
            ("clean", False),
            ("quarantined", True),
        ]
