"""End-to-end job tests on small datasets with hand-calculated results. All persons and questions are synthetic."""

from datetime import date
from functools import partial

import pytest

from lakegrade.jobs import JOBS
from tests.support import (
    make_data_dir,
    make_log_df,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a job and collect selected columns."""

    def run_job(data_dir, job_name, columns=""):
        return collect_sorted_tuples(JOBS[job_name](spark, data_dir), *columns.split())

    def write_tables(quality_log=(), **tables):
        return partial(
            run_job,
            make_data_dir(
                spark,
                tmp_path,
                quality_log=collect_dicts(make_log_df(spark, quality_log)),
                **tables,
            ),
        )

    return write_tables


def rows(columns, *values, **defaults):
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def test_matches_claims_to_policy_coverage_periods(given):
    policies = rows(
        "policy_id customer_id product_type start_date end_date",
        ("short", "a", "AUTO", "2021-01-01", "2021-06-30"),
        ("long", "a", "AUTO", "2021-03-01", "2021-12-31"),
        ("twin", "a", " auto", "2021-02-01", "2021-12-31"),
        ("open", "a", "HOME", "2021-01-01", None),
        ("backwards", "a", "HOME", "2021-12-31", "2021-01-01"),
        ("nobody's", None, "AUTO", "2021-01-01", "2021-12-31"),
    )
    expected_by_claim = {
        ("a", "AUTO", "2021-01-01"): ("covered", 1, "short"),
        ("a", "AUTO", "2021-06-30"): ("covered", 3, "long"),
        ("a", "AUTO", "2021-12-31"): ("covered", 2, "long"),
        ("a", "AUTO", "2022-01-01"): ("outside_term", 0, None),
        ("a", "AUTO", "2020-12-31"): ("outside_term", 0, None),
        ("a", "HOME", "2021-06-01"): ("outside_term", 0, None),
        ("A", "AUTO", "2021-06-01"): ("no_policy", 0, None),
        (None, "AUTO", "2021-06-01"): ("unverifiable", 0, None),
        ("a", "LIFE", "June"): ("unverifiable", 0, None),
    }
    claims = rows("customer_id product_type incident_date", *expected_by_claim)
    run_job = given(
        bronze_policies=policies,
        bronze_claims=[*claims, claims[0] | {"source_entity": "south"}],
    )
    matches = [
        row[1:]
        for row in run_job("claim_policy_match", "row_id outcome n_covering policy_id")
    ]
    assert matches == [*expected_by_claim.values(), ("no_policy", 0, None)]
    assert run_job("check_active_period") == [("north", 9, 6, 2), ("south", 1, 1, 0)]


def test_aggregates_customers_across_entities_and_reports_orphans(given):
    run_job = given(
        bronze_customer=rows(
            "source_entity customer_id email",
            ("north", "a", "ann@x.example"),
            ("north", "a", None),
            ("south", "b", "ANN@x.example"),
            ("south", "a", None),
        ),
        bronze_policies=rows(
            "source_entity customer_id status annual_premium_eur",
            ("north", "a", "active", "0.1"),
            ("south", "b", "ACTIVE", "0.2"),
            ("south", "b", "EXPIRED", "50"),
            ("north", "b", "ACTIVE", "1000"),
        ),
        bronze_claims=rows(
            "customer_id claim_amount_eur incident_date",
            ("a", "-5", "2021-03-01"),
            ("a", None, "2021-02-01"),
            (" A", "7", "2023-01-01"),
            ("c", "7", "2023-01-01"),
            (None, "7", "2023-01-01"),
        ),
    )
    assert run_job("customer_360") == [
        (1, 3, 2, 3, 2, 0.3, 2, -5, date(2021, 3, 1)),
        (4, 1, 1, 0, 0, 0, 0, 0, None),
    ]
    orphan_claims = [
        ("claims", 3, "untidy_id"),
        ("claims", 4, "unknown_id"),
        ("claims", 5, "no_id"),
    ]
    assert run_job("orphan_records", "domain row_id cause") == [
        *orphan_claims,
        ("policies", 4, "other_entity"),
    ]


def test_placeholders_never_overwrite_valid_values(given):
    versions = rows(
        "_ingested_at email address city date_of_birth",
        ("2024-01-01 00:00:00", "old@x.example", "1 Old Lane", "Ash", "1980-01-02"),
        ("2024-01-02 00:00:00", "new@x.example", " 2 New Lane\n", "Elm", "1980-01-03"),
        ("2024-01-03 00:00:00", "none@x.example", "None", "Oak", "1900-01-01"),
        ("2024-01-04 00:00:00", "no at sign", " ", "Oak", "2035-01-01"),
        customer_id="a",
    )
    run_job = given(bronze_customer=versions + [{"email": "none@x.example"}] * 10)
    merged_customer, *other_customers = run_job(
        "golden_customers", "master_id email address city date_of_birth"
    )
    assert merged_customer == (
        1,
        "new@x.example",
        "2 New Lane",
        "Elm",
        date(1980, 1, 3),
    )
    assert [row[1] for row in other_customers] == [None] * 10


def test_computes_domain_kpis_and_group_dashboard(given):
    customers = rows(
        "first_name email date_of_birth kyc_status segment nb_active_contracts annual_premium_eur",
        ("Ann", "a@x.example", "1980-01-01", "verified", "CORPORATE", "1", "0.01"),
        ("Ann", "a@x", "1980-01-01", "VERIFIED", "individual", "1.9", "0.04"),
        ("Bo", None, "2024-02-02", "EXPIRED", "other", "x", None),
        entity="north",
    )
    claims = rows(
        "status claim_amount claim_amount_eur incident_date declaration_date",
        ("open", "1", "-0.04", "2021-01-01", "2021-01-01"),
        ("IN_REVIEW", "0", "-0.01", "2021-01-02", "2021-01-01"),
        ("LOST", None, None, None, "2021-01-01"),
        entity=" north",
    )
    policies = rows(
        "entity status product_type annual_premium annual_premium_eur start_date end_date",
        ("north", "ACTIVE", "LIABILITY", "5", "10.10", "2021-01-01", "2021-01-01"),
        ("north", "suspended", "travel", "-5", "20.20", "2021-01-01", "2021-01-02"),
        (None, "ACTIVE", "BOAT", None, None, None, None),
    )
    log_rows = rows(
        "run_id entity status", ("r0", "gone", "FAIL"), ("r1", "quiet", "WARN")
    )
    log_rows += rows("status", ("PASS",), ("PASS",), ("ERROR",))
    run_job = given(
        log_rows,
        bronze_customer=customers,
        bronze_claims=claims,
        bronze_policies=policies,
    )

    assert run_job("customer_kpis") == [
        ("north", 3, 1, 2, 2, 1, 2, 1, 0, 1, 0, 1, 0.67, 0.05, 0.03, 33.33, 66.67)
    ]
    assert run_job("claims_kpis") == [
        ("north", 3, 1, 1, 2, 1, 0, 0, 0, 1, -0.05, -0.03, -0.01, 33.33)
    ]
    assert run_job("policies_kpis") == [
        (None, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, None, None, 0),
        ("north", 2, 1, 1, 2, 1, 0, 0, 1, 0, 0, 0, 0, 1, 30.3, 15.15, 50),
    ]
    assert run_job("group_dashboard") == [
        (
            "north",
            3,
            33.33,
            66.67,
            0.05,
            3,
            -0.05,
            -0.03,
            33.33,
            2,
            1,
            30.3,
            50,
            2,
            0,
            0,
            66.67,
            "PASS",
        ),
        ("quiet", *[None] * 12, 0, 1, 0, 0, "WARN"),
    ]


def test_question_drilldown_filters_latest_run(given):
    expected_by_question = {
        "South or NORTH warnings that failed?": ("south", "FAIL", None, 1),
        "north underwriting": ("north", None, "policies", 20),
        "policies or claims of the north": ("north", None, "claims", 1),
        "separate the failed claims of the south": (None, None, None, 22),
        "customer": (None, None, "customer", 0),
        None: (None, None, None, 22),
    }
    log_rows = [
        {"domain": "policies", "check_name": f"c{19 - i:02}"} for i in range(20)
    ]
    log_rows += [
        {"entity": "south", "status": "FAIL", "executed_at": utc(2023, 1, 1)},
        {},
        {"run_id": "r0"},
    ]
    run_job = given(
        log_rows,
        questions=rows("question_id question", *enumerate(expected_by_question)),
        entities=rows("entity list_order", ("north", 2), ("south", 1)),
    )
    results = run_job("question_drilldown")
    assert [row[1:5] for row in results] == list(expected_by_question.values())
    top_checks = ["south/claims/some_check/FAIL", "north/claims/some_check/PASS"]
    assert [row[5] for row in results[4:]] == [
        [],
        top_checks + [f"north/policies/c{i:02}/PASS" for i in range(13)],
    ]


def test_anomaly_must_exceed_twice_median_and_median_plus_margin(given):
    rates_by_check = {
        "margin": [0.07, 0.17, 0.1701],
        "factor": [1, 2, 2.01, -1, 101],
        "window": [1] * 16 + [2] * 15 + [2.5, 3.9, 4.1],
    }
    log_rows = [
        {"check_name": name, "run_id": f"{i:02}", "failed_pct": float(rate)}
        for name, rates in rates_by_check.items()
        for i, rate in enumerate(rates)
    ]
    assert given(log_rows * 2)(
        "check_rate_anomalies", "check_name failed_pct baseline_pct nb_history"
    ) == [
        ("factor", 2.01, 1, 2),
        ("margin", 0.1701, 0.07, 2),
        ("window", 2.5, 1, 30),
        ("window", 4.1, 2, 30),
    ]


def test_regrades_historical_results_with_current_thresholds(given):
    log_rows = rows(
        "entity rows_failed rows_total",
        ("a", 1, 100),
        ("b", 5, 100),
        ("c", 6, 100),
        ("d", 3, 0),
        ("e", -1, 9),
    )
    rule = {"check_name": "some_check", "domain": "claims", "warn_threshold": 0.01}
    run_job = given(
        [*log_rows, {"entity": "f"}, {"check_name": "gone"}], quality_rules=[rule]
    )
    new_statuses = [
        status for _, status in run_job("regrade_history", "entity new_status")
    ]
    assert new_statuses == ["PASS", "WARN", "FAIL", "PASS", "ERROR", "ERROR", "RETIRED"]


def test_reports_readiness_gain_for_each_non_passing_check(given):
    latest_results = rows(
        "check_name check_category status",
        ("ids", "Completeness", "FAIL"),
        ("emails", "Completeness", "PASS"),
        ("copies", "Uniqueness", "WARN"),
        ("new", "Unknown", "FAIL"),
    )
    run_job = given(
        [
            *latest_results,
            latest_results[3] | {"run_id": "r0", "executed_at": utc(2023, 12, 1)},
        ]
    )
    assert run_job(
        "remediation_priorities",
        "check_name readiness_gain failing_since nb_failed_runs",
    ) == [
        ("copies", 20, None, 0),
        ("ids", 30, utc(2024, 1, 1), 1),
        ("new", 0, utc(2023, 12, 1), 2),
    ]


def test_fx_reconciliation_allows_one_cent_tolerance(given):
    gbp_eur_pairs = [
        ("10", "11.71"),
        ("10", "11.72"),
        ("0.5", "0.50"),
        ("1,5", "1"),
        ("2,5", None),
    ]
    run_job = given(
        bronze_claims=rows(
            "currency claim_amount claim_amount_eur",
            ("gbp", "3", "3"),
            *[("GBP", *pair) for pair in gbp_eur_pairs],
        ),
        fx_rates=[{"currency": "GBP", "rate": 1.17}],
    )
    assert [row[2:] for row in run_job("fx_reconciliation")] == [
        ("GBP", 5, 3, 2, -0.06),
        ("gbp", 1, 1, 0, 0),
    ]
    assert run_job("unreadable_values") == [
        ("north", "claims", "claim_amount", "9,9", 2, "1,5")
    ]


def test_data_product_meets_sla_if_fresh_and_over_95_percent_complete(given):
    recent_ingestion = {"_ingested_at": "2024-01-25 00:00:01"}
    run_job = given(
        [{"status": "FAIL"}] * 2
        + [
            {"run_id": "r0"},
            {"run_id": "r2", "domain": "policies", "check_category": "?"},
        ],
        bronze_customer=[recent_ingestion | {"customer_id": "a", "email": ""}] * 19
        + [{"customer_id": "a", "email": "None"}],
        bronze_claims=[recent_ingestion | {"claim_id": "a"}] * 24 + [{}],
        bronze_policies=[{"policy_id": "a", "_ingested_at": "2024-01-25 00:00:00"}],
    )
    assert run_job(
        "data_product_catalog",
        "domain tier mandatory_completeness_pct run_id nb_fail band meets_sla",
    ) == [
        ("claims", "tactical", 96, "r1", 2, "Not Ready", True),
        ("customer", "tactical", 95, None, None, None, False),
        ("policies", "stale", 100, "r2", 0, None, False),
    ]
