"""Tests that defect injection is deterministic, affects the expected number of rows and leaves other data unchanged."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import bround, col, when

from lakegrade.operators.defects import SampleQuota, flag_exact_sample
from lakegrade.plans import drills
from lakegrade.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_expected_rows,
    collect_sorted_tuples,
)


def assert_picks_match_quota(rows, quota_fn):
    row_counts = Counter(row["source_entity"] for row in rows)
    sampled_counts = Counter(row["source_entity"] for row in rows if row["picked"])
    assert all(
        sampled_counts[row["source_entity"]]
        == row["n_picked"]
        == quota_fn(row_counts[row["source_entity"]])
        for row in rows
    )


def test_injects_null_and_malformed_emails(spark, data_dir):
    null_rows = collect_dicts(drills.inject_nulls(spark, data_dir))
    bad_format_rows = collect_dicts(drills.inject_bad_format(spark, data_dir))
    assert all(
        row["email"] == (None if row["picked"] else row["original_email"])
        for row in null_rows
    )
    for row in bad_format_rows:
        original = row["original_email"]
        assert row["email"] == (
            original.replace("@", "") if row["picked"] and original else original
        )

    null_ids, bad_format_ids = (
        {row["row_id"] for row in rows if row["picked"]}
        for rows in (null_rows, bad_format_rows)
    )
    for sampled_ids, rate in (
        (null_ids, 0.03),
        (bad_format_ids, 0.05),
        (null_ids & bad_format_ids, 0.03 * 0.05),
    ):
        assert abs(len(sampled_ids) - rate * len(null_rows)) <= 1 + 5 * math.sqrt(
            rate * len(null_rows)
        )


def test_injected_duplicates_differ_only_in_customer_id(spark, data_dir):
    result_df = drills.inject_duplicates(spark, data_dir)
    bronze_rows = collect_dicts(read_table(spark, data_dir, "bronze_customer"))
    assert_same_rows(result_df.filter("NOT is_copy").drop("is_copy"), bronze_rows)
    duplicates = collect_dicts(result_df.filter("is_copy").drop("is_copy"))
    originals = {row["row_id"]: row for row in bronze_rows}
    row_counts = Counter(row["source_entity"] for row in bronze_rows)
    quotas = Counter({entity: size // 50 for entity, size in row_counts.items()})
    assert Counter(row["source_entity"] for row in duplicates) == quotas
    assert all(
        row | {"customer_id": None} == originals[row["row_id"]] | {"customer_id": None}
        for row in duplicates
    )
    assert len(
        {row["customer_id"] for row in duplicates}
        - {row["customer_id"] for row in bronze_rows}
        - {None}
    ) == len(duplicates)


def test_injects_unknown_products(spark, data_dir):
    rows = collect_dicts(drills.inject_constant(spark, data_dir))
    assert_picks_match_quota(rows, lambda size: max(size // 200, 1))
    for row in rows:
        assert row["product_type"] == (
            "UNKNOWN_PRODUCT" if row["picked"] else row["original_product_type"]
        )


def test_injects_negative_premiums(spark, data_dir):
    rows = collect_dicts(drills.inject_negative(spark, data_dir))
    assert_picks_match_quota(rows, lambda size: max(size // 100, 1))
    for row in rows:
        for suffix in ("", "_eur"):
            original = row[f"original_premium{suffix}"]
            assert row[f"annual_premium{suffix}"] == (
                -abs(original) if row["picked"] and original else original
            )


def test_injects_inverted_dates(spark, data_dir):
    rows = collect_dicts(drills.inject_date_inversion(spark, data_dir))
    assert_picks_match_quota(rows, lambda size: round(Fraction(size, 50)))
    for row in rows:
        inverted_date = row["incident_date"] and row["incident_date"] - timedelta(
            days=5
        )
        assert row["declaration_date"] == (
            inverted_date if row["picked"] else row["original_declaration_date"]
        )


def test_every_injected_defect_is_detected(spark, data_dir):
    rows = collect_dicts(drills.defect_detection(spark, data_dir))
    baselines = {
        (row["entity"], row["check_name"]): row
        for row in get_expected_rows(data_dir, "quality_claims")
    }
    claims = get_expected_rows(data_dir, "silver_claims")
    injection_specs = {
        "claims_completeness_id": (500, lambda claim: claim["claim_id"] is not None),
        "claims_status_valid": (200, lambda claim: claim["status_is_valid"]),
        "claims_amount_positive": (100, lambda claim: claim["amount_is_valid"]),
        "claims_date_coherence": (50, lambda claim: claim["dates_are_coherent"]),
    }
    assert {(row["entity"], row["check_name"]) for row in rows} == {
        key for key in baselines if key[1] in injection_specs
    }
    for row in rows:
        rows_per_defect, is_valid = injection_specs[row["check_name"]]
        eligible_count = sum(
            is_valid(claim)
            for claim in claims
            if claim["_silver_entity"] == row["entity"]
        )
        baseline = baselines[row["entity"], row["check_name"]]
        assert (
            row["injected"]
            == math.ceil(Fraction(eligible_count, rows_per_defect))
            == row["failed_after"] - row["failed_before"]
        )
        assert (row["failed_before"], row["status_before"]) == (
            baseline["rows_failed"],
            baseline["status"],
        )


def test_sample_depends_on_seed_not_partitioning(spark):
    def get_sampled_ids(df, seed):
        grouped_df = df.withColumn("group", when(col("id") >= 25, "large"))
        sampled_df = flag_exact_sample(
            grouped_df,
            {"picked": SampleQuota(0.1, bround)},
            "group",
            seed,
            identity="id",
        ).filter("picked")
        return [row_id for (row_id,) in collect_sorted_tuples(sampled_df, "id")]

    sampled_ids = get_sampled_ids(spark.range(200_025), 1)
    assert (
        sum(row_id < 25 for row_id in sampled_ids) == 2 and len(sampled_ids) == 20_002
    )
    assert abs(sum(row_id < 100_000 for row_id in sampled_ids) - 10_000) < 400
    assert (
        get_sampled_ids(spark.range(200_024, -1, -1).repartition(5), 1)
        == sampled_ids
        != get_sampled_ids(spark.range(200_025), 2)
    )


def test_sample_quota_rejects_invalid_rate(spark):
    with pytest.raises(ValueError):
        SampleQuota(1.5)
