"""Tests comparing approximate statistics with exact values, and ranks with a full sort."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, floor, lit

from lakegrade.domains import CLAIMS, DOMAINS, POLICIES
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.profiling import estimate_distinct_counts
from lakegrade.operators.ranking import numbered, get_values_at_ranks
from lakegrade.plans import profiles
from lakegrade.sources.tables import read_bronze
from tests.support import collect_dicts, get_expected_rows, collect_sorted_tuples


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    column_values = defaultdict(list)
    for domain in DOMAINS:
        for row in collect_dicts(read_bronze(spark, data_dir, domain)):
            for column in domain.columns:
                for entity in (row["source_entity"], None):
                    column_values[domain.name, column, entity] += (
                        [] if row[column] is None else [row[column]]
                    )
    rows = collect_sorted_tuples(profiles.approx_column_profile(spark, data_dir))
    assert len(rows) == len(column_values)
    for domain, column, entity, count, estimate in rows:
        non_null_values = column_values[domain, column, entity]
        assert count == len(non_null_values)
        assert abs(estimate - len(set(non_null_values))) <= max(
            0.05 * len(set(non_null_values)), 2
        )


def test_distinct_estimates_for_high_cardinality_and_all_null_columns(spark):
    df = spark.range(500_000).selectExpr(
        "id % 2 AS side", "string(id) AS many", "string(null) AS none"
    )
    overall_df = estimate_distinct_counts(df, ["many", "none"], "side").filter(
        "side IS NULL"
    )
    estimates = dict(
        collect_sorted_tuples(overall_df, "column_name", "approx_distinct")
    )
    assert (
        math.isclose(estimates["many"], 500_000, rel_tol=0.03)
        and estimates["none"] == 0
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for domain in (CLAIMS, POLICIES):
        for row in get_expected_rows(data_dir, f"silver_{domain.name}"):
            if row[domain.amount_eur] is not None:
                groups[domain.name, row["_silver_entity"], row["product_type"]].append(
                    row[domain.amount_eur]
                )
    rows = collect_sorted_tuples(profiles.approx_amount_quantiles(spark, data_dir))
    assert len(rows) == 4 * len(groups)
    for domain, entity, product, percentile, count, amount in rows:
        amounts = sorted(groups[domain, entity, product])
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", None]), st.integers(-30, 30)),
        min_size=10,
        max_size=80,
    )
)
def test_values_at_ranks(spark, rows):
    ranks = {
        "third": lit(3),
        "last": col("group_size"),
        "beyond": col("group_size") + 1,
    }
    df = create_literal_df(spark, rows, "key string, number int")
    result_df = get_values_at_ranks(
        df, ["key"], col("number"), floor(col("number") / 10), ranks
    )
    groups = {
        key: sorted(number for row_key, number in rows if row_key == key)
        for key, _ in rows
    }
    expected = {(key, "last", group[-1]) for key, group in groups.items()}
    expected |= {
        (key, "third", group[2]) for key, group in groups.items() if len(group) >= 3
    }
    assert set(collect_sorted_tuples(result_df, "key", "label", "value")) == expected


def test_range_partitioned_row_numbers_match_single_sort(spark):
    df = spark.range(1000).selectExpr("id", "if(id % 10 = 0, null, 'large') AS key")
    range_numbered_df = numbered(
        df, ["key"], [desc("id")], "position", rows_per_sort=70
    )
    assert collect_sorted_tuples(range_numbered_df) == collect_sorted_tuples(
        numbered(df, ["key"], [desc("id")], "position")
    )
