"""Test scorecards against hand-computed values and the history jobs' day-partitioned windows against unpartitioned results."""

from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list

from lakegrade.operators import readiness, scores
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.sequences import with_lookback_columns, find_streaks
from tests.support import make_log_df, collect_sorted_tuples, utc, values

STEPS_STRATEGY = st.lists(
    st.tuples(st.sampled_from([0, 1, 5, 30]), st.booleans()), min_size=20, max_size=80
)


def test_run_summary_metrics(spark):
    log_df = make_log_df(
        spark,
        [{"status": "PASS"}] * 20
        + [{"status": "WARN"}] * 17
        + [{"status": "FAIL"}] * 23,
    )
    assert collect_sorted_tuples(
        scores.compute_run_metrics(log_df),
        "pass_rate",
        "readiness_simple",
        "global_status",
    ) == [(33.3, 47.5, "FAIL")]


def test_errors_lower_score_but_fail_status_only_when_configured(spark):
    log_df = make_log_df(spark, [{"status": "ERROR"}])
    assert collect_sorted_tuples(
        scores.score(log_df, ["entity"]), "score_pct", "global_status"
    ) == [(0.0, "PASS")]
    assert collect_sorted_tuples(
        scores.score(log_df, ["entity"], errors_fail=True), "global_status"
    ) == [("FAIL",)]


def test_readiness_weights_only_dimensions_present_in_log(spark):
    log_df = make_log_df(
        spark,
        [{"check_category": "Completeness"}, {"status": "WARN"}, {"status": "FAIL"}],
    )
    columns = ("nb_dimensions", "ai_readiness_score", "band")
    assert collect_sorted_tuples(
        readiness.compute_domain_readiness(log_df), *columns
    ) == [(2, (3000 + 312.5) / 42.5, "Mostly Ready")]
    assert collect_sorted_tuples(
        readiness.compute_domain_readiness(log_df, {"Range": 1}), *columns
    ) == [(1, 25.0, "Not Ready")]
    with pytest.raises(ValueError):
        readiness.compute_domain_readiness(log_df, {"Range": 0})


def test_band_lower_bounds_are_inclusive(spark):
    scores_df = create_literal_df(
        spark, enumerate([59.99, 60.0, 75.0, 89.99999999]), "row_id int, score double"
    )
    bands = values(
        scores_df.withColumn("band", readiness.score_to_band(scores_df.score)), "band"
    )
    assert bands == ["Not Ready", "Needs Work", "Mostly Ready", "AI-Ready"]


def make_history_df(spark, steps):
    timestamp, rows = utc(2024, 1, 1), []
    for row_id, (hours, is_failing) in enumerate(steps):
        timestamp += timedelta(hours=hours)
        rows.append(("check", timestamp, row_id, is_failing))
    return create_literal_df(
        spark, reversed(rows), "key string, time timestamp, row_id int, failing boolean"
    )


@given(STEPS_STRATEGY, st.sampled_from([1, 3]))
def test_lookback_spans_day_boundaries(spark, steps, lookback_rows):
    def build_lookback_columns(window):
        return {
            "earlier": collect_list("row_id").over(
                window.rowsBetween(-lookback_rows, -1)
            )
        }

    result_df = with_lookback_columns(
        make_history_df(spark, steps),
        ["key"],
        ["time", "row_id"],
        lookback_rows,
        build_lookback_columns,
    )
    assert values(result_df, "earlier") == [
        list(range(max(row_id - lookback_rows, 0), row_id))
        for row_id in range(len(steps))
    ]


@given(STEPS_STRATEGY)
def test_streaks_span_day_boundaries(spark, steps):
    streaks = [
        list(streak)
        for is_failing, streak in groupby(
            range(len(steps)), lambda row_id: steps[row_id][1]
        )
        if is_failing
    ]
    expected = [
        (
            streak[0],
            streak[-1],
            len(streak),
            streak[-1] + 1 if streak[-1] + 1 < len(steps) else None,
        )
        for streak in streaks
    ]
    result_df = find_streaks(
        make_history_df(spark, steps), ["key"], ["time", "row_id"], col("failing")
    )
    assert (
        collect_sorted_tuples(
            result_df.selectExpr(
                "first.row_id AS a", "last.row_id AS b", "length", "next.row_id AS c"
            )
        )
        == expected
    )
