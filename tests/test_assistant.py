"""Tests for question routing, prompt building and answer generation. All questions and model replies are synthetic."""

import re
from collections import Counter

import duckdb
import pytest

from lakegrade import specifications
from lakegrade.operators.chat import (
    ROUTING_INSTRUCTIONS,
    answer_prompts,
    live_model,
    route_with_model_fallback,
)
from lakegrade.operators.frames import create_literal_df
from lakegrade.operators.learned_routing import (
    predict_routes,
    train_router,
    with_labels,
)
from lakegrade.operators.prompts import NO_CONTEXT, compose_prompts
from lakegrade.operators.routing import classify, route
from lakegrade.operators.sql_answers import answer_with_sql
from lakegrade.plans import assistant, stages
from lakegrade.plans.inputs import load_word_encoder
from lakegrade.plans.medallion import LakePaths
from lakegrade.sources.search_index import ChunkIndex
from lakegrade.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_log_df,
    collect_dicts,
    run_sql,
    get_expected_rows,
    collect_sorted_tuples,
    values,
)

KEYWORDS = {"sql": ["claim", "claims", "score"], "rag": ["framework"]}


def make_questions_df(spark, texts, replies=None):
    rows = [
        (question_id, text, (replies or {}).get(text))
        for question_id, text in enumerate(texts)
    ]
    return create_literal_df(
        spark, rows, "question_id bigint, question string, router_reply string"
    )


def index_by_question_id(rows):
    return {row["question_id"]: row for row in rows}


def test_classifies_questions_by_keyword(spark):
    labelled_df = classify(
        make_questions_df(spark, ["CLAIMS", "framework", "score framework", "hello"]),
        KEYWORDS,
    )
    expected = [(0, "sql", 0.8), (1, "rag", 0.65), (2, "hybrid", 0.9), (3, "rag", 0.3)]
    assert (
        collect_sorted_tuples(labelled_df, "question_id", "strategy", "confidence")
        == expected
    )


def test_routing_calls_model_only_as_fallback(spark):
    def connect():
        return lambda instructions, question: {"hello": "Hybrid, I think"}[question]

    questions_df = make_questions_df(
        spark, ["score", "hello", "timeout", "recorded"], {"recorded": "sql"}
    )
    routed_df = route(
        route_with_model_fallback(questions_df, KEYWORDS, live_model(connect)), KEYWORDS
    )
    expected = [
        (0, "sql", "keywords"),
        (1, "hybrid", "llm"),
        (2, "rag", "keywords"),
        (3, "sql", "llm"),
    ]
    assert (
        collect_sorted_tuples(routed_df, "question_id", "strategy", "method")
        == expected
    )


def test_prompt_sections_match_routing_strategy(spark, data_dir):
    routes, drilldowns, contexts = (
        index_by_question_id(get_expected_rows(data_dir, name))
        for name in ("route_with_fallback", "question_drilldown", "assemble_context")
    )
    questions = index_by_question_id(
        collect_dicts(read_table(spark, data_dir, "questions"))
    )
    run_id = get_expected_rows(data_dir, "latest_run")[0]["run_id"]
    run_metrics = [
        row
        for row in get_expected_rows(data_dir, "status_breakdown")
        if row["run_id"] == run_id
    ]
    prompts = collect_dicts(assistant.build_prompts(spark, data_dir))
    assert len(prompts) == len(index_by_question_id(prompts)) == len(questions)

    for question_id, row in index_by_question_id(prompts).items():
        strategy = routes[question_id]["strategy"]
        drilldown = drilldowns[question_id]
        context = (
            contexts[question_id]
            if strategy != "sql"
            else {"context": "", "sources": [], "n_chunks": 0}
        )
        sections = (
            [f"=== KNOWLEDGE BASE (RAG) ===\n{context['context']}"]
            if context["context"]
            else []
        )
        if strategy != "rag":
            data_section = row["prompt"].split("\n\n")[0]
            assert data_section.startswith("=== DONNÉES DATA QUALITY ===\n")
            assert data_section.endswith(
                "\n".join([f" {drilldown['n_matches']}", *drilldown["preview"]])
            )
            for metrics in run_metrics:
                assert (
                    "{total_checks} contrôles, PASS {nb_pass} ({pass_pct} %)".format(
                        **metrics
                    )
                    in data_section
                )
            sections.insert(0, data_section)
        question_section = f"=== QUESTION DE L'UTILISATEUR ===\n{questions[question_id]['question'] or ''}"
        assert row == {
            "question_id": question_id,
            "strategy": strategy,
            "n_matches": None if strategy == "rag" else drilldown["n_matches"],
            "n_chunks": context["n_chunks"],
            "sources": sorted(
                context["sources"] + ["quality_log"] * (strategy != "rag")
            ),
            "prompt": "\n\n".join([*(sections or [NO_CONTEXT]), question_section]),
        }


def test_prompt_reports_no_context_without_log_or_documents(
    spark, awkward_dir, tmp_path
):
    routed_df = route(make_questions_df(spark, ["score framework"]), KEYWORDS)
    index = ChunkIndex(spark, str(tmp_path), load_word_encoder(spark, awkward_dir))
    entities_df = read_table(spark, awkward_dir, "entities")
    [row] = collect_dicts(
        compose_prompts(routed_df, make_log_df(spark, []), entities_df, index.search)
    )
    assert row["prompt"].startswith(NO_CONTEXT)
    assert (row["n_matches"], row["n_chunks"], row["sources"]) == (None, 0, [])


def test_deduplicates_prompts_and_isolates_failures(spark):
    call_count = spark.sparkContext.accumulator(0)

    def connect():
        def model(instructions, prompt):
            call_count.add(1)
            return str(1 / len(prompt))

        return model

    prompts_df = create_literal_df(
        spark, enumerate(["ab"] * 200 + [""]), "question_id bigint, prompt string"
    )
    answers_df = answer_prompts(prompts_df, live_model(connect))
    assert values(answers_df, "answer", by="question_id") == ["0.5"] * 200 + [None]
    assert collect_sorted_tuples(answers_df.filter("status = 'error'"), "error") == [
        ("ZeroDivisionError: division by zero",)
    ]
    assert call_count.value == 2


def test_connection_failure_returns_error_rows(spark):
    prompts_df = create_literal_df(
        spark, enumerate("ab"), "question_id bigint, prompt string"
    )
    answers_df = answer_prompts(prompts_df, live_model(lambda: 1 / 0))
    assert (
        collect_sorted_tuples(answers_df, "status", "error")
        == [("error", "no connection: ZeroDivisionError: division by zero")] * 2
    )


def test_falls_back_to_recorded_replies_without_model(spark, awkward_dir):
    prompts = index_by_question_id(
        collect_dicts(assistant.build_prompts(spark, awkward_dir))
    )
    recorded_replies = index_by_question_id(
        collect_dicts(
            read_table(spark, awkward_dir, "model_replies").filter("chat_error IS NULL")
        )
    )
    answers = index_by_question_id(
        collect_dicts(assistant.copilot_answers(spark, awkward_dir))
    )
    assert answers.keys() == prompts.keys()
    for question_id, row in answers.items():
        reply = recorded_replies.get(question_id, {}).get("chat_reply")
        assert (row["answer"], row["status"] == "error", row["answered_by"]) == (
            reply,
            reply is None,
            "recording",
        )
        assert (row["strategy"], row["sources"]) == (
            prompts[question_id]["strategy"],
            prompts[question_id]["sources"],
        )


def test_supplied_model_also_routes_low_confidence_questions(spark, awkward_dir):
    def connect():
        return lambda instructions, message: (
            "hybrid" if instructions == ROUTING_INSTRUCTIONS else "fine"
        )

    answers_df = assistant.copilot_answers(
        spark, awkward_dir, connect=connect, k=1, reach=0.5
    )
    unrecorded_df = answers_df.join(
        read_table(spark, awkward_dir, "questions").filter("router_reply IS NULL"),
        "question_id",
    )
    low_confidence_df = unrecorded_df.filter("method = 'llm' OR confidence < 0.5")
    assert set(collect_sorted_tuples(low_confidence_df, "strategy", "method")) == {
        ("hybrid", "llm")
    }
    assert set(collect_sorted_tuples(answers_df, "answer", "answered_by")) == {
        ("fine", "model")
    }


def test_runs_only_bounded_read_queries_on_allowed_tables(spark, sample_dir, tmp_path):
    spark.range(1).createOrReplaceTempView("private")
    warehouse = LakePaths(str(tmp_path)).warehouse(spark)
    warehouse.connect()
    for name in ("checks", "secrets"):
        warehouse.replace_table(
            name,
            make_log_df(spark, [{"entity": "a"}, {"entity": "b", "status": "FAIL"}]),
        )
    expected_by_reply = {
        "Sure!\n```SQL\nSELECT entity FROM gold.checks ORDER BY entity DESC; -- done\n```": (
            "ok",
            ["b", "a"],
        ),
        "Here: WITH checks AS (SELECT * FROM gold.checks) SELECT max(entity) FROM checks": (
            "ok",
            ["b"],
        ),
        """SELECT 'gold.checks', date(executed_at) FROM "gold".checks LIMIT 1""": (
            "ok",
            ["gold.checks", "2024-01-01"],
        ),
        "SELECT min(entity) FROM gold.checks, (SELECT count(*) FROM gold.checks)": (
            "ok",
            ["a"],
        ),
        "SELECT entity FROM gold.checks WHERE false": ("ok", [None]),
        "Without selections I cannot tell.": ("missing", [None]),
        "SELECT 1 -- since the last update of the log": ("refused", [None]),
        "WITH one AS (SELECT 1) INSERT\nINTO gold.checks SELECT * FROM gold.checks": (
            "refused",
            [None],
        ),
        "SELECT * INTO gold.copy FROM gold.checks": ("refused", [None]),
        "SELECT * FROM IDENTIFIER('pri' || 'vate')": ("refused", [None]),
        "SELECT count(*) FROM range(1000000000000)": ("refused", [None]),
        "SELECT (SELECT count(*) FROM gold.checks a, gold.checks b WHERE a.entity < b.entity)": (
            "refused",
            [None],
        ),
        "SELECT (SELECT max(id) FROM private)": ("failed", [None]),
        f"SELECT * FROM {warehouse.database}.secrets": ("failed", [None]),
        f"SELECT * FROM parquet.`{sample_dir}/entities.parquet`": ("failed", [None]),
        "SELECT nothing FROM gold.checks": ("failed", [None]),
        "SELECT CAST(entity AS INT) FROM gold.checks": ("failed", [None]),
    }
    echo_model = live_model(
        lambda: lambda instructions, question: "gold.checks(run_id" in instructions
        and question
    )
    answers_df = answer_with_sql(
        make_questions_df(spark, expected_by_reply),
        warehouse.database,
        ["checks"],
        echo_model,
    )
    rows = collect_dicts(answers_df.orderBy("row_no", "column_no"))
    for question_id, (reply, (status, cells)) in enumerate(expected_by_reply.items()):
        question_rows = [row for row in rows if row["question_id"] == question_id]
        assert {(row["status"], row["reason"] is None) for row in question_rows} == {
            (status, status == "ok")
        }, reply
        assert [row["text_value"] for row in question_rows] == cells
    assert (
        spark.catalog.dropTempView("private") and warehouse.table("checks").count() == 2
    )


def test_row_numbers_follow_query_order_across_partitions(spark, tmp_path):
    warehouse = LakePaths(str(tmp_path)).warehouse(spark)
    warehouse.connect()
    warehouse.replace_table(
        "numbers",
        spark.range(60_000).selectExpr("id", "sha2(string(id), 512) AS filler"),
    )
    questions_df = make_questions_df(
        spark, ["SELECT * FROM gold.numbers ORDER BY id DESC"] * 2
    )
    answers_df = answer_with_sql(
        questions_df,
        warehouse.database,
        ["numbers"],
        live_model(lambda: lambda _, text: text),
    )
    assert (
        answers_df.filter("row_no + number_value = n_rows AND n_rows = 60000").count()
        == 120_000
    )


def test_recorded_query_results_match_duckdb(spark, sample_dir, tmp_path):
    connection = duckdb.connect()
    connection.sql("CREATE SCHEMA gold")
    queries = {
        name: specifications.build_query(name)
        for name in (*stages.KPI_TABLES, stages.DASHBOARD_TABLE)
    }
    utc_timestamp_expr = "make_timestamp(epoch_us(executed_at)) AS executed_at"
    queries[stages.LOG_TABLE] = (
        f"SELECT * REPLACE ({utc_timestamp_expr}) FROM quality_log"
    )
    for name, query in queries.items():
        connection.from_arrow(run_sql(sample_dir, query)).create(f"gold.{name}")
    [(failure_count,)] = connection.sql(
        "SELECT count(*) FROM gold.data_quality_log WHERE status = 'FAIL'"
    ).fetchall()
    latest_run_rows = get_expected_rows(sample_dir, "latest_run")
    null_cells = [(None,) * 4]

    def to_expected_cell(value):
        if value is None or isinstance(value, str):
            return None, value
        if hasattr(value, "year"):
            return None, value.strftime("%F %T.%f" if hasattr(value, "hour") else "%F")
        return pytest.approx(float(value)), None

    def get_expected_outcome(reply):
        sql_match = re.search(
            r"(?is)(select|with)\b.*", re.sub("(?i)```sql|```", "", reply or "")
        )
        if not sql_match:
            return "missing", failure_count, null_cells
        if re.search(
            r"(?i)(drop|delete|update|insert|alter|truncate|exec)\s", sql_match[0]
        ):
            return "refused", 0, null_cells
        try:
            result = connection.sql(sql_match[0]).fetchall()
        except duckdb.Error:
            return "failed", len(latest_run_rows), null_cells
        cells = [
            (i, j, *to_expected_cell(value))
            for i, row in enumerate(result, 1)
            for j, value in enumerate(row, 1)
        ]
        return "ok", len(result), cells or null_cells

    replies = dict(
        collect_sorted_tuples(
            read_table(spark, sample_dir, "model_replies"), "question_id", "sql_reply"
        )
    )
    routes = get_expected_rows(sample_dir, "route_with_fallback")
    sql_question_ids = sorted(
        row["question_id"] for row in routes if row["strategy"] != "rag"
    )
    outcomes = [
        (question_id, *get_expected_outcome(replies.get(question_id)))
        for question_id in sql_question_ids
    ]
    results_df = assistant.question_sql_results(spark, sample_dir, str(tmp_path)).drop(
        "sql_query", "column_name"
    )
    assert collect_sorted_tuples(results_df) == [
        (*metadata, *cell) for *metadata, cells in outcomes for cell in cells
    ]
    reasons_df = spark.read.parquet(f"{tmp_path}/sql_reasons").dropna()
    assert collect_sorted_tuples(reasons_df, "question_id", "status") == [
        outcome[:2] for outcome in outcomes if outcome[1] != "ok"
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/latest_checks"), latest_run_rows)


def test_learned_router_outperforms_baselines_on_held_out_questions(
    spark, samples, tmp_path
):
    data_dir = str(samples / "sf0.1")
    rows = collect_dicts(assistant.learned_router(spark, data_dir, str(tmp_path)))
    keyword_routes = index_by_question_id(
        get_expected_rows(data_dir, "keyword_classify")
    )
    held_out = [row for row in rows if row["split"] == "test"]
    [(majority_label, _)] = Counter(
        row["label"] for row in rows if row["split"] == "train"
    ).most_common(1)
    learned_correct = sum(row["label"] == row["predicted"] for row in held_out)
    keyword_correct = sum(
        row["label"] == keyword_routes[row["question_id"]]["strategy"]
        for row in held_out
    )
    assert learned_correct > max(
        keyword_correct, sum(row["label"] == majority_label for row in held_out)
    )
    report_df = spark.read.csv(f"{tmp_path}/accuracy", header=True, inferSchema=True)
    assert collect_sorted_tuples(report_df) == [
        (
            len(held_out),
            learned_correct / len(held_out),
            keyword_correct / len(held_out),
        )
    ]


def test_learned_router_is_deterministic_and_case_insensitive(spark, awkward_dir):
    rows = collect_dicts(assistant.learned_router(spark, awkward_dir))
    assert_same_rows(assistant.learned_router(spark, awkward_dir), rows)
    questions = index_by_question_id(
        collect_dicts(read_table(spark, awkward_dir, "questions"))
    )
    predictions_by_text = {}
    for question_id, row in index_by_question_id(rows).items():
        reply, text = (
            (questions[question_id][column] or "").lower()
            for column in ("router_reply", "question")
        )
        assert row["label"] == next(
            (strategy for strategy in ("hybrid", "sql", "rag") if strategy in reply),
            None,
        )
        assert row["split"] == (
            "unlabelled"
            if row["label"] is None
            else "train" if question_id % 5 else "test"
        )
        assert (
            predictions_by_text.setdefault(text, row["predicted"]) == row["predicted"]
        )
        assert 1 / 3 <= row["probability"] <= 1


def test_router_defaults_to_rag_without_training_rows(spark, tmp_path):
    labelled_df = with_labels(
        make_questions_df(spark, ["held out", "claims", None], {"held out": "sql"})
    )
    train_router(labelled_df, str(tmp_path / "model"))
    assert (
        collect_sorted_tuples(
            predict_routes(labelled_df, str(tmp_path / "model")), "predicted"
        )
        == [("rag",)] * 3
    )
